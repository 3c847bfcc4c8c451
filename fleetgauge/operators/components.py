"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
with the logarithm of a component's size rather than with its diameter, and the number of
edges never grows. Neighbourhoods are reduced with aggregations and joins, never collected into lists.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.rows import join_skewed
from fleetgauge.session import checkpointed


def find_component_roots(
    edges: DataFrame, checkpoint: Callable[[DataFrame], DataFrame] = checkpointed
) -> DataFrame:
    """Map each node to its component's root (minimum node), given ``(node, parent)`` edges with ``parent < node``.

    Roots have no row of their own. ``checkpoint`` materialises the edges of each iteration.
    """
    edges = checkpoint(edges.select("node", "parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = join_skewed(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_skewed(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("edges") > 1)).isEmpty()

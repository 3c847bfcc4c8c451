"""Cluster cards by usage, with k-means on their mean core and memory utilisation.

MLlib's k-means samples its initial centroids per partition, so its result depends on the partitioning, and it
may leave a cluster empty. Lloyd's algorithm is therefore implemented with aggregations and a deterministic
initialisation: equal-sized buckets of cards ordered by core utilisation. No iteration can increase the cost.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.ordered import with_position
from fleetgauge.operators.samples import finite_readings, value_of
from fleetgauge.schema import MetricNames
from fleetgauge.session import checkpointed

AXES = ("core_util", "mem_util")

Point = tuple[float, float]


def compute_usage_points(
    readings_df: DataFrame, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Return the mean core and memory utilisation for each card that has reported both."""
    metric_names = metrics.core_util, metrics.mem_util
    return (
        finite_readings(readings_df, *metric_names)
        .groupBy("uuid")
        .agg(
            *(
                F.avg(value_of(metric)).alias(axis)
                for metric, axis in zip(metric_names, AXES)
            )
        )
        .dropna()
    )


def usage_clusters(
    readings_df: DataFrame, metrics: MetricNames = MetricNames(), k: int = 4
) -> DataFrame:
    """Add a ``cluster`` label to the output of ``compute_usage_points``. Labels ascend with centroid core utilisation.

    Iterates until the centroids converge. This terminates because each iteration lowers the cost and the
    number of possible assignments is finite.
    """
    points_df = checkpointed(
        with_position(
            compute_usage_points(readings_df, metrics),
            ["core_util", "uuid"],
            "position",
        )
    )
    centroids = _compute_centroids(
        points_df, _assign_equal_buckets(points_df.count(), k)
    )
    while True:
        new_centroids = _reseed_empty_clusters(
            points_df,
            _compute_centroids(points_df, _nearest_centroid(centroids)["label"]),
            k,
        )
        if len(new_centroids) == len(centroids) and np.allclose(
            new_centroids, centroids, rtol=1e-9, atol=1e-12, equal_nan=True
        ):
            return points_df.select(
                "uuid", *AXES, _nearest_centroid(centroids)["label"].alias("cluster")
            )
        centroids = new_centroids


def _assign_equal_buckets(row_count: int, bucket_count: int) -> Column:
    """Assign consecutive positions to buckets whose sizes differ by at most one, larger buckets first."""
    bucket_size, remainder = divmod(row_count, bucket_count)
    index = F.col("position") - 1
    return F.floor(
        F.greatest(index / (bucket_size + 1), (index - remainder) / max(bucket_size, 1))
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct with the squared ``distance`` to the nearest centroid and that centroid's ``label``."""
    core, memory = map(F.col, AXES)
    centroid_array = F.lit([list(centroid) for centroid in centroids]).cast(
        "array<array<double>>"
    )
    candidates = F.transform(
        centroid_array,
        lambda centroid, label: F.struct(
            ((core - centroid[0]) ** 2 + (memory - centroid[1]) ** 2).alias("distance"),
            label.alias("label"),
        ),
    )
    return F.array_min(candidates)


def _compute_centroids(points_df: DataFrame, label: Column) -> list[Point]:
    centroids_df = points_df.groupBy(label).agg(
        *(F.avg(axis).alias(axis) for axis in AXES)
    )
    return sorted({tuple(row) for row in centroids_df.select(*AXES).collect()})


def _reseed_empty_clusters(
    points_df: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed each empty cluster with the point farthest from its nearest centroid, unless that distance is zero."""
    while 0 < len(centroids) < k:
        distance = _nearest_centroid(centroids)["distance"].alias("distance")
        (farthest,) = points_df.agg(F.max(F.struct(distance, *AXES))).first()
        if farthest.distance == 0:
            break
        centroids = sorted([*centroids, tuple(farthest[1:])])
    return centroids

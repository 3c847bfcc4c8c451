"""DataFrame helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    With ``withColumns``, Catalyst inlines an expression into every filter that it pushes down, which
    would reparse a JSON body for each predicate on one of its fields. A generator blocks that pushdown.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def keep_first(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row in ``order``.

    Spark applies a limit on ``row_number`` in every task before the shuffle, so even a hot key shuffles
    only one row per task. That is faster than ``min_by`` over structs.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_number", row_number)
        .filter(F.col("_number") == 1)
        .drop("_number")
    )


def with_first_row(
    df: DataFrame, key: Sequence[str], order: Sequence[str], num_salts: int = 256
) -> DataFrame:
    """Add ``winner``, a struct of the non-key columns of the row that ``keep_first`` would keep for the key.

    The join is salted, and each key's first row is replicated only to the salts that the key uses. This
    spreads a hot key across partitions without replicating keys that have a single row.
    """
    first_row = F.min(
        F.struct(*order, *(name for name in df.columns if name not in (*key, *order)))
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(num_salts)))
    first_rows = salted.groupBy(*key).agg(
        first_row.alias("winner"), F.collect_set("_salt").alias("_salt")
    )
    return salted.join(
        first_rows.withColumn("_salt", F.explode("_salt")), [*key, "_salt"]
    ).drop("_salt")


def join_skewed(
    df: DataFrame, aggregated_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate grouped by the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A
    plain join would reuse the aggregate's partitioning instead; a redundant join column prevents that.
    """
    left, right = (
        side.withColumn("_digest", F.xxhash64(*key)) for side in (df, aggregated_df)
    )
    return left.join(right, [*key, "_digest"], how).drop("_digest")


def deduplicate_map_entries(df: DataFrame, column: str) -> DataFrame:
    """Deduplicate an array column of ``(key, value)`` structs, keeping the last entry for each key."""
    keys = F.col(column)["key"]

    def is_last(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return df.withColumn(
        column,
        F.when(has_duplicates, F.filter(column, is_last)).otherwise(F.col(column)),
    )

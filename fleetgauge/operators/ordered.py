"""Skew-resistant window operations over ordered rows.

``Window.partitionBy(key)`` sends all rows of a key to one task. These operators split each key's rows
into consecutive slices, evaluate the window per slice, and propagate only per-slice aggregates across the key.
The results are identical and task sizes stay roughly balanced, even if all rows of a hot key have
the same timestamp.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.times import floor_to
from fleetgauge.session import checkpointed

TIME_SLICE = timedelta(minutes=10)
# Slices at or below this row count are never worth splitting.
SMALL_SLICE_ROWS = 5_000

Aggregate = Callable[[Column | str], Column]
Analytic = Callable[[str, WindowSpec], Column]
# An aggregate function for a run and its per-row input. The function must also merge its own partial results.
Measure = tuple[Aggregate, Column]


@dataclass(frozen=True)
class ScanColumn:
    """Specification of a window column added by ``scan``. Create one with the factory functions below."""

    value: Column
    of_slice: Callable[[str, Column], Column]
    across_slices: Analytic
    within_slice: Analytic
    looks_ahead: bool = False


def _cumulative_analytic(aggregate: Aggregate, frame_end: int) -> Analytic:
    return lambda name, window: aggregate(name).over(
        window.rowsBetween(Window.unboundedPreceding, frame_end)
    )


def _cumulative_column(
    value: Column, aggregate: Aggregate, frame_end: int
) -> ScanColumn:
    return ScanColumn(
        value,
        lambda name, _: aggregate(name),
        _cumulative_analytic(aggregate, -1),
        _cumulative_analytic(aggregate, frame_end),
    )


def total(value: Column) -> ScanColumn:
    """Compute the cumulative sum of ``value``, including the current row."""
    return _cumulative_column(value, F.sum, Window.currentRow)


def row_number() -> ScanColumn:
    """Compute the 1-based row number within each key."""
    return total(F.lit(1).cast("bigint"))


def max_before(value: Column) -> ScanColumn:
    """Compute the maximum of ``value`` over all preceding rows."""
    return _cumulative_column(value, F.max, -1)


def min_before(value: Column) -> ScanColumn:
    """Compute the minimum of ``value`` over all preceding rows."""
    return _cumulative_column(value, F.min, -1)


def _lag(name: str, window: WindowSpec) -> Column:
    return F.lag(name).over(window)


def _lead(name: str, window: WindowSpec) -> Column:
    return F.lead(name).over(window)


def previous(value: Column) -> ScanColumn:
    """Get ``value`` from the previous row, like ``lag``."""
    return ScanColumn(value, F.max_by, _lag, _lag)


def following(value: Column) -> ScanColumn:
    """Get ``value`` from the next row, like ``lead``."""
    return ScanColumn(value, F.min_by, _lead, _lead, looks_ahead=True)


def has_next() -> ScanColumn:
    """Flag rows that have a next row: null for the last row of each key, true otherwise."""
    return ScanColumn(
        F.lit(True), lambda name, _: F.max(name), _lead, _lead, looks_ahead=True
    )


def is_unbalanced(rows: DataFrame, size: str) -> Column:
    """Return an aggregate expression that detects skew in the slice sizes of ``rows``.

    It is true if the largest slice exceeds both the average rows per shuffle partition and ``SMALL_SLICE_ROWS``.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.max(size) > F.greatest(
        F.sum(size) / num_partitions, F.lit(SMALL_SLICE_ROWS)
    )


def with_range_slices(
    rows: DataFrame, order: Sequence[str], split_ties: bool = True
) -> DataFrame:
    """Range-partition ``rows`` into evenly sized slices and add the partition ID as ``_slice``.

    Range boundaries are sampled, so they can differ between evaluations.
    """
    tiebreaker = (
        [F.xxhash64(*(name for name, dtype in rows.dtypes if "map<" not in dtype))]
        if split_ties
        else []
    )
    return rows.repartitionByRange(*order, *tiebreaker).withColumn(
        "_slice", F.spark_partition_id()
    )


def scan(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **columns: ScanColumn
) -> DataFrame:
    """Add window columns per ``key``. ``order`` is ascending and must start with a timestamp column.

    Each slice gets a summary row holding the values propagated from the other slices. It sorts before
    the slice's data rows (and also after them, for lookahead columns) and is dropped from the result.

    Time-based slices are tried first because they need no extra shuffle. If their row counts reveal
    skew, range partitioning is used instead. ``rows`` is evaluated more than once.
    """
    values_df = _with_values(rows, columns)
    sliced_df = values_df.withColumn("_slice", floor_to(order[0], TIME_SLICE))
    summary_df, is_balanced = _build_summary_rows(sliced_df, key, order, columns)
    if not is_balanced:
        sliced_df, summary_df = _range_slices_with_summaries(
            values_df, key, order, columns
        )
    return _scan_slices(
        sliced_df.unionByName(summary_df, allowMissingColumns=True), key, order, columns
    )


def scan_small_groups(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    counts: DataFrame | None = None,
    **columns: ScanColumn,
) -> DataFrame:
    """Add window columns like ``scan``, for any ascending ``order``, when nearly all keys have few rows.

    Summaries of small keys would be as large as the input, so only hot keys (those above the average
    partition size) are sliced. There are fewer of those than shuffle partitions. Detecting them takes one
    pass over ``rows``, unless ``counts`` provides each repeated key with its ``count``. If there are
    any hot keys, one more pass is needed.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(*key).count() if counts is None else counts
    is_large = F.col("count") > SMALL_SLICE_ROWS
    # Group all small keys under a null digest so they still count towards the total.
    key_sizes_df = counts.groupBy(
        F.when(is_large, F.xxhash64(*key)).alias("digest")
    ).agg(F.sum("count").alias("size"))
    largest_groups = key_sizes_df.orderBy(F.desc("size")).take(num_partitions)
    skew_threshold = sum(size for _, size in largest_groups) / num_partitions
    hot_key_hashes = [
        digest
        for digest, size in largest_groups
        if digest is not None and size > skew_threshold
    ]

    values_df = _with_values(rows, columns)
    slices_df = values_df.withColumn("_slice", F.lit(0))
    if hot_key_hashes:
        is_hot_key = F.xxhash64(*key).isin(hot_key_hashes)
        hot_slices_df, summary_df = _range_slices_with_summaries(
            values_df.filter(is_hot_key), key, order, columns
        )
        slices_df = (
            slices_df.filter(~is_hot_key)
            .unionByName(hot_slices_df)
            .unionByName(summary_df, allowMissingColumns=True)
        )
    return _scan_slices(slices_df, key, order, columns)


def _with_values(rows: DataFrame, columns: dict[str, ScanColumn]) -> DataFrame:
    return rows.withColumns(
        {"_side": F.lit(0)} | {name: spec.value for name, spec in columns.items()}
    )


def _range_slices_with_summaries(
    values_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: dict[str, ScanColumn],
) -> tuple[DataFrame, DataFrame]:
    sliced_df = checkpointed(with_range_slices(values_df, [*key, *order]))
    return sliced_df, _build_summary_rows(sliced_df, key, order, columns)[0]


def _scan_slices(
    slices_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: dict[str, ScanColumn],
) -> DataFrame:
    slice_window = Window.partitionBy(*key, "_slice").orderBy("_side", *order)
    return (
        slices_df.withColumns(
            {
                name: spec.within_slice(name, slice_window)
                for name, spec in columns.items()
            }
        )
        .filter(F.col("_side") == 0)
        .drop("_slice", "_side")
    )


def _build_summary_rows(
    sliced_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    columns: dict[str, ScanColumn],
) -> tuple[DataFrame, bool]:
    """Return the summary rows for all slices and whether every slice is small enough for one task."""
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    slice_aggs_df = sliced_df.groupBy(*key, "_slice").agg(
        F.count("*").alias("_rows"),
        *(spec.of_slice(name, sort_key).alias(name) for name, spec in columns.items()),
    )
    key_window = Window.partitionBy(*key).orderBy("_slice")
    propagated_cols = {
        name: spec.across_slices(name, key_window) for name, spec in columns.items()
    }
    sides = [-1, 1] if any(spec.looks_ahead for spec in columns.values()) else [-1]

    skew_observation = Observation()
    summary_df = checkpointed(
        slice_aggs_df.withColumns(propagated_cols)
        .observe(
            skew_observation, is_unbalanced(sliced_df, "_rows").alias("unbalanced")
        )
        .filter(
            F.array_contains(
                F.array(*(F.col(name).isNotNull() for name in columns)), True
            )
        )
        .select(*key, "_slice", *columns, F.explode(F.lit(sides)).alias("_side"))
    )
    return summary_df, not skew_observation.get["unbalanced"]


def leading(count: int, value: Column) -> Measure:
    """Build a measure for ``runs`` that collects ``value`` from the first ``count`` rows into an array.

    ``value`` must be ascending in row order.
    """

    def collect_smallest(arrays: Column | str) -> Column:
        return F.slice(F.sort_array(F.flatten(F.collect_list(arrays))), 1, count)

    return collect_smallest, F.when(
        (F.col("_row") < F.col("_run") + count) & value.isNotNull(), F.array(value)
    )


def runs(
    rows: DataFrame,
    key: Sequence[str],
    edge: Sequence[str],
    continues: Callable[[Column, Column], Column],
    measures: dict[str, Measure],
    slice_by: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows within a key (gaps and islands).

    Rows are ordered by the ``edge`` columns, and ``continues(before, after)`` receives those columns from two
    adjacent rows as structs. The result contains the key, the ``first`` and ``last`` structs, and the measures.
    Pass ``slice_by`` to avoid a shuffle when an expression is known to split each key into small slices.
    """

    def merge(
        segments_df: DataFrame,
        group: list[str],
        may_join: Callable[[WindowSpec], Column],
        values: dict[str, Column],
    ) -> DataFrame:
        window = Window.partitionBy(*group).orderBy(*(f"first.{name}" for name in edge))
        continues_run = may_join(window) & continues(
            _lag("last", window), F.col("first")
        )
        latest_run_start = F.max(F.when(F.col("_joins"), None).otherwise(F.col("_row")))
        return (
            segments_df.withColumns(
                {
                    "_row": F.row_number().over(window),
                    "_joins": continues_run,
                    "_ends": _lead("_slice", window).isNull(),
                }
            )
            .withColumn(
                "_run",
                latest_run_start.over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
            )
            .groupBy(*group, "_run")
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max("_ends").alias("_ends"),
                *(
                    aggregate(values[name]).alias(name)
                    for name, (aggregate, _) in measures.items()
                ),
            )
        )

    sliced_df = (
        with_range_slices(rows, [*key, *edge])
        if slice_by is None
        else rows.withColumn("_slice", slice_by)
    )
    partial_runs_df = merge(
        sliced_df.withColumns({"first": F.struct(*edge), "last": F.struct(*edge)}),
        group=[*key, "_slice"],
        may_join=lambda _: F.lit(True),
        values={name: value for name, (_, value) in measures.items()},
    )
    # Only a slice's first and last runs can cross a slice boundary. Interior runs stay partitioned by slice.
    merged_runs_df = merge(
        partial_runs_df.withColumn(
            "_inner", F.when((F.col("_run") > 1) & ~F.col("_ends"), F.col("_slice"))
        ),
        group=[*key, "_inner"],
        may_join=lambda window: _lag("_slice", window) != F.col("_slice"),
        values={name: F.col(name) for name in measures},
    )
    return merged_runs_df.select(*key, "first", "last", *measures)


def with_position(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number by ``order``, using a range sort to avoid moving all rows to one partition.

    The sorted rows are checkpointed because range boundaries are sampled and can differ between evaluations.
    """
    sorted_df = checkpointed(
        rows.orderBy(*order).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats_df = sorted_df.groupBy("_part").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    last_position = F.sum("_rows").over(Window.orderBy("_part"))
    # Safe to broadcast: there is one row per partition, regardless of data volume.
    offsets_df = F.broadcast(
        partition_stats_df.select(
            "_part", (last_position - F.col("_last_id")).alias("_offset")
        )
    )
    return sorted_df.join(offsets_df, "_part").select(
        *rows.columns, (F.col("_id") + F.col("_offset")).alias(name)
    )

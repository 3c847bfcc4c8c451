"""Compute aggregates over a trailing time window in linear time.

Spark recomputes a sliding range frame for every row, which is quadratic for a GPU that reports very
often, and runs in one task per key. This module splits time into periods that divide the window evenly.
Each row's window then consists of the tail of one period, several whole periods and the head of the row's
own period. Heads and tails use expanding frames, and whole periods are aggregated once. Values are never
subtracted, so the method supports maxima, and an outlier cannot reduce the precision of windows that do
not contain it.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import micros
from fleetgauge.operators.ordered import is_unbalanced, with_range_slices
from fleetgauge.operators.rows import with_computed
from fleetgauge.session import checkpointed

PERIODS_PER_WINDOW = 10

Over = Callable[[Column], Column]


def with_trailing_aggregate(
    rows: DataFrame,
    key: Sequence[str],
    value: Column,
    length: timedelta,
    summarise: Callable[[Column, Over], Column],
    merge: Callable[[Column], Column],
    include_current: bool,
) -> DataFrame:
    """Add ``trailing``, an aggregate of ``value`` over the key's rows from ``ts - length`` to ``ts``.

    The lower bound is inclusive. Rows at ``ts`` are included only if ``include_current`` is true.
    ``summarise(value, over)`` builds a partial result from aggregates that ignore nulls, each wrapped in
    ``over``. ``merge`` combines an array of partial results, some of which may be null, into one.
    """
    period_micros, remainder = divmod(micros(length), PERIODS_PER_WINDOW)
    if period_micros <= 0 or remainder:
        raise ValueError(
            f"the window must be a positive multiple of {PERIODS_PER_WINDOW} microseconds"
        )
    events = _build_window_events(rows.withColumn("_value", value), key, period_micros)
    slice_key = [*key, "_period", "_slice"]

    slice_window = Window.partitionBy(*slice_key)
    head_window = slice_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0 if include_current else -1
    )
    tail_window = slice_window.orderBy(F.desc("_offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    edge_aggs = events.withColumns(
        {
            "_head": summarise(
                F.col("_value"), lambda aggregate: aggregate.over(head_window)
            ),
            "_tail": summarise(
                F.col("_echo"), lambda aggregate: aggregate.over(tail_window)
            ),
        }
    )

    period_window = Window.partitionBy(*key, "_period").orderBy("_slice")
    whole_periods_window = (
        Window.partitionBy(*key)
        .orderBy("_period")
        .rangeBetween(1 - PERIODS_PER_WINDOW, -1)
    )
    middle_partials = F.concat(
        F.collect_list("_echo").over(
            period_window.rowsBetween(1, Window.unboundedFollowing)
        ),
        F.collect_list("_value").over(whole_periods_window),
        F.collect_list("_value").over(
            period_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    middle_aggs = (
        events.groupBy(*slice_key)
        .agg(
            *(
                summarise(F.col(name), lambda aggregate: aggregate).alias(name)
                for name in ("_value", "_echo")
            )
        )
        .repartition(*key)
        .select(*slice_key, merge(middle_partials).alias("_middle"))
    )
    partials = edge_aggs.filter("_own").join(middle_aggs, slice_key)
    return with_computed(
        partials, trailing=merge(F.array("_tail", "_middle", "_head"))
    ).select(*rows.columns, "trailing")


def _build_window_events(
    rows: DataFrame, key: Sequence[str], period_micros: int
) -> DataFrame:
    """Emit each row in its period, plus an expiry event one window later that carries its value in ``_echo``.

    ``rows`` is evaluated only once. If a burst makes one period too large for a task, periods are split
    further into slices of equal size.
    """
    bucketed = rows.withColumn(
        "_offset", F.pmod(F.unix_micros("ts"), F.lit(period_micros))
    )
    bucketed = checkpointed(
        bucketed.withColumn(
            "_period", F.expr(f"(unix_micros(ts) - _offset) DIV {period_micros}")
        )
    )
    is_original = F.col("_own")
    events = bucketed.withColumn("_own", F.explode(F.lit([True, False]))).withColumns(
        {
            name: F.when(is_original, F.col(name))
            for name in rows.columns
            if name not in key
        }
        | {
            "_echo": F.when(~is_original, F.col("_value")),
            "_period": F.col("_period")
            + F.when(is_original, 0).otherwise(PERIODS_PER_WINDOW),
        }
    )

    (is_skewed,) = (
        bucketed.groupBy(*key, "_period")
        .count()
        .agg(is_unbalanced(rows, "count"))
        .first()
    )
    if is_skewed:
        return checkpointed(
            with_range_slices(events, [*key, "_period", "_offset"], split_ties=False)
        )
    return events.withColumn("_slice", F.lit(0))

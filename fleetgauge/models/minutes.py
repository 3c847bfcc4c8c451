"""Per-minute GPU aggregates used to build features for the predictive models.

Readings are downsampled before any window function runs, so a GPU's window partition holds at most
one row per minute regardless of its reporting frequency.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import MINUTE, floor_to
from fleetgauge.operators.samples import value_of
from fleetgauge.schema import MetricNames

# Values outside these ranges are sensor glitches.
VALID_TEMP_RANGE = (1.0, 120.0)
VALID_UTIL_RANGE = (0.0, 100.0)


def aggregate_card_minutes(readings: DataFrame, metrics: MetricNames) -> DataFrame:
    """Aggregate per GPU and minute: raw ``mean_temp``, in-range means ``temp`` and ``util``, and a ``faults`` count."""
    value = F.col("value")
    return (
        readings.filter(
            F.col("metric_name").isin(
                metrics.core_temp, metrics.core_util, metrics.fault_code
            )
        )
        .groupBy("uuid", floor_to("ts", MINUTE).alias("minute"))
        .agg(
            F.avg(F.when(is_finite(value), value_of(metrics.core_temp))).alias(
                "mean_temp"
            ),
            F.avg(
                F.when(value.between(*VALID_TEMP_RANGE), value_of(metrics.core_temp))
            ).alias("temp"),
            F.avg(
                F.when(value.between(*VALID_UTIL_RANGE), value_of(metrics.core_util))
            ).alias("util"),
            F.count(value_of(metrics.fault_code)).alias("faults"),
        )
    )


def card_minute_window() -> WindowSpec:
    """Return a window partitioned by GPU and ordered by minute."""
    return Window.partitionBy("uuid").orderBy(F.unix_seconds("minute"))


def minute_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-GPU range window from ``start`` to ``end`` minutes; negative offsets precede the current row."""
    return card_minute_window().rangeBetween(60 * start, 60 * end)

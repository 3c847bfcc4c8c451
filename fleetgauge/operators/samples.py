"""Filtered and aggregated views of the stored readings, used as input to fleet reports and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import MINUTE, floor_to


def finite_readings(readings: DataFrame, *metrics: str) -> DataFrame:
    """Return the readings with a finite value, restricted to ``metrics`` if any are given."""
    finite_df = readings.filter(is_finite("value"))
    return (
        finite_df.filter(F.col("metric_name").isin(*metrics)) if metrics else finite_df
    )


def value_of(metric: str) -> Column:
    """Return ``value`` for readings of ``metric``, and null otherwise."""
    return F.when(F.col("metric_name") == metric, F.col("value"))


def gpu_samples(readings: DataFrame, metric: str) -> DataFrame:
    """Return one ``value`` per GPU and timestamp, taking the maximum if it is stored under several hosts."""
    return (
        finite_readings(readings, metric)
        .groupBy("uuid", "ts")
        .agg(F.max("value").alias("value"))
    )


def minute_means(
    readings: DataFrame, group_by: tuple[str, ...] = ("uuid",), **columns: str
) -> DataFrame:
    """Average finite values per ``group_by`` key and ``minute``. ``columns`` maps output column names to metrics."""
    return (
        finite_readings(readings, *columns.values())
        .groupBy(*group_by, floor_to("ts", MINUTE).alias("minute"))
        .agg(
            *(
                F.avg(value_of(metric)).alias(column)
                for column, metric in columns.items()
            )
        )
    )

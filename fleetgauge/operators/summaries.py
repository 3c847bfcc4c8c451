"""Summaries of the stored readings for dashboards and capacity planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.defaults import QUANTILE_ACCURACY
from fleetgauge.functions.labels import parse_label_pairs
from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import HOUR, floor_to, to_utc_date
from fleetgauge.operators.rows import with_computed, deduplicate_map_entries
from fleetgauge.operators.samples import finite_readings, value_of
from fleetgauge.schema import MetricNames

ROLLUP_KEY = ("uuid", "metric_name", "hour")


def hourly_rollup(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the reading count, statistics of finite values and ``extra_aggs`` per GPU, metric and hour."""
    finite_value = F.when(is_finite("value"), F.col("value"))
    return (
        readings.withColumn("hour", floor_to("ts", HOUR))
        .groupBy(*ROLLUP_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.count(finite_value).alias("finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            *extra_aggs,
        )
    )


def merge_rollups(rollups: DataFrame) -> DataFrame:
    """Merge partial ``hourly_rollup`` rows that cover disjoint readings of the same group."""
    return rollups.groupBy(*ROLLUP_KEY).agg(
        F.sum("readings").alias("readings"), *merged_statistics()
    )


def merged_statistics() -> list[Column]:
    """Return aggregates that merge ``hourly_rollup`` statistics, weighting each mean by its finite count."""
    return [
        F.sum("finite").alias("finite"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.try_divide(
            F.sum(F.col("mean_value") * F.col("finite")), F.sum("finite")
        ).alias("mean_value"),
    ]


def fleet_summary(readings: DataFrame) -> DataFrame:
    """Aggregate each metric per host and model, with subtotals per model and for the fleet.

    Readings are pre-aggregated per GPU, so the grouping sets expand only a small number of rows.
    """
    dimensions = ["metric_name", "model_name", "hostname"]
    gpu_stats = (
        finite_readings(readings)
        .groupBy(*dimensions, "uuid")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("value").alias("sum"),
        )
    )
    level = (
        F.when(F.grouping("model_name") == 1, "fleet")
        .when(F.grouping("hostname") == 1, "model")
        .otherwise("host")
    )
    summary = gpu_stats.groupingSets(
        [dimensions, dimensions[:2], dimensions[:1]], *dimensions
    ).agg(
        level.alias("level"),
        F.sum("n").alias("readings"),
        F.count_distinct("uuid").alias("gpus"),
        F.min("low").alias("min_value"),
        F.max("high").alias("max_value"),
        (F.sum("sum") / F.sum("n")).alias("mean_value"),
    )
    return summary.select("level", *summary.drop("level").columns)


def metric_quantiles(
    readings: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute the approximate p50, p95 and p99 of each metric per model."""
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        finite_readings(readings)
        .groupBy("model_name", "metric_name")
        .agg(
            F.count("*").alias("readings"),
            *(
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def label_usage(readings: DataFrame, metrics: MetricNames = MetricNames()) -> DataFrame:
    """Compute GPU count and utilisation per label value. Each label string is parsed once per GPU, not per reading."""
    util = F.when(is_finite("value"), value_of(metrics.core_util))
    label_stats = readings.groupBy("labels_raw", "uuid").agg(
        F.count("*").alias("n"),
        F.max("ts").alias("ts"),
        F.sum(util).alias("util"),
        F.count(util).alias("util_n"),
    )
    parsed = deduplicate_map_entries(
        with_computed(label_stats, pairs=parse_label_pairs(F.col("labels_raw"))),
        "pairs",
    )
    return (
        parsed.select("*", F.inline("pairs").alias("label", "label_value"))
        .groupBy("label", "label_value")
        .agg(
            F.sum("n").alias("readings"),
            F.count_distinct("uuid").alias("gpus"),
            F.max("ts").alias("last_ts"),
            F.try_divide(F.sum("util"), F.sum("util_n")).alias("mean_util"),
        )
    )


def daily_sketches(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Compute the daily reading count and HyperLogLog sketches of distinct GPUs and series.

    A sketch has ``2 ** precision`` registers: 8 KiB and an error near 0.8% by default. Strings are hashed
    first because sketches ignore empty strings.
    """
    return readings.groupBy(to_utc_date("ts").alias("day")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(F.xxhash64("uuid"), precision).alias("gpu_sketch"),
        F.hll_sketch_agg(
            F.xxhash64("uuid", "metric_name", "labels_raw"), precision
        ).alias("series_sketch"),
    )


def series_cardinality(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative cardinality from ``daily_sketches``. The global window has only one row per day."""
    cumulative_sketch = F.hll_union_agg("series_sketch").over(Window.orderBy("day"))
    return sketches.select(
        "day",
        "readings",
        F.hll_sketch_estimate("gpu_sketch").alias("gpus"),
        F.hll_sketch_estimate("series_sketch").alias("series"),
        F.hll_sketch_estimate(cumulative_sketch).alias("series_to_date"),
    )

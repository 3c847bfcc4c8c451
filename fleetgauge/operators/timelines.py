"""Time series operators for GPU readings: gaps, episodes, durations, counters and resampling."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.defaults import REPORTING_GAP
from fleetgauge.functions.labels import label_value
from fleetgauge.functions.numbers import counter_increase
from fleetgauge.functions.times import (
    HOUR,
    MINUTE,
    floor_to,
    micros,
    micros_between,
    seconds_between,
    to_utc_date,
)
from fleetgauge.operators import ordered
from fleetgauge.operators.rows import keep_first
from fleetgauge.operators.samples import gpu_samples, finite_readings, minute_means
from fleetgauge.schema import MetricNames
from fleetgauge.session import checkpointed


def find_reporting_gaps(
    readings: DataFrame, threshold: timedelta = REPORTING_GAP
) -> DataFrame:
    """Find gaps longer than ``threshold`` in each GPU's readings.

    No such gap fits inside a time bucket of width ``threshold``, so the window needs only the first and
    last timestamp of each bucket, regardless of how often a GPU reports.
    """
    buckets = readings.groupBy("uuid", floor_to("ts", threshold)).agg(
        F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts")
    )
    gap_start = F.lag("last_ts").over(Window.partitionBy("uuid").orderBy("gap_end"))
    return (
        buckets.select("uuid", gap_start.alias("gap_start"), "gap_end")
        .filter(micros_between("gap_start", "gap_end") > micros(threshold))
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def build_partial_sessions(
    readings: DataFrame,
    gap: timedelta = REPORTING_GAP,
    metrics: MetricNames = MetricNames(),
) -> DataFrame:
    """Aggregate readings into one partial session per host and time bucket of width ``gap``, for ``merge_sessions``."""
    return (
        readings.groupBy("hostname", floor_to("ts", gap).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("readings"),
            F.count_if(F.col("metric_name") == metrics.fault_code).alias("faults"),
        )
        .drop("period")
    )


def merge_sessions(
    sessions: DataFrame, gap: timedelta = REPORTING_GAP, *extra_aggs: Column
) -> DataFrame:
    """Merge a host's sessions that overlap or are at most ``gap`` apart. The output can be merged again."""
    host_window = Window.partitionBy("hostname").orderBy("first_ts", "last_ts")
    max_previous_end = F.max("last_ts").over(
        host_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_flag = F.when(
        micros_between(max_previous_end, "first_ts") <= micros(gap), 0
    ).otherwise(1)
    return (
        sessions.withColumn("starts", new_session_flag)
        .withColumn("session", F.sum("starts").over(host_window))
        .groupBy("hostname", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("readings").alias("readings"),
            F.sum("faults").alias("faults"),
            *extra_aggs,
        )
        .drop("session")
    )


def threshold_episodes(
    readings: DataFrame,
    metric: str = MetricNames.core_temp,
    threshold: float = 80.0,
    max_gap: timedelta = REPORTING_GAP,
    min_samples: int = 3,
) -> DataFrame:
    """Find runs in which a GPU's metric stayed at or above ``threshold`` with no gap longer than ``max_gap``."""
    runs = ordered.runs(
        gpu_samples(readings, metric).withColumn("high", F.col("value") >= threshold),
        key=["uuid"],
        edge=["ts", "high"],
        continues=lambda prev, curr: (
            (prev["high"] == curr["high"])
            & (micros_between(prev["ts"], curr["ts"]) <= micros(max_gap))
        ),
        measures={"samples": (F.sum, F.lit(1)), "peak": (F.max, F.col("value"))},
    )
    return runs.filter(F.col("first.high") & (F.col("samples") >= min_samples)).select(
        "uuid",
        F.col("first.ts").alias("started_at"),
        F.col("last.ts").alias("ended_at"),
        "samples",
        "peak",
    )


def idle_time(
    readings: DataFrame,
    metrics: MetricNames = MetricNames(),
    max_hold: timedelta = REPORTING_GAP,
) -> DataFrame:
    """Compute time-weighted utilisation per GPU and day. A sample applies until the next, up to ``max_hold``."""
    samples = _with_hold_duration(
        gpu_samples(readings, metrics.core_util), ["uuid"], max_hold
    )
    duration = F.col("held")
    return samples.groupBy("uuid", to_utc_date("ts").alias("day")).agg(
        (F.sum(duration) / 1e6).alias("covered_seconds"),
        (F.sum(F.when(F.col("value") == 0, duration).otherwise(0)) / 1e6).alias(
            "idle_seconds"
        ),
        F.try_divide(F.sum(F.col("value") * duration), F.sum(duration)).alias(
            "mean_util"
        ),
    )


def chargeback(
    readings: DataFrame,
    label: str = "namespace",
    metrics: MetricNames = MetricNames(),
    max_hold: timedelta = REPORTING_GAP,
) -> DataFrame:
    """Compute GPU hours and energy per ``label`` value, model and day. Missing or unusable labels map to ``''``.

    Durations are computed as in ``idle_time`` and attributed entirely to the sample's label, model and day.
    """
    series_key = ["uuid", "metric_name"]
    owner = label_value(F.col("labels_raw"), label).alias("owner")
    usage_readings = finite_readings(
        readings, metrics.core_util, metrics.power_draw
    ).select(*series_key, "ts", "value", "hostname", "gpu_id", "model_name", owner)
    samples = keep_first(
        usage_readings, [*series_key, "ts"], [F.desc("value"), "hostname", "gpu_id"]
    ).drop("hostname", "gpu_id")

    def sum_weighted_hours(metric: str, weight: Column | float) -> Column:
        return F.sum(
            F.when(
                F.col("metric_name") == metric, F.col("held") / micros(HOUR) * weight
            ).otherwise(0.0)
        )

    return (
        _with_hold_duration(checkpointed(samples), series_key, max_hold)
        .groupBy("owner", "model_name", to_utc_date("ts").alias("day"))
        .agg(
            F.count_distinct("uuid").alias("gpus"),
            sum_weighted_hours(metrics.core_util, 1.0).alias("gpu_hours"),
            sum_weighted_hours(metrics.core_util, F.col("value") / 100).alias(
                "busy_hours"
            ),
            sum_weighted_hours(metrics.power_draw, F.col("value") / 1000).alias("kwh"),
        )
        .withColumnRenamed("owner", label)
    )


def _with_hold_duration(
    samples: DataFrame, series_key: list[str], max_hold: timedelta
) -> DataFrame:
    """Add ``held``: microseconds until the series' next sample, capped at ``max_hold``, or zero for the last sample."""
    duration = F.least(
        micros_between("ts", F.coalesce("next_ts", "ts")), F.lit(micros(max_hold))
    )
    return ordered.scan(
        samples, series_key, ["ts"], next_ts=ordered.following(F.col("ts"))
    ).withColumn("held", duration)


def rank_gpus_by_energy(
    readings: DataFrame, metrics: MetricNames = MetricNames(), top_n: int = 10
) -> DataFrame:
    """Return each day's ``top_n`` GPUs by energy consumption, accounting for counter resets."""
    value = F.col("value")
    previous_value = F.col("before")
    joules = (
        F.sum(counter_increase(value, previous_value)) * metrics.joules_per_energy_unit
    )
    daily_energy = (
        ordered.scan(
            gpu_samples(readings, metrics.energy_total),
            ["uuid"],
            ["ts"],
            before=ordered.previous(value),
        )
        .filter(previous_value.isNotNull())
        .groupBy(to_utc_date("ts").alias("day"), "uuid")
        .agg(joules.alias("joules"), F.count_if(value < previous_value).alias("resets"))
    )
    # Spark applies a limit on row_number in every task before the shuffle, which avoids shuffling whole days.
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("joules"), "uuid")
    )
    return (
        daily_energy.withColumn("rank", rank)
        .filter(F.col("rank") <= top_n)
        .select("day", F.col("rank").cast("bigint"), "uuid", "joules", "resets")
    )


def minute_matrix(
    readings: DataFrame, metrics: MetricNames = MetricNames(), max_fill_minutes: int = 4
) -> DataFrame:
    """Pivot utilisation, temperature and power per GPU and minute, forward-filling up to ``max_fill_minutes``.

    The window processes one row per minute, regardless of how often the GPU reports.
    """
    columns = {
        "core_util_pct": metrics.core_util,
        "core_temp_c": metrics.core_temp,
        "power_draw_w": metrics.power_draw,
    }
    step = micros(MINUTE)
    max_fill = max_fill_minutes * micros(MINUTE)
    seen_at, grid_at = F.col("seen_at"), F.col("at")
    gpu_window = Window.partitionBy("uuid").orderBy("seen_at")

    def forward_fill(metric: str):
        observation = F.when(
            F.col(metric).isNotNull(), F.struct(seen_at, F.col(metric).alias("value"))
        )
        return F.last(observation, ignorenulls=True).over(gpu_window).alias(metric)

    filled_until = F.least(F.lead(seen_at).over(gpu_window) - step, seen_at + max_fill)
    return (
        minute_means(readings, **columns)
        .withColumn("seen_at", F.unix_micros("minute"))
        .select(
            "uuid",
            seen_at,
            filled_until.alias("filled_until"),
            *map(forward_fill, columns),
        )
        .withColumn("at", F.explode(F.sequence(seen_at, "filled_until", F.lit(step))))
        .select(
            "uuid",
            F.timestamp_micros(grid_at).alias("minute"),
            *(
                F.when(
                    grid_at - F.col(name)["seen_at"] <= max_fill, F.col(name)["value"]
                ).alias(name)
                for name in columns
            ),
            (grid_at == seen_at).alias("observed"),
        )
    )

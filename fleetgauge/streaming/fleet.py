"""Fleet tables maintained incrementally from a stream of readings that may arrive out of order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.defaults import LIVE_PERIOD, REPORTING_GAP
from fleetgauge.functions.times import (
    MAX_TIMESTAMP,
    from_micros,
    shift_timestamp,
    to_utc_date,
)
from fleetgauge.operators import timelines
from fleetgauge.operators.inventory import get_latest_readings
from fleetgauge.operators.lookups import GPU_COLUMNS, distinct_gpus
from fleetgauge.operators.samples import finite_readings
from fleetgauge.schema import MetricNames
from fleetgauge.session import cached
from fleetgauge.storage.store import day_partition_filter
from fleetgauge.storage.table import MicroBatch, Table, everything
from fleetgauge.streaming import batches


def keep_gpu_list(
    readings: DataFrame,
    location: str,
    progress: str,
    idle_wait: timedelta | None = None,
) -> StreamingQuery:
    """Insert each batch's new GPUs and placements into a small table. Streaming counterpart of ``plans.gpu_list``."""
    table = Table(readings.sparkSession, location)

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        with cached(distinct_gpus(batch_df)) as gpus:
            table.insert_absent(gpus, GPU_COLUMNS)

    return batches.start(
        readings.select("uuid", *GPU_COLUMNS[1:]), process_batch, progress, idle_wait
    )


def keep_latest_readings(
    readings: DataFrame,
    location: str,
    progress: str,
    idle_wait: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the latest reading for each GPU and metric. An older reading never replaces a newer one."""
    table = Table(readings.sparkSession, location)

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        table.rewrite(
            everything,
            batch_df.schema,
            lambda existing_df: get_latest_readings(
                batch_df.union(existing_df), ["uuid", "metric_name"]
            ),
        )

    values_df = readings.select(
        "uuid", "metric_name", "ts", "value", "hostname", "gpu_id"
    )
    return batches.start(values_df, process_batch, progress, idle_wait)


def keep_host_load(
    readings: DataFrame,
    location: str,
    progress: str,
    idle_wait: timedelta | None = None,
    length: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    period: timedelta = LIVE_PERIOD,
    metrics: MetricNames = MetricNames(),
) -> StreamingQuery:
    """Maintain per-host utilisation over sliding windows, merging each batch into the affected period partitions."""
    table = Table(readings.sparkSession, location, partition_by="period")

    def merge_aggregates(partial_aggs: DataFrame) -> DataFrame:
        return partial_aggs.groupBy("hostname", "window_start", "period").agg(
            F.sum("readings").alias("readings"),
            (F.sum(F.col("mean_util") * F.col("readings")) / F.sum("readings")).alias(
                "mean_util"
            ),
            F.max("max_util").alias("max_util"),
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        window_aggs = merge_aggregates(batch_df)
        table.merge(
            window_aggs,
            lambda existing_df: merge_aggregates(window_aggs.unionByName(existing_df)),
            batch,
        )

    window = F.window(
        "ts", batches.format_interval(length), batches.format_interval(slide)
    )
    partial_aggs = (
        finite_readings(readings, metrics.core_util)
        .select("hostname", "value", window)
        .select(
            "hostname",
            F.col("window.start").alias("window_start"),
            batches.period_start("window.start", period).alias("period"),
            F.lit(1).alias("readings"),
            F.col("value").alias("mean_util"),
            F.col("value").alias("max_util"),
        )
    )
    return batches.start(partial_aggs, process_batch, progress, idle_wait)


def keep_sessions(
    readings: DataFrame,
    location: str,
    progress: str,
    idle_wait: timedelta | None = None,
    gap: timedelta = REPORTING_GAP,
    metrics: MetricNames = MetricNames(),
) -> StreamingQuery:
    """Maintain each host's sessions of continuous reporting. A late reading may merge two sessions.

    Spark's session windows emit a session only after the watermark has finalised it. Here sessions are
    partitioned by end date instead, and a batch rewrites only the partitions of the sessions that it changes.
    """
    table = Table(readings.sparkSession, location, partition_by="day")

    def with_day(sessions: DataFrame) -> DataFrame:
        return sessions.withColumn("day", to_utc_date("last_ts"))

    def find_affected_days(partial_sessions: DataFrame) -> set[str]:
        bounds = (
            F.unix_micros(shift_timestamp(F.min("first_ts"), -gap)),
            F.unix_micros(shift_timestamp(F.max("last_ts"), gap)),
        )
        start_micros, end_micros = partial_sessions.agg(*bounds).first()
        if start_micros is None or not table.exists():
            return set()
        # Parquet statistics let the scan skip later partitions in which no session starts early enough.
        existing_df = table.read(
            day_partition_filter([(from_micros(start_micros), MAX_TIMESTAMP)])
        )
        candidates_df = existing_df.filter(
            F.col("first_ts") <= F.timestamp_micros(F.lit(max(end_micros, 0)))
        )
        combined_df = candidates_df.unionByName(
            partial_sessions.drop("day"), allowMissingColumns=True
        )
        lineage_aggs = F.collect_set("day").alias("old_days"), F.bool_or(
            F.isnull("day")
        ).alias("changed")
        changed_df = with_day(
            timelines.merge_sessions(combined_df, gap, *lineage_aggs)
        ).filter("changed")
        return table.partitions_of(
            changed_df.select(
                F.explode(F.array_append("old_days", F.col("day"))).alias("day")
            )
        )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        with cached(
            with_day(timelines.build_partial_sessions(batch_df, gap, metrics))
        ) as partial_sessions:
            affected_days = find_affected_days(partial_sessions)
            table.rewrite(
                lambda day: day in affected_days,
                partial_sessions.schema,
                lambda existing_df: with_day(
                    timelines.merge_sessions(
                        partial_sessions.unionByName(existing_df), gap
                    )
                ),
                batch,
            )

    return batches.start(
        readings.select("hostname", "ts", "metric_name"),
        process_batch,
        progress,
        idle_wait,
    )

"""Retention: limit the store's size by rolling old readings up into hourly summaries that preserve their history.

Each expiry run writes its summaries under its own batch number, then deletes the readings and records that number
in the store in a single commit. Readers ignore summaries with a higher number, and a rerun overwrites them,
so each reading is always counted exactly once. Do not run concurrent expiry jobs on the same store.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import MIN_TIMESTAMP, instant, to_utc_date
from fleetgauge.operators.summaries import hourly_rollup, merged_statistics
from fleetgauge.storage.store import ReadingStore, day_partition_filter
from fleetgauge.storage.table import MicroBatch, Table, partition_of, within

_EXPIRIES = "retention"


def expire_readings(
    spark: SparkSession, store_location: str, summary_location: str, cut: datetime
) -> list[str]:
    """Replace readings older than ``cut`` with summaries per GPU, metric and hour. Concurrent loads are safe.

    Returns the superseded folders, which can be deleted to reclaim space. Expired keys are no longer
    deduplicated, so choose a cutoff older than the redelivery window.
    """
    store = ReadingStore(spark, store_location).table
    summaries = _summary_table(spark, summary_location)
    version = store.existing_version()
    batch = MicroBatch(_EXPIRIES, version.last_batch(_EXPIRIES) + 1)
    starts_before_cutoff = day_partition_filter(
        [(MIN_TIMESTAMP, cut - timedelta.resolution)]
    )
    old_folders = [
        folder
        for folder in version.folders
        if starts_before_cutoff(partition_of(folder))
    ]
    readings = store.scan(old_folders, version.schema)
    is_expired = F.col("ts") < instant(cut)

    staged = summaries.stage(
        _summarise(readings.filter(is_expired)).withColumn(
            "expiry", F.lit(batch.number)
        )
    )
    if not staged.count:
        return []
    summaries.swap(within(summaries.version().folders, {str(batch.number)}), staged)
    store.swap(old_folders, store.stage(readings.filter(~is_expired)), batch)
    return [store.folder / folder for folder in old_folders]


def daily_history(
    spark: SparkSession, store_location: str, summary_location: str
) -> DataFrame:
    """Return statistics per GPU, metric and day over the full history, both raw and summarised."""
    store = ReadingStore(spark, store_location).table
    version = store.existing_version()
    hourly_df = _summarise(store.scan(version.folders, version.schema)).withColumn(
        "expiry", F.lit(None).cast("int")
    )
    if (last_expiry := version.last_batch(_EXPIRIES)) >= 0:
        hourly_df = hourly_df.unionByName(
            _summary_table(spark, summary_location).read(
                lambda expiry: int(expiry) <= last_expiry
            )
        )

    is_raw = F.isnull("expiry")
    reading_count = F.col("readings")
    return hourly_df.groupBy(
        "uuid", "metric_name", to_utc_date("hour").alias("day")
    ).agg(
        F.sum(F.when(is_raw, reading_count).otherwise(0)).alias("raw_readings"),
        F.sum(F.when(is_raw, 0).otherwise(reading_count)).alias("summarised_readings"),
        F.size(F.collect_set(F.when(~is_raw, F.col("hour"))))
        .cast("bigint")
        .alias("summary_hours"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *merged_statistics(),
    )


def _summary_table(spark: SparkSession, location: str) -> Table:
    return Table(spark, location, partition_by="expiry")


def _summarise(readings: DataFrame) -> DataFrame:
    return hourly_rollup(
        readings, F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )

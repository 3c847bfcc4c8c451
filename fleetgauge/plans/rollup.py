"""An hourly rollup table, updated incrementally from the store."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.times import to_utc_date
from fleetgauge.operators.summaries import hourly_rollup, merge_rollups
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import Table


def refresh_rollup(
    spark: SparkSession, store_location: str, location: str
) -> DataFrame:
    """Incrementally refresh and return the rollup at ``location``. The result matches a full recompute.

    The first run aggregates the whole store. Later runs read only the readings that any job has added since,
    and merge them into the existing aggregates. The store's version is committed atomically with the rollup,
    so reruns and interruptions never double-count or miss readings.
    """
    store = ReadingStore(spark, store_location).table
    rollup = Table(spark, location, partition_by="day")
    base_version = rollup.version()
    new_readings, batch = store.unseen_by(base_version)

    def with_day(df: DataFrame) -> DataFrame:
        return df.withColumn("day", to_utc_date("hour"))

    updates_df = with_day(hourly_rollup(new_readings))
    rollup.merge(
        updates_df,
        lambda existing_df: with_day(merge_rollups(updates_df.union(existing_df))),
        batch,
        base_version,
    )
    return rollup.read().drop("day")

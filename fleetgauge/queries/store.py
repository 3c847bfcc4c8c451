"""Queries that create and incrementally load a store from archived readings and messages."""

from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import to_utc_date
from fleetgauge.operators.lookups import GPU_COLUMNS
from fleetgauge.plans import collector, queue, retention, workflow
from fleetgauge.plans.gpu_list import refresh_gpu_list
from fleetgauge.plans.rollup import refresh_rollup
from fleetgauge.queries import REPORT_TIME, RETENTION_CUTOFF
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.archive import read_queue_logs, read_table
from fleetgauge.storage import database
from fleetgauge.storage.database import Database
from fleetgauge.storage.store import ReadingStore


def store_create(spark: SparkSession, archive: str) -> DataFrame:
    """Validate the archived readings, load them into a new store, and read it back."""
    store = ReadingStore(spark, new_scratch_path(spark, "store"))
    store.load(read_table(spark, archive, "gpu_metrics"))
    return store.read()


def merge_queued_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Merge the queued messages into a copy of the store and return all stored readings."""
    store = ReadingStore(spark, new_scratch_path(spark, "store")).create(
        read_table(spark, archive, "gpu_metrics")
    )
    queue.merge_messages(read_table(spark, archive, "queue_messages"), store)
    return store.read().select(*READING_COLUMNS)


def replay_dropped_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Replay messages dropped by the queue into a copy of the store and return the inserted readings."""
    store = ReadingStore(spark, new_scratch_path(spark, "store")).create(
        read_table(spark, archive, "gpu_metrics")
    )
    return (
        queue.replay_dropped(read_queue_logs(spark, archive), store)
        .rows()
        .select(*READING_COLUMNS)
    )


def ingest_and_query_readings(
    spark: SparkSession, archive: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Ingest the queued messages into a copy of the store, then run the default lookup for every GPU."""
    messages_df, readings_df = (
        read_table(spark, archive, name) for name in ("queue_messages", "gpu_metrics")
    )
    return workflow.ingest_then_serve(
        messages_df, new_scratch_path(spark, "store"), now, seed=readings_df
    )


def merge_hourly_rollup(spark: SparkSession, archive: str) -> DataFrame:
    """Build an hourly rollup from a copy of the store, then refresh it after merging the queued messages."""
    work_dir = new_scratch_path(spark, "rollup")
    store = ReadingStore(spark, f"{work_dir}/store").create(
        read_table(spark, archive, "gpu_metrics")
    )
    refresh_rollup(spark, f"{work_dir}/store", f"{work_dir}/hourly")
    queue.merge_messages(read_table(spark, archive, "queue_messages"), store)
    return refresh_rollup(spark, f"{work_dir}/store", f"{work_dir}/hourly")


def track_gpu_list_across_loads(spark: SparkSession, archive: str) -> DataFrame:
    """Load readings, queued messages and polls into one store, and report the load in which each GPU first appeared."""
    work_dir = new_scratch_path(spark, "gpu-list")
    store = ReadingStore(spark, f"{work_dir}/store")
    versions = []
    for load in (
        lambda: store.create(read_table(spark, archive, "gpu_metrics")),
        lambda: queue.merge_messages(
            read_table(spark, archive, "queue_messages"), store
        ),
        lambda: collector.ingest_polls(
            read_table(spark, archive, "consume_responses"), store, work_dir
        ),
    ):
        load()
        versions.append(store.table.version().number)
        gpus_df = refresh_gpu_list(spark, f"{work_dir}/store", f"{work_dir}/list")
    listed_after = F.array_position(F.lit(versions), F.col("store_version")).cast("int")
    return gpus_df.select(*GPU_COLUMNS, listed_after.alias("listed_after"))


def apply_store_retention(
    spark: SparkSession, archive: str, cut: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Replace readings before ``cut`` with summaries in a copy of the store, then return the daily history."""
    work_dir = new_scratch_path(spark, "retention")
    ReadingStore(spark, f"{work_dir}/store").create(
        read_table(spark, archive, "gpu_metrics")
    )
    retention.expire_readings(spark, f"{work_dir}/store", f"{work_dir}/summaries", cut)
    return retention.daily_history(spark, f"{work_dir}/store", f"{work_dir}/summaries")


def load_database_store(
    spark: SparkSession, archive: str, target: Database | None = None
) -> DataFrame:
    """Load the queued messages into a relational table, then read it back and aggregate by GPU and day.

    ``target`` defaults to a new SQLite file, which requires the shared scratch directory to be locally mounted.
    """
    target = target or _create_scratch_database(spark)
    queue.load_database(read_table(spark, archive, "queue_messages"), target)
    return (
        database.read_table(spark, target)
        .groupBy("uuid", to_utc_date("ts").alias("day"))
        .agg(
            F.count("*").alias("readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(~is_finite("value")).alias("nonfinite"),
            F.sum(F.octet_length("labels_raw")).alias("label_bytes"),
        )
    )


def _create_scratch_database(spark: SparkSession) -> Database:
    scratch_uri = urlparse(new_scratch_path(spark, "database"))
    if scratch_uri.scheme not in ("", "file"):
        raise ValueError(
            f"SQLite cannot keep a file on {scratch_uri.scheme}; pass a target database"
        )
    Path(scratch_uri.path).mkdir(parents=True)
    return Database.sqlite(f"{scratch_uri.path}/readings.db")

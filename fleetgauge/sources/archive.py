"""Readers for an archive: a directory containing the store and the service logs, each as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators.exports import Exports
from fleetgauge.operators.leases import QueueRules
from fleetgauge.operators.ledger import QueueLogs
from fleetgauge.schema import MESSAGE_FIELDS, READING_SCHEMA
from fleetgauge.session import prepare
from fleetgauge.storage.folders import Folder

SCHEMAS = {
    "gpu_metrics": ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in READING_SCHEMA
    ),
    "export_files": "file_id bigint, path string, reader_host string, header_text string",
    "export_records": "file_id bigint, record_no bigint, read_at timestamp, record_text string",
    "publish_requests": "request_id bigint, received_at timestamp, streamer_id string, body string",
    "queue_messages": "message_id string, published_at timestamp, "
    + ", ".join(f"{field} string" for field in MESSAGE_FIELDS),
    "deliveries": "delivery_id string, message_id string, consumer_id string, "
    "leased_at timestamp, lease_expires timestamp",
    "ack_requests": "ack_id bigint, acked_at timestamp, consumer_id string, delivery_ids array<string>",
    "consume_responses": "poll_id bigint, polled_at timestamp, consumer_id string, http_status int, body string",
    "api_requests": "request_id bigint, requested_at timestamp, gateway_id string, route string, "
    "uuid string, start_time string, end_time string",
    "streamer_events": "event_id bigint, logged_at timestamp, streamer_id string, kind string",
    "counter_scrapes": "scrape_id bigint, scraped_at timestamp, service string, instance_id string, body string",
    "deployment_scrapes": "scrape_id bigint, scraped_at timestamp, service string, instance_id string, body string",
    "service_links": "link_id bigint, instance_id string, queue_id string",
}

# These logs cost far more to parse than to shuffle, so they are repartitioned when too small to use every core.
_RAW_TEXT_LOGS = (
    "export_records",
    "publish_requests",
    "consume_responses",
    "counter_scrapes",
    "deployment_scrapes",
)
_SPLIT_BYTES = 16 * 2**20


def table_path(archive: str, table_name: str) -> str:
    """Return the path of a table in the archive."""
    return f"{str(archive).rstrip('/')}/{table_name}.parquet"


def has_table(spark: SparkSession, archive: str, table_name: str) -> bool:
    """Return whether a table exists in the archive."""
    return Folder(spark, table_path(archive, table_name)).exists()


def read_table(spark: SparkSession, archive: str, table_name: str) -> DataFrame:
    """Read a table from the archive."""
    return read_log(spark, table_path(archive, table_name), table_name)


def read_log(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files from any path using the schema of the archive table ``table_name``."""
    df = prepare(spark).read.schema(SCHEMAS[table_name]).parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        table_name in _RAW_TEXT_LOGS
        and _estimate_size_bytes(df) < parallelism * _SPLIT_BYTES
    ):
        return df.repartition(parallelism, *df.columns[:2])
    return df


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def read_exports(spark: SparkSession, archive: str) -> Exports:
    """Read the archived CSV exports, which are already split into records. ``file_id`` defines the file order."""
    files_df = read_table(spark, archive, "export_files")
    return Exports(
        files_df.withColumn("file_order", files_df["file_id"]),
        read_table(spark, archive, "export_records"),
    )


def read_queue_logs(
    spark: SparkSession, archive: str, rules: QueueRules = QueueRules()
) -> QueueLogs:
    """Read the queue's message, delivery and ack logs."""
    tables = (
        read_table(spark, archive, name)
        for name in ("queue_messages", "deliveries", "ack_requests")
    )
    return QueueLogs(*tables, rules)

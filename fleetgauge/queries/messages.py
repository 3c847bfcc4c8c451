"""Queries for message ingestion, validation and conversion."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import convert, intake, traffic
from fleetgauge.plans import queue
from fleetgauge.schema import MESSAGE_FIELDS, WIRE_FIELDS
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.archive import read_table
from fleetgauge.storage import json_lines


def publish_intake(spark: SparkSession, archive: str) -> DataFrame:
    """Validate publish requests, quarantine the rejected ones, and return each request's outcome."""
    requests = read_table(spark, archive, "publish_requests")
    accepted, rejected = queue.accept_requests(
        requests, new_scratch_path(spark, "intake")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "request_id", "reason", *WIRE_FIELDS
    )


def publisher_quality(spark: SparkSession, archive: str) -> DataFrame:
    """Count oversized, malformed, incomplete and duplicate request bodies per streamer and day."""
    return intake.publisher_quality(
        intake.validate_requests(read_table(spark, archive, "publish_requests"))
    )


def convert_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Convert queued messages, quarantine the failures, and return each message's outcome."""
    messages = read_table(spark, archive, "queue_messages")
    converted, rejected = queue.convert_messages(
        messages, new_scratch_path(spark, "conversion")
    )
    return converted.select("message_id", "ts", "value").unionByName(
        rejected.select("message_id", "reason"), allowMissingColumns=True
    )


def wire_encode(spark: SparkSession, archive: str) -> DataFrame:
    """Write the queued messages as wire-format JSON lines, and read them back."""
    output_dir = new_scratch_path(spark, "wire")
    json_lines.write_messages(
        read_table(spark, archive, "queue_messages").select(*WIRE_FIELDS).distinct(),
        output_dir,
    )
    return json_lines.read_messages(spark, output_dir).select(
        "message_id", "payload", "has_labels", *MESSAGE_FIELDS
    )


def key_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Classify messages dropped by keep-first deduplication as harmless retries, value conflicts or GPU conflicts."""
    return convert.key_conflicts(read_table(spark, archive, "queue_messages"))


def arrival_lag(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise queue arrival lag and out-of-order readings per GPU."""
    return traffic.arrival_lag(read_table(spark, archive, "queue_messages"))


def peak_publish_rate(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each day's peak publish count in a sliding 60-second window, relative to queue capacity."""
    return traffic.peak_publish_rate(read_table(spark, archive, "queue_messages"))

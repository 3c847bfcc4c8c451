"""Streaming sources. Each limits its input per micro-batch to provide backpressure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetgauge.session import prepare
from fleetgauge.sources.archive import SCHEMAS
from fleetgauge.sources.lines import TEXT_OPTIONS, lines_with_file_metadata

FILES_PER_BATCH = 1_000


def _file_stream_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    # Raise maxFileAge, since by default Spark skips files more than a week older than the newest file.
    return prepare(spark).readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_log_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream rows from ``input_dir``, oldest file first, using the schema of the archive table ``table_name``."""
    return (
        _file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .format(file_format)
        .load(input_dir)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream text lines with file metadata from ``input_dir``. A micro-batch always contains whole files."""
    return lines_with_file_metadata(
        _file_stream_reader(spark, files_per_batch)
        .options(**TEXT_OPTIONS)
        .text(input_dir)
    )


def kafka_records_to_requests(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to publish requests, using the key as the streamer ID and the value as the body.

    ``request_id`` is unique within one topic of up to 65,536 partitions and increases with the offset.
    """
    return records_df.select(
        (F.shiftleft("offset", 16) + F.col("partition")).alias("request_id"),
        F.col("timestamp").alias("received_at"),
        F.col("key").cast("string").alias("streamer_id"),
        F.col("value").cast("string").alias("body"),
    )

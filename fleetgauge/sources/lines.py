"""Read text files as lines with file and position metadata, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.session import prepare

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# A block is an input split: at most ``spark.sql.files.maxPartitionBytes`` of one file, read by a single task.
BLOCK_KEY = ["path", "block"]


def read_text(spark: SparkSession, *input_dirs: str) -> DataFrame:
    """Recursively read all files under ``input_dirs`` with Spark's text source."""
    return prepare(spark).read.options(**TEXT_OPTIONS).text(list(input_dirs))


def normalize_file_uri(path_col: str) -> Column:
    """Normalize a column of file URIs to ``file:/``, since Spark returns both ``file:/`` and ``file:///``."""
    return F.replace(F.col(path_col), F.lit(":///"), F.lit(":/"))


def lines_with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a text source with its ``path``, ``block``, ``file_bytes`` and ``landed_at``."""
    return text_df.select(
        normalize_file_uri("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_bytes"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("line"),
    )


def block_window() -> WindowSpec:
    """Return a window over each block's lines in file order. Requires ``with_index_in_block`` to be applied first."""
    return Window.partitionBy(*BLOCK_KEY).orderBy("arrival")


def with_index_in_block(lines_df: DataFrame) -> DataFrame:
    """Add a 1-based ``index`` within each block.

    ``lines_df`` must come from ``lines_with_file_metadata`` and must not have been shuffled since it was read.
    """
    sequenced_df = lines_df.withColumn("arrival", F.monotonically_increasing_id())
    return sequenced_df.withColumn("index", F.row_number().over(block_window()))


def with_line_number(lines_df: DataFrame, within: str) -> DataFrame:
    """Number ``lines_with_file_metadata`` rows from 1 across all files in each ``within`` group, in file name order."""
    # Sort by path length first, because Spark's part file numbers can exceed their zero padding.
    group_window = Window.partitionBy(within).orderBy(F.length("path"), *BLOCK_KEY)
    line_offset = F.sum("count").over(group_window) - F.col("count")
    offsets_df = (
        lines_df.groupBy(within, *BLOCK_KEY)
        .count()
        .select(*BLOCK_KEY, line_offset.alias("before"))
    )
    return (
        with_index_in_block(lines_df)
        .join(offsets_df, BLOCK_KEY)
        .withColumn("line_no", F.col("before") + F.col("index"))
    )


def lines_to_requests(lines_df: DataFrame) -> DataFrame:
    """Convert JSON Lines rows from ``lines_with_file_metadata`` to publish requests whose IDs sort by file and line."""
    request_id = F.format_string(
        "%s@%d:%019d:%010d", "path", F.unix_millis("landed_at"), "block", "index"
    )
    return (
        with_index_in_block(lines_df)
        .filter(~F.col("line").isin("", "\r"))
        .select(
            request_id.alias("request_id"),
            F.col("landed_at").alias("received_at"),
            F.lit(None).cast("string").alias("streamer_id"),
            F.col("line").alias("body"),
        )
    )

"""Compaction of the small files that frequent appends create in the store and other tables."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import MAX_TIMESTAMP
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.session import overridden
from fleetgauge.storage.store import ReadingStore, day_partition_filter
from fleetgauge.storage.table import Table, get_partition_column, partition_of, within

TARGET_FILE_BYTES = 256 * 2**20
# Below this file size, estimating the in-memory size of the rows is not worth the extra scan.
_SMALL_FILE_BYTES = 2**20


class CompactionMismatchError(RuntimeError):
    """Raised when a compacted partition differs from the original. The table is left unchanged."""


def compact(
    spark: SparkSession,
    store_location: str,
    before: date,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact day partitions older than ``before`` into files of about ``target_bytes``. Returns one row per day.

    The new files are verified and then swapped in atomically, so an interrupted run cannot lose or
    duplicate rows. Late readings that arrive during compaction are preserved. A partition is left
    unchanged if its file count would not decrease.
    """
    table = ReadingStore(spark, store_location).table
    version = table.version()
    layouts = _get_partition_layouts(table, version.folders)
    is_open = day_partition_filter(
        [(datetime.combine(before, time.min, UTC), MAX_TIMESTAMP)]
    )
    fragmented_days = {
        day
        for day in layouts
        if not is_open(day) and layouts[day].is_fragmented(target_bytes)
    }

    if fragmented_days:
        original_df = table.scan(
            within(version.folders, fragmented_days), version.schema
        )
        num_files = sum(
            layouts[day].files_needed(target_bytes) for day in fragmented_days
        )
        is_small = (
            sum(layouts[day].size for day in fragmented_days)
            < num_files * _SMALL_FILE_BYTES
        )
        staged = (
            table.stage(original_df, num_files)
            if is_small
            else table.stage_in_pieces(original_df, num_files)
        )
        _verify(original_df, staged.rows(), F.col("ts_date"))
        compacted_days = {
            day
            for day, layout in _get_partition_layouts(table, staged.folders).items()
            if layout.files < layouts[day].files
        }
        if compacted_days:
            table.swap(
                within(version.folders, compacted_days),
                replace(staged, folders=within(staged.folders, compacted_days)),
            )
    return _build_report(table, before, layouts)


def compact_table(
    spark: SparkSession, location: str, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Compact the small files in each partition of a table, such as a quarantine table or a streaming log.

    Each micro-batch adds a folder to the table's manifest; compaction leaves about one per partition.
    Returns the folder counts before and after. Rows are verified and swapped in atomically, and concurrent appends
    are safe. A batch that concurrently rewrites the table fails with ``ConcurrentModificationError`` and can be retried.
    """
    version = Table(spark, location).existing_version()
    if version.schema.names == [*READING_COLUMNS, "ts_date"]:
        raise ValueError(
            f"{location} is a store of readings, whose order only compact keeps"
        )
    partition_column = (
        get_partition_column(version.folders[0]) if version.folders else None
    )
    table = Table(spark, location, partition_by=partition_column)
    write_counts = Counter(map(partition_of, version.folders))
    layouts = _get_partition_layouts(
        table,
        within(
            version.folders, {name for name in write_counts if write_counts[name] > 1}
        ),
    )

    if old_folders := within(
        version.folders,
        {name for name in layouts if layouts[name].is_fragmented(target_bytes)},
    ):
        original_df = table.scan(old_folders, version.schema)
        with overridden(
            spark,
            {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)},
        ):
            staged = table.stage(original_df)
        _verify(
            original_df,
            staged.rows(),
            F.col(partition_column) if partition_column else F.lit(location),
        )
        table.swap(old_folders, staged)
    return {
        "folders_before": len(version.folders),
        "folders_after": len(table.version().folders),
    }


@dataclass
class _PartitionLayout:
    """The write count, file count and total size in bytes of one partition."""

    writes: int = 0
    files: int = 0
    size: int = 0

    def files_needed(self, target_bytes: int) -> int:
        return math.ceil(self.size / target_bytes)

    def is_fragmented(self, target_bytes: int) -> bool:
        # A compacted day may not align with range partition boundaries, so allow it one extra file.
        return self.files > self.files_needed(target_bytes) + (self.writes == 1)


def _get_partition_layouts(
    table: Table, folders: Iterable[str]
) -> dict[str, _PartitionLayout]:
    layouts = defaultdict(_PartitionLayout)
    for folder in folders:
        layout = layouts[partition_of(folder)]
        num_files, size_bytes = table.folder.usage(folder)
        layout.writes += 1
        layout.files += num_files
        layout.size += size_bytes
    return layouts


def _verify(original_df: DataFrame, compacted_df: DataFrame, partition: Column) -> None:
    """Check that row counts and checksums (sums of row hashes) match for every partition."""
    row_hash = F.xxhash64(*original_df.columns).cast("decimal(20,0)")

    def select_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            partition.alias("partition"),
            F.lit(sign).alias("rows"),
            (sign * row_hash).alias("digest"),
        )

    is_different = ((F.sum("rows") != 0) | (F.sum("digest") != 0)).alias("is_different")
    diff_df = (
        select_signed_hashes(original_df, 1)
        .union(select_signed_hashes(compacted_df, -1))
        .groupBy("partition")
        .agg(is_different)
    )
    if mismatch := diff_df.filter("is_different").first():
        raise CompactionMismatchError(
            f"the rewritten rows of {mismatch.partition} differ from the original"
        )


def _build_report(
    table: Table, before: date, old_layouts: dict[str, _PartitionLayout]
) -> DataFrame:
    file_counts = pa.Table.from_pylist(
        [
            {
                "day": day,
                "files_before": old_layouts[day].files,
                "files_after": layout.files,
            }
            for day, layout in _get_partition_layouts(
                table, table.version().folders
            ).items()
        ],
        pa.schema(
            {"day": pa.string(), "files_before": pa.int64(), "files_after": pa.int64()}
        ),
    )
    daily_stats_df = (
        table.read()
        .groupBy(
            F.col("ts_date").alias("day"), (F.col("ts_date") < before).alias("closed")
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("uuid").alias("gpus"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return daily_stats_df.join(
        table.spark.createDataFrame(file_counts).withColumn(
            "day", F.col("day").cast("date")
        ),
        "day",
    )

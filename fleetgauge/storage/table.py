"""Parquet tables with atomic commits.

Spark's own appends and overwrites are neither atomic nor safe for concurrent writers. So every
write goes to a new folder, and a small versioned manifest then lists the folders that make up the table:

    write=<id>/<column>=<partition>/part-*.parquet
    _versions/0000000007/manifest.json

A write is invisible until its manifest is committed, and readers always see a consistent snapshot. When two
writers race for the same version number, one must recheck its rows. This conflict detection requires a
file system with atomic renames, such as HDFS; on a plain object store, use a single writer per table.
This module never deletes committed files. ``retired_folders`` tells a retention job which ones it may remove.
"""

import json
import math
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import accumulate, batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructType, TimestampType

from fleetgauge.operators.rows import keep_first
from fleetgauge.session import cached, run_concurrently, overridden, prepare
from fleetgauge.storage.folders import Folder, OwnedFolder, format_sequence_number

# Maximum estimated size at which a batch's keys are broadcast.
BROADCAST_KEY_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 64
# Rows are many times larger in memory than on disk. A file needing more memory than this is sorted in chunks.
SORT_BYTES = 256 * 2**20
_FILES_PER_JOB, _JOBS_AT_ONCE = 64, 16
_ONLY_DATA_FILES = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
# A predicate with more time ranges than this would cost more than it saves.
_MAX_SPANS = 100
# The stream ID under which a downstream table records the last upstream version it processed.
_FOLLOWED = "store"

Transform = Callable[[DataFrame], DataFrame]
# A predicate on the partition value, which is passed as a string.
PartitionFilter = Callable[[str], bool]


class ConcurrentModificationError(RuntimeError):
    """Raised when a rewrite conflicts with another writer's commit. No data is lost, and it is safe to retry."""


class MicroBatch(NamedTuple):
    """Identifies a streaming micro-batch. A table applies each one exactly once, even if it is replayed."""

    stream: str
    number: int


@dataclass(frozen=True)
class Version:
    """A table snapshot, as recorded in one manifest.

    ``appended`` is the subset of ``folders`` that added new rows in this version. ``batches`` maps each
    stream to the ``number`` and row count (``rows``) of its last committed batch.
    """

    number: int = 0
    schema: StructType | None = None
    folders: tuple[str, ...] = ()
    appended: tuple[str, ...] = ()
    batches: dict[str, dict[str, int]] = field(default_factory=dict)

    def has(self, batch: MicroBatch | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        return batch is not None and batch.number <= self.last_batch(batch.stream)

    def last_batch(self, stream: str) -> int:
        """Return the number of a stream's last committed batch, or -1 if there is none."""
        return self.batches.get(stream, {}).get("number", -1)


@dataclass(frozen=True)
class WriteResult:
    """The output folders and row count of one write."""

    table: "Table"
    schema: StructType
    folders: tuple[str, ...] = ()
    count: int = 0

    def rows(self) -> DataFrame:
        """Read back the written rows."""
        return self.table.scan(self.folders, self.schema)


def partition_of(folder: str) -> str:
    """Return a manifest entry's partition value as a string, or ``''`` for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


def get_partition_column(folder: str) -> str | None:
    """Return a manifest entry's partition column, or None for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[0] or None


def within(folders: Iterable[str], partitions: Collection[str]) -> tuple[str, ...]:
    """Return the manifest entries that belong to the given partitions."""
    return tuple(folder for folder in folders if partition_of(folder) in partitions)


def everything(_: str) -> bool:
    """Match all partitions, for use as a ``PartitionFilter``."""
    return True


def _time_range_predicate(column: str, since: int, until: int) -> str:
    """Build a SQL predicate matching at least the timestamps from ``since`` to ``until``, in epoch microseconds.

    Spark's Parquet predicate pushdown converts bounds through the Julian calendar, which shifts some very
    old timestamps. The range is therefore widened to avoid bounds before the epoch.
    """
    upper_bound = f"{column} <= timestamp_micros({max(until, 0)})"
    return (
        upper_bound
        if since < 0
        else f"{column} >= timestamp_micros({since}) AND {upper_bound}"
    )


def _estimate_sort_bytes(rows: DataFrame) -> int:
    """Estimate the memory needed to sort ``rows``, in bytes."""
    varlen_cols = (
        column.name
        for column in rows.schema
        if isinstance(column.dataType, StringType | BinaryType)
    )
    fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(rows.columns)).cast("bigint")
    return (
        rows.agg(
            F.sum(
                sum((F.zeroifnull(F.octet_length(c)) for c in varlen_cols), fixed_bytes)
            )
        ).first()[0]
        or 0
    )


class Table:
    """A versioned Parquet table at ``path``, created on first write.

    ``partition_by`` names a non-null date or integer column. ``sort_by`` clusters the rows
    across and within files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        self.spark = prepare(spark)
        self.folder = Folder(spark, path)
        self._versions = Folder(spark, self.folder / "_versions")
        self._partition = [partition_by] if partition_by else []
        self._sort_by = list(sort_by)

    def version(self, number: int | None = None) -> Version:
        """Load the given version, or by default the latest, which is version 0 if the table does not exist."""
        if not (number := number or self._versions.last_number()):
            return Version()
        manifest = json.loads(
            self._versions.read_text(f"{format_sequence_number(number)}/manifest.json")
        )
        schema = StructType.fromJson(manifest["schema"])
        return Version(
            number,
            schema,
            tuple(manifest["folders"]),
            tuple(manifest["appended"]),
            manifest["batches"],
        )

    def existing_version(self) -> Version:
        """Load the latest version. Raises ``FileNotFoundError`` if the table does not exist."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        return version

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self._versions.last_number() > 0

    def read(self, partition_filter: PartitionFilter = everything) -> DataFrame:
        """Read the matching partitions of the latest version. Other partitions are pruned before file listing."""
        version = self.existing_version()
        return self.scan(
            [name for name in version.folders if partition_filter(partition_of(name))],
            version.schema,
        )

    def appended(self, after: int, until: Version) -> DataFrame:
        """Read the rows appended in versions ``(after, until]``. Their folders may be retired but must still exist."""
        versions = map(self.version, range(after + 1, until.number + 1))
        return self.scan(
            [folder for version in versions for folder in version.appended],
            until.schema,
        )

    def unseen_by(self, downstream_version: Version) -> tuple[DataFrame, MicroBatch]:
        """Return the rows that a downstream table has not processed yet, and the batch to commit them as.

        The first read is a full snapshot. Later reads return only the rows appended since the last batch.
        """
        current = self.existing_version()
        last_seen = downstream_version.last_batch(_FOLLOWED)
        rows = (
            self.scan(current.folders, current.schema)
            if last_seen < 0
            else self.appended(last_seen, current)
        )
        return rows, MicroBatch(_FOLLOWED, current.number)

    def scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Read the given data folders."""
        if not folders:
            columns = (
                F.lit(None).cast(column.dataType).alias(column.name)
                for column in schema
            )
            return self.spark.range(0).select(*columns).limit(0)
        reader = self.spark.read.schema(StructType(list(schema)).add("write", "string"))
        rows = reader.option("basePath", self.folder.path).parquet(
            *(self.folder / name for name in folders)
        )
        return rows.select(*schema.names)

    def retired_folders(self) -> list[str]:
        """List the data folders that the latest version does not reference, including those of uncommitted writes."""
        live = set(self.version().folders)
        writes = (name for name in self.folder.names() if name.startswith("write="))
        return [
            self.folder / name
            for write in writes
            for name in self._folders_of(write)
            if name not in live
        ]

    def create(self, rows: DataFrame) -> bool:
        """Create the table from ``rows`` if it does not exist. Return whether it was created."""
        return not self.exists() and self._publish(Version(), self.stage(rows))

    def create_empty(self, schema: StructType) -> bool:
        """Create an empty table if it does not exist. Return whether it was created."""
        return not self.exists() and self._publish(Version(), WriteResult(self, schema))

    def append(self, rows: DataFrame, batch: MicroBatch | None = None) -> None:
        """Append ``rows`` without deduplicating against existing rows."""
        if not self.version().has(batch):
            self.swap((), self.stage(rows), batch)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self.rewrite(everything, rows.schema, lambda _: rows)

    def insert_absent(
        self,
        rows: DataFrame,
        key: Sequence[str],
        order: Sequence[str] = (),
        drop_cols: Sequence[str] = (),
        batch: MicroBatch | None = None,
    ) -> WriteResult:
        """Insert the rows whose key is not already in the table. Idempotent and safe for concurrent writers.

        The key must determine the partition. If ``rows`` may contain duplicate keys, pass ``order`` to keep
        the first of each, and list columns used only for ordering in ``drop_cols``. ``rows`` is evaluated up
        to three times, so cache it if it is expensive. A replayed batch returns only the row count.
        """
        base = self.version()
        if base.has(batch):
            return WriteResult(
                self, base.schema, count=base.batches[batch.stream]["rows"]
            )

        new_df = self._without_taken(rows, key, base.folders)
        if order:
            new_df = keep_first(new_df, key, order).drop(*drop_cols)
        # Range partitioning samples its input first, so without caching the join and deduplication would run twice.
        with cached(new_df) if self._sort_by and new_df is not rows else nullcontext():
            staged = self.stage(new_df)

        while (staged.count or batch or base.schema is None) and not self._publish(
            base, staged, batch=batch
        ):
            checked_folders = set(base.folders)
            base = self.version()
            remaining_df = self._without_taken(
                staged.rows(), key, sorted(set(base.folders) - checked_folders)
            )
            if remaining_df.count() < staged.count:
                staged = self.stage(remaining_df)
        return staged

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same key. The key must determine the partition."""
        self.merge(
            rows,
            lambda existing_df: rows.unionByName(
                existing_df.join(rows, list(key), "left_anti")
            ),
        )

    def merge(
        self,
        rows: DataFrame,
        transform: Transform,
        batch: MicroBatch | None = None,
        base: Version | None = None,
    ) -> None:
        """Apply ``transform`` to the partitions that ``rows`` fall into. If the table is empty, just write ``rows``."""
        base = base or self.version()
        if base.has(batch):
            return
        if not base.folders:
            self.rewrite(everything, rows.schema, lambda _: rows, batch, base)
            return
        with cached(rows):
            affected_partitions = self.partitions_of(rows)
            self.rewrite(
                lambda partition: partition in affected_partitions,
                rows.schema,
                transform,
                batch,
                base,
            )

    def rewrite(
        self,
        partition_filter: PartitionFilter,
        schema: StructType,
        transform: Transform,
        batch: MicroBatch | None = None,
        base: Version | None = None,
    ) -> None:
        """Overwrite the matching partitions with ``transform`` applied to their rows. Other partitions are not read.

        Raises ``ConcurrentModificationError`` if another writer commits after ``base`` (default: the current version).
        """
        base = base or self.version()
        if not base.has(batch):
            old_folders = [
                folder
                for folder in base.folders
                if partition_filter(partition_of(folder))
            ]
            if not self._publish(
                base,
                self.stage(transform(self.scan(old_folders, schema))),
                old_folders,
                batch,
            ):
                raise ConcurrentModificationError(self.folder.path)

    def swap(
        self,
        old_folders: Collection[str],
        staged: WriteResult,
        batch: MicroBatch | None = None,
    ) -> None:
        """Atomically replace ``old_folders`` with the staged folders. Concurrent appends do not conflict."""
        while set(old_folders) <= set((base := self.version()).folders):
            if self._publish(base, staged, old_folders, batch):
                return
        raise ConcurrentModificationError(self.folder.path)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``: at most one per folder that a write would create."""
        return {
            value
            for (value,) in rows.select(F.concat_ws("", *self._partition))
            .distinct()
            .collect()
        }

    def stage(self, rows: DataFrame, files: int | None = None) -> WriteResult:
        """Write ``rows`` to a new folder without committing it.

        Unless ``files`` is given, adaptive query execution chooses the file count, splitting large partitions.
        """
        return self._write(rows, OwnedFolder(self.folder, "write="), files)

    def stage_in_pieces(self, rows: DataFrame, files: int) -> WriteResult:
        """Stage large sorted files in chunks, so each task sorts only about ``SORT_BYTES`` regardless of file size."""
        num_chunks = math.ceil(_estimate_sort_bytes(rows) / SORT_BYTES)
        if num_chunks <= files:
            return self.stage(rows, files)
        temp_folder = OwnedFolder(self.folder, "write=")
        try:
            return self._concatenated(self._write(rows, temp_folder, num_chunks), files)
        finally:
            temp_folder.discard()

    def _write(
        self, rows: DataFrame, target: OwnedFolder, files: int | None
    ) -> WriteResult:
        prepare(rows.sparkSession)
        sort_cols = self._partition + self._sort_by
        if not self._sort_by:
            shuffled_df = rows.hint("rebalance", *sort_cols)
        else:
            shuffled_df = (
                rows.repartitionByRange(files, *sort_cols)
                if files
                else rows.repartitionByRange(*sort_cols)
            )
        observation = Observation()
        shuffled_df = shuffled_df.observe(observation, F.count("*").alias("rows"))

        sorted_df = (
            shuffled_df.sortWithinPartitions(*sort_cols) if sort_cols else shuffled_df
        )
        sorted_df.write.parquet(target.path, partitionBy=self._partition)
        if row_count := observation.get["rows"]:
            return WriteResult(
                self, rows.schema, self._folders_of(target.name), row_count
            )
        target.discard()
        return WriteResult(self, rows.schema)

    def _concatenated(self, chunks: WriteResult, files: int) -> WriteResult:
        """Concatenate sorted chunks into about ``files`` files, streaming the rows and preserving their order."""
        target = OwnedFolder(self.folder, "write=")
        sizes = {folder: self.folder.part_sizes(folder) for folder in chunks.folders}
        target_file_bytes = (
            sum(sum(part_sizes.values()) for part_sizes in sizes.values()) / files
        )
        schema = StructType(
            [column for column in chunks.schema if column.name not in self._partition]
        )

        def concat_files(paths: list[str]) -> DataFrame:
            return reduce(
                DataFrame.union, map(self.spark.read.schema(schema).parquet, paths)
            ).coalesce(1)

        def compact_folder(folder: str) -> None:
            total_bytes = sum(sizes[folder].values())
            groups = [[] for _ in range(max(1, round(total_bytes / target_file_bytes)))]
            for (name, size), end in zip(
                sizes[folder].items(), accumulate(sizes[folder].values())
            ):
                groups[(2 * end - size) * len(groups) // (2 * total_bytes)].append(
                    self.folder / f"{folder}/{name}"
                )
            # Write directly to the partition folder, since ``partitionBy`` would sort each file's rows again.
            for file_dfs in batched(
                map(concat_files, filter(None, groups)), _FILES_PER_JOB
            ):
                writer = reduce(DataFrame.union, file_dfs).write.options(
                    **_ONLY_DATA_FILES
                )
                writer.parquet(target / folder.partition("/")[2], mode="append")

        # Prevent Spark from collapsing a union of single-partition DataFrames into one partition.
        with overridden(self.spark, {"spark.sql.unionOutputPartitioning": "false"}):
            for folders in batched(chunks.folders, _JOBS_AT_ONCE):
                run_concurrently(
                    self.spark, *(partial(compact_folder, folder) for folder in folders)
                )
        return WriteResult(
            self, chunks.schema, self._folders_of(target.name), chunks.count
        )

    def _folders_of(self, write_dir: str) -> tuple[str, ...]:
        return tuple(
            f"{write_dir}/{name}"
            for name in self.folder.names(write_dir)
            if "=" in name
        ) or (write_dir,)

    def _publish(
        self,
        base: Version,
        staged: WriteResult,
        retired: Collection[str] = (),
        batch: MicroBatch | None = None,
    ) -> bool:
        """Try to commit the version after ``base``. Return False if another writer committed it first."""
        batch_entry = (
            {batch.stream: {"number": batch.number, "rows": staged.count}}
            if batch
            else {}
        )
        manifest = {
            "schema": staged.schema.jsonValue(),
            "folders": sorted((set(base.folders) - set(retired)) | set(staged.folders)),
            "appended": () if retired else staged.folders,
            "batches": base.batches | batch_entry,
        }
        return self._versions.publish_text(
            format_sequence_number(base.number + 1),
            "manifest.json",
            json.dumps(manifest),
        )

    def _without_taken(
        self, rows: DataFrame, key: Sequence[str], folders: Sequence[str]
    ) -> DataFrame:
        """Anti-join ``rows`` against the keys already stored in ``folders``.

        Only the key columns of the affected partitions are read. If the key includes a timestamp, the scan
        is further limited to the time range that ``rows`` covers in each partition.
        """
        if not folders:
            return rows
        ts_cols = [
            name
            for name in key
            if isinstance(rows.schema[name].dataType, TimestampType)
        ]
        key_text = F.concat_ws("", *(name for name in key if name not in ts_cols))
        partition_stats = (
            rows.groupBy(F.concat_ws("", *self._partition).alias("partition"))
            .agg(
                F.sum(F.octet_length(key_text) + _ROW_OVERHEAD_BYTES).alias(
                    "key_bytes"
                ),
                *(
                    F.array(
                        F.unix_micros(F.min(name)), F.unix_micros(F.max(name))
                    ).alias(name)
                    for name in ts_cols
                ),
            )
            .collect()
        )
        if not (
            folders := within(folders, {stats.partition for stats in partition_stats})
        ):
            return rows

        stored_keys = self.scan(
            folders, rows.select(*key, *self._partition).schema
        ).select(*key)
        for name in ts_cols if len(partition_stats) <= _MAX_SPANS else ():
            stored_keys = stored_keys.filter(
                " OR ".join(
                    _time_range_predicate(name, *stats[name])
                    for stats in partition_stats
                )
            )
        if sum(stats.key_bytes for stats in partition_stats) <= BROADCAST_KEY_BYTES:
            # A broadcast semi-join avoids shuffling the stored keys. Its result is no larger than the batch's keys.
            stored_keys = F.broadcast(
                stored_keys.join(F.broadcast(rows.select(*key)), list(key), "left_semi")
            )
        return rows.join(stored_keys, list(key), "left_anti").select(*rows.columns)

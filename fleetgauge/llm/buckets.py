"""Aggregate many small records by key, attach the totals to each record, and regroup the records by document.

A text has hundreds of windows and shingles. With one row each, shuffling and sorting would cost far more than the
computation. Each task therefore sends one row of packed records per bucket, and the bucket count scales with the input.

Records with a hot key are salted across several buckets, each of which also receives the key's partial totals.
Hot keys are detected from a sample of the texts. Sampling affects only partitioning, never the results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    map_partitions,
    lengths_to_offsets,
    ranges,
)
from fleetgauge.llm.hash_counts import blocks
from fleetgauge.llm.passage_chains import find_first_indices
from fleetgauge.llm.words import GOLDEN_GAMMA, mix64

# Fields that every record has in addition to ``key``. Sorting by them in this order matches Spark's order for ``ref``.
DOC_FIELDS = [("has_id", "?"), ("doc_id", "<i8"), ("digest", "<i8")]
DOC_FIELD_NAMES = tuple(name for name, _ in DOC_FIELDS)

# Target range of records per bucket, unless the whole input is smaller.
LEAST_RECORDS, MOST_RECORDS = 2**17, 2**19
SAMPLE_FRACTION = 1 / 64
_MAX_HOT_KEYS = 2**16


@dataclass(frozen=True)
class Buckets:
    """A partitioning plan: the bucket ``count``, the hot keys (``crowded``) and the buckets per hot key (``spread``)."""

    count: int
    crowded: np.ndarray
    spread: np.ndarray

    @classmethod
    def for_texts(
        cls,
        texts: DataFrame,
        records_per_text: Column,
        count_keys: Callable[[DataFrame], DataFrame],
    ) -> "Buckets":
        """Plan buckets from the estimated ``records_per_text``. ``count_keys`` returns a sample's keys and ``count``."""
        shuffle_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total_records = texts.agg(F.sum(records_per_text)).first()[0] or 0
        num_buckets = max(
            math.ceil(total_records / MOST_RECORDS),
            min(int(total_records / LEAST_RECORDS), shuffle_partitions),
            1,
        )
        hot_threshold = SAMPLE_FRACTION * total_records / num_buckets / 2
        hot_key_counts = []
        if num_buckets > 1:
            counts = count_keys(texts.sample(SAMPLE_FRACTION, seed=0)).filter(
                F.col("count") > hot_threshold
            )
            hot_key_counts = counts.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
        keys, sizes = np.array(hot_key_counts, np.int64).reshape(-1, 2).T
        return cls(
            num_buckets,
            keys.copy(),
            np.minimum(np.ceil(sizes / hot_threshold), num_buckets).astype(np.int64),
        )

    def with_totals(
        self,
        df: DataFrame,
        extract_records: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
        dtype: np.dtype,
        combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
        finalise: Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]],
    ) -> DataFrame:
        """Apply ``finalise`` to the records and their per-key totals, and pack the results for ``gathered``.

        ``combine`` reduces each offset-delimited group to one record, and must also accept its own output.
        Records with a unique key are dropped. ``side`` is the index of each array that ``finalise`` returns.
        """

        def partition_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            parts = (
                chunk.view(np.uint8)
                for batch in batches
                for chunk in extract_records(batch)
            )
            for records in (
                block.view(dtype)
                for block in blocks(parts, MOST_RECORDS * dtype.itemsize)
            ):
                targets = records["key"] % self.count
                salt_counts = self._spread_of(records)
                hot_records = records.take(
                    hot_indices := np.flatnonzero(salt_counts > 1)
                )
                targets[hot_indices] = (
                    targets[hot_indices]
                    + hash_doc_refs(hot_records) % salt_counts[hot_indices]
                ) % self.count
                totals = combine(*group_records(hot_records, ["key"]))
                copies = self._spread_of(totals)
                replicated_totals = (
                    totals.repeat(copies),
                    ranges(totals["key"] % self.count, copies) % self.count,
                )
                for is_total, assignment in enumerate(
                    [(records, targets), replicated_totals]
                ):
                    bucket_ids, payloads = _pack_by_bucket(*assignment)
                    yield np.full(len(payloads), bool(is_total)), bucket_ids, payloads

        def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            received = [np.zeros(0, dtype)], [np.zeros(0, dtype)]
            for batch in batches:
                is_total = batch["is_total"].to_numpy(zero_copy_only=False)
                for parts, mask in zip(received, (~is_total, is_total)):
                    parts.append(unpack_records(batch["records"].filter(mask), dtype))
            records, partial_totals = (_concat_records(parts) for parts in received)
            del received
            for side, side_records in enumerate(
                finalise(*_attach_key_totals(records, partial_totals, combine))
            ):
                bucket_ids, payloads = _pack_by_bucket(
                    side_records, hash_doc_refs(side_records) % self._for_documents
                )
                yield np.full(len(payloads), side), bucket_ids, payloads

        packed_df = map_partitions(
            df, partition_records, "is_total boolean, bucket int, records binary"
        )
        partitioned_df = packed_df.repartitionById(self.count, "bucket")
        return map_partitions(
            partitioned_df, aggregate_bucket, "side int, bucket int, records binary"
        )

    def gathered(
        self,
        packed_df: DataFrame,
        dtype: np.dtype,
        func: Callable[[np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Repartition the output of ``with_totals`` by document and apply ``func`` to each bucket."""

        def process_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            records = _concat_records(
                [
                    np.zeros(0, dtype),
                    *(unpack_records(batch["records"], dtype) for batch in batches),
                ]
            )
            if len(records):
                yield func(records)

        return map_partitions(
            packed_df.repartitionById(self._for_documents, "bucket"),
            process_bucket,
            schema,
        )

    @property
    def _for_documents(self) -> int:
        """Bucket count for regrouping by document. Most records are dropped by then, so fewer buckets suffice."""
        return (self.count + 1) // 2

    def _spread_of(self, records: np.ndarray) -> np.ndarray:
        return np.append(self.spread, 1)[
            find_first_indices(records["key"].copy(), self.crowded)
        ]


def build_records(
    dtype: np.dtype,
    refs: pa.StructArray,
    doc_indices: np.ndarray,
    **fields: np.ndarray | int,
) -> np.ndarray:
    """Build one record per entry of ``doc_indices``, which index into ``refs``. Omitted fields default to zero."""
    docs = np.zeros(len(refs), dtype)
    doc_ids = refs.field("doc_id")
    docs["has_id"], docs["doc_id"] = doc_ids.is_valid(), doc_ids.fill_null(-(2**63))
    docs["digest"] = refs.field("digest")
    records = docs.take(doc_indices)
    for name, values in fields.items():
        records[name] = values
    return records


def get_doc_refs(records: np.ndarray) -> pa.StructArray:
    """Return each record's document ``ref``."""
    doc_ids = pa.array(records["doc_id"].copy(), mask=~records["has_id"])
    return pa.StructArray.from_arrays(
        [doc_ids, records["digest"].copy()], ["doc_id", "digest"]
    )


def hash_doc_refs(records: np.ndarray) -> np.ndarray:
    """Hash each record's document ``ref``."""
    ids, digests = (records[name].astype(np.uint64) for name in ("doc_id", "digest"))
    return mix64(mix64(ids) + digests + records["has_id"]).view(np.int64)


def group_records(
    records: np.ndarray, fields: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Group records by ``fields``, returning the reordered records and the group offsets."""
    order, offsets = _group_indices(
        [records[name].astype(np.uint64) for name in fields]
    )
    return records.take(order), offsets


def _group_indices(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that groups items by all ``columns``, and the group offsets."""
    count = len(columns[0])

    def find_group_offsets(sorted_columns: Sequence[np.ndarray]) -> np.ndarray:
        is_boundary = np.ones(count + 1, bool)
        is_boundary[1:-1] = np.any(
            [column[1:] != column[:-1] for column in sorted_columns], axis=0
        )
        return np.flatnonzero(is_boundary)

    # Sorting hashes with the index in their low bits is much faster than lexsort, which is needed only on a collision.
    hashes = np.uint64(0)
    index_mask = np.uint64(2 ** count.bit_length() - 1)
    for column in columns:
        hashes = (hashes + column) * GOLDEN_GAMMA
    hashes = np.sort(hashes & ~index_mask | np.arange(count, dtype=np.uint64))
    order = (hashes & index_mask).view(np.int64)
    offsets = find_group_offsets([column.take(order) for column in columns])
    if len(offsets) > len(find_group_offsets([hashes | index_mask])):
        order = np.lexsort(columns)
        offsets = find_group_offsets([column.take(order) for column in columns])
    return order, offsets


def _attach_key_totals(
    records: np.ndarray,
    partial_totals: np.ndarray,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records with a duplicate key and the key's total for each. Hot keys use ``partial_totals``."""
    keys = records["key"].copy()
    hot_totals = combine(*group_records(partial_totals, ["key"]))
    order, offsets = _group_indices([keys.view(np.uint64)])
    sizes = np.diff(offsets)
    hot_indices = find_first_indices(keys[order[offsets[:-1]]], hot_totals["key"])
    keep_mask = (sizes > 1) | (hot_indices >= 0)
    order = order[keep_mask.repeat(sizes)]
    sizes = sizes[keep_mask]
    hot_indices = hot_indices[keep_mask]
    totals = combine(records.take(order), lengths_to_offsets(sizes))
    totals[hot_indices >= 0] = hot_totals.take(hot_indices[hot_indices >= 0])

    # Preserve the input order: each document's records are contiguous, so they compress well.
    group_ids = np.full(len(records), -1)
    group_ids[order] = np.repeat(np.arange(len(sizes)), sizes)
    keep_indices = np.flatnonzero(group_ids >= 0)
    return records.take(keep_indices), totals.take(group_ids[keep_indices])


def argmin_per_group(offsets: np.ndarray, columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the index of each offset-delimited group's minimum, comparing ``columns`` lexicographically."""
    indices = np.arange(offsets[-1])
    group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for column in columns:
        values = column[indices]
        is_min = values == np.minimum.reduceat(values, offsets[:-1])[group_ids]
        indices = indices[is_min]
        group_ids = group_ids[is_min]
        offsets = lengths_to_offsets(is_min)[offsets]
    return indices[offsets[:-1]]


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each offset-delimited group into a binary value. Spark copies binary in bulk, but arrays per element."""
    return to_binary_array(
        np.ascontiguousarray(records).view(np.uint8), offsets * records.itemsize
    )


def unpack_records(payloads: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Unpack a binary column into a flat array of records."""
    return flatten_bytes(payloads)[0].view(dtype)


def _concat_records(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes to avoid a field-by-field copy."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _pack_by_bucket(
    records: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct bucket ids in ``targets`` and the packed records for each."""
    sizes = np.bincount(targets)
    order = np.argsort(targets.astype(np.min_scalar_type(len(sizes))), stable=True)
    bucket_ids = np.flatnonzero(sizes)
    return bucket_ids, pack_records(
        records.take(order), lengths_to_offsets(sizes[bucket_ids])
    )

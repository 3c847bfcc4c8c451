"""Count duplicate 64-bit hashes in data where most hashes are unique.

With one row per hash, each would pass through two hash tables and a shuffle only to be filtered out. Instead, each
task sorts and pre-aggregates a block of hashes, and emits one row of arrays per hash range. A hash that occurs in
every text is thus shuffled once per block. The number of ranges scales with the input to keep each range small.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm import corpus
from fleetgauge.llm.batches import Columns, byte_lengths, chunk_by_size, map_partitions

_INPUT_BYTES_PER_RANGE = 4 * 2**20
_RANGES_PER_PARTITION = 16


def count_repeated_hashes(
    texts: DataFrame,
    hash_fn: Callable[[pa.Array], np.ndarray],
    chunk_bytes: int,
    block_size: int = 2**20,
) -> DataFrame:
    """Return ``hash`` and ``count`` for each value that ``hash_fn`` produces more than once over the ``text`` column.

    ``hash_fn`` receives about ``chunk_bytes`` of text per call and must return uniformly distributed signed integers.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = max(
        corpus.estimate_input_bytes(texts) // _INPUT_BYTES_PER_RANGE,
        num_partitions * _RANGES_PER_PARTITION,
    )
    range_width = 2**64 // num_ranges

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        columns = (batch["text"] for batch in batches)
        hash_chunks = (
            hash_fn(column[chunk])
            for column in columns
            for chunk in chunk_by_size(byte_lengths(column), chunk_bytes)
        )
        for block in blocks(hash_chunks, block_size):
            hashes, counts = np.unique(block, return_counts=True)
            range_starts = _run_starts(hashes // range_width)
            list_arrays = (
                pa.ListArray.from_arrays(np.append(range_starts, len(hashes)), values)
                for values in (hashes, counts)
            )
            yield hashes[range_starts] // range_width, *list_arrays

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sub_batches = (
            batch[chunk]
            for batch in batches
            for chunk in chunk_by_size(batch["hashes"].value_lengths(), block_size)
        )
        count_chunks = (
            np.stack([batch["hashes"].flatten(), batch["counts"].flatten()])
            for batch in sub_batches
        )
        totals = np.zeros((2, 0), np.int64)
        for block in blocks(count_chunks, block_size):
            totals = _sum_counts_by_hash(np.hstack([totals, block]))
            # Only the last range can continue into the next block.
            in_last_range = totals[0] // range_width == totals[0, -1] // range_width
            yield totals[:, ~in_last_range & (totals[1] > 1)]
            totals = totals[:, in_last_range]
        yield totals[:, totals[1] > 1]

    partial_counts = map_partitions(
        texts.select("text"),
        pre_aggregate,
        "range bigint, hashes array<bigint>, counts array<int>",
    )
    by_range = partial_counts.repartition("range").sortWithinPartitions("range")
    return map_partitions(by_range, merge_counts, "hash bigint, count bigint")


def blocks(chunks: Iterable[np.ndarray], min_size: int) -> Iterator[np.ndarray]:
    """Concatenate chunks into blocks of at least ``min_size`` values. The last may be smaller, but none is empty."""
    buffer, buffered_size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_size += chunk.shape[-1]
        if buffered_size >= min_size:
            yield np.hstack(buffer)
            buffer, buffered_size = [], 0
    if buffered_size:
        yield np.hstack(buffer)


def _sum_counts_by_hash(hash_counts: np.ndarray) -> np.ndarray:
    """Sum the counts for each distinct hash. Input and output have hashes in row 0 and counts in row 1."""
    hashes, counts = hash_counts.take(np.argsort(hash_counts[0]), axis=1)
    group_starts = _run_starts(hashes)
    return np.stack([hashes[group_starts], np.add.reduceat(counts, group_starts)])


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))

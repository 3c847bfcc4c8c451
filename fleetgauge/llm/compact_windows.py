"""Group a text's passages by min-hash into compact windows, and run interval joins over them.

The Cartesian tree of a text's shingle hashes has the minimum hash at its root, with subtrees built from the
hashes to its left and right. Each node therefore represents all subsequences whose min-hash is that node's hash.
Only about two nodes per passage length are wide enough to contain a passage. See Peng, Wang and Deng,
"Near-Duplicate Sequence Search at Scale for Large Language Model Memorization Evaluation" (2023).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetgauge.llm import corpus
from fleetgauge.llm.batches import (
    Columns,
    byte_lengths,
    chunk_by_size,
    map_partitions,
    ranges,
)
from fleetgauge.llm.buckets import DOC_FIELDS, build_records, get_doc_refs
from fleetgauge.llm.hash_counts import count_repeated_hashes
from fleetgauge.llm.passage_checks import PassageMatchConfig
from fleetgauge.llm.words import WHITESPACE, Words, hash_ngrams, mix64

BOUND_FIELDS = ("first", "last", "end")
WINDOW = np.dtype(
    [("key", "<i8"), *DOC_FIELDS, *((name, "<i4") for name in BOUND_FIELDS)]
)

# Small enough for the working arrays to fit in the CPU cache.
_CHUNK_BYTES = 2**19
_LOW_32_MASK = np.uint64(2**32 - 1)
# The 32-bit golden ratio constant, whose multiples are evenly distributed, and its modular inverse.
_MIX_MULTIPLIER = np.uint64(0x9E3779B9)
_MIX_INVERSE = np.uint64(pow(int(_MIX_MULTIPLIER), -1, 2**32))


def build_compact_windows(
    texts: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return one row per window, with its ``min_hash``, ``ref`` and byte offsets.

    A window's passages start between ``first`` and ``last`` and extend up to ``end``. Each hash function
    produces different values, so ``min_hash`` also identifies the function.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for windows in (
            chunk for batch in batches for chunk in iter_window_records(batch, rules)
        ):
            yield windows["key"].copy(), get_doc_refs(windows), *(
                windows[name].copy() for name in BOUND_FIELDS
            )

    return map_partitions(
        texts,
        index_partition,
        f"min_hash bigint, ref {corpus.REF_TYPE}, first int, last int, end int",
    )


def iter_window_records(
    texts: pa.RecordBatch, rules: PassageMatchConfig
) -> Iterator[np.ndarray]:
    """Yield the compact windows of a batch of texts as ``WINDOW`` records keyed by min-hash."""
    for batch in (
        texts[chunk]
        for chunk in chunk_by_size(byte_lengths(texts["text"]), _CHUNK_BYTES)
    ):
        words = Words.split(batch["text"], WHITESPACE)
        min_hashes, first_starts, last_starts = _windows(words, rules)
        doc_indices = words.text_numbers(first_starts)
        bounds = np.stack(
            [
                words.starts[first_starts],
                words.starts[last_starts],
                words.ends[last_starts + rules.min_words - 1],
            ]
        )
        bounds -= words.text_offsets[doc_indices]
        yield build_records(
            WINDOW,
            batch["ref"],
            doc_indices,
            key=min_hashes,
            **dict(zip(BOUND_FIELDS, bounds)),
        )


def count_repeated_min_hashes(
    texts: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return each ``min_hash`` shared by multiple windows, with its ``count``."""

    def compute_min_hashes(chunk: pa.Array) -> np.ndarray:
        return _windows(Words.split(chunk, WHITESPACE), rules)[0]

    return count_repeated_hashes(
        texts, compute_min_hashes, _CHUNK_BYTES
    ).withColumnRenamed("hash", "min_hash")


def interval_join(
    group_ids: np.ndarray,
    num_groups: int,
    bounds: Sequence[np.ndarray],
    min_overlap: int,
) -> pa.ListArray:
    """Return, for each group, the merged spans of the passages covered by at least ``min_overlap`` windows.

    Windows of the same hash function never share a passage, so the overlap is the number of functions that agree.
    With each array in ``bounds`` sorted independently, ``min_overlap`` intervals overlap from each ``first`` to the
    ``last`` that is ``min_overlap - 1`` positions earlier.
    """
    first_starts, last_starts, ends = (
        np.sort(group_ids << 32 | bound) for bound in bounds
    )
    first_starts = first_starts[min_overlap - 1 :]
    overlapping = np.flatnonzero(first_starts <= last_starts[: len(first_starts)])
    starts = first_starts[overlapping]
    ends = ends[overlapping]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    merged = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts >> 32, np.arange(num_groups + 1)), merged
    )


def _windows(words: Words, rules: PassageMatchConfig) -> np.ndarray:
    """Return each window's min-hash and the word indices at which its first and last passages start."""
    shingles = hash_ngrams(words.hashes(), rules.shingle_words)
    seeds = mix64(np.arange(1, rules.hashes + 1, dtype=np.uint64))
    hashes = np.empty((rules.hashes, len(shingles)), np.uint32)
    for row, seed in zip(hashes, seeds):
        row[:] = mix64(shingles ^ seed) >> np.uint64(32)

    text_bounds = np.column_stack(
        [words.firsts[:-1], words.firsts[1:] - rules.shingle_words + 1]
    )
    bounds = np.concatenate(
        [text_bounds + seed_index * len(shingles) for seed_index in range(rules.hashes)]
    )
    nodes = _find_wide_nodes(hashes.ravel(), bounds, rules.shingles)
    seed_indices = nodes[0] // len(shingles)
    lefts, roots, rights = nodes - seed_indices * len(shingles)
    first_starts = np.maximum(lefts, roots - rules.shingles + 1)
    last_starts = np.minimum(roots, rights - rules.shingles)
    return np.stack(
        [
            mix64(shingles[roots] ^ seeds[seed_indices]).view(np.int64),
            first_starts,
            last_starts,
        ]
    )


def _find_wide_nodes(
    hashes: np.ndarray, bounds: np.ndarray, min_width: int
) -> np.ndarray:
    """Return the left bound, root and right bound of each Cartesian tree node spanning at least ``min_width`` hashes.

    There is one tree per row of ``bounds``, and all are split top-down, one level at a time. Each candidate root
    stores its permuted offset within its bounds in the low 32 bits. This lets the root be recovered from the
    minimum value, and keeps the tree of a periodic text shallow.
    """
    lefts, rights = bounds[bounds[:, 1] - bounds[:, 0] >= min_width].T
    candidates = _find_candidate_roots(hashes, min_width)
    lows, highs = np.searchsorted(candidates, [lefts, rights])
    positions = candidates - np.repeat(
        np.append(0, lefts), np.diff(lows, prepend=0, append=len(candidates))
    )
    # Pad with one element so that the last right bound is a valid index.
    values = np.zeros(len(candidates) + 1, np.uint64)
    values[:-1] = (
        hashes[candidates].astype(np.uint64) << np.uint64(32)
        | positions.view(np.uint64) * _MIX_MULTIPLIER & _LOW_32_MASK
    )
    ranks = np.empty(len(hashes), np.min_scalar_type(len(candidates)))
    ranks[candidates] = np.arange(len(candidates))

    nodes = np.column_stack([lows, highs, lefts, rights, lefts])
    levels = [np.zeros((3, 0), np.int64)]
    while len(nodes):
        _, highs, lefts, rights, tree_starts = nodes.T
        min_values = np.minimum.reduceat(values[: highs[-1] + 1], nodes[:, :2].ravel())[
            ::2
        ]
        roots = tree_starts + (min_values * _MIX_INVERSE & _LOW_32_MASK).view(np.int64)
        levels.append(np.stack([lefts, roots, rights]))
        nodes = nodes.repeat(2, axis=0)
        root_ranks = ranks[roots]
        nodes[0::2, 1], nodes[0::2, 3] = root_ranks, roots
        nodes[1::2, 0], nodes[1::2, 2] = root_ranks + 1, roots + 1
        nodes = nodes.compress(nodes[:, 3] - nodes[:, 2] >= min_width, axis=0)
    return np.concatenate(levels, axis=1)


def _find_candidate_roots(hashes: np.ndarray, min_width: int) -> np.ndarray:
    """Return the indices with no smaller hash within ``min_width // 2`` positions on at least one side.

    This small set includes the root of every wide node.
    """
    rolling_min, radius = hashes, 0
    while step := min(radius + 1, min_width // 2 - radius):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        radius = radius + step
    is_candidate = np.zeros(len(hashes), bool)
    is_candidate[radius:] = hashes[radius:] == rolling_min
    is_candidate[: len(rolling_min)] |= hashes[: len(rolling_min)] == rolling_min
    return np.flatnonzero(is_candidate)

"""Find near-duplicate passages of any length by chaining shared shingles across gaps.

Editing a few words can push every minimum-length passage around the edit below the similarity threshold, while
barely affecting a longer passage. Each run between two shared shingles is therefore compared as a whole with the
aligned source span. Position counts prune most runs, and the rest are verified by comparing shingle sets.
"""

from collections.abc import Iterator

import numpy as np

from fleetgauge.llm.batches import lengths_to_offsets
from fleetgauge.llm.words import GOLDEN_GAMMA, mix64

# Floating-point tolerance, so that a run exactly at the similarity threshold is not rejected.
EPSILON = 1e-6
# Small enough for a matrix of runs to fit in the CPU cache.
_RUN_BATCH_SIZE = 2**14
# Up to this many values, sorting is faster than the multiple passes a hash table needs.
_SMALL_LOOKUP_SIZE = 2**9


def dense_runs(
    shared: np.ndarray,
    width: int,
    similarity: float,
    texts: np.ndarray | int = 0,
    foreign: np.ndarray | int = 0,
) -> np.ndarray:
    """Find runs of at least ``width`` positions whose fraction of ``shared`` positions is at least ``similarity``.

    Returns the merged runs as a ``[starts, stops]`` array. Each run starts and ends at a shared position and stays
    within one of the ``texts``. Every near duplicate lies within such a run.
    ``foreign`` is a cumulative count of source-only positions, which are added to the fraction's denominator.
    """
    scores = (
        np.arange(len(shared))
        - similarity * (shared + foreign)
        - texts * (len(shared) + 1)
    )
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1]
    stops = (
        shared[np.searchsorted(-suffix_max, 1 - similarity + EPSILON - scores) - 1] + 1
    )
    return merge_runs(np.stack([shared, stops])[:, stops - shared >= width])


def merge_runs(runs: np.ndarray) -> np.ndarray:
    """Sort and merge the overlapping runs in a ``[starts, stops]`` array. Adjacent runs are not merged."""
    starts, stops = np.sort(runs)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= stops[:-1]
    return np.stack([starts[is_boundary[:-1]], stops[is_boundary[1:]]])


def find_similar_chains(
    own: np.ndarray, other: np.ndarray, width: int, similarity: float
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, stop)`` for runs of at least ``width`` shingles in ``own`` similar to a span of ``other``.

    The span lies between the matches of the run's endpoints or, to handle reordered text, covers all its matches.
    """
    combined = np.concatenate([own, other])
    own, other = np.split(find_first_indices(combined, combined), [len(own)])
    shared, start_matches, end_matches = _match_shingles(own, other)
    start_indices = np.flatnonzero(
        (shared == 0)
        | (start_matches == 0)
        | (own[shared - 1] != other[start_matches - 1])
    )
    match_continues = own.take(shared + 1, mode="clip") == other.take(
        end_matches + 1, mode="clip"
    )
    end_indices = np.flatnonzero(
        (shared == len(own) - 1) | (end_matches == len(other) - 1) | ~match_continues
    )
    min_matches = np.minimum.reduceat(start_matches, np.append(0, end_indices[:-1] + 1))
    stops = shared[end_indices] + 1
    other_stops = end_matches[end_indices] + 1
    first_cols = np.searchsorted(end_indices, start_indices)

    # Each matrix row holds the runs from one start position. Only rows that pass the count filter are visited.
    covered_stop, next_row = 0, 0
    while next_row < len(start_indices) and covered_stop <= shared[-1]:
        col_offset = first_cols[next_row]
        rows = slice(
            next_row, next_row + _RUN_BATCH_SIZE // (len(end_indices) - col_offset) + 1
        )
        batch_starts = start_indices[rows, None]
        columns = np.arange(col_offset, len(end_indices))
        next_row = rows.stop
        sizes, counts = (
            stops[col_offset:] - shared[batch_starts],
            end_indices[col_offset:] + 1 - batch_starts,
        )
        endpoint_spans = (
            np.broadcast_to(start_matches[batch_starts], sizes.shape),
            other_stops[col_offset:] - start_matches[batch_starts],
        )
        min_starts = np.minimum.accumulate(
            np.where(
                columns > first_cols[rows, None],
                min_matches[col_offset:],
                start_matches[batch_starts],
            ),
            1,
        )
        covering_spans = (
            min_starts,
            np.maximum.accumulate(
                np.where(
                    columns >= first_cols[rows, None], other_stops[col_offset:], 0
                ),
                1,
            )
            - min_starts,
        )
        is_eligible = (sizes >= width) & (stops[col_offset:] > covered_stop)
        alignments = [
            (
                other_starts,
                other_sizes,
                is_eligible
                & _is_similar(
                    np.minimum(counts, other_sizes), sizes, other_sizes, similarity
                ),
            )
            for other_starts, other_sizes in (endpoint_spans, covering_spans)
        ]
        may_match = alignments[0][2] | alignments[1][2]
        for row in np.flatnonzero(may_match.any(axis=1)):
            start = shared[batch_starts[row, 0]]
            end_cols = np.flatnonzero(
                may_match[row] & (stops[col_offset:] > covered_stop)
            )
            for other_starts, other_sizes, is_candidate in (
                alignments if len(end_cols) else ()
            ):
                candidate_cols = end_cols[is_candidate[row, end_cols]]
                for other_start in sorted(
                    set(other_starts[row, candidate_cols].tolist())
                ):
                    pending_cols = candidate_cols[
                        (other_starts[row, candidate_cols] == other_start)
                        & (start + sizes[row, candidate_cols] > covered_stop)
                    ]
                    if size := _longest_similar_prefix(
                        own[start:],
                        other[other_start:],
                        sizes[row, pending_cols],
                        other_sizes[row, pending_cols],
                        similarity,
                    ):
                        covered_stop = start + size
                        yield start, covered_stop


def _match_shingles(
    own: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shared shingles' positions in ``own``, and their matches in ``other`` as run starts and as run ends.

    Each shingle is encoded as the index of its first occurrence in the two concatenated texts.
    A shingle that repeats in ``other`` is aligned using the nearest anchor (least ambiguous shingle) inside the run.
    """
    positions = np.flatnonzero(other < len(own))
    postings = np.sort(other[positions] << 32 | positions)
    offsets = lengths_to_offsets(np.bincount(other[positions], minlength=len(own)))
    keys, lows, highs = own << 32, offsets[own], offsets[own + 1]
    shared = np.flatnonzero(highs > lows)
    keys, lows, highs = keys[shared], lows[shared], highs[shared]
    ambiguity = (highs - lows) * np.bincount(keys >> 32)[keys >> 32]
    anchors = np.flatnonzero(ambiguity == ambiguity.min())
    shifts = (postings[lows] - keys - shared)[anchors]

    def align_to_anchors(anchor_indices: np.ndarray) -> np.ndarray:
        expected = keys + shared + shifts.take(anchor_indices, mode="clip")
        insertion_points = np.searchsorted(postings, expected)
        left, right = (
            postings[indices.clip(lows, highs - 1)]
            for indices in (insertion_points - 1, insertion_points)
        )
        return np.where(expected - left <= right - expected, left, right) - keys

    next_anchors, anchors_seen = (
        np.searchsorted(shared[anchors], shared, side) for side in ("left", "right")
    )
    return shared, align_to_anchors(next_anchors), align_to_anchors(anchors_seen - 1)


def _longest_similar_prefix(
    own: np.ndarray,
    other: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
    similarity: float,
) -> int:
    """Return the largest of the ascending ``sizes`` at which the texts' prefixes have similar shingle sets, or 0."""
    if not len(sizes):
        return 0
    own, other = own[: sizes[-1]], other[: other_sizes.max()]
    own_first_indices, other_first_indices = (
        _first_index_per_slot(side, max(own.max(), other.max()) + 1)
        for side in (own, other)
    )
    is_own_first = own_first_indices[own] == np.arange(len(own))
    is_other_first = other_first_indices[other] == np.arange(len(other))
    own_distinct = lengths_to_offsets(is_own_first)[sizes]
    other_distinct = lengths_to_offsets(is_other_first)[other_sizes]
    matches = other_first_indices[own]
    shared = np.flatnonzero(is_own_first & (matches < len(other)))
    matches = matches[shared]
    counts = np.searchsorted(shared, sizes)
    max_intersection = np.minimum(
        counts, np.searchsorted(np.sort(matches), other_sizes)
    )
    for i in np.flatnonzero(
        _is_similar(max_intersection, own_distinct, other_distinct, similarity)
    )[::-1]:
        intersection_size = np.count_nonzero(matches[: counts[i]] < other_sizes[i])
        if _is_similar(
            intersection_size, own_distinct[i], other_distinct[i], similarity
        ):
            return sizes[i]
    return 0


def _is_similar(
    intersection_size: np.ndarray,
    size: np.ndarray,
    other_size: np.ndarray,
    similarity: float,
) -> np.ndarray:
    return intersection_size + EPSILON >= similarity * (
        size + other_size - intersection_size
    )


def find_first_indices(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``keys``, or -1 if it is missing.

    A hash table of the first key in each slot resolves most lookups. Collisions are rehashed and resolved recursively.
    """
    if not (len(keys) and len(values)):
        return np.full(len(values), -1)
    if len(values) + len(keys) <= _SMALL_LOOKUP_SIZE:
        return _lookup_indices(values, keys)
    bits = len(keys).bit_length() + 2
    slots = _hash_to_slots(keys, bits)
    table = _first_index_per_slot(slots, 2**bits)
    indices = table.take(slots).astype(np.int64)
    unresolved = collisions = np.flatnonzero(keys.take(indices) != keys)
    if values is not keys:
        indices = table.take(_hash_to_slots(values, bits)).astype(np.int64)
        is_mismatch = keys.take(indices, mode="clip") != values
        unresolved = np.flatnonzero(is_mismatch & (indices < len(keys)))
        indices |= -is_mismatch.astype(np.int64)
    rehashed_keys = mix64(keys[collisions].astype(np.uint64))
    rehashed_values = (
        rehashed_keys if values is keys else mix64(values[unresolved].astype(np.uint64))
    )
    indices[unresolved] = np.append(collisions, -1)[
        find_first_indices(rehashed_values, rehashed_keys)
    ]
    return indices


def is_first_occurrence(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each value."""
    return find_first_indices(values, values) == np.arange(len(values))


def _lookup_indices(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    order = keys.argsort(stable=True)
    indices = order.take(keys.searchsorted(values, sorter=order), mode="clip")
    return np.where(keys[indices] == values, indices, -1)


def _hash_to_slots(values: np.ndarray, bits: int) -> np.ndarray:
    return (
        values.astype(np.uint64, copy=False) * GOLDEN_GAMMA >> np.uint64(64 - bits)
    ).view(np.int64)


def _first_index_per_slot(slots: np.ndarray, num_slots: int) -> np.ndarray:
    """Return the index of each slot's first occurrence in ``slots``, or ``len(slots)`` for an unused slot."""
    table = np.full(num_slots, len(slots), np.min_scalar_type(len(slots)))
    np.minimum.at(table, slots, np.arange(len(slots), dtype=table.dtype))
    return table

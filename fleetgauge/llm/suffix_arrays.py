"""Build one shard's suffix array by induced sorting (SA-IS), and its permuted longest common prefix (PLCP) array.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A text is an array of
unsigned symbols terminated by a unique zero sentinel. A suffix is *S-type* if it sorts before the next suffix,
and *L-type* otherwise. An *LMS* (leftmost S-type) suffix is an S-type suffix preceded by an L-type suffix.
"""

import numpy as np

from fleetgauge.llm.batches import sliding_uint64

_EMPTY = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the LMS suffixes in any order sorts them by their LMS substrings.
    partially_sorted = _induced_sort(text, is_s_type, lms_positions)
    sorted_lms = partially_sorted[is_lms[partially_sorted]]
    lms_ranks = _rank_lms_substrings(text, lms_positions, sorted_lms)
    if lms_ranks.max() < len(lms_ranks) - 1:
        sorted_lms = lms_positions[build_suffix_array(lms_ranks)]
    return _induced_sort(text, is_s_type, sorted_lms)


def compute_permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor (the phi array) and their LCP length, in text order."""
    phi = np.empty_like(suffixes)
    phi[suffixes] = np.roll(suffixes, 1)
    # If both suffixes are preceded by the same symbol, the value is reducible: PLCP[i] = PLCP[i - 1] - 1.
    irreducible = np.flatnonzero(np.roll(text, 1) != text[phi - 1])
    match_ends = np.zeros_like(suffixes)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        text, irreducible, phi[irreducible], len(text)
    )
    return phi, np.maximum(
        np.maximum.accumulate(match_ends) - np.arange(len(text), dtype=np.int32), 0
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. In a run of equal symbols, the symbol after the run determines the type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes, then induce L-type suffixes left to right and S-type suffixes right to left."""
    # Each symbol has a bucket in which L-type suffixes precede S-type suffixes.
    bucket_sizes = np.bincount(
        2 * text.astype(np.int32) + is_s_type, minlength=2 * int(text.max()) + 2
    )
    bucket_ends = np.cumsum(bucket_sizes)
    bucket_starts = bucket_ends - bucket_sizes
    is_s_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 1, bucket_sizes)

    # Suffix 0 has no preceding suffix to induce, so it is a safe placeholder.
    suffixes = np.where(is_s_slot, np.int32(0), np.int32(_EMPTY))
    _append_to_buckets(suffixes, lms_positions, text, bucket_starts[1::2].copy())
    _sweep(suffixes, text, ~is_s_type, bucket_starts[::2].copy())

    suffixes[1:][is_s_slot[1:]] = _EMPTY
    _sweep(
        suffixes[::-1],
        text,
        np.append(is_s_type[:-1], False),
        len(text) - bucket_ends[1::2],
    )
    return suffixes


def _sweep(
    suffixes: np.ndarray,
    text: np.ndarray,
    is_target_type: np.ndarray,
    heads: np.ndarray,
) -> None:
    """Scan the slots in order. For each suffix ``i``, append ``i - 1`` to its bucket if it has the target type.

    All slots before the first empty one are final, so they are processed as one block.
    """
    cursor, look_ahead = 0, 256
    while cursor < len(suffixes):
        block = suffixes[cursor : cursor + look_ahead]
        min_index = block.argmin()
        if block[min_index] == _EMPTY:
            block = block[:min_index]
        preceding = np.subtract(block, 1, dtype=np.int64)
        _append_to_buckets(suffixes, preceding[is_target_type[preceding]], text, heads)
        cursor += len(block)
        look_ahead = 256 + 4 * len(block)


def _append_to_buckets(
    suffixes: np.ndarray, new_suffixes: np.ndarray, text: np.ndarray, heads: np.ndarray
) -> None:
    """Append each suffix to the bucket for its first symbol, preserving input order, and advance ``heads``."""
    if not len(new_suffixes):
        return
    indices = np.arange(len(new_suffixes))
    sort_keys = np.sort(text[new_suffixes].astype(np.int64) << 32 | indices)
    symbols = sort_keys >> 32
    group_starts = np.zeros_like(indices)
    np.multiply(symbols[1:] != symbols[:-1], indices[1:], out=group_starts[1:])
    slots = heads[symbols] + indices - np.maximum.accumulate(group_starts)
    suffixes[slots] = new_suffixes[sort_keys & 0xFFFFFFFF]
    heads[symbols] = slots + 1


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the reduced text: the rank of each LMS substring, which spans one LMS position to the next."""
    by_start = np.zeros(len(text), np.uint32)
    by_start[lms_positions] = np.diff(lms_positions, append=lms_positions[-1]) + 1
    lengths = by_start[sorted_lms]
    same_length = np.flatnonzero(lengths[:-1] == lengths[1:])
    is_new_rank = np.ones(len(sorted_lms), bool)
    is_new_rank[same_length + 1] = (
        _common_prefix_lengths(
            text,
            sorted_lms[same_length],
            sorted_lms[same_length + 1],
            lengths[same_length],
        )
        < lengths[same_length]
    )
    by_start[sorted_lms] = np.cumsum(is_new_rank) - 1
    return by_start[lms_positions]


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length of each suffix pair. Comparison may stop early once a length reaches ``limit``."""
    chunks = sliding_uint64(text)
    symbols_per_chunk = 8 // text.itemsize
    limit = np.broadcast_to(limit, len(left))
    lcp = np.zeros(len(left), np.int32)
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        diff_bits = (
            chunks[left[active_pairs] + offset] ^ chunks[right[active_pairs] + offset]
        )
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lcp[active_pairs] += trailing_zeros // (8 * text.itemsize)
        offset += symbols_per_chunk
        active_pairs = active_pairs[(diff_bits == 0) & (limit[active_pairs] > offset)]
    return lcp

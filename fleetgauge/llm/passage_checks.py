"""Match criteria for near-duplicate passages, and verification of candidate pairs against their texts."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import corpus, spans
from fleetgauge.llm.batches import (
    Columns,
    chunk_by_size,
    map_partitions,
    lengths_to_offsets,
    ranges,
)
from fleetgauge.llm.passage_chains import (
    dense_runs,
    find_first_indices,
    merge_runs,
    find_similar_chains,
)
from fleetgauge.llm.words import WHITESPACE, Words, hash_ngrams, mix64
from fleetgauge.operators.rows import join_skewed

# Approximate size of a word, including its trailing space. Only affects the number of tasks.
WORD_BYTES = 6
# Sentinel for shingles that would extend past the end of their span.
_NO_SHINGLE = 0
_PASSAGES_AT_ONCE = 2**11
# Small enough for a hash table of the shingles to fit in the CPU cache.
_CHUNK_BYTES = 2**18
# Candidates with longer spans almost always pass the prefilter, so they skip it.
_SCREENED_BYTES = 2**10
_PAIR_SCHEMA = f"ref {corpus.REF_TYPE}, source {corpus.REF_TYPE}"


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds for near-duplicate passages, including how many MinHash values a candidate must match."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_agreeing: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words
            and 0 < self.min_agreeing <= self.hashes
        ):
            raise ValueError(
                "a shingle must fit in a passage, and min_agreeing must be from 1 to hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def shingles(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1

    @property
    def least_shared(self) -> int:
        """The number of shingles two minimum-length passages must share to meet the similarity threshold."""
        return math.ceil(
            2 * self.shingles * self.similarity / (1 + self.similarity) - 1e-9
        )

    @property
    def least_seed(self) -> int:
        """The minimum number of shared shingles in a seed window of ``shingles`` consecutive shingles.

        Every near duplicate has such a window, regardless of its length. The worst case is a single gap in the
        middle that falls within every window.
        """
        return self.shingles - math.floor(
            2 * self.shingles * (1 - self.similarity) / (2 - self.similarity) + 1e-9
        )


def prefilter_candidates(
    candidates: DataFrame, texts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Return ``ref`` and ``source`` pairs, dropping candidates whose spans share too few shingles to seed a match."""

    def filter_batch(
        batch: pa.RecordBatch, own: _SpanBatch, other: _SpanBatch
    ) -> Columns:
        prefix_counts = lengths_to_offsets(
            find_first_indices(own.shingles, other.shingles) >= 0
        )
        seeds = own.starts[
            prefix_counts[own.starts + rules.shingles] - prefix_counts[own.starts]
            >= rules.least_seed
        ]
        rows = np.unique(own.candidates[seeds])
        return batch["ref"].take(rows), batch["source"].take(rows)

    is_long = spans.total_span_length(F.col("own")) > _SCREENED_BYTES
    filtered_pairs = _map_candidate_batches(
        _with_span_texts(candidates.filter(~is_long), texts, texts),
        rules,
        filter_batch,
        _PAIR_SCHEMA,
    )
    return candidates.filter(is_long).select("ref", "source").union(filtered_pairs)


def to_full_text_candidates(pairs: DataFrame) -> DataFrame:
    """Convert ``ref`` and ``source`` pairs to candidates spanning both full texts, as a match may extend anywhere."""
    full_spans = F.array(spans.span(F.lit(0), F.lit(2**31 - 1)))
    return pairs.select(
        "ref", "source", full_spans.alias("own"), full_spans.alias("other")
    )


def verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    rules: PassageMatchConfig,
    source_texts: DataFrame | None = None,
) -> DataFrame:
    """Return ``ref``, ``source``, ``start`` and ``end`` for each run of passages that meet the similarity threshold.

    ``candidates`` contains ``ref`` and ``source`` with their ``own`` and ``other`` spans. ``texts`` must have one row
    per text. Sources are looked up in ``source_texts`` if provided, otherwise in ``texts``.
    """

    def verify_batch(
        batch: pa.RecordBatch, own: _SpanBatch, other: _SpanBatch
    ) -> Columns:
        start_words, stop_words = _find_similar_runs(own, other, rules)
        rows = own.candidates[start_words]
        span_indices = own.words.text_numbers(start_words)
        shifts = (
            batch["own"].flatten().field("start").to_numpy()[span_indices]
            - own.words.text_offsets[span_indices]
        )
        starts = own.words.starts[start_words] + shifts
        ends = own.words.ends[stop_words - 1] + shifts
        return batch["ref"].take(rows), batch["source"].take(rows), starts, ends

    ref_type = candidates.schema["ref"].dataType.simpleString()
    rows = _with_span_texts(
        candidates, texts, texts if source_texts is None else source_texts
    )
    return _map_candidate_batches(
        rows,
        rules,
        verify_batch,
        f"ref {ref_type}, source {ref_type}, start int, end int",
    )


def find_copied_word_runs(
    text: bytes, source_texts: pa.Array, rules: PassageMatchConfig
) -> np.ndarray:
    """Run the ``verify_candidates`` check on in-memory texts, returning ``[source_indices, start_words, stop_words]``."""
    sides = pa.array([text] * len(source_texts)), source_texts
    own, other = (
        _SpanBatch(pa.ListArray.from_arrays(np.arange(len(side) + 1), side), rules)
        for side in sides
    )
    runs = _find_similar_runs(own, other, rules)
    source_indices = own.candidates[runs[0]]
    return np.vstack([source_indices, runs - own.words.firsts[source_indices]])


def _map_candidate_batches(
    candidates: DataFrame,
    rules: PassageMatchConfig,
    function: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to small batches of candidates, passing a ``_SpanBatch`` for each side."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in chunk_by_size(batch["size"].to_numpy(), _CHUNK_BYTES)
            ):
                yield function(
                    chunk,
                    _SpanBatch(chunk["own_texts"], rules),
                    _SpanBatch(chunk["other_texts"], rules),
                )

    size = F.aggregate(
        F.concat("own_texts", "other_texts"),
        F.lit(0).cast("bigint"),
        lambda acc, text: acc + F.length(text),
    )
    return map_partitions(
        candidates.withColumn("size", size), process_partition, schema
    )


def _with_span_texts(
    candidates: DataFrame, texts: DataFrame, source_texts: DataFrame
) -> DataFrame:
    """Add the span contents as ``own_texts`` and ``other_texts``. A skew join handles frequently copied sources."""
    rows = candidates
    for key, side, side_texts in (
        ("source", "other", source_texts),
        ("ref", "own", texts),
    ):
        matched_texts = corpus.split_by_membership(
            side_texts.select("ref", "text"), "ref", candidates.select(key)
        )[0].toDF(key, "text")
        span_texts = F.transform(
            side,
            lambda span: F.substring(
                "text", span["start"] + 1, span["end"] - span["start"]
            ),
        )
        rows = (
            join_skewed(rows, matched_texts, [key])
            .withColumn(f"{side}_texts", span_texts)
            .drop("text")
        )
    return rows


class _SpanBatch:
    """Words, shingles and passage start positions for the spans on one side of a candidate batch.

    Shingle hashes are salted with the candidate index, so the whole batch can be compared at once without
    matching shingles across candidates.
    """

    def __init__(self, texts: pa.ListArray, rules: PassageMatchConfig) -> None:
        self.words = Words.split(texts.flatten(), WHITESPACE)
        word_counts = np.diff(self.words.firsts)
        remaining_words = np.repeat(self.words.firsts[1:], word_counts) - np.arange(
            len(self.words.starts)
        )
        self.candidates = np.repeat(
            pc.list_parent_indices(texts).to_numpy(), word_counts
        )
        hashes = hash_ngrams(self.words.hashes(), rules.shingle_words)
        self.shingles = mix64(hashes + self.candidates[: len(hashes)].view(np.uint64))
        self.shingles[remaining_words[: len(hashes)] < rules.shingle_words] = (
            _NO_SHINGLE
        )
        self.starts = np.flatnonzero(remaining_words >= rules.min_words)
        self.sums = _rolling_sums(self.shingles, rules.shingles)[self.starts]
        self._first_passages = np.searchsorted(
            self.candidates[self.starts], np.arange(len(texts) + 1)
        )
        self._midpoints = (self.starts[:-1] + self.starts[1:]) // 2

    def nearest_starts(
        self, positions: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the passage start nearest to each position, within the corresponding candidate."""
        start = self._first_passages[candidates]
        stop = self._first_passages[candidates + 1]
        return self.starts[
            np.searchsorted(self._midpoints, positions).clip(start, stop - 1)
        ]


def _find_similar_runs(
    own: _SpanBatch, other: _SpanBatch, rules: PassageMatchConfig
) -> np.ndarray:
    """Return ``[starts, stops]`` word indices for runs of passages in ``own`` with a similar passage in ``other``.

    Each run starts and ends with a shared shingle, so the words surrounding a near duplicate are excluded.
    """
    width = rules.shingles
    matches = find_first_indices(own.shingles, other.shingles)
    is_shared = (matches >= 0) & (own.shingles != _NO_SHINGLE)
    shared = np.flatnonzero(is_shared)
    prefix_counts = lengths_to_offsets(is_shared)
    lows = prefix_counts[own.starts]
    highs = prefix_counts[own.starts + width]
    is_similar = highs - lows == width
    is_similar[is_similar] = find_first_indices(own.sums[is_similar], other.sums) >= 0
    shifts = np.where(
        is_shared, matches - np.arange(len(matches)), len(other.shingles)
    ).astype(np.int32)

    # Compare each passage that has no exact match with the source passage aligned on its first or last shared shingle.
    # Deduplicate passages with the same shingles, as in periodic text, and check one representative per group.
    unresolved = np.flatnonzero((highs - lows >= rules.least_shared) & ~is_similar)
    _, representatives, group_ids = np.unique(
        own.sums[unresolved], return_index=True, return_inverse=True
    )
    representatives = unresolved[representatives]
    for endpoints in (lows, highs - 1):
        for batch in batch_passages(
            np.sort(representatives[~is_similar[representatives]])
        ):
            anchors, starts = shared[endpoints[batch]], own.starts[batch]
            other_starts = other.nearest_starts(
                matches[anchors] - (anchors - starts), own.candidates[starts]
            )
            # Skip the set comparison when enough distinct shingles are aligned with their matches.
            is_aligned = (
                sliding_window_view(shifts, width)[starts]
                == (other_starts - starts).astype(np.int32)[:, None]
            )
            aligned_counts = np.count_nonzero(is_aligned, axis=1)
            is_similar[batch] = (
                aligned_counts / (2 * width - aligned_counts) >= rules.similarity
            )
            starts, other_starts, batch = (
                indices[~is_similar[batch]] for indices in (starts, other_starts, batch)
            )
            shingle_sets = (
                sliding_window_view(own.shingles, width)[starts],
                sliding_window_view(other.shingles, width)[other_starts],
            )
            is_similar[batch] = _jaccard(*shingle_sets) >= rules.similarity
    is_similar[unresolved] = is_similar[representatives][group_ids]

    runs = merge_runs(
        np.stack(
            [
                shared[lows[is_similar]],
                shared[highs[is_similar] - 1] + rules.shingle_words,
            ]
        )
    )
    runs = merge_runs(
        np.hstack([runs, _find_longer_runs(own, other, shared, matches, runs, rules)])
    )
    return runs[:, runs[1] - runs[0] >= rules.min_words]


def _find_longer_runs(
    own: _SpanBatch,
    other: _SpanBatch,
    shared: np.ndarray,
    matches: np.ndarray,
    known_runs: np.ndarray,
    rules: PassageMatchConfig,
) -> np.ndarray:
    """Return ``[starts, stops]`` word indices for similar passages of any length that may add to ``known_runs``."""
    trailing_words = rules.shingle_words - 1
    thresholds = (rules.shingles, rules.similarity)
    candidate_runs = dense_runs(shared, *thresholds, own.words.text_numbers(shared))
    covered_stops = np.append(0, known_runs[1])[
        np.searchsorted(known_runs[0], candidate_runs[0], "right")
    ]
    candidate_runs = candidate_runs[
        :, covered_stops < candidate_runs[1] + trailing_words
    ]
    if not candidate_runs.size:
        return candidate_runs

    # Where shared shingles occur once in the source and in the same order, position counts resolve all runs at once.
    lows, highs = np.searchsorted(shared, candidate_runs)
    positions = shared[ranges(lows, highs - lows)]
    run_ids = np.repeat(np.arange(len(lows)), highs - lows)
    source_gaps = np.append(
        0, np.where(np.diff(run_ids), 0, np.diff(matches[positions]) - 1)
    )
    is_repeated = (
        np.bincount(find_first_indices(other.shingles, other.shingles))[
            matches[positions]
        ]
        > 1
    )
    needs_chaining = (
        np.bincount(run_ids[is_repeated | (source_gaps < 0)], minlength=len(lows)) > 0
    )
    is_ordered = ~needs_chaining[run_ids]
    ordered_runs = dense_runs(
        positions[is_ordered],
        *thresholds,
        run_ids[is_ordered],
        np.cumsum(source_gaps[is_ordered]),
    )

    chained_runs = []
    for run_start, run_stop in candidate_runs[:, needs_chaining].T:
        other_start, other_stop = np.searchsorted(
            other.candidates, own.candidates[run_start] + np.arange(2)
        )
        chains = find_similar_chains(
            own.shingles[run_start:run_stop],
            other.shingles[other_start:other_stop],
            *thresholds,
        )
        chained_runs += [
            (run_start + start, run_start + stop) for start, stop in chains
        ]
    return np.hstack(
        [ordered_runs, np.array(chained_runs, np.int64).reshape(-1, 2).T]
    ) + [[0], [trailing_words]]


def shingles_within(
    words: Words, text_spans: pa.ListArray, rules: PassageMatchConfig
) -> np.ndarray:
    """Return a boolean mask of the shingles fully contained in one of their text's spans."""
    text_offsets = words.text_offsets[pc.list_parent_indices(text_spans).to_numpy()]
    starts, ends = (
        text_spans.flatten().field(name).to_numpy() + text_offsets
        for name in ("start", "end")
    )
    start_words, stop_words = np.searchsorted(words.starts, [starts, ends])
    is_in_span = np.zeros(max(len(words.starts) - rules.shingle_words + 1, 0), bool)
    is_in_span[
        ranges(
            start_words, (stop_words - start_words - rules.shingle_words + 1).clip(0)
        )
    ] = True
    return is_in_span


def batch_passages(passages: np.ndarray) -> Iterator[np.ndarray]:
    """Split passages into batches to keep the shingle matrix small, even for very long texts."""
    return (
        passages[start : start + _PASSAGES_AT_ONCE]
        for start in range(0, len(passages), _PASSAGES_AT_ONCE)
    )


def _rolling_sums(hashes: np.ndarray, width: int) -> np.ndarray:
    """Sum each window of ``width`` hashes to get an order-independent fingerprint of its shingles."""
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))
    return prefix_sums[width:] - prefix_sums[:-width]


def _count_distinct(rows: np.ndarray) -> np.ndarray:
    """Count the distinct values in each row of a matrix."""
    return np.count_nonzero(np.diff(np.sort(rows)), axis=1) + 1


def _jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise Jaccard similarity of two matrices, treating each row as a set."""
    union_size = _count_distinct(np.hstack([left, right]))
    return (_count_distinct(left) + _count_distinct(right) - union_size) / union_size

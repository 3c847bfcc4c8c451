"""Exact substring deduplication using suffix arrays over shards of the corpus.

A *window* is ``min_bytes`` consecutive bytes of one text. Every occurrence of a repeated window is removed,
including the first occurrence and repeats within one text. The corpus is sharded by content so that identical
windows are co-located, which avoids building a global suffix array:

1. A window's *anchor* is its minimizer: the minimum hash of its short substrings. Adjacent windows usually
   share an anchor and form a *segment*. Segments whose anchor is unique are pruned without fetching their text.
2. Segments are sharded by anchor. Two identical segments are enough to detect a repeat, so a duplicate
   group of any size costs the same as a pair. Rare anchors take their shard key from one of the texts that
   contain them, so adjacent segments can be merged into one span and their overlap is shuffled only once.
3. A suffix array is built per shard. A window is repeated if its longest common prefix (LCP) with an adjacent
   suffix covers the whole window.
4. A hot anchor that occurs in many distinct segments, such as a boilerplate line, would skew its shard. Its
   segments are processed recursively with longer substrings, up to the full window length.

Null and short texts have nothing removed. Duplicate rows count as repeats of each other.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from fleetgauge.llm import corpus, spans
from fleetgauge.llm.batches import (
    Columns,
    sliding_uint64,
    map_partitions,
    map_texts,
    lengths_to_offsets,
)
from fleetgauge.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from fleetgauge.llm.words import GOLDEN_GAMMA, mix64
from fleetgauge.operators.rows import join_skewed

MIN_BYTES = 400
# Anchors with more segments than this are treated as hot keys and split.
HOT_ANCHOR_THRESHOLD = 250
SHARD_BYTES = 2**20

_FIRST_ANCHOR_BYTES = 48
_WINDOW_BATCH_SIZE = 2**16
# Anchors with at most this many segments share a shard with others from the same region of a text.
_RARE_SEGMENTS = 16
_NEIGHBOURHOOD_BYTES = 2**14
_SEPARATOR = 1


def build_repeat_report(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated byte ``spans`` and the retained bytes (``kept``) for each row."""
    return spans.build_removal_report(
        docs, find_repeated_spans(docs, min_bytes, hot_threshold)
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove repeated spans from ``text``, keeping all rows."""
    return spans.remove_document_spans(
        docs, find_repeated_spans(docs, min_bytes, hot_threshold)
    )


def find_repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return ``ref`` and the maximal repeated ``spans`` for each document that has any.

    ``hot_threshold`` only affects performance, not the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    with corpus.Workspace(docs.sparkSession) as workspace:
        repeats = _search_repeats(
            workspace,
            corpus.texts(docs),
            min_bytes,
            _anchor_lengths(min_bytes),
            hot_threshold,
        )
        return corpus.Workspace(docs.sparkSession).save(repeats)


def _anchor_lengths(min_bytes: int) -> list[int]:
    """Return anchor lengths up to ``min_bytes``, each with an eighth as many candidate positions per window as the last."""
    lengths = [min(_FIRST_ANCHOR_BYTES, (min_bytes + 1) // 2)]
    while lengths[-1] < min_bytes:
        lengths.append(min_bytes - (min_bytes - lengths[-1]) // 8)
    return lengths


def _search_repeats(
    workspace: corpus.Workspace,
    texts: DataFrame,
    min_bytes: int,
    anchor_lengths: Sequence[int],
    hot_threshold: int,
) -> DataFrame:
    """Return ``ref`` and repeated ``spans`` for ``texts``: documents initially, hot-anchor spans in recursive calls."""
    with corpus.Workspace(texts.sparkSession) as index_workspace:
        segments = index_workspace.save(_places(texts, min_bytes, anchor_lengths[0]))
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(F.sum("occurrences").alias("total"))
            .filter(F.col("total") > 1)
        )
        segments = workspace.save(
            join_skewed(segments, repeated_anchors, ["anchor"], "left_semi")
        )

    # Spark applies this window group limit in each task before the shuffle.
    copy_number = F.row_number().over(
        Window.partitionBy("digest").orderBy("ref", "start")
    )
    candidates = workspace.save(
        segments.withColumn("copy", copy_number).filter(F.col("copy") <= 2)
    )
    span_texts = workspace.save(
        _fetch_span_texts(
            texts,
            workspace.save(
                _stretches(
                    candidates, min_bytes, hot_threshold, len(anchor_lengths) > 1
                )
            ),
        )
    )

    repeats = _find_repeats_by_shard(span_texts.filter(F.isnotnull("shard")), min_bytes)
    hot_spans = span_texts.filter(F.isnull("shard")).drop("shard")
    if not hot_spans.isEmpty():
        hot_repeats = _search_repeats(
            workspace, hot_spans, min_bytes, anchor_lengths[1:], hot_threshold
        )
        repeats = repeats.union(hot_repeats.select("ref", F.inline("spans")))

    source_spans = repeats.select(
        "ref.ref",
        *((F.col("ref.offset") + F.col(name)).alias(name) for name in ("start", "end")),
    )
    extra_copies = segments.join(candidates, ["ref", "start"], "left_anti").select(
        *source_spans.columns
    )
    by_text = source_spans.union(extra_copies).groupBy("ref")
    return by_text.agg(
        spans.merge_spans(F.collect_set(spans.span("start", "end"))).alias("spans")
    )


def _stretches(
    segments: DataFrame, min_bytes: int, hot_threshold: int, can_split: bool
) -> DataFrame:
    """Return the spans to fetch per ``ref`` as ``stretches``, each with a ``shard`` that is null for hot anchors to split."""
    n_segments = F.count("*")
    locality_key = F.min(
        F.xxhash64("ref", F.floor(F.col("start") / _NEIGHBOURHOOD_BYTES))
    )
    shard = F.when(n_segments <= _RARE_SEGMENTS, locality_key).otherwise(
        F.col("anchor")
    )
    shards = segments.groupBy("anchor").agg(
        (F.when(n_segments <= hot_threshold, shard) if can_split else shard).alias(
            "shard"
        )
    )

    # Merge window start ranges rather than byte ranges, so no window lands in two spans and causes a false positive.
    windows = spans.span(F.col("start"), F.col("end") - min_bytes + 1)
    merged_windows = (
        join_skewed(segments, shards, ["anchor"])
        .repartition("ref")
        .groupBy("ref", "shard", "copy")
        .agg(spans.merge_spans(F.collect_list(windows)).alias("windows"))
        .select("ref", "shard", F.inline("windows"))
    )
    byte_span = F.struct("shard", "start", (F.col("end") + min_bytes - 1).alias("end"))
    return merged_windows.groupBy("ref").agg(
        F.collect_list(byte_span).alias("stretches")
    )


def _places(texts: DataFrame, min_bytes: int, anchor_bytes: int) -> DataFrame:
    """Return each segment's position, ``anchor``, count of anchor ``occurrences`` and 128-bit ``digest``."""

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        rows = [
            (
                row_index,
                start,
                end,
                anchor,
                occurrences,
                xxh3_128_digest(text[start:end]),
            )
            for row_index, text in enumerate(batch["text"].to_pylist())
            for start, end, anchor, occurrences in _iter_segments(
                text, min_bytes, anchor_bytes
            )
        ]
        row_indices, *columns = map(list, zip(*rows)) if rows else [[]] * 6
        return batch["ref"].take(pa.array(row_indices, pa.int64())), *columns

    ref_type = texts.schema["ref"].dataType.simpleString()
    return map_texts(
        texts,
        extract_segments,
        f"ref {ref_type}, start int, end int, anchor bigint, occurrences int, digest binary",
    )


def _iter_segments(
    text: bytes, min_bytes: int, anchor_bytes: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(start, end, anchor, occurrences)`` for segments that cover each window of the text exactly once."""
    data = np.frombuffer(text, np.uint8)
    hashes_per_window = min_bytes - anchor_bytes + 1
    for base in range(0, len(text) - min_bytes + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_substrings(
            data[base : base + _WINDOW_BATCH_SIZE + min_bytes - 1], anchor_bytes
        )
        anchors = hashes
        for shift in _doubling_shifts(1, hashes_per_window):
            anchors = np.minimum(anchors[:-shift], anchors[shift:])
        boundaries = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        for run_start, run_end in pairwise([0, *boundaries.tolist(), len(anchors)]):
            anchor = anchors[run_start]
            # Only periodic text has the same anchor for more than ``hashes_per_window`` consecutive windows.
            for first in range(run_start, run_end, hashes_per_window):
                last = min(first + hashes_per_window, run_end) - 1
                occurrences = np.count_nonzero(
                    hashes[first : last + hashes_per_window] == anchor
                )
                yield base + first, base + last + min_bytes, int(anchor), int(
                    occurrences
                )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Return a signed 64-bit hash of each substring of ``length`` bytes."""
    prefix_bytes = min(length, 8)
    hashes = mix64(
        sliding_uint64(data)[: len(data) - prefix_bytes + 1]
        << np.uint64(64 - 8 * prefix_bytes)
    )
    for shift in _doubling_shifts(prefix_bytes, length):
        hashes = (
            hashes[:-shift] ^ hashes[:-shift] >> np.uint64(29)
        ) * GOLDEN_GAMMA + hashes[shift:]
    return hashes.view(np.int64)


def _doubling_shifts(width: int, target_width: int) -> Iterator[int]:
    """Yield shifts that grow a sliding aggregate from ``width`` to ``target_width`` by combining it with shifted copies."""
    while width < target_width:
        shift = min(width, target_width - width)
        width += shift
        yield shift


def _fetch_span_texts(texts: DataFrame, requested_spans: DataFrame) -> DataFrame:
    """Return each span's ``shard`` and ``text``, with a ``ref`` struct of the source text's ``ref`` and the ``offset``."""

    def extract_spans(batch: pa.RecordBatch) -> Columns:
        shards, starts, ends = batch["stretches"].flatten().flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), batch["stretches"].value_lengths()
        )
        source_texts = batch["text"].to_pylist()
        bounds = zip(row_indices.tolist(), starts.to_pylist(), ends.to_pylist())
        refs = pa.StructArray.from_arrays(
            [batch["ref"].take(row_indices), starts], ["ref", "offset"]
        )
        return (
            shards,
            refs,
            [source_texts[row_index][start:end] for row_index, start, end in bounds],
        )

    spans_with_text = corpus.with_text(requested_spans, texts)
    return map_texts(
        spans_with_text,
        extract_spans,
        f"shard bigint, ref struct<ref: {_ref_type(texts)}, offset: int>, text binary",
    )


def _ref_type(df: DataFrame) -> str:
    return df.schema["ref"].dataType.simpleString()


def _find_repeats_by_shard(span_texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``ref``, ``start`` and ``end`` for each repeat in the spans. Small shards are batched into one suffix array."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        refs = []
        texts = []
        buffered_bytes = 0
        current_shard = None
        for batch in batches:
            for shard, ref, text in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                if buffered_bytes >= SHARD_BYTES and shard != current_shard:
                    yield _find_repeats_in_shard(refs, texts, min_bytes)
                    refs, texts, buffered_bytes = [], [], 0
                refs.append(ref)
                texts.append(text)
                buffered_bytes = buffered_bytes + len(text)
                current_shard = shard
        if texts:
            yield _find_repeats_in_shard(refs, texts, min_bytes)

    partitioned = span_texts.repartition("shard").sortWithinPartitions("shard")
    return map_partitions(
        partitioned,
        search_partition,
        f"ref {_ref_type(span_texts)}, start int, end int",
    )


def _find_repeats_in_shard(
    refs: list[dict], texts: list[bytes], min_bytes: int
) -> Columns:
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    symbols = np.frombuffer(b" ".join([*texts, b""]), np.uint8) + np.uint16(
        _SEPARATOR + 1
    )
    symbols[offsets[1:] - 1] = _SEPARATOR
    symbols[-1] = 0
    neighbours, lcp = compute_permuted_lcp(symbols, build_suffix_array(symbols))

    # Exclude windows that cross a separator. A fully matching neighbour then cannot contain one either.
    matched = np.flatnonzero(lcp >= min_bytes)
    matched = matched[
        matched + min_bytes < offsets[np.searchsorted(offsets, matched, "right")]
    ]
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[matched] = is_repeated[neighbours[matched]] = True

    starts, stops = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    return (
        [refs[i] for i in text_indices],
        starts - offsets[text_indices],
        stops - 1 + min_bytes - offsets[text_indices],
    )

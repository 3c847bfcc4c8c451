"""Detect benchmark contamination in training documents using a broadcast hash set of benchmark n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A *window* is
``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter. Each task hashes
the n-grams in its documents and looks them up in the set. Only the hits are emitted, and a join on the
n-gram text verifies them, so a hash collision never flags a document.

Null texts and items without words match nothing. Duplicate items count once, and duplicate documents all
get the same result. An item with a null id counts as contamination, but is omitted from ``item_ids``.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import corpus, spans
from fleetgauge.llm.batches import Columns, map_texts, ranges
from fleetgauge.llm.words import NOT_ALPHANUMERIC, Words, hash_ngrams
from fleetgauge.operators.rows import join_skewed

WINDOW_WORDS = 10
# 128 MiB. A benchmark with more distinct windows is broadcast in shards, with one corpus scan per shard.
MAX_BROADCAST_HASHES = 2**24

_HIT_FIELDS = ["gram", "first_word", "end_word", "start", "end"]
_SCAN_SCHEMA = (
    f"ref {corpus.REF_TYPE}, n_words bigint, "
    "hits array<struct<gram: binary, first_word: int, end_word: int, start: int, end: int>>"
)
_TO_SPACES = bytes.maketrans(NOT_ALPHANUMERIC, b" " * len(NOT_ALPHANUMERIC))


class ContaminationSearch:
    """Find the windows of ``benchmark`` (``item_id``, ``text``) in ``docs``. The search runs on construction."""

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window_words: int = WINDOW_WORDS,
        max_broadcast_hashes: int = MAX_BROADCAST_HASHES,
    ) -> None:
        workspace = corpus.Workspace(docs.sparkSession)
        windows = workspace.save(_windows(benchmark, window_words))
        num_hashes, lengths = windows.agg(
            F.count_distinct("hash"), F.collect_set("length")
        ).first()
        num_shards = max(math.ceil(num_hashes / max_broadcast_hashes), 1)
        scans = [
            _scan_documents(
                workspace,
                docs,
                windows.where(F.pmod("hash", F.lit(num_shards)) == shard),
                lengths,
            )
            for shard in range(num_shards)
        ]
        self._docs = docs
        self._word_counts = scans[0].select("ref", "n_words")
        self._findings = workspace.save(
            _verify_hits(reduce(DataFrame.union, scans), windows)
        )

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (matched words), byte ``spans`` and sorted ``item_ids`` per row."""
        joined = self._word_counts.join(self._findings, "ref", "left")
        array_columns = (
            F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
        )
        return joined.select(
            "ref.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            *array_columns,
        )

    def drop_documents(self) -> DataFrame:
        """Return the documents that contain no benchmark window."""
        return corpus.exclude_refs(self._docs, self._findings.select("ref"))

    def remove_spans(self) -> DataFrame:
        """Return all documents, with every occurrence of a benchmark window removed from ``text``."""
        return spans.remove_document_spans(
            self._docs, self._findings.select("ref", "spans")
        )


def _build_ngrams(
    words: Words, start_indices: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Return the n-grams at the given word indices, with words joined by single spaces."""
    bounds = zip(
        words.starts[start_indices].tolist(),
        words.ends[start_indices + lengths - 1].tolist(),
    )
    return [
        b" ".join(words.data[start:end].tobytes().translate(_TO_SPACES).split())
        for start, end in bounds
    ]


def _windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the ``item_id``, ``gram``, ``length`` in words and ``hash`` of every benchmark window."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], NOT_ALPHANUMERIC)
        word_counts = np.diff(words.firsts)
        window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
        item_indices = np.repeat(np.arange(len(batch)), window_counts)
        start_indices = ranges(words.firsts[:-1], window_counts)
        lengths = np.minimum(word_counts, window_words)[item_indices]
        word_hashes = words.hashes()
        hashes = np.zeros(len(start_indices), np.uint64)
        for length in np.unique(lengths):
            hashes[lengths == length] = hash_ngrams(word_hashes, length)[
                start_indices[lengths == length]
            ]
        return (
            batch["item_id"].take(item_indices),
            _build_ngrams(words, start_indices, lengths),
            lengths,
            hashes.view(np.int64),
        )

    items = benchmark.select(
        "item_id", corpus.text_or_empty().cast("binary").alias("text")
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return map_texts(
        items,
        extract_windows,
        f"item_id {id_type}, gram binary, length int, hash bigint",
    ).distinct()


def _scan_documents(
    workspace: corpus.Workspace, docs: DataFrame, windows: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return each document's word count and the n-grams whose hash matches one of ``windows``."""
    hashes = (
        windows.select("hash").distinct().toArrow()["hash"].to_numpy().view(np.uint64)
    )
    hash_set = docs.sparkSession.sparkContext.broadcast(pd.Index(hashes))

    def find_hits(batch: pa.RecordBatch) -> Columns:
        words = Words.split(batch["text"], NOT_ALPHANUMERIC)
        word_hashes = words.hashes()
        is_hit = np.zeros((len(word_hashes), len(lengths)), bool)
        for column, length in enumerate(lengths):
            matches = np.flatnonzero(
                hash_set.value.get_indexer(hash_ngrams(word_hashes, length)) >= 0
            )
            is_hit[matches[words.begin_runs(matches, length)], column] = True
        start_indices, columns = np.nonzero(is_hit)
        hit_lengths = np.array(lengths, np.int64)[columns]
        doc_indices = words.text_numbers(start_indices)
        first_words = start_indices - words.firsts[doc_indices]
        doc_offsets = words.text_offsets[doc_indices]
        ngrams = pa.array(_build_ngrams(words, start_indices, hit_lengths), pa.binary())
        starts = words.starts[start_indices] - doc_offsets
        ends = words.ends[start_indices + hit_lengths - 1] - doc_offsets
        hits = pa.StructArray.from_arrays(
            [ngrams, first_words, first_words + hit_lengths, starts, ends], _HIT_FIELDS
        )
        return (
            batch["ref"],
            np.diff(words.firsts),
            pa.ListArray.from_arrays(start_indices.searchsorted(words.firsts), hits),
        )

    try:
        return workspace.save(map_texts(corpus.texts(docs), find_hits, _SCAN_SCHEMA))
    finally:
        hash_set.unpersist()


def _verify_hits(scans: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``ref``, ``n_hit``, ``spans`` and ``item_ids`` for documents with a hit that exactly matches a window."""
    ngrams = windows.groupBy("gram").agg(F.collect_list("item_id").alias("item_ids"))
    hits = join_skewed(scans.select("ref", F.inline("hits")), ngrams, ["gram"])
    hits_by_doc = hits.groupBy("ref").agg(
        F.collect_set(spans.span("first_word", "end_word")).alias("words"),
        F.collect_set(spans.span("start", "end")).alias("bytes"),
        F.collect_set("item_ids").alias("item_ids"),
    )
    return hits_by_doc.select(
        "ref",
        spans.total_span_length(spans.merge_spans(F.col("words"))).alias("n_hit"),
        spans.merge_spans(F.col("bytes")).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
    )

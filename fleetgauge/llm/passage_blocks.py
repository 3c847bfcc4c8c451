"""Block-wise search for copied text in query passages that have many candidate sources.

When a text has many versions, any earlier one may cover slightly more of a query, so each must be checked.
Similar source passages are packed into blocks of bounded size, and a query is shuffled once to each block that
contains one of its probes. Query-source pairs are never materialised as rows. Within a block, shingle position counts
give an upper bound on the coverage each source could add, and only sources that could add some are compared.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import corpus
from fleetgauge.llm.batches import Columns, map_partitions, lengths_to_offsets, ranges
from fleetgauge.llm.passage_chains import (
    EPSILON,
    dense_runs,
    find_first_indices,
    merge_runs,
)
from fleetgauge.llm.passage_checks import (
    PassageMatchConfig,
    find_copied_word_runs,
    shingles_within,
)
from fleetgauge.llm.words import WHITESPACE, Words, hash_ngrams
from fleetgauge.operators.rows import join_skewed

BLOCK_BYTES = 2**18
# Queries are shuffled in waves of this many bytes of text, or the corpus size if that is larger.
WAVE_BYTES = 2**27
# Sources are prefiltered together only if the shingle-by-source matrix has at most this many cells.
_MOST_CELLS = 2**21
# Prefiltering only pays off if a query has at least this many index hits in a block, and this matrix density.
_LEAST_MET, _LEAST_FILLED = 2**11, 1 / 3


def packed(sources: DataFrame) -> DataFrame:
    """Assign a ``block`` ID to rows with ``ref`` and ``size``. Only rows with the same ``hub`` share a block."""
    return (
        _assign_partitions(sources, "hub")
        .withColumn("block", F.xxhash64("hub", "part"))
        .drop("hub", "part")
    )


def find_copies_by_block(
    workspace: corpus.Workspace,
    queries: DataFrame,
    probes: DataFrame,
    sources: DataFrame,
    corpus_bytes: int,
    rules: PassageMatchConfig,
) -> Iterator[DataFrame]:
    """Yield the copies found in each wave, in the same format as ``verify_candidates``.

    Together they cover everything that ``sources`` add to the ``copied`` spans. ``sources`` must come from ``packed``.
    """
    block_shingles = sources.select("block", F.explode("shingles").alias("shingle"))
    block_shingles = corpus.split_by_membership(
        block_shingles,
        "shingle",
        probes.select(F.explode(F.array("shingle", "witness"))),
    )[0].distinct()
    blocks_by_shingle = block_shingles.groupBy("shingle").agg(
        F.collect_list("block").alias("blocks")
    )
    distinct_probes = probes.select("shingle", "witness").distinct()
    blocks_by_probe = (
        distinct_probes.join(blocks_by_shingle, "shingle")
        .join(blocks_by_shingle.toDF("witness", "others"), "witness")
        .select(
            "shingle", "witness", F.array_intersect("blocks", "others").alias("blocks")
        )
    )
    query_blocks = (
        join_skewed(probes, blocks_by_probe, ["shingle", "witness"])
        .repartition("ref")
        .groupBy("ref")
    )
    query_blocks = query_blocks.agg(
        F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks")
    )
    query_blocks = workspace.save(
        queries.select("ref", F.length("text").alias("size")).join(query_blocks, "ref")
    )
    (shuffle_bytes,) = query_blocks.agg(
        F.sum(F.col("size").cast("bigint") * F.size("blocks"))
    ).first()

    num_waves = -(-(shuffle_bytes or 0) // max(corpus_bytes, WAVE_BYTES))
    assignments = workspace.save(
        _assign_partitions(
            query_blocks.select("ref", "size", F.explode("blocks").alias("block")),
            "block",
        )
    )
    for wave in range(num_waves):
        in_wave = F.pmod("block", F.lit(num_waves)) == wave
        yield workspace.save(
            _search_blocks(
                assignments.filter(in_wave), queries, sources.filter(in_wave), rules
            )
        )


def _assign_partitions(rows: DataFrame, key: str) -> DataFrame:
    """Add a ``part`` column that hash-partitions each key's rows into groups of about ``BLOCK_BYTES`` of text."""
    part_counts = rows.groupBy(key).agg(
        F.ceil(F.sum("size") / BLOCK_BYTES).alias("parts")
    )
    return (
        join_skewed(rows, part_counts, [key])
        .withColumn("part", F.pmod(F.xxhash64("ref"), "parts"))
        .drop("parts")
    )


def _search_blocks(
    assignments: DataFrame,
    queries: DataFrame,
    sources: DataFrame,
    rules: PassageMatchConfig,
) -> DataFrame:
    """Find copies for query-to-block ``assignments``. These omit the text, so it is shuffled only once for each."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for block_queries, block_sources in zip(batch["runs"], batch["sources"]):
                if copies := list(
                    _BlockIndex(block_sources.values, rules).search(
                        block_queries.values
                    )
                ):
                    yield list(map(list, zip(*copies)))

    # Versions of a text compress so well that Spark would underestimate the work and use too few tasks.
    num_partitions = int(
        assignments.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["block", "part"]
    query_groups = queries.join(
        assignments.groupBy("ref").agg(
            F.collect_list(F.struct(*join_keys)).alias("meetings")
        ),
        "ref",
    )
    query_groups = query_groups.select(
        F.struct("ref", "text", "copied").alias("run"), F.inline("meetings")
    )
    query_groups = (
        query_groups.repartition(num_partitions, *join_keys)
        .groupBy(*join_keys)
        .agg(F.collect_list("run").alias("runs"))
    )
    source_groups = corpus.split_by_membership(
        sources, "block", assignments.select("block")
    )[0].groupBy("block")
    source_groups = source_groups.agg(
        F.sort_array(F.collect_list(F.struct("ref", "text"))).alias("sources")
    )
    source_groups = source_groups.join(
        assignments.select(*join_keys).distinct(), "block"
    )
    joined_groups = query_groups.join(
        source_groups.repartition(num_partitions, *join_keys), join_keys
    )
    ref_type = assignments.schema["ref"].dataType.simpleString()
    return map_partitions(
        joined_groups,
        search_partition,
        f"ref {ref_type}, source {ref_type}, start int, end int",
    )


def _doc_sort_key(ref: dict) -> tuple[bool, int, int]:
    """Return a sort key for a passage's document that matches Spark's ordering."""
    doc_id, digest = ref["doc"].values()
    return doc_id is not None, doc_id or 0, digest


class _BlockIndex:
    """Inverted index of each shingle's first position in each source passage, with sources in document order."""

    def __init__(self, sources: pa.StructArray, rules: PassageMatchConfig) -> None:
        self._refs = sources.field("ref").to_pylist()
        self._texts = sources.field("text")
        self._rules = rules
        words = Words.split(self._texts, WHITESPACE)
        hashes = hash_ngrams(words.hashes(), rules.shingle_words).view(np.int64)
        positions = np.flatnonzero(
            words.begin_runs(np.arange(len(hashes)), rules.shingle_words)
        )
        keys = hashes[positions] + words.text_numbers(positions)
        occurrence_counts = np.bincount(
            find_first_indices(keys, keys), minlength=len(keys)
        )
        first_indices = np.flatnonzero(occurrence_counts)
        first_indices = first_indices[
            np.argsort(hashes[positions[first_indices]], stable=True)
        ]
        self._places = positions[first_indices]
        self._is_repeated = occurrence_counts[first_indices] > 1
        self._owners, self._ages = words.text_numbers(self._places), list(
            map(_doc_sort_key, self._refs)
        )
        self._hashes, posting_counts = np.unique(
            hashes[self._places], return_counts=True
        )
        self._offsets = lengths_to_offsets(posting_counts)
        self._sizes = np.append(posting_counts, 0)
        # Dense form of the index: position + 1, or 0 if the source lacks the shingle, or -1 if it repeats it.
        self._matrix = None
        if len(self._sizes) * len(sources) <= _MOST_CELLS:
            self._matrix = np.zeros((len(self._sizes), len(sources)), np.int32)
            cells = (
                np.repeat(np.arange(len(posting_counts)), posting_counts),
                self._owners,
            )
            self._matrix[cells] = np.where(self._is_repeated, -1, self._places + 1)

    def search(self, queries: pa.StructArray) -> Iterator[tuple[dict, dict, int, int]]:
        """Yield the copies found in ``queries``, looking up all their shingles in one batch."""
        words = Words.split(queries.field("text"), WHITESPACE)
        overlap = self._rules.shingle_words - 1
        shingle_ids = find_first_indices(
            hash_ngrams(words.hashes(), overlap + 1).view(np.int64), self._hashes
        )
        uncovered_mask = ~shingles_within(words, queries.field("copied"), self._rules)
        for row, ref in enumerate(queries.field("ref").to_pylist()):
            start, stop = words.firsts[row : row + 2]
            is_uncovered = uncovered_mask[start : stop - overlap]
            bounds = self._bounds(
                shingle_ids[start : stop - overlap],
                is_uncovered,
                bisect_left(self._ages, _doc_sort_key(ref)),
            )
            if bounds.size:
                starts, ends = (
                    offsets[start:stop] - words.text_offsets[row]
                    for offsets in (words.starts, words.ends)
                )
                yield from self._copies(
                    starts,
                    ends,
                    bounds,
                    ref,
                    queries.field("text")[row].as_py(),
                    is_uncovered,
                )

    def _copies(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        bounds: np.ndarray,
        ref: dict,
        text: bytes,
        is_uncovered: np.ndarray,
    ) -> Iterator[tuple[dict, dict, int, int]]:
        """Yield the copies in one query. Checking sources by descending potential gain often prunes the rest."""
        overlap = self._rules.shingle_words - 1
        batch_size = 1
        while True:
            uncovered_cumsum = lengths_to_offsets(is_uncovered)
            gains = np.bincount(
                bounds[0],
                uncovered_cumsum[bounds[2] - overlap] - uncovered_cumsum[bounds[1]],
            )
            top_sources = np.argsort(-gains, stable=True)[
                : min(batch_size, np.count_nonzero(gains))
            ]
            if not len(top_sources):
                return
            for index, start, stop in find_copied_word_runs(
                text, self._texts.take(top_sources), self._rules
            ).T:
                is_uncovered[start : stop - overlap] = False
                yield ref, self._refs[top_sources[index]], int(starts[start]), int(
                    ends[stop - 1]
                )
            bounds = bounds[:, ~np.isin(bounds[0], top_sources)]
            batch_size = min(4 * batch_size, BLOCK_BYTES // len(text) + 1)

    def _may_add(
        self, shingle_ids: np.ndarray, is_uncovered: np.ndarray, num_earlier: int
    ) -> np.ndarray:
        """Flag which of the first ``num_earlier`` sources could have a ``_bounds`` span with an uncovered shingle.

        Among versions of the same text very few can, and the matrix rules out the rest without enumerating their spans.
        """
        num_cells = len(shingle_ids) * len(self._refs)
        num_hits = self._sizes[shingle_ids].sum()
        if (
            self._matrix is None
            or num_cells > _MOST_CELLS
            or num_hits < max(_LEAST_MET, _LEAST_FILLED * num_cells)
        ):
            return np.ones(num_earlier, bool)
        rules = self._rules
        positions = self._matrix[shingle_ids, :num_earlier]
        is_shared = positions != 0
        shared_cumsum = np.zeros((len(shingle_ids) + 1, num_earlier), np.int32)
        np.cumsum(is_shared, axis=0, dtype=np.int32, out=shared_cumsum[1:])
        uncovered_positions = np.flatnonzero(is_uncovered)
        next_uncovered = uncovered_positions.repeat(
            np.diff(uncovered_positions, prepend=-1)
        )
        starts = slice(len(next_uncovered))
        stops = np.arange(len(next_uncovered)) + rules.shingles
        cumsum_at_stop = shared_cumsum.take(stops, axis=0, mode="clip")
        has_min_match = (
            cumsum_at_stop - shared_cumsum[starts] >= rules.least_shared
        ) & (cumsum_at_stop > shared_cumsum[next_uncovered])

        is_out_of_order = is_shared[1:] & (
            positions[1:] <= np.maximum.accumulate(positions)[:-1]
        )
        lengths = (positions - shared_cumsum[1:]) * ~(
            is_out_of_order.any(axis=0) | (positions[0] < 0)
        )
        lengths += np.arange(len(shingle_ids), dtype=np.int32)[:, None]
        margins = np.full(shared_cumsum.shape, -np.inf)
        np.copyto(
            margins[:-1],
            shared_cumsum[1:] - rules.similarity * lengths,
            where=is_shared,
        )
        suffix_max = np.maximum.accumulate(margins[::-1])[::-1][
            np.maximum(stops - 1, next_uncovered).clip(0, len(shingle_ids))
        ]
        has_long_match = margins[starts] <= suffix_max + (
            1 - rules.similarity + 2 * EPSILON
        )
        return ((has_min_match | has_long_match) & is_shared[starts]).any(axis=0)

    def _bounds(
        self, shingle_ids: np.ndarray, is_uncovered: np.ndarray, num_earlier: int
    ) -> np.ndarray:
        """Return (source, start word, stop word) spans containing all new copies from the first ``num_earlier`` sources.

        ``shingle_ids`` identifies each of the query's shingles in the index, with -1 for those that are not indexed.
        """
        rules = self._rules
        stride = len(shingle_ids) + self._rules.min_words
        posting_counts = self._sizes[shingle_ids]
        min_hits = int(rules.similarity * rules.shingles)
        if not num_earlier or np.count_nonzero(posting_counts) < min_hits:
            return np.zeros((3, 0), np.int64)
        may_add_coverage = self._may_add(shingle_ids, is_uncovered, num_earlier)
        if not may_add_coverage.any():
            return np.zeros((3, 0), np.int64)
        postings = ranges(self._offsets[shingle_ids], posting_counts)
        positions = np.repeat(np.arange(len(shingle_ids)), posting_counts)
        source_ids = self._owners[postings]
        is_candidate = np.bincount(source_ids, minlength=num_earlier) >= min_hits
        is_candidate[:num_earlier] &= may_add_coverage
        is_candidate[num_earlier:] = False
        hits = np.flatnonzero(is_candidate[source_ids])
        if not len(hits):
            return np.zeros((3, 0), np.int64)
        hits = hits[
            np.argsort(
                source_ids[hits].astype(np.min_scalar_type(num_earlier)), stable=True
            )
        ]
        postings, source_ids, shared_positions = (
            postings[hits],
            source_ids[hits],
            source_ids[hits] * stride + positions[hits],
        )

        # Gaps between shared shingles lower a source's similarity, unless it repeats or reorders shared shingles.
        gaps = np.append(
            0, np.where(np.diff(source_ids), 0, np.diff(self._places[postings]) - 1)
        )
        is_non_monotonic = (
            np.bincount(
                source_ids[self._is_repeated[postings] | (gaps < 0)],
                minlength=num_earlier,
            )
            > 0
        )
        gap_cumsum = np.cumsum(gaps * ~is_non_monotonic[source_ids])
        long_spans = dense_runs(
            shared_positions, rules.shingles, rules.similarity, source_ids, gap_cumsum
        )
        stops = shared_positions[rules.least_shared - 1 :] + 1
        min_spans = np.stack([shared_positions[: len(stops)], stops])
        min_spans = min_spans[:, min_spans[1] - min_spans[0] <= rules.shingles]
        spans = merge_runs(
            np.hstack([long_spans, min_spans]) + [[0], [rules.shingle_words - 1]]
        )
        spans = spans[:, spans[1] - spans[0] >= rules.min_words]
        return np.vstack([spans[0] // stride, spans % stride])

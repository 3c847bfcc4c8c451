"""Find sources for passages that do not match the earliest document containing their min-hashes.

Such a passage may still be a copy of any other document with those min-hashes, and a common line can appear in
millions. However, a copy always lies in a run of shingles that mostly occur in earlier documents. Most of these
passages have no such *unresolved run* and can be skipped. Likewise, a source must contain a *source span* (or
*stretch*) made up mostly of shingles from unresolved runs. The search therefore compares runs with source spans
rather than whole documents: an isolated common line is in neither, identical source spans are deduplicated to the
earliest, and each candidate costs two excerpts regardless of document length.

A source must contain both shingles of at least one pair selected from the run. The rarer shingle of each pair is the
*probe*, used as the lookup key. Source spans containing it are candidates only if they also contain the other
shingle, its *witness*. Checking a few source spans resolves most runs, and ``passage_blocks`` searches exhaustively
for the rest. A source that adds coverage is then compared in full, since the copy may extend beyond the excerpt.

A shingle's frequency (``holders``) is the number of source spans containing it. Shingles that occur in exactly the
same source spans form an equivalence class (``kind``), and only one representative per class is needed.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm import corpus, spans
from fleetgauge.llm.batches import (
    Columns,
    to_binary_array,
    byte_lengths,
    chunk_by_size,
    map_texts,
    lengths_to_offsets,
    ranges,
)
from fleetgauge.llm.buckets import (
    DOC_FIELD_NAMES,
    DOC_FIELDS,
    Buckets,
    group_records,
    argmin_per_group,
    build_records,
    pack_records,
    get_doc_refs,
    unpack_records,
)
from fleetgauge.llm.hash_counts import count_repeated_hashes
from fleetgauge.llm.passage_blocks import find_copies_by_block, packed
from fleetgauge.llm.passage_chains import (
    EPSILON,
    dense_runs,
    find_first_indices,
    is_first_occurrence,
)
from fleetgauge.llm.passage_checks import (
    WORD_BYTES,
    PassageMatchConfig,
    batch_passages,
    shingles_within,
    verify_candidates,
    to_full_text_candidates,
)
from fleetgauge.llm.words import WHITESPACE, Words, hash_ngrams, mix64
from fleetgauge.operators.rows import keep_first

# Number of source spans checked per probe in the first pass.
_FIRST_REACH = 4
# Above this many segments per run, pairing all possible endpoints yields more probes than selecting by rarity.
# Such a run is one of many versions of a text that a witness cannot distinguish, so each probe is its own witness.
_FEW_SEGMENTS = 64
# Small enough for the shingle hash table to fit in the CPU cache.
_CHUNK_BYTES = 2**18
# Shingle roles: in a potential source passage, in one that is also a potential copy, or in an unresolved run.
_HELD, _WANTED, _NEEDED = range(3)
# ``repeats`` counts duplicate shingle occurrences within the document and saturates at its maximum value.
_PLACE = np.dtype([("key", "<i8"), *DOC_FIELDS, ("role", "u1"), ("repeats", "u1")])
_MANY_REPEATS = 2**8 - 1
# An excerpt is identified by its document, its byte offset in that document, and the first word index of its run.
_EXCERPT_REF = f"struct<doc: {corpus.REF_TYPE}, offset: int, word: int>"
_EXCERPT_SCHEMA = (
    f"ref {_EXCERPT_REF}, text binary, shingles array<bigint>, content bigint"
)
_EXCERPT = (*DOC_FIELD_NAMES, "offset", "word")
# One shingle of an excerpt. ``holders`` starts at 1 for a source span and 0 for a run.
_HOLDING = np.dtype(
    [
        ("key", "<i8"),
        *DOC_FIELDS,
        ("offset", "<i4"),
        ("word", "<i4"),
        ("holders", "<i8"),
        ("kind", "<i8"),
    ]
)


def probe_for_copies(
    workspace: corpus.Workspace,
    texts: DataFrame,
    copies: DataFrame,
    rules: PassageMatchConfig,
) -> DataFrame:
    """Return ``copies`` (the output of ``verify_candidates``) plus any copies found by probing.

    ``texts`` has ``ref``, ``text``, and the spans of potential copies (``suspect``) and sources (``shared``).
    """
    with corpus.Workspace(texts.sparkSession) as index_workspace:
        estimated_words = spans.total_span_length(F.col("shared")) / WORD_BYTES
        buckets = Buckets.for_texts(
            texts,
            estimated_words,
            lambda subset: _count_repeated_shingles(subset, rules),
        )
        occurrences = index_workspace.save(_places(buckets, texts, rules))
        doc_shingles = index_workspace.save(
            _collect_doc_shingles(
                buckets,
                occurrences.filter("side = 0"),
                rules.similarity * rules.shingles,
            )
        )
        runs = workspace.save(_find_unresolved_runs(doc_shingles, texts, copies, rules))
        if runs.isEmpty():
            return copies
        source_spans = index_workspace.save(
            _stretches(
                index_workspace.save(
                    _find_shared_shingles(buckets, runs, occurrences, rules)
                ),
                texts,
                rules,
            )
        )
        frequencies = index_workspace.save(
            _count_shingle_frequencies(buckets, runs, source_spans)
        )
        pending = workspace.save(
            runs.select("ref", "text").join(
                _collect_run_frequencies(buckets, frequencies.filter("side = 0")), "ref"
            )
        )
        probes = workspace.save(
            _build_probes(_with_excerpt_copied_spans(pending, copies), rules)
        )
        if probes.isEmpty():
            return copies
        sizes = source_spans.select("ref", "content", F.length("text").alias("size"))
        sizes = sizes.join(
            index_workspace.save(
                _compute_overlaps(buckets, frequencies.filter("side = 1"))
            ),
            "ref",
            "left",
        )
        blocks = packed(sizes.withColumn("hub", F.coalesce("hub", "content")))
        source_spans = workspace.save(
            source_spans.join(blocks.select("ref", "overlap", "block"), "ref")
        )

    candidates = workspace.save(_find_initial_candidates(probes, source_spans))
    probed_copies = workspace.save(
        _to_document_copies(
            verify_candidates(
                to_full_text_candidates(candidates), runs, rules, source_spans
            )
        )
    )
    remaining_runs = pending.join(
        probes.filter(F.col("holders") > _FIRST_REACH), "ref", "left_semi"
    )
    remaining_runs = workspace.save(
        _with_excerpt_copied_spans(remaining_runs, copies.union(probed_copies))
    )
    if not remaining_runs.isEmpty():
        probes = workspace.save(_build_probes(remaining_runs, rules))
        for block_copies in find_copies_by_block(
            workspace,
            remaining_runs,
            probes,
            source_spans,
            corpus.estimate_input_bytes(texts),
            rules,
        ):
            probed_copies = probed_copies.union(_to_document_copies(block_copies))
    full_text_copies = verify_candidates(
        to_full_text_candidates(
            workspace.save(_find_new_sources(probed_copies, copies))
        ),
        texts,
        rules,
    )
    return copies.union(probed_copies).union(full_text_copies)


class _ShingleBatch:
    """Shingles for a batch of texts, indexed by the position of their first word."""

    def __init__(self, batch: pa.RecordBatch, rules: PassageMatchConfig) -> None:
        self.words = Words.split(batch["text"], WHITESPACE)
        self.hashes = hash_ngrams(self.words.hashes(), rules.shingle_words).view(
            np.int64
        )
        self.owners = np.repeat(np.arange(len(batch)), np.diff(self.words.firsts))[
            : len(self.hashes)
        ]
        # The last few shingles of each text cross the boundary into the next text.
        self.is_whole = (
            np.arange(len(self.hashes)) + rules.shingle_words
            <= self.words.firsts[1:][self.owners]
        )
        self._batch, self._rules = batch, rules

    def within(self, column: str) -> np.ndarray:
        """Return a mask of the shingles fully contained in one of the spans in ``column``."""
        return shingles_within(self.words, self._batch[column], self._rules)

    def distinct(self, mask: np.ndarray) -> np.ndarray:
        """Return the indices selected by ``mask``, keeping only the first occurrence of each shingle per text."""
        indices = np.flatnonzero(mask)
        return indices[is_first_occurrence(self.hashes[indices] + self.owners[indices])]

    def places(self, indices: np.ndarray) -> Columns:
        """Return the ``ref`` and hash of the shingles at ``indices``."""
        return self._batch["ref"].take(self.owners[indices]), self.hashes[indices]

    def among(self, packed_hashes: pa.Array) -> np.ndarray:
        """Look up each shingle in its text's packed hashes, returning the flattened index or -1 if absent."""
        lookup_keys = unpack_records(packed_hashes, np.int64) + np.repeat(
            np.arange(len(packed_hashes)), byte_lengths(packed_hashes) // 8
        )
        indices = find_first_indices(self.hashes + self.owners, lookup_keys)
        indices[~self.is_whole] = -1
        return indices

    def dense(self, is_shared: np.ndarray, width: int) -> np.ndarray:
        """Return the ``dense_runs`` of shared shingles for all texts in the batch."""
        shared_indices = np.flatnonzero(is_shared)
        return dense_runs(
            shared_indices, width, self._rules.similarity, self.owners[shared_indices]
        )

    def excerpts(self, runs: np.ndarray, is_shared: np.ndarray) -> Columns:
        """Build ``_EXCERPT_SCHEMA`` columns. Each excerpt covers every minimum-length passage overlapping its run."""
        (run_starts, run_stops), words, margin = runs, self.words, self._rules.min_words
        text_indices = self.owners[run_starts]
        lengths = run_stops - run_starts
        byte_starts = words.starts[
            np.maximum(run_starts - margin, words.firsts[text_indices])
        ]
        byte_ends = words.ends[
            np.minimum(run_stops + margin, words.firsts[text_indices + 1]) - 1
        ]
        positions = np.stack(
            [
                byte_starts - words.text_offsets[text_indices],
                run_starts - words.firsts[text_indices],
            ]
        ).astype(np.int32)
        refs = pa.StructArray.from_arrays(
            [self._batch["ref"].take(text_indices), *positions],
            ["doc", "offset", "word"],
        )
        texts = to_binary_array(
            words.data[ranges(byte_starts, byte_ends - byte_starts)],
            lengths_to_offsets(byte_ends - byte_starts),
        )

        shingle_indices = ranges(run_starts, lengths)
        run_indices = np.repeat(np.arange(len(run_starts)), lengths)
        hashes = self.hashes[shingle_indices]
        run_offsets = lengths_to_offsets(lengths)
        keep_mask = is_shared[shingle_indices] & is_first_occurrence(
            hashes + run_indices
        )
        shingles = pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask)[run_offsets], hashes[keep_mask]
        )
        content_hashes = np.add.reduceat(
            mix64((hashes + ranges(0, lengths)).view(np.uint64)), run_offsets[:-1]
        )
        return refs, texts, shingles, content_hashes.view(np.int64)


def _filter_marked_runs(runs: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Return the runs containing at least one position set in ``mask``."""
    count_at_start, count_at_stop = lengths_to_offsets(mask)[runs]
    return runs[:, count_at_stop > count_at_start]


def _with_copied_spans(
    rows: DataFrame, copies: DataFrame, join_key: str = "ref"
) -> DataFrame:
    copied_spans = copies.groupBy("ref").agg(
        spans.merge_spans(F.collect_set(spans.span("start", "end")))
    )
    return rows.join(
        copied_spans.toDF("_doc", "copied"), F.col(join_key) == F.col("_doc"), "left"
    ).drop("_doc")


def _with_text(rows: DataFrame, texts: DataFrame) -> DataFrame:
    return corpus.split_by_membership(
        texts.select("ref", "text"), "ref", rows.select("ref")
    )[0].join(rows, "ref")


def _count_repeated_shingles(texts: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    """Return each shingle that occurs in multiple texts, with the number of texts as ``count``."""

    def get_distinct_hashes(chunk: pa.Array) -> np.ndarray:
        shingles = _ShingleBatch(pa.record_batch({"text": chunk}), rules)
        return shingles.hashes[shingles.distinct(shingles.is_whole)]

    return count_repeated_hashes(texts, get_distinct_hashes, _CHUNK_BYTES)


def _places(buckets: Buckets, texts: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    """Return packed occurrences of the shingles in potential source passages that also occur in a suspect passage.

    Side 0 contains the occurrences in suspect passages whose shingle may appear in an earlier document.
    """

    def iter_occurrences(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        for batch in (
            rows[chunk]
            for chunk in chunk_by_size(byte_lengths(rows["text"]), _CHUNK_BYTES)
        ):
            shingles = _ShingleBatch(batch, rules)
            keys = shingles.hashes + shingles.owners
            text_indices = shingles.owners
            first_indices = find_first_indices(keys, keys)
            roles = np.full(len(keys), -1, np.int8)
            for column, role in (("shared", _HELD), ("suspect", _WANTED)):
                roles[first_indices[shingles.within(column)]] = role
            repeat_counts = np.bincount(
                text_indices[first_indices != np.arange(len(keys))],
                minlength=len(batch),
            ).clip(0, _MANY_REPEATS)
            selected = np.flatnonzero(roles >= 0)
            fields = {
                "key": shingles.hashes[selected],
                "role": roles[selected],
                "repeats": repeat_counts[text_indices[selected]],
            }
            yield build_records(_PLACE, batch["ref"], text_indices[selected], **fields)

    def split_copies_and_sources(
        places: np.ndarray, totals: np.ndarray
    ) -> list[np.ndarray]:
        may_be_later = (totals["doc_id"] < places["doc_id"]) | (
            totals["digest"] < places["digest"]
        )
        may_be_copy = may_be_later & (places["role"] == _WANTED)
        return [
            places.compress(may_be_copy),
            places.compress(~may_be_copy & (totals["role"] == _WANTED)),
        ]

    return buckets.with_totals(
        texts,
        iter_occurrences,
        _PLACE,
        _aggregate_shingle_extrema,
        split_copies_and_sources,
    )


def _aggregate_shingle_extrema(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the minimum document ID, minimum digest and maximum role for each shingle."""
    totals = places.take(offsets[:-1])
    for name, reducer in (
        ("doc_id", np.minimum),
        ("digest", np.minimum),
        ("role", np.maximum),
    ):
        totals[name] = reducer.reduceat(places[name], offsets[:-1])
    return totals


def _find_shared_shingles(
    buckets: Buckets, runs: DataFrame, places: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Return the ``shingles`` each ``ref`` shares with unresolved runs, if there are enough for a source span."""

    def iter_occurrences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        run_records = np.zeros(
            len(shingles := batch["shingles"].flatten().unique()), _PLACE
        )
        run_records["key"], run_records["role"] = shingles, _NEEDED
        yield run_records
        yield unpack_records(batch["records"].drop_null(), _PLACE)

    def filter_shared(occurrences: np.ndarray, totals: np.ndarray) -> list[np.ndarray]:
        return [
            occurrences.compress(
                (totals["role"] == _NEEDED) & (occurrences["role"] != _NEEDED)
            )
        ]

    combined = places.select("records").unionByName(
        runs.select("shingles"), allowMissingColumns=True
    )
    packed_records = buckets.with_totals(
        combined, iter_occurrences, _PLACE, _aggregate_shingle_extrema, filter_shared
    )
    return _collect_doc_shingles(
        buckets, packed_records, rules.similarity * _min_span_shingles(rules)
    )


def _min_span_shingles(rules: PassageMatchConfig) -> int:
    return int(rules.similarity * rules.shingles)


def _collect_doc_shingles(
    buckets: Buckets, packed_records: DataFrame, min_occurrences: float
) -> DataFrame:
    """Collect packed ``shingles`` for each ``ref`` that could reach ``min_occurrences``, counting repeats.

    Most documents share only a line or two, so this filter avoids fetching their text again.
    """

    def collect_shingles(records: np.ndarray) -> Columns:
        occurrences, offsets = group_records(records, DOC_FIELD_NAMES)
        docs = occurrences.take(offsets[:-1])
        may_reach_min = (
            np.diff(offsets) + docs["repeats"] + EPSILON >= min_occurrences
        ) | (docs["repeats"] == _MANY_REPEATS)
        return get_doc_refs(docs).filter(may_reach_min), pack_records(
            occurrences["key"], offsets
        ).filter(may_reach_min)

    return buckets.gathered(
        packed_records,
        _PLACE,
        collect_shingles,
        f"ref {corpus.REF_TYPE}, shingles binary",
    )


def _find_unresolved_runs(
    doc_shingles: DataFrame,
    texts: DataFrame,
    copies: DataFrame,
    rules: PassageMatchConfig,
) -> DataFrame:
    """Return excerpts of runs that consist mostly of ``doc_shingles`` and are not fully covered by known copies.

    A text yields no runs if all its suspect passages are already known to be copied.
    """

    def extract_excerpts(batch: pa.RecordBatch) -> Columns:
        shingles = _ShingleBatch(batch, rules)
        is_uncovered = ~shingles.within("copied")
        is_unresolved = np.zeros(len(batch), bool)
        is_unresolved[shingles.owners[is_uncovered & shingles.within("suspect")]] = True
        is_shared = (shingles.among(batch["shingles"]) >= 0) & is_unresolved[
            shingles.owners
        ]
        return shingles.excerpts(
            _filter_marked_runs(
                shingles.dense(is_shared, rules.shingles), is_uncovered
            ),
            is_shared,
        )

    suspects = corpus.split_by_membership(
        texts.select("ref", "text", "suspect"), "ref", doc_shingles.select("ref")
    )[0]
    suspects = _with_copied_spans(suspects.join(doc_shingles, "ref"), copies).filter(
        "NOT suspect <=> copied"
    )
    return map_texts(suspects, extract_excerpts, _EXCERPT_SCHEMA, _CHUNK_BYTES)


def _stretches(
    doc_shingles: DataFrame, texts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Return excerpts of spans with enough ``doc_shingles`` to be a source, deduplicated to the earliest."""

    def extract_excerpts(batch: pa.RecordBatch) -> Columns:
        shingles = _ShingleBatch(batch, rules)
        is_shared = shingles.among(batch["shingles"]) >= 0
        # A shingle repeated within a text lowers set similarity only once.
        is_shared_or_repeat = is_shared | shingles.is_whole & ~is_first_occurrence(
            shingles.hashes + shingles.owners
        )
        runs = shingles.dense(is_shared_or_repeat, _min_span_shingles(rules))
        return shingles.excerpts(_filter_marked_runs(runs, is_shared), is_shared)

    return keep_first(
        map_texts(
            _with_text(doc_shingles, texts),
            extract_excerpts,
            _EXCERPT_SCHEMA,
            _CHUNK_BYTES,
        ),
        ["content"],
        ["ref"],
    )


def _count_shingle_frequencies(
    buckets: Buckets, runs: DataFrame, source_spans: DataFrame
) -> DataFrame:
    """Return packed excerpt shingles, each with its frequency (``holders``) and equivalence class (``kind``).

    Side 0 has run shingles found in an earlier document's source span. Side 1 has frequent source span shingles.
    """

    def iter_occurrences(rows: pa.RecordBatch) -> Iterator[np.ndarray]:
        for batch in (
            rows[chunk]
            for chunk in chunk_by_size(rows["shingles"].value_lengths(), _CHUNK_BYTES)
        ):
            docs, offsets, word_indices = batch["ref"].flatten()
            excerpt_indices = np.repeat(
                np.arange(len(batch)), batch["shingles"].value_lengths()
            )
            columns = {
                "offset": offsets,
                "word": word_indices,
                "holders": batch["holders"],
                "kind": batch["content"],
            }
            fields = {
                name: column.to_numpy()[excerpt_indices]
                for name, column in columns.items()
            }
            yield build_records(
                _HOLDING,
                docs,
                excerpt_indices,
                key=batch["shingles"].flatten().to_numpy(),
                **fields,
            )

    def aggregate_frequencies(
        occurrences: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        totals = occurrences.take(
            argmin_per_group(
                offsets,
                [
                    occurrences["holders"] == 0,
                    *(occurrences[name] for name in DOC_FIELD_NAMES),
                ],
            )
        )
        for name, reducer in (("holders", np.add), ("kind", np.bitwise_xor)):
            totals[name] = reducer.reduceat(occurrences[name], offsets[:-1])
        return totals

    def split_runs_and_sources(
        occurrences: np.ndarray, totals: np.ndarray
    ) -> list[np.ndarray]:
        is_run = occurrences["holders"] == 0
        is_later = np.zeros(len(occurrences), bool)
        for name in reversed(DOC_FIELD_NAMES):
            is_later = np.where(
                totals[name] == occurrences[name],
                is_later,
                totals[name] < occurrences[name],
            )
        occurrences["holders"], occurrences["kind"] = totals["holders"], totals["kind"]
        is_frequent = occurrences["holders"] > _FIRST_REACH
        return [
            occurrences.compress(is_run & is_later & (occurrences["holders"] > 0)),
            occurrences.compress(~is_run & is_frequent),
        ]

    source_shingles = source_spans.select(
        "ref", "shingles", "content", F.lit(1).alias("holders")
    )
    combined = source_shingles.union(runs.select("ref", "shingles", F.lit(0), F.lit(0)))
    return buckets.with_totals(
        combined,
        iter_occurrences,
        _HOLDING,
        aggregate_frequencies,
        split_runs_and_sources,
    )


def _build_excerpt_refs(records: np.ndarray) -> pa.StructArray:
    positions = [records[name].copy() for name in ("offset", "word")]
    return pa.StructArray.from_arrays(
        [get_doc_refs(records), *positions], ["doc", "offset", "word"]
    )


def _compute_overlaps(buckets: Buckets, frequencies: DataFrame) -> DataFrame:
    """Compute each source span's ``overlap`` with all others and its most frequent shingle (``hub``)."""

    def aggregate_overlaps(records: np.ndarray) -> Columns:
        occurrences, offsets = group_records(records, _EXCERPT)
        most_frequent = occurrences.take(
            argmin_per_group(offsets, [~occurrences["holders"], ~occurrences["key"]])
        )
        return (
            _build_excerpt_refs(most_frequent),
            np.add.reduceat(occurrences["holders"], offsets[:-1]),
            most_frequent["key"].copy(),
        )

    return buckets.gathered(
        frequencies,
        _HOLDING,
        aggregate_overlaps,
        f"ref {_EXCERPT_REF}, overlap bigint, hub bigint",
    )


def _collect_run_frequencies(buckets: Buckets, frequencies: DataFrame) -> DataFrame:
    """Collect each run's ``shingles`` found in an earlier document's source span, with ``holders`` and ``kinds``."""

    def collect_frequencies(records: np.ndarray) -> Columns:
        occurrences, offsets = group_records(records, _EXCERPT)
        packed_columns = (
            pack_records(occurrences[name], offsets)
            for name in ("key", "holders", "kind")
        )
        return _build_excerpt_refs(occurrences.take(offsets[:-1])), *packed_columns

    schema = f"ref {_EXCERPT_REF}, shingles binary, holders binary, kinds binary"
    return buckets.gathered(frequencies, _HOLDING, collect_frequencies, schema)


def _with_excerpt_copied_spans(runs: DataFrame, copies: DataFrame) -> DataFrame:
    """Add a ``copied`` column of known copied spans, shifted and clipped to each excerpt."""

    def clip_to_excerpt(span: Column) -> Column:
        bounds = (span[name] - F.col("ref.offset") for name in ("start", "end"))
        return spans.span(
            *(
                F.least(F.greatest(bound, F.lit(0)), F.length("text"))
                for bound in bounds
            )
        )

    return _with_copied_spans(runs, copies, "ref.doc").withColumn(
        "copied", F.transform("copied", clip_to_excerpt)
    )


def _build_probes(pending: DataFrame, rules: PassageMatchConfig) -> DataFrame:
    """Return the probes for each run, each with its frequency (``holders``) and a ``witness``."""

    def select_probes(batch: pa.RecordBatch) -> Columns:
        shingles = _ShingleBatch(batch, rules)
        is_copied = shingles.within("copied")
        selected_pairs = [np.zeros((2, 0), np.int64)]
        lookup_indices = shingles.among(batch["shingles"])
        holders, class_ids = (
            np.append(unpack_records(batch[name], np.int64), 0)[lookup_indices]
            for name in ("holders", "kinds")
        )
        for start, stop in _filter_marked_runs(
            shingles.dense(holders > 0, rules.shingles), ~is_copied
        ).T:
            run = slice(start, stop)
            selected_pairs.append(
                start
                + _select_rarest_probes(
                    shingles.hashes[run],
                    holders[run],
                    is_copied[run],
                    rules,
                    class_ids[run],
                )
            )
        probes, witnesses = np.hstack(selected_pairs)
        return *shingles.places(probes), holders[probes], shingles.hashes[witnesses]

    return map_texts(
        pending,
        select_probes,
        f"ref {_EXCERPT_REF}, shingle bigint, holders bigint, witness bigint",
    )


def _select_rarest_probes(
    hashes: np.ndarray,
    holders: np.ndarray,
    is_copied: np.ndarray,
    rules: PassageMatchConfig,
    class_ids: np.ndarray | None = None,
) -> np.ndarray:
    """Return a run's probes (row 0) and witnesses (row 1). Any source that adds coverage contains a complete pair."""
    class_ids = np.where(
        holders > 0,
        find_first_indices(*[hashes if class_ids is None else class_ids] * 2),
        -1,
    )
    boundaries = np.flatnonzero(np.diff(class_ids, prepend=-1, append=-1))
    segments = np.stack([boundaries[:-1], boundaries[1:]])[
        :, class_ids[boundaries[:-1]] >= 0
    ]

    def deduplicate_by_class(pairs: np.ndarray) -> np.ndarray:
        pairs = np.sort(class_ids[pairs], axis=0)
        probes, witnesses = np.where(
            holders[pairs[0]] <= holders[pairs[1]], pairs, pairs[::-1]
        )
        return np.stack(np.divmod(np.unique(probes << 32 | witnesses), 2**32))

    if segments.shape[1] <= _FEW_SEGMENTS:
        selected_pairs = deduplicate_by_class(
            _select_endpoint_pairs(hashes, holders > 0, is_copied, segments, rules)
        )
    else:
        selected_pairs = deduplicate_by_class(
            np.tile(_select_unpaired_probes(hashes, holders, is_copied, rules), (2, 1))
        )
    if (holders[selected_pairs[0]] <= _FIRST_REACH).all():
        return selected_pairs
    decisive_pairs = deduplicate_by_class(
        np.tile(_select_decisive_probes(holders, is_copied, rules), (2, 1))
    )
    # Decisive probes have no witness to filter candidates, so they are only worthwhile if they are rarer.
    if holders[decisive_pairs[0]].max(initial=0) >= holders[selected_pairs[0]].max():
        return selected_pairs
    return min(
        selected_pairs, decisive_pairs, key=lambda pairs: holders[pairs[0]].sum()
    )


def _select_decisive_probes(
    holders: np.ndarray, is_copied: np.ndarray, rules: PassageMatchConfig
) -> np.ndarray:
    """Select the rarest shingles until the remaining ones are too sparse to form a new copy.

    Each edit in a version of a text is shared with only a few other versions. If adding coverage requires
    matching such an edit, only those versions can be the source.
    """

    def is_sufficient(threshold: int) -> bool:
        runs = dense_runs(
            np.flatnonzero(holders > threshold), rules.shingles, rules.similarity
        )
        return not _filter_marked_runs(runs, ~is_copied).size

    thresholds = np.unique(holders)
    return np.flatnonzero(
        (holders > 0)
        & (holders <= thresholds[bisect_left(thresholds, True, key=is_sufficient)])
    )


def _select_endpoint_pairs(
    hashes: np.ndarray,
    is_shared: np.ndarray,
    is_copied: np.ndarray,
    segments: np.ndarray,
    rules: PassageMatchConfig,
) -> np.ndarray:
    """Select pairs of single-class ``segments`` that could start and end a new copy. A source must contain both."""
    starts, stops = segments

    def count_between(mask: np.ndarray) -> np.ndarray:
        prefix_sums = lengths_to_offsets(mask)
        return prefix_sums[stops] - prefix_sums[starts, None]

    lengths = stops - starts[:, None]
    is_candidate = (lengths >= rules.shingles) & (count_between(~is_copied) > 0)
    is_candidate &= count_between(is_shared) + EPSILON >= rules.similarity * lengths
    if not is_first_occurrence(hashes).all():
        # In repetitive text, a few unshared shingles make up a large fraction of the distinct shingles.
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            is_first = is_first_occurrence(hashes[starts[row] :])
            sizes = lengths[row].clip(0)
            shared_counts = lengths_to_offsets(is_first & is_shared[starts[row] :])[
                sizes
            ]
            is_candidate[row] &= (
                shared_counts + EPSILON
                >= rules.similarity * lengths_to_offsets(is_first)[sizes]
            )
    return starts[np.stack(np.nonzero(is_candidate))]


def _select_unpaired_probes(
    hashes: np.ndarray,
    holders: np.ndarray,
    is_copied: np.ndarray,
    rules: PassageMatchConfig,
) -> np.ndarray:
    """Select probes without witnesses for the whole run or its uncovered part, whichever has lower total frequency.

    A source that extends the known copies either has a shingle outside them or bridges a gap between them. This
    avoids rechecking many versions of a text for a part that one of them already covers.
    """
    covered_frequencies = np.where(is_copied, holders, 0)
    remainder_probes = [np.flatnonzero(~is_copied & (holders > 0))]
    for start, stop in _filter_marked_runs(
        dense_runs(
            np.flatnonzero(covered_frequencies), rules.shingles, rules.similarity
        ),
        ~is_copied,
    ).T:
        remainder_probes.append(
            start
            + _select_seed_probes(
                hashes[start:stop], covered_frequencies[start:stop], rules
            )
        )
    return min(
        _select_seed_probes(hashes, holders, rules),
        np.concatenate(remainder_probes),
        key=lambda probes: holders[probes].sum(),
    )


def _select_seed_probes(
    hashes: np.ndarray, holders: np.ndarray, rules: PassageMatchConfig
) -> np.ndarray:
    """Select each minimum-length passage's rarest shingles: one more than a source sharing ``least_seed`` can miss."""
    width = rules.shingles
    max_missing = rules.shingles - rules.least_seed
    prefix_sums = lengths_to_offsets(holders > 0)
    is_probe = np.zeros(len(hashes), bool)
    for starts in batch_passages(
        np.flatnonzero(prefix_sums[width:] - prefix_sums[:-width] >= rules.least_seed)
    ):
        # Break ties by hash so that adjacent passages select the same shingles.
        sort_keys = [
            sliding_window_view(key, width)[starts] for key in (hashes, holders)
        ]
        is_probe[starts[:, None] + np.lexsort(sort_keys)[:, : max_missing + 1]] = True
    return np.flatnonzero(is_probe & (holders > 0))


def _find_initial_candidates(probes: DataFrame, source_spans: DataFrame) -> DataFrame:
    """Pair each ``ref`` with every top-ranked ``source`` for its probes that is earlier and contains the witness.

    Source spans are ranked by descending overlap, since the least edited versions of a text give the most coverage.
    """
    source_shingles = source_spans.select(
        F.col("ref").alias("source"), "overlap", F.explode("shingles").alias("shingle")
    )
    rank = F.row_number().over(
        Window.partitionBy("shingle").orderBy(F.desc("overlap"), "source")
    )
    ranked = corpus.split_by_membership(
        source_shingles, "shingle", probes.select("shingle")
    )[0].withColumn("rank", rank)
    witnesses = corpus.split_by_membership(
        source_shingles.withColumnRenamed("shingle", "witness"),
        "witness",
        probes.select("witness"),
    )[0]
    pairs = (
        probes.join(ranked.filter(F.col("rank") <= _FIRST_REACH), "shingle")
        .filter(F.col("source.doc") < F.col("ref.doc"))
        .join(witnesses, ["witness", "source"], "left_semi")
    )
    return pairs.select("ref", "source").distinct()


def _to_document_copies(copies: DataFrame) -> DataFrame:
    """Convert excerpt-level copies to document-level refs and byte offsets."""
    bounds = (F.col("ref.offset") + F.col(name) for name in ("start", "end"))
    return copies.select("ref.doc", "source.doc", *bounds).toDF(*copies.columns)


def _find_new_sources(probed_copies: DataFrame, known_copies: DataFrame) -> DataFrame:
    """Return ``ref`` and the earliest ``source`` for each span in ``probed_copies`` not covered by ``known_copies``."""
    is_covered = F.exists(
        "copied",
        lambda span: (span["start"] <= F.col("start")) & (F.col("end") <= span["end"]),
    )
    new_copies = _with_copied_spans(probed_copies, known_copies).filter(
        ~is_covered.eqNullSafe(True)
    )
    return (
        keep_first(new_copies, ["ref", "start", "end"], ["source"])
        .select("ref", "source")
        .distinct()
    )

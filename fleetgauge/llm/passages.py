"""Remove near-duplicates of passages in earlier documents, detected using compact windows.

A *passage* is ``min_words`` or more consecutive words. Words are split on ASCII whitespace, with A to Z
lowercased. A passage is a copy if an earlier document contains its first and last word shingles, and the shingle
set of the aligned span has a Jaccard similarity of at least ``similarity`` to that of the passage.

1. For each of several hash functions, ``compact_windows`` groups each text's minimum-length passages by min-hash.
2. Windows are grouped by min-hash and linked to the earliest in their group, so a passage that appears in a
   million documents produces a million links rather than all pairs.
3. For each linked document pair, an interval join across the hash functions keeps the passages with enough
   matching min-hashes. ``passage_checks`` fetches them and, if they overlap enough to be part of a copy,
   compares the full texts and computes shingle similarity for passages of any length.
4. A passage that shares enough min-hashes with earlier documents but is not a copy of the earliest one is
   passed to ``passage_probes``, which searches the remaining documents for its source.

Every passage is verified before removal. As with any MinHash method, a pair can be missed if too few hashes match.
With the defaults, the false negative rate is about 1 in 600 for minimum-length passages at the similarity threshold,
and zero for exact duplicates. It is higher for somewhat longer passages with a single long edit in the middle.

The document with the lowest ``doc_id`` (nulls first) keeps the passage. Null and short texts are left
unchanged. Duplicate rows are treated as one document and all get the same result. ``source_ids`` lists at least
one source for each removed passage, but is not exhaustive.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm import corpus, spans
from fleetgauge.llm.batches import Columns
from fleetgauge.llm.buckets import (
    DOC_FIELD_NAMES,
    Buckets,
    hash_doc_refs,
    group_records,
    argmin_per_group,
    get_doc_refs,
)
from fleetgauge.llm.compact_windows import (
    BOUND_FIELDS,
    WINDOW,
    interval_join,
    count_repeated_min_hashes,
    iter_window_records,
)
from fleetgauge.llm.passage_chains import is_first_occurrence
from fleetgauge.llm.passage_checks import (
    WORD_BYTES,
    PassageMatchConfig,
    prefilter_candidates,
    verify_candidates,
    to_full_text_candidates,
)
from fleetgauge.llm.passage_probes import probe_for_copies

_LOCATION_DTYPE = np.dtype(
    [(name, WINDOW[name]) for name in (*DOC_FIELD_NAMES, *BOUND_FIELDS)]
)
_LINK_DTYPE = np.dtype([*_LOCATION_DTYPE.descr, ("earliest", _LOCATION_DTYPE)])


def build_passage_report(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Report each row's ``doc_id``, ``n_bytes``, copied byte ``spans``, ``source_ids`` and bytes ``kept``."""
    report = spans.build_removal_report(docs, find_copied_spans(docs, rules))
    return report.withColumn("source_ids", F.coalesce("source_ids", F.array()))


def remove_copied_passages(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return all rows with copied passages removed from ``text``."""
    return spans.remove_document_spans(
        docs, find_copied_spans(docs, rules).drop("source_ids")
    )


def find_copied_spans(
    docs: DataFrame, rules: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return ``ref``, merged ``spans`` and sorted ``source_ids`` for each document that copies from an earlier one."""
    texts = corpus.texts(docs)
    with corpus.Workspace(docs.sparkSession) as workspace:
        estimated_windows = (
            F.length("text") / WORD_BYTES * 2 * rules.hashes / (rules.shingles + 1)
        )
        buckets = Buckets.for_texts(
            texts,
            estimated_windows,
            lambda subset: count_repeated_min_hashes(subset, rules),
        )
        matches = workspace.save(
            _find_min_hash_matches(
                buckets, _link_to_earliest_windows(buckets, texts, rules), rules
            )
        )
        matched_texts = workspace.save(
            corpus.with_text(
                matches.withColumn("is_twin", _is_exact_duplicate()).drop("candidates"),
                texts,
            )
        )
        candidate_pairs = workspace.save(
            prefilter_candidates(
                matches.select("ref", F.inline("candidates")), matched_texts, rules
            )
        )
        copies = workspace.save(
            verify_candidates(
                to_full_text_candidates(candidate_pairs), matched_texts, rules
            )
        )
        copies = probe_for_copies(
            workspace, matched_texts.filter(~F.col("is_twin")), copies, rules
        )
        spans_by_doc = copies.groupBy("ref").agg(
            spans.merge_spans(F.collect_set(spans.span("start", "end"))).alias("spans"),
            F.sort_array(F.collect_set("source.doc_id")).alias("source_ids"),
        )
        return corpus.Workspace(docs.sparkSession).save(spans_by_doc)


def _is_exact_duplicate() -> Column:
    """Flag documents fully checked against an identical earlier one. Probing can skip them as copies and sources."""

    def is_full_copy(candidate: Column) -> Column:
        covers_shared_spans = (candidate["own"] == F.col("shared")) & (
            candidate["other"] == F.col("shared")
        )
        return covers_shared_spans & (
            candidate["source"]["digest"] == F.col("ref.digest")
        )

    return F.exists("candidates", is_full_copy)


def _link_to_earliest_windows(
    buckets: Buckets, texts: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Return packed links from each window with a repeated min-hash to the ``earliest`` window with that hash."""

    def get_earliest_windows(windows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return windows.take(
            argmin_per_group(
                offsets, [windows[name] for name in (*DOC_FIELD_NAMES, "first")]
            )
        )

    def build_links(
        windows: np.ndarray, earliest_windows: np.ndarray
    ) -> list[np.ndarray]:
        links = np.empty(len(windows), _LINK_DTYPE)
        for name in _LOCATION_DTYPE.names:
            links[name], links["earliest"][name] = windows[name], earliest_windows[name]
        # Deduplicate, since duplicate input rows produce identical windows.
        return [
            links.compress(
                is_first_occurrence(
                    windows["key"] + hash_doc_refs(windows) + windows["first"]
                )
            )
        ]

    return buckets.with_totals(
        texts,
        lambda batch: iter_window_records(batch, rules),
        WINDOW,
        get_earliest_windows,
        build_links,
    )


def _find_min_hash_matches(
    buckets: Buckets, links: DataFrame, rules: PassageMatchConfig
) -> DataFrame:
    """Find documents with passages where enough min-hashes are ``shared`` or occur in earlier documents (``suspect``).

    Each entry in ``candidates`` has a ``source`` and the matching spans in the document (``own``) and source (``other``).
    """

    def match_windows(records: np.ndarray) -> Columns:
        def find_matching_spans(
            group_ids: np.ndarray, num_groups: int, windows: np.ndarray
        ) -> pa.ListArray:
            return interval_join(
                group_ids,
                num_groups,
                [windows[name] for name in BOUND_FIELDS],
                rules.min_agreeing,
            )

        windows, doc_offsets = group_records(records, DOC_FIELD_NAMES)
        refs = get_doc_refs(windows.take(doc_offsets[:-1]))
        doc_indices = np.repeat(np.arange(len(refs)), np.diff(doc_offsets))
        is_later = np.any(
            [windows[name] != windows["earliest"][name] for name in DOC_FIELD_NAMES],
            axis=0,
        )
        later_windows = windows.compress(is_later)
        later_doc_indices = doc_indices[is_later]
        span_columns = find_matching_spans(
            doc_indices, len(refs), windows
        ), find_matching_spans(later_doc_indices, len(refs), later_windows)

        source_indices = (
            pa.array(hash_doc_refs(later_windows["earliest"]))
            .dictionary_encode()
            .indices.to_numpy()
        )
        _, first_indices, pair_ids = np.unique(
            later_doc_indices << 32 | source_indices,
            return_index=True,
            return_inverse=True,
        )
        pair_spans = [
            find_matching_spans(pair_ids, len(first_indices), side)
            for side in (later_windows, later_windows["earliest"])
        ]
        matched_pairs = np.flatnonzero(
            np.all([side.value_lengths().to_numpy() for side in pair_spans], axis=0)
        )
        sources = get_doc_refs(later_windows.take(first_indices)["earliest"])
        candidates = pa.StructArray.from_arrays(
            [sources, *pair_spans], ["source", "own", "other"]
        ).take(matched_pairs)
        candidate_offsets = np.searchsorted(
            later_doc_indices[first_indices[matched_pairs]], np.arange(len(refs) + 1)
        )
        return (
            refs,
            *span_columns,
            pa.ListArray.from_arrays(candidate_offsets, candidates),
        )

    ref_type = corpus.REF_TYPE
    spans_type = spans.SPANS_TYPE
    candidate_type = (
        f"struct<source: {ref_type}, own: {spans_type}, other: {spans_type}>"
    )
    schema = f"ref {ref_type}, shared {spans_type}, suspect {spans_type}, candidates array<{candidate_type}>"
    return buckets.gathered(links, _LINK_DTYPE, match_windows, schema).filter(
        F.size("shared") > 0
    )

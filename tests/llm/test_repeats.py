"""Tests comparing suffix arrays with naive sorting, and repeat removal with brute-force window counts."""

import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import queries, repeats
from fleetgauge.llm.suffix_arrays import compute_permuted_lcp, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    random_text,
    sha256,
    stored,
    collect_retained_docs,
)


def brute_force_repeats(rows, window_size):
    """Yield the document ID, byte length, repeated spans and remaining bytes for each row."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        hash(text[start : start + window_size])
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for start in range(len(text) - window_size + 1):
            if window_counts[hash(text[start : start + window_size])] > 1:
                repeat_mask[start : start + window_size] = True
        spans = (
            np.flatnonzero(np.diff(repeat_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), tuple(map(tuple, spans)), np.frombuffer(
            text, np.uint8
        )[~repeat_mask].tobytes()


@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=12), st.integers(1, 9)),
        max_size=6,
    )
)
@settings(deadline=None, max_examples=300)
def test_induced_sorting_matches_naive_suffix_sort(pattern_counts):
    symbols = [
        symbol for pattern, count in pattern_counts for symbol in pattern * count
    ] + [0]
    text = np.array(symbols, np.uint16)
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    if len(symbols) > 1:
        predecessors, lcp_lengths = compute_permuted_lcp(text, suffix_array)
        prefixes = (
            commonprefix([symbols[start:], symbols[prev_start:]])
            for start, prev_start in enumerate(predecessors)
        )
        assert lcp_lengths.tolist() == list(map(len, prefixes))


def test_report_matches_brute_force_on_edge_cases(spark):
    assert to_multiset(
        repeats.build_repeat_report(documents(spark, EDGE_CASE_DOCS, clashing=True))
    ) == Counter(brute_force_repeats(EDGE_CASE_DOCS, 400))


def test_repeat_must_reach_min_length_within_one_document(spark):
    long, short, split = (
        random_text(seed, 200).encode("ascii", "ignore").decode()[:400]
        for seed in (1, 2, 3)
    )
    rows = enumerate(
        [
            f"<{long}>",
            f"[{long}]",
            f"<{short[1:]}>",
            f"[{short[1:]}]",
            split[:200],
            split[200:],
            split,
        ]
    )
    spans_by_doc = {
        row.doc_id: row.spans
        for row in repeats.build_repeat_report(documents(spark, rows)).collect()
        if row.spans
    }
    assert spans_by_doc == {0: [(1, 401)], 1: [(1, 401)]}


@pytest.mark.parametrize(("width", "crowd"), [(1, 50), (13, 4), (120, 6), (400, 6)])
def test_splitting_skewed_anchors_finds_all_repeats(spark, width, crowd):
    rng = random.Random(width)
    line = random_text(1, 15)
    passage = random_text(2, 75)
    fragments = (
        [line] * 8 + [passage] * 8 + [random_text(seed, 30) for seed in range(3, 9)]
    )
    rows = [
        (n, " ".join([random_text(100 + n, 9), *rng.choices(fragments, k=3), "Z" * n]))
        for n in range(60)
    ]
    assert to_multiset(
        repeats.build_repeat_report(documents(spark, rows), width, crowd)
    ) == Counter(brute_force_repeats(rows, width))


def test_removal_preserves_other_columns_and_utf8_boundaries(spark):
    shared_text = random_text(1, 100)
    rows = [
        (1, f"x é{shared_text}é y"),
        (2, f"z ũ{shared_text}è w"),
        (3, None),
        (4, "alone"),
    ]
    deduplicated_df = repeats.remove_repeats(documents(spark, rows, clashing=True))
    assert collect_retained_docs(deduplicated_df) == Counter(
        [(1, "x  y"), (2, "z  w"), (3, None), (4, "alone")]
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.build_repeat_report(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_archive(spark, sample_archive):
    assert to_multiset(queries.repeated_strings(spark, sample_archive)) == Counter(
        (doc_id, size, size - len(remaining_bytes), len(spans), sha256(remaining_bytes))
        for doc_id, size, spans, remaining_bytes in brute_force_repeats(
            stored(sample_archive), 400
        )
    )

"""Tests of decontamination against a brute-force n-gram matching reference."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import decontamination, queries, queries_sql
from fleetgauge.llm.decontamination import ContaminationSearch
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_matches_sql,
    to_multiset,
    documents,
    random_text,
    collect_retained_docs,
)

# Synthetic benchmark items.
QUESTION = "Which of the twelve blue boxes holds the key to the garden gate?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"Answer: {QUESTION}"),
    (2, "two words"),
    (3, "?!"),
    (4, None),
    (5, "ab ab"),
    (6, "École"),
    (None, random_text(3, 30)),
]
ROWS = [
    *EDGE_CASE_DOCS,
    (30, f"Before. {QUESTION.upper().replace(' ', '_ ')} After."),
    (31, "the twelve blue boxes holds the key to the"),
    (32, "one two"),
    (33, "words three"),
]


def split_words(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(doc_id, text):
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item))
        for item_id, item in BENCHMARK_ITEMS
        if split_words(item)
    ):
        ngram_size = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return doc_id, len(words), len(hit_positions), tuple(sorted(item_ids - {None}))


def benchmark(spark, items=BENCHMARK_ITEMS):
    return documents(spark, items, clashing=True).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("max_broadcast_hashes", [1000, 12])
def test_edge_cases_match_brute_force_for_any_broadcast_limit(
    spark, max_broadcast_hashes
):
    search = ContaminationSearch(
        documents(spark, ROWS),
        benchmark(spark),
        max_broadcast_hashes=max_broadcast_hashes,
    )
    assert to_multiset(
        search.report(), "doc_id", "n_words", "n_hit", "item_ids"
    ) == Counter(brute_force_contamination(*row) for row in ROWS)


def test_removes_contaminated_documents_or_spans(spark):
    search = ContaminationSearch(
        documents(spark, ROWS, clashing=True), benchmark(spark)
    )
    clean_docs = Counter(row for row in ROWS if not brute_force_contamination(*row)[2])
    assert collect_retained_docs(search.drop_documents()) == clean_docs
    redacted = collect_retained_docs(search.remove_spans())
    assert redacted.total() == len(ROWS) and redacted >= clean_docs + Counter(
        [(30, "Before. ? After."), (5, ""), (14, " ")]
    )


def test_verification_rejects_hash_collisions(spark, monkeypatch):
    original_windows = decontamination._windows
    monkeypatch.setattr(
        decontamination,
        "_windows",
        lambda *args: original_windows(*args).withColumn("gram", F.lit(b"other")),
    )
    assert to_multiset(
        ContaminationSearch(
            documents(spark, [(1, QUESTION)]), benchmark(spark)
        ).report(),
        "n_hit",
    ) == {(0,): 1}


def test_empty_inputs_produce_no_matches(spark):
    assert (
        ContaminationSearch(documents(spark, []), benchmark(spark)).report().collect()
        == []
    )
    search = ContaminationSearch(
        documents(spark, [(1, QUESTION)]), benchmark(spark, [])
    )
    assert to_multiset(search.report()) == {(1, 13, 0, (), ()): 1}


def test_report_matches_reference_sql(spark, sample_archive):
    result = queries.benchmark_overlap(spark, sample_archive)
    assert result.filter("contaminated").count() > 0
    assert_matches_sql(result, queries_sql.BENCHMARK_OVERLAP, sample_archive)

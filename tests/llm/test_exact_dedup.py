"""Test exact deduplication against a reference that groups by normalised text."""

import re
from collections import Counter, defaultdict

from fleetgauge.llm import corpus, exact_dedup, queries, queries_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_matches_sql,
    to_multiset,
    documents,
    get_executed_plan,
    random_text,
    sha256,
    collect_retained_docs,
)

ROWS = [
    *EDGE_CASE_DOCS,
    (20, "two \t\r\nwords"),
    (21, "two words "),
    (22, "two words"),
    (23, " "),
    (24, random_text(9, 100) + " a"),
    (25, random_text(9, 100) + " b"),
    (26, random_text(9, 100).replace(" ", "  ") + "\vb"),
]


def groups(rows):
    """Group rows by normalised text, with the row to retain first in each group."""
    rows_by_text = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        rows_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return rows_by_text


def test_groups_edge_case_rows_and_retains_one_per_group(spark):
    assert to_multiset(
        exact_dedup.find_duplicate_groups(documents(spark, ROWS, clashing=True))
    ) == Counter(
        (doc_id, members[0][0], len(members), rank == 0, sha256(normalised_text))
        for normalised_text, members in groups(ROWS).items()
        for rank, (doc_id, _) in enumerate(members)
    )


def test_drop_duplicates_returns_full_rows_when_prefilter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "SIEVE_SLOTS", 16)
    deduplicated_df = exact_dedup.drop_exact_duplicates(
        documents(spark, ROWS, clashing=True)
    )
    assert collect_retained_docs(deduplicated_df) == Counter(
        members[0] for members in groups(ROWS).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_sql_and_reads_unique_texts_only_for_digest(
    spark, sample_archive
):
    result = queries.exact_duplicates(spark, sample_archive)
    assert_matches_sql(result, queries_sql.EXACT_DUPLICATES, sample_archive)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    assert "text:string" not in get_executed_plan(result.drop("text_sha256"))

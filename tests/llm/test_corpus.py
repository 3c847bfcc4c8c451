"""Tests that joining results back to their documents shuffles each text at most once."""

import pytest

from fleetgauge.llm import corpus
from fleetgauge.session import overridden
from tests.llm.corpora import get_executed_plan


@pytest.fixture
def docs(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield spark.createDataFrame(
            [(1, "a"), (1, "a"), (2, None), (None, "c")], "doc_id bigint, text string"
        )


def count_shuffles_by_ref(df):
    return sum(
        "Exchange hashpartitioning" in line and "ref#" in line
        for line in get_executed_plan(df).splitlines()
    )


def test_text_join_shuffles_each_side_once(spark, docs):
    texts = corpus.texts(docs)
    joined = corpus.with_text(
        corpus.Workspace(spark).save(texts.select("ref").distinct()), texts
    )
    assert count_shuffles_by_ref(joined) == 2
    assert sorted(bytes(row.text) for row in joined.collect()) == [b"", b"a", b"c"]


def test_selecting_only_doc_id_prunes_text_hash(docs):
    assert "xxhash64" not in get_executed_plan(corpus.texts(docs).select("ref.doc_id"))

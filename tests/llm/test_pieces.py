"""Test that the prefix-table encoder produces exactly the same token IDs as SentencePiece."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fleetgauge.llm import pieces, queries
from fleetgauge.llm.vocabularies import get_text_piece_ids, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    get_executed_plan,
    sha256,
    stored,
)

MODEL = resolve_tokenizer_path(queries.PIECE_MODEL)
LIBRARY = SentencePieceProcessor(model_file=MODEL)
CODEC = pieces.PieceCodec.load(MODEL)

FRAGMENTS = st.one_of(
    st.sampled_from(list(get_text_piece_ids(LIBRARY))),
    st.text(max_size=4),
    st.builds(
        str.__mul__,
        st.sampled_from([" ", "▁", "=", "-", "a", "\r", "\n", "ab", "*"]),
        st.integers(1, 70),
    ),
)


def encode_texts(texts):
    return CODEC.encode(pa.array(texts, pa.binary())).to_pylist()


@given(st.lists(st.lists(FRAGMENTS, max_size=12).map("".join), max_size=4))
@settings(deadline=None, max_examples=400)
def test_encoding_matches_sentencepiece_for_arbitrary_text(texts):
    assert encode_texts(texts) == [LIBRARY.encode(text) for text in texts]


def test_encoding_matches_sentencepiece_for_space_runs_with_tied_merges():
    texts = [
        prefix + " " * count + suffix
        for count in range(70)
        for prefix in ("", "x")
        for suffix in ("", "the", "\n")
    ]
    assert encode_texts(texts) == LIBRARY.encode(texts)


def test_encoding_matches_sentencepiece_for_invalid_utf8():
    texts = [b"caf\xc3", b"\xff\xfe word \xe2\x96"]
    assert encode_texts(texts) == [LIBRARY.encode(text) for text in texts]


def test_prefix_table_stores_last_token_of_each_prefix():
    word = "internationalisation"
    expected = [
        LIBRARY.encode(word[:length], out_type=str)[-1]
        for length in range(1, len(word) + 1)
    ]
    assert CODEC.last_tokens("▁" + word) == ["", "▁", *expected]


def test_encodes_and_decodes_edge_case_rows(spark):
    result = pieces.encode(
        documents(spark, EDGE_CASE_DOCS, clashing=True), MODEL, with_decoded=True
    )
    encoded_docs = [
        (doc_id, LIBRARY.encode(text or "")) for doc_id, text in EDGE_CASE_DOCS
    ]
    assert to_multiset(result) == Counter(
        (doc_id, tuple(token_ids), LIBRARY.decode(token_ids))
        for doc_id, token_ids in encoded_docs
    )


def test_decoder_round_trips_text_and_handles_null(spark):
    encoded_df = pieces.encode(
        documents(spark, [(1, " a  b\n日本🙂"), (2, "lost"), (3, "c")]), MODEL
    )
    decoded_col = pieces.make_decoder(spark, MODEL)(
        F.when(F.col("doc_id") != 2, F.col("ids"))
    )
    assert dict(encoded_df.select("doc_id", decoded_col).collect()) == {
        1: " a  b\n日本🙂",
        2: "",
        3: "c",
    }


def test_empty_input_returns_no_rows(spark):
    assert pieces.encode(documents(spark, []), MODEL).collect() == []


def test_report_matches_sentencepiece_on_sample_without_shuffle(spark, sample_archive):
    result = queries.piece_round_trip(spark, sample_archive)
    encoded_docs = [
        (doc_id, LIBRARY.encode(text)) for doc_id, text in stored(sample_archive)
    ]
    assert to_multiset(result) == Counter(
        (
            doc_id,
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(LIBRARY.decode(token_ids)),
        )
        for doc_id, token_ids in encoded_docs
    )
    assert "Exchange" not in get_executed_plan(result)

"""Test the forward algorithm against brute-force segmentation, and check accuracy on held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import languages, queries
from fleetgauge.llm.languages import LanguageModel
from fleetgauge.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_DOCS, to_multiset, documents, stored

VOCABULARY = resolve_tokenizer_path(queries.PIECE_MODEL)

# Synthetic training sentences.
LABELLED_ROWS = [
    ("en", "the weather is nice and the children are playing with their friends"),
    ("de", "das Wetter ist schön und die Kinder spielen mit ihren Freunden"),
    ("ja", "今日は天気がいいので日本の子供たちは友達と遊んでいます"),
    ("xx", None),
    ("yy", "123"),
    (None, "ignored"),
]


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def segmentations(suffix, piece_ids):
    if not suffix:
        yield []
    for length in range(1, len(suffix) + 1):
        if suffix[:length] in piece_ids:
            yield from (
                [piece_ids[suffix[:length]], *tail]
                for tail in segmentations(suffix[length:], piece_ids)
            )


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_labelled_df(spark, LABELLED_ROWS), VOCABULARY)


def test_likelihood_equals_sum_over_all_segmentations(model):
    piece_ids = {piece: index for index, piece in enumerate(model.pieces)}
    log_probs = model.log_probabilities.astype(float)
    texts = ["Weather, schön!", "", "天気 the the", "qz"]

    def log_likelihood(word):
        return np.logaddexp.reduce(
            [
                log_probs[path].sum(axis=0)
                for path in segmentations(b" " + word, piece_ids)
            ]
        )

    words_per_text = (
        text.encode().lower().translate(None, b",!").split() for text in texts
    )
    expected = [
        sum(map(log_likelihood, words), np.zeros(3)) for words in words_per_text
    ]
    np.testing.assert_allclose(
        model.text_likelihoods(pa.array(texts, pa.binary())), expected, rtol=1e-5
    )


def test_one_iteration_counts_pieces_over_all_segmentations(spark):
    fitted_model = LanguageModel.fit(
        make_labelled_df(spark, [("en", "then other then")]), VOCABULARY, iterations=1
    )
    piece_ids = {piece: index for index, piece in enumerate(fitted_model.pieces)}
    counts = np.zeros(len(piece_ids))
    for word in (b" then", b" other", b" then"):
        paths = list(segmentations(word, piece_ids))
        weights = [float(len(piece_ids)) ** -len(path) for path in paths]
        for path, weight in zip(paths, weights):
            np.add.at(counts, path, weight / math.fsum(weights))
    expected = (
        1 - languages.SMOOTHING
    ) * counts / counts.sum() + languages.SMOOTHING / len(piece_ids)
    np.testing.assert_allclose(
        np.exp(fitted_model.log_probabilities[:, 0]), expected, rtol=1e-4
    )


def test_predicts_language_only_for_edge_case_rows_with_letters(spark, model):
    rows = [
        *EDGE_CASE_DOCS,
        (30, "THEIR CHILDREN ARE NICE"),
        (31, "die Freunde spielen"),
        (32, "友達と"),
        (33, "🙂 — €"),
    ]
    result = model.predict(
        documents(spark, rows, clashing=True).withColumn("lang", F.lit("de"))
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {row.doc_id for row in result if row.lang_pred == "und"} == {1, 2, 3, 33}
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        for row in result
    )
    assert {(30, "en"), (31, "de"), (32, "ja")} <= {row[:2] for row in result}


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = LanguageModel.fit(
        make_labelled_df(spark, [("b", "same"), ("a", "same")]),
        VOCABULARY,
        iterations=1,
    )
    assert to_multiset(tied_model.predict(documents(spark, [(1, "same")]))) == {
        (1, "a", 0.5): 1
    }


def test_fit_and_predict_handle_empty_input(spark, model):
    assert model.predict(documents(spark, [])).collect() == []
    untrained_model = LanguageModel.fit(make_labelled_df(spark, []), VOCABULARY)
    assert to_multiset(untrained_model.predict(documents(spark, [(1, "text")]))) == {
        (1, "und", 0.0): 1
    }


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        LanguageModel.fit(make_labelled_df(spark, LABELLED_ROWS), VOCABULARY)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded_model = LanguageModel.load(spark, str(tmp_path / "model"))
    assert (loaded_model.languages, loaded_model.pieces) == (
        ["de", "en", "ja"],
        model.pieces,
    )
    np.testing.assert_array_equal(
        loaded_model.log_probabilities, model.log_probabilities
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_archive):
    labels = dict(stored(sample_archive, columns=("doc_id", "lang")))
    result = queries.document_languages(spark, sample_archive).collect()
    assert {row.doc_id: row.held_out for row in result} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in result if row.held_out])
        >= 0.97
    )

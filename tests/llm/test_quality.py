"""Tests for the rule ensemble: tree paths, rule compilation, degenerate labels and held-out accuracy."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fleetgauge.llm import quality, queries
from fleetgauge.llm.quality import RuleEnsemble, TrainingConfig
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    to_multiset,
    documents,
    get_executed_plan,
    random_text,
    stored,
    collect_retained_docs,
)

# Synthetic low-quality documents: all-caps text and a single repeated word.
UPPERCASE_DOCS = [
    (100 + seed, random_text(seed, 30 + seed).upper().replace(" ", "!! "))
    for seed in range(30)
]
REPETITIVE_DOCS = [
    (200 + seed, f"{random_text(seed, 1)} " * (30 + seed)) for seed in range(30)
]
HIGH_QUALITY_DOCS = [
    (300 + seed, random_text(seed, 30 + seed // 2)) for seed in range(60)
]
LABELS = [(doc_id, 0) for doc_id, _ in UPPERCASE_DOCS + REPETITIVE_DOCS] + [
    (doc_id, 1) for doc_id, _ in HIGH_QUALITY_DOCS
]
SMALL_TRAINING_CONFIG = TrainingConfig(trees=8, depth=3)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


def test_statistics_are_computed_over_full_text(spark):
    docs = documents(spark, [(1, "Ab 12, é#.\nAb\nAb")])
    (row,) = quality.with_statistics(docs).select(*quality.STATISTICS).collect()
    assert row == pytest.approx(
        (16, 16 / 5, 5 / 3, 7 / 16, 3 / 16, 2 / 16, 1 / 16, 1 / 5, 1, 3 / 5, 2 / 3)
    )


def test_tree_paths_are_parsed_into_rules_with_merged_bounds():
    debug_string = """  Tree 0 (weight 1.0):
    If (feature 0 <= 9.5)
     If (feature 0 <= 1.0E-4)
      Predict: 0.0
     Else (feature 0 > 1.0E-4)
      Predict: 1.0
    Else (feature 0 > 9.5)
     If (feature 3 <= 0.5)
      Predict: 0.0
"""
    assert set(quality.parse_tree_paths(debug_string)) == {
        (("characters", -math.inf, 9.5),),
        (("characters", -math.inf, 1e-4),),
        (("characters", 1e-4, 9.5),),
        (("characters", 9.5, math.inf),),
        (("characters", 9.5, math.inf), ("letters", -math.inf, 0.5)),
    }


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(1)
    rule_matrix = rng.random((3000, 12)) < np.linspace(0.1, 0.6, 12)
    is_good = rng.random(3000) < 1 / (
        1 + np.exp(3 * rule_matrix[:, 0] - 2 * rule_matrix[:, 5])
    )
    intercept, *weights = quality._fit_logistic_lasso(
        rule_matrix, is_good, TrainingConfig(penalty=0.03)
    )
    residuals = 1 / (1 + np.exp(-intercept - rule_matrix @ weights)) - is_good
    gradient = residuals @ rule_matrix / len(rule_matrix) / rule_matrix.std(axis=0)
    assert np.flatnonzero(weights).tolist() == [0, 5]
    assert (residuals.mean(), gradient[0], gradient[5]) == pytest.approx(
        (0, 0.03, -0.03), abs=1e-6
    )
    assert np.abs(gradient).max() < 0.03 + 1e-6


def test_compiled_rules_match_reference_scores_on_edge_cases(spark):
    docs = documents(
        spark,
        EDGE_CASE_DOCS + UPPERCASE_DOCS + REPETITIVE_DOCS + HIGH_QUALITY_DOCS,
        clashing=True,
    )
    model = RuleEnsemble.fit(
        docs,
        labels(spark, [*LABELS, *LABELS[:9], (None, 0), (4, None), (5, 7), (999, 0)]),
        SMALL_TRAINING_CONFIG,
    )
    assert 0 < len(model.weights) == model.describe().count("\n")
    assert RuleEnsemble.from_json(model.to_json()) == model

    scored_rows = (
        quality.with_statistics(docs.select("doc_id", "text"))
        .withColumn("score", model.column())
        .collect()
    )
    for row in scored_rows:
        matched_rules = (
            rule
            for rule in model.weights
            if all(low < row[name] <= high for name, low, high in rule)
        )
        log_odds = model.intercept + sum(model.weights[rule] for rule in matched_rules)
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))

    scores = {row.doc_id: row.score for row in model.score(docs).collect()}
    assert scores[1] == scores[2]
    retained_docs = collect_retained_docs(model.keep_good(docs))
    assert set(retained_docs) >= set(HIGH_QUALITY_DOCS) and not set(
        retained_docs
    ) & set(UPPERCASE_DOCS + REPETITIVE_DOCS)


def test_model_fit_on_capped_sample_is_independent_of_partitioning(spark):
    docs = documents(spark, UPPERCASE_DOCS + REPETITIVE_DOCS + HIGH_QUALITY_DOCS)
    config = TrainingConfig(max_examples=50, trees=4, depth=2)
    first, second = (
        RuleEnsemble.fit(
            docs.repartition(num_partitions), labels(spark, LABELS), config
        )
        for num_partitions in (1, 7)
    )
    assert first == second


@pytest.mark.parametrize(
    ("known", "score"),
    [
        ([], 1.0),
        ([(4, 1)], 1.0),
        ([(4, 0)], 0.0),
        ([(1, 0), (2, 1)], 0.5),
        ([(4, 0), (4, 1)], 0.5),
    ],
)
def test_degenerate_labels_produce_constant_score(spark, known, score):
    docs = documents(spark, EDGE_CASE_DOCS[:6])
    assert to_multiset(
        RuleEnsemble.fit(docs, labels(spark, known), SMALL_TRAINING_CONFIG).score(docs),
        "score",
    ) == Counter({(score,): 6})


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert RuleEnsemble.fit(docs, labels(spark, LABELS)).score(docs).collect() == []


def test_held_out_accuracy_meets_threshold_on_sample_archive(spark, sample_archive):
    true_labels = dict(stored(sample_archive, "labels", ("doc_id", "quality")))
    scores_df = queries.quality_scores(spark, sample_archive)
    held_out_rows = [
        row for row in scores_df.collect() if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= 0.97
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scores_df))

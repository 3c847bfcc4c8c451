"""A rule-based quality classifier over text statistics.

A random forest of shallow trees is trained on labelled documents. Every root-to-node path is a candidate
rule, such as ``symbols > 0.08 and distinct_words <= 0.4``. Lasso logistic regression fits the rule weights and
shrinks most of them to zero. The remaining rules are compiled into one column expression, so scoring needs no
Python UDF, broadcast or shuffle. See Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008).

Scores depend only on ``text``. Null text is treated as empty, and all its statistics are zero.
"""

import json
import math
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.corpus import Workspace, text_or_empty
from fleetgauge.operators.rows import with_computed

QUALITY_THRESHOLD = 0.7

STATISTICS = (
    "characters",
    "word_length",
    "line_length",
    "letters",
    "capitals",
    "digits",
    "symbols",
    "sentence_ends",
    "short_words",
    "distinct_words",
    "distinct_lines",
)

# (statistic, low, high), representing the predicate ``low < statistic <= high``.
Condition = tuple[str, float, float]
Rule = tuple[Condition, ...]

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Labelled documents are downsampled to ``max_examples`` by a hash of the id."""

    max_examples: int = 20_000
    trees: int = 24
    depth: int = 4
    penalty: float = 0.002
    steps: int = 1000
    seed: int = 1


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds of high quality are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "RuleEnsemble":
        """Train on ``labels`` (``doc_id``, ``quality``), ignoring unmatched labels and values other than 0 and 1.

        Duplicate rows count once. With no negative examples every text scores 1; with only negative examples, 0.
        """
        with Workspace(docs.sparkSession) as workspace:
            examples = workspace.save(
                _sample_training_examples(docs, labels, config.max_examples)
            )
            sample = (
                examples.toArrow()
                .sort_by([(name, "ascending") for name in examples.columns])
                .to_pandas()
            )
            if sample.label.nunique() < 2:
                return cls(math.inf if sample.label.all() else -math.inf, {})
            rules = _generate_candidate_rules(examples, config)
        intercept, *weights = _fit_logistic_lasso(
            _evaluate_rules(sample, rules), sample.label.to_numpy(bool), config
        ).tolist()
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def column(self) -> Column:
        """Return the probability that a text is high quality. Requires the columns added by ``with_statistics``."""
        terms = (
            F.when(F.expr(_sql(rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row."""
        stats_df = with_statistics(docs.select("doc_id", "text"))
        return stats_df.select("doc_id", self.column().alias("score"))

    def keep_good(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least ``threshold``."""
        stats_df = with_statistics(docs.select(F.struct("*").alias("row"), "text"))
        return stats_df.where(self.column() >= threshold).select("row.*")

    def describe(self) -> str:
        """Format the model as the intercept followed by one line per rule, in descending order of absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            [
                f"{self.intercept:+.3f} always",
                *(f"{weight:+.3f} {_sql(rule)}" for rule, weight in ranked),
            ]
        )

    def to_json(self) -> str:
        """Serialise the model to JSON."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialise a model from the output of ``to_json``."""
        data = json.loads(text)
        return cls(
            data["intercept"],
            {tuple(map(tuple, rule)): weight for rule, weight in data["rules"]},
        )


def with_statistics(df: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns, computed over the full ``text``. All but the first three are relative frequencies."""

    def split_text(separator: str) -> Column:
        return F.array_remove(F.split(text_or_empty(), separator), "")

    def count_chars(char_class: str) -> Column:
        return F.col("_size") - F.length(
            F.regexp_replace(text_or_empty(), f"[{char_class}]+", "")
        )

    def ratio(count: Column, total: Column) -> Column:
        return count / F.greatest(total, F.lit(1))

    split_df = with_computed(
        df,
        _size=F.length(text_or_empty()),
        _words=split_text(r"\s"),
        _lines=split_text("\n"),
    )
    n_chars = F.col("_size")
    n_words = F.size("_words")
    n_lines = F.size("_lines")
    return with_computed(
        split_df,
        characters=n_chars.cast("double"),
        word_length=ratio(n_chars, n_words),
        line_length=ratio(n_words, n_lines),
        letters=ratio(count_chars(r"\p{L}\p{M}"), n_chars),
        capitals=ratio(count_chars(r"\p{Lu}"), n_chars),
        digits=ratio(count_chars(r"\p{N}"), n_chars),
        symbols=ratio(count_chars(r"\p{P}\p{S}&&[^.,]"), n_chars),
        sentence_ends=ratio(count_chars(".!?。"), n_words),
        short_words=ratio(
            F.size(F.filter("_words", lambda word: F.length(word).isin(2, 3))), n_words
        ),
        distinct_words=ratio(F.size(F.array_distinct("_words")), n_words),
        distinct_lines=ratio(F.size(F.array_distinct("_lines")), n_lines),
    ).drop("_size", "_words", "_lines")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return ``label`` and statistics for at most ``limit`` documents. Only the sampled labels are broadcast."""
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id", "label"]
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .distinct()
        .orderBy(*sort_keys)
        .limit(limit)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    stats_df = (
        with_statistics(labelled_docs).select("doc_id", "label", *STATISTICS).distinct()
    )
    return stats_df.orderBy(*sort_keys, *STATISTICS).limit(limit).drop("doc_id")


def _generate_candidate_rules(
    examples: DataFrame, config: TrainingConfig
) -> list[Rule]:
    """Train a random forest and return its distinct decision paths as rules."""
    # A single sorted partition makes the forest independent of input partitioning. The sample size is bounded.
    sorted_examples = examples.coalesce(1).sortWithinPartitions(*examples.columns)
    features_df = sorted_examples.select(
        "label", array_to_vector(F.array(*STATISTICS)).alias("features")
    )
    forest = RandomForestClassifier(
        numTrees=config.trees, maxDepth=config.depth, maxBins=128, seed=config.seed
    )
    return parse_tree_paths(forest.fit(features_df).toDebugString)


def _evaluate_rules(sample: pd.DataFrame, rules: list[Rule]) -> np.ndarray:
    """Return a boolean matrix of rule matches, with one row per example and one column per rule."""
    matches = np.ones((len(sample), len(rules)), bool)
    for rule_index, rule in enumerate(rules):
        for name, low, high in rule:
            matches[:, rule_index] &= sample[name].between(low, high, inclusive="right")
    return matches


def _fit_logistic_lasso(
    matches: np.ndarray, labels: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Fit a lasso logistic regression by accelerated proximal gradient descent and return the intercept and weights.

    Examples with the same label and matches collapse into one weighted row to keep the matrix small. Features are standardised.
    """
    packed, counts = np.unique(
        np.packbits(np.column_stack([labels, matches]), axis=1),
        axis=0,
        return_counts=True,
    )
    patterns = np.unpackbits(packed, axis=1, count=matches.shape[1] + 1)
    sample_weights = counts / len(matches)
    means = matches.mean(axis=0)
    scales = np.sqrt(np.maximum(means * (1 - means), 1 / len(matches)))
    design = np.column_stack(
        [np.ones(len(patterns)), (patterns[:, 1:] - means) / scales]
    )

    step_size = 4 / np.linalg.eigvalsh(design.T * sample_weights @ design)[-1]
    shrinkage = step_size * config.penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(config.steps):
        probabilities = (1 + np.tanh(design @ lookahead / 2)) / 2
        updated = (
            lookahead
            - step_size * (sample_weights * (probabilities - patterns[:, 0])) @ design
        )
        weights, previous = updated - np.clip(updated, -shrinkage, shrinkage), weights
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return np.append(weights[0] - weights[1:] @ (means / scales), weights[1:] / scales)


def parse_tree_paths(debug_string: str) -> list[Rule]:
    """Parse Spark's ``toDebugString`` output into the distinct rules of its branches. Indentation gives the depth."""
    rules, path = set(), []
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        bounds = (
            (-math.inf, float(threshold))
            if comparison == "<="
            else (float(threshold), math.inf)
        )
        path = [node for node in path if node[0] < len(indent)] + [
            (len(indent), STATISTICS[int(feature)], *bounds)
        ]
        feature_bounds = {}
        for _, name, low, high in path:
            current_low, current_high = feature_bounds.get(name, (low, high))
            feature_bounds[name] = max(low, current_low), min(high, current_high)
        rules.add(
            tuple((name, *feature_bounds[name]) for name in sorted(feature_bounds))
        )
    return sorted(rules)


def _sql(rule: Rule) -> str:
    bounds = (
        (name, op, bound)
        for name, low, high in rule
        for op, bound in ((">", low), ("<=", high))
    )
    return " and ".join(
        f"{name} {op} {bound!r}D" for name, op, bound in bounds if math.isfinite(bound)
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced expression tree, because Spark is slow to plan a long chain of additions."""
    middle = len(terms) // 2
    return (
        _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
        if middle
        else terms[0]
    )

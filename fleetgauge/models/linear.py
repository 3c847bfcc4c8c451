"""Linear models fitted with MLlib and scored with a native column expression."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.storage.folders import Folder, format_sequence_number

# Partial sums are merged in nondeterministic order. Round the weights so that reruns produce the same model.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, features: Sequence[str]
    ) -> "LinearModel":
        """Fit an MLlib linear estimator to the feature columns and the ``label`` of ``train_df``."""
        fitted = estimator.fit(
            VectorAssembler(inputCols=list(features), outputCol="features").transform(
                train_df
            )
        )
        weights = {
            name: round(float(weight), _DECIMALS)
            for name, weight in zip(features, fitted.coefficients)
        }
        return cls(round(fitted.intercept, _DECIMALS), weights)

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        return sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to ``location`` as a new version, preserving earlier versions."""
        model_dir = Folder(spark, location)
        while not model_dir.publish_text(
            format_sequence_number(model_dir.last_number() + 1),
            "model.json",
            json.dumps(asdict(self)),
        ):
            continue

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LinearModel":
        """Load the latest model version from ``location``."""
        model_dir = Folder(spark, location)
        if not (version := model_dir.last_number()):
            raise FileNotFoundError(f"no model at {location}")
        return cls(
            **json.loads(
                model_dir.read_text(f"{format_sequence_number(version)}/model.json")
            )
        )

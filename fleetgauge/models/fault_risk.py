"""Predict a card's near-term fault probability with logistic regression on current and past temperatures."""

import math
from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, instant
from fleetgauge.models.linear import LinearModel
from fleetgauge.models.minutes import (
    VALID_TEMP_RANGE,
    card_minute_window,
    aggregate_card_minutes,
    minute_range_window,
)
from fleetgauge.schema import MetricNames

HORIZON_MINUTES = 10
FEATURES = ("warmth", "excess", "recent_warmth", "recent_excess", "usual_excess")

# Temperatures above this threshold count as excess. Features are offsets from it, in tens of degrees.
_HIGH_TEMP_THRESHOLD = 65.0


def examples(readings_df: DataFrame, metrics: MetricNames = MetricNames()) -> DataFrame:
    """Build one example per card-minute with a temperature: features up to that minute and the ``faulted`` label."""
    min_temp, max_temp = VALID_TEMP_RANGE
    clamped_temp = F.greatest(F.least("mean_temp", F.lit(max_temp)), F.lit(min_temp))
    scaled_temp = (
        F.coalesce(
            F.last("temp", ignorenulls=True).over(card_minute_window()), clamped_temp
        )
        - _HIGH_TEMP_THRESHOLD
    ) / 10
    lookback_window = minute_range_window(-HORIZON_MINUTES, 0)
    return (
        aggregate_card_minutes(readings_df, metrics)
        .withColumn(
            "faulted",
            F.coalesce(
                F.sum("faults").over(minute_range_window(1, HORIZON_MINUTES)), F.lit(0)
            )
            > 0,
        )
        .filter(F.col("mean_temp").isNotNull())
        .withColumn("warmth", scaled_temp)
        .withColumn("excess", F.greatest("warmth", F.lit(0.0)))
        .withColumns(
            {
                "recent_warmth": F.avg("warmth").over(lookback_window),
                "recent_excess": F.max("excess").over(lookback_window),
                "usual_excess": F.avg("excess").over(card_minute_window()),
            }
        )
        .select("uuid", "minute", "mean_temp", "faulted", *FEATURES)
    )


def train(examples_df: DataFrame, cutoff: datetime) -> LinearModel:
    """Train on the examples whose label window closed before ``cutoff``.

    If either class is missing, return an intercept-only model that predicts the smoothed fault rate.
    """
    train_df = examples_df.filter(
        F.col("minute") <= instant(cutoff - (HORIZON_MINUTES + 1) * MINUTE)
    )
    positive_count, negative_count = train_df.agg(
        F.count_if("faulted"), F.count_if(~F.col("faulted"))
    ).first()
    if not positive_count or not negative_count:
        return LinearModel(math.log((positive_count + 1) / (negative_count + 1)))
    estimator = GeneralizedLinearRegression(
        family="binomial", regParam=0.01, maxIter=10, tol=1e-3
    )
    return LinearModel.fit(
        estimator,
        train_df.withColumn("label", F.col("faulted").cast("double")),
        FEATURES,
    )


def with_risk(examples_df: DataFrame, model: LinearModel) -> DataFrame:
    """Replace the feature columns from ``examples`` with ``risk``, the probability of a fault within the horizon."""
    return examples_df.withColumn("risk", 1 / (1 + F.exp(-model.score()))).drop(
        *FEATURES
    )

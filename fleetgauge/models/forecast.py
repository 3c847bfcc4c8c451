"""Forecast a GPU's next temperature by linear regression of the change on recent temperature and utilisation."""

import math
from datetime import datetime

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, instant, micros, micros_between
from fleetgauge.models.linear import LinearModel
from fleetgauge.models.minutes import (
    card_minute_window,
    aggregate_card_minutes,
    minute_range_window,
)
from fleetgauge.schema import MetricNames

LOOKBACK_MINUTES = 5
FEATURES = (
    "temp",
    "util",
    "temp_vs_recent",
    "util_vs_recent",
    "temp_vs_usual",
    "util_vs_usual",
    "util_step",
)


def build_observations(
    readings: DataFrame, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Build features per GPU and observed minute, without lookahead. ``previous`` is that minute's temperature."""
    temp, util = F.col("temp"), F.col("util")
    lookback_window = minute_range_window(-LOOKBACK_MINUTES, 0)
    filled_util = F.coalesce(
        F.last("util", ignorenulls=True).over(card_minute_window()), F.lit(50.0)
    )
    return (
        aggregate_card_minutes(readings, metrics)
        .withColumn("util", filled_util)
        .filter(temp.isNotNull())
        .withColumns(
            {
                "temp_vs_recent": temp - F.avg(temp).over(lookback_window),
                "util_vs_recent": util - F.avg(util).over(lookback_window),
                "temp_vs_usual": temp - F.avg(temp).over(card_minute_window()),
                "util_vs_usual": util - F.avg(util).over(card_minute_window()),
                "util_step": util
                - F.coalesce(F.lag(util).over(card_minute_window()), util),
            }
        )
        .select("uuid", "minute", temp.alias("previous"), *FEATURES)
    )


def examples(readings: DataFrame, metrics: MetricNames = MetricNames()) -> DataFrame:
    """Pair each minute's ``actual`` temperature with the previous observation's features, if within the lookback."""
    return (
        build_observations(readings, metrics)
        .withColumn(
            "next", F.lead(F.struct("minute", "temp")).over(card_minute_window())
        )
        .filter(
            micros_between("minute", "next.minute") <= micros(LOOKBACK_MINUTES * MINUTE)
        )
        .select(
            "uuid",
            "next.minute",
            F.col("next.temp").alias("actual"),
            "previous",
            *FEATURES
        )
    )


def train(all_examples: DataFrame, cutoff: datetime) -> LinearModel:
    """Train on the minutes that ended by ``cutoff``. With no training data, the model predicts no change."""
    temp_change = F.col("actual") - F.col("previous")
    train_df = all_examples.filter(
        F.col("minute") <= instant(cutoff - MINUTE)
    ).withColumn("label", temp_change)
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    # MLlib rejects a constant label, for which an intercept-only model is an exact fit.
    if min_label is None or math.isclose(min_label, max_label, rel_tol=1e-6):
        return LinearModel(min_label or 0.0)
    return LinearModel.fit(
        GeneralizedLinearRegression(regParam=0.001), train_df, FEATURES
    )


def with_forecast(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Replace the feature columns with ``forecast``, the predicted temperature following ``previous``."""
    return features_df.withColumn("forecast", F.col("previous") + model.score()).drop(
        *FEATURES
    )

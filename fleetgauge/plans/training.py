"""Jobs that train a model on readings before a cutoff, save it, and score the holdout set from the cutoff onward."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import instant
from fleetgauge.models import fault_risk, forecast
from fleetgauge.models.linear import LinearModel
from fleetgauge.operators.rows import keep_first
from fleetgauge.schema import MetricNames
from fleetgauge.session import checkpointed


def train_fault_risk(
    readings: DataFrame,
    cut: datetime,
    model_location: str,
    metrics: MetricNames = MetricNames(),
) -> DataFrame:
    """Train and save a fault model, and return its holdout risk scores alongside the actual labels."""
    examples = checkpointed(fault_risk.examples(readings, metrics))
    model = fault_risk.train(examples, cut)
    model.save(readings.sparkSession, model_location)
    return fault_risk.with_risk(examples.filter(F.col("minute") >= instant(cut)), model)


def train_forecast(
    readings: DataFrame,
    cut: datetime,
    model_location: str,
    metrics: MetricNames = MetricNames(),
) -> DataFrame:
    """Train and save a temperature model, and return its holdout forecasts alongside the actual values."""
    examples = checkpointed(forecast.examples(readings, metrics))
    model = forecast.train(examples, cut)
    model.save(readings.sparkSession, model_location)
    return forecast.with_forecast(
        examples.filter(F.col("minute") >= instant(cut)), model
    )


def score_fault_risk(
    readings: DataFrame, model_location: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Predict each GPU's fault risk as of its latest minute, using a saved model."""
    model = LinearModel.load(readings.sparkSession, model_location)
    return fault_risk.with_risk(
        _latest_per_gpu(fault_risk.examples(readings, metrics)), model
    ).drop("faulted")


def score_forecast(
    readings: DataFrame, model_location: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Forecast each GPU's next temperature as of its latest minute, using a saved model."""
    model = LinearModel.load(readings.sparkSession, model_location)
    return forecast.with_forecast(
        _latest_per_gpu(forecast.build_observations(readings, metrics)), model
    )


def _latest_per_gpu(features_df: DataFrame) -> DataFrame:
    return keep_first(features_df, ["uuid"], [F.desc("minute")])

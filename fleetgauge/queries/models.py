"""Machine learning models trained on the archived readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import anomalies, clusters, power
from fleetgauge.plans import training
from fleetgauge.queries import TRAINING_CUTOFF
from fleetgauge.schema import MetricNames
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.archive import read_table


def power_model(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Fit a linear regression per GPU model to estimate idle power and watts per percentage point of utilisation."""
    return power.fit_power_regressions(
        read_table(spark, archive, "gpu_metrics"), metrics
    )


def usage_clusters(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Cluster GPUs into four groups by usage profile."""
    return clusters.usage_clusters(read_table(spark, archive, "gpu_metrics"), metrics)


def fault_risk(
    spark: SparkSession,
    archive: str,
    cut: datetime = TRAINING_CUTOFF,
    metrics: MetricNames = MetricNames(),
) -> DataFrame:
    """Train and save a model that predicts faults within ten minutes, then score each minute from ``cut`` onward."""
    readings = read_table(spark, archive, "gpu_metrics")
    return training.train_fault_risk(
        readings, cut, new_scratch_path(spark, "model"), metrics
    )


def temperature_forecast(
    spark: SparkSession,
    archive: str,
    cut: datetime = TRAINING_CUTOFF,
    metrics: MetricNames = MetricNames(),
) -> DataFrame:
    """Train and save a one-step-ahead GPU temperature model, then forecast each minute from ``cut`` onward."""
    readings = read_table(spark, archive, "gpu_metrics")
    return training.train_forecast(
        readings, cut, new_scratch_path(spark, "model"), metrics
    )


def gpu_anomaly_scores(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Rank all GPUs by their deviation from healthy GPUs of the same model."""
    return anomalies.compute_anomaly_scores(
        read_table(spark, archive, "gpu_metrics"), metrics
    )

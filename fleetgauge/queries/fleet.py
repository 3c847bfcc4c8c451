"""GPU fleet reports built from the archived readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import baselines, inventory, summaries, timelines
from fleetgauge.plans.cardinality import update_cardinality
from fleetgauge.queries import REPORT_TIME
from fleetgauge.schema import MetricNames
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.archive import read_table


def _readings(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "gpu_metrics")


def silent_gpus(
    spark: SparkSession, archive: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find GPUs that have stopped reporting and flag whether their host is still active."""
    return inventory.find_inactive_gpus(_readings(spark, archive), now)


def gpu_placement_history(spark: SparkSession, archive: str) -> DataFrame:
    """Return each GPU's host and slot history with validity intervals."""
    return inventory.placement_history(_readings(spark, archive))


def slot_sharing_groups(spark: SparkSession, archive: str) -> DataFrame:
    """Find connected components of GPUs that shared slots through moves or replacements."""
    return inventory.slot_sharing_groups(_readings(spark, archive))


def noisy_gpus(spark: SparkSession, archive: str) -> DataFrame:
    """Find GPUs that account for a disproportionate share of the stored readings."""
    return inventory.find_noisy_gpus(_readings(spark, archive))


def fleet_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate each metric by host and model, with model-level and fleet-level rollups."""
    return summaries.fleet_summary(_readings(spark, archive))


def metric_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median and tail quantiles per metric and model, for setting alert thresholds."""
    return summaries.metric_quantiles(_readings(spark, archive))


def label_usage(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Compute the GPU count and utilisation per label value, such as a namespace."""
    return summaries.label_usage(_readings(spark, archive), metrics)


def series_cardinality(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate daily and cumulative GPU and series cardinality from persisted daily sketches."""
    return update_cardinality(
        _readings(spark, archive), new_scratch_path(spark, "sketches")
    )


def reporting_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Find gaps longer than five minutes between each GPU's consecutive readings."""
    return timelines.find_reporting_gaps(_readings(spark, archive))


def overheat_episodes(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Find periods when a GPU stayed at or above 80 degrees for at least three consecutive readings."""
    return timelines.threshold_episodes(_readings(spark, archive), metrics.core_temp)


def idle_time(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Compute time-weighted utilisation and idle time per GPU and day."""
    return timelines.idle_time(_readings(spark, archive), metrics)


def namespace_chargeback(
    spark: SparkSession,
    archive: str,
    label: str = "namespace",
    metrics: MetricNames = MetricNames(),
) -> DataFrame:
    """Compute GPU hours and energy consumption per namespace (or other label value), model and day."""
    return timelines.chargeback(_readings(spark, archive), label, metrics)


def top_energy_gpus(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Return each day's top ten GPUs by energy consumption."""
    return timelines.rank_gpus_by_energy(_readings(spark, archive), metrics)


def minute_matrix(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Resample each GPU's utilisation, temperature and power to one-minute intervals, forward-filling short gaps."""
    return timelines.minute_matrix(_readings(spark, archive), metrics)


def fault_context(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Enrich each fault with temperature and power readings from the preceding hour."""
    return baselines.fault_context(_readings(spark, archive), metrics)


def rolling_outliers(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Find temperature and power outliers relative to each GPU's trailing one-hour window."""
    return baselines.rolling_outliers(
        _readings(spark, archive), (metrics.core_temp, metrics.power_draw)
    )


def clipped_baselines(
    spark: SparkSession, archive: str, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Compute the mean and standard deviation per GPU and gauge, sigma-clipped to exclude sensor glitches."""
    return baselines.compute_clipped_baselines(
        _readings(spark, archive), metrics=metrics
    )

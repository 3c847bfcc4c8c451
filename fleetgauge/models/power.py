"""Regression of power draw on utilisation, for power budgeting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.samples import minute_means
from fleetgauge.schema import MetricNames

_MIN_RANGE = 1e-6


def fit_power_regressions(
    readings: DataFrame, metrics: MetricNames = MetricNames()
) -> DataFrame:
    """Fit a least-squares regression of power on utilisation per GPU model, using each GPU's per-minute means.

    All models are fitted in a single aggregation. A statistic is null if the data varies too little to estimate it.
    """

    def has_variation(metric: str) -> Column:
        return F.max(metric) - F.min(metric) >= _MIN_RANGE

    examples = minute_means(
        readings,
        ("uuid", "model_name"),
        util=metrics.core_util,
        watts=metrics.power_draw,
    )
    return (
        examples.dropna()
        .groupBy("model_name")
        .agg(
            F.count("*").alias("examples"),
            F.when(has_variation("util"), F.regr_intercept("watts", "util")).alias(
                "idle_watts"
            ),
            F.when(has_variation("util"), F.regr_slope("watts", "util")).alias(
                "watts_per_pct"
            ),
            F.when(
                has_variation("util") & has_variation("watts"),
                F.regr_r2("watts", "util"),
            ).alias("r2"),
        )
    )

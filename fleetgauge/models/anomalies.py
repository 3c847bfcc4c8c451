"""Detect cards that deviate from other cards of the same model, for example because of poor cooling.

Every metric in the readings is compared, with the energy counter converted to a rate. The exceptions are the
fault code and core utilisation, which measures load: busy cards are expected to run hotter, so cards are
compared at equal load. A model's baseline is the median across its cards for each metric and utilisation
band, and the normal spread around it is estimated from the same cards. Using medians throughout makes the
baseline robust to sensor glitches, unhealthy cards and cards that report very frequently.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.defaults import QUANTILE_ACCURACY
from fleetgauge.functions.numbers import counter_increase
from fleetgauge.functions.times import MINUTE, floor_to, seconds_between
from fleetgauge.models.minutes import VALID_UTIL_RANGE
from fleetgauge.operators.ordered import with_position
from fleetgauge.operators.rows import join_skewed
from fleetgauge.operators.samples import finite_readings, value_of
from fleetgauge.schema import MetricNames
from fleetgauge.session import checkpointed

BAND_WIDTH = 10
# Band for minutes with missing or out-of-range utilisation.
UNKNOWN_LOAD = -1
# With only two cards, there is no way to tell which is the outlier.
MIN_PEERS = 3
# Minimum spread as a fraction of a metric's magnitude, for when all peers report the same value.
SENSOR_PRECISION = 0.02

# Minutes of history at which a card's drift gets a weight of 0.5.
_HALF_WEIGHT_MINUTES = 5
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SD = 1.4826
# 90% of a normal distribution lies within this many standard deviations of the mean.
_Z_SCORE_90 = 1.645


def _approx_median(value: Column | str) -> Column:
    return F.percentile_approx(value, 0.5, QUANTILE_ACCURACY)


def summarise_cards(readings_df: DataFrame, metrics: MetricNames) -> DataFrame:
    """Return each card's most frequent non-empty model name and its fault count."""
    model_counts_df = readings_df.groupBy("uuid", "model_name").agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("metric_name") == metrics.fault_code).alias("faults"),
    )
    most_common_model = F.max_by(
        "model_name", F.struct(F.col("model_name") != "", "readings", "model_name")
    )
    return model_counts_df.groupBy("uuid").agg(
        most_common_model.alias("model_name"), F.sum("faults").alias("faults")
    )


def build_card_profiles(readings_df: DataFrame, metrics: MetricNames) -> DataFrame:
    """Compute the median ``level`` per card, metric and utilisation band. Idle minutes have their own band.

    Readings are first aggregated by minute, so window sizes do not grow with a card's reporting frequency.
    """
    minutes_df = (
        finite_readings(readings_df)
        .filter(F.col("metric_name") != metrics.fault_code)
        .groupBy("uuid", "metric_name", floor_to("ts", MINUTE).alias("minute"))
        .agg(
            F.avg("value").alias("value"),
            F.max("value").alias("total"),
            F.max("ts").alias("ts"),
        )
    )
    series_window = Window.partitionBy("uuid", "metric_name").orderBy("minute")
    increase = counter_increase(F.col("total"), F.lag("total").over(series_window))
    rate = increase / seconds_between(F.lag("ts").over(series_window), "ts")
    load = F.max(value_of(metrics.core_util)).over(Window.partitionBy("uuid", "minute"))
    return (
        minutes_df.repartition("uuid")
        .withColumn(
            "band",
            F.when(
                load.between(*VALID_UTIL_RANGE), F.ceil(load / BAND_WIDTH)
            ).otherwise(UNKNOWN_LOAD),
        )
        .withColumn(
            "value",
            F.when(F.col("metric_name") == metrics.energy_total, rate).otherwise(
                F.col("value")
            ),
        )
        .filter(
            F.col("value").isNotNull() & (F.col("metric_name") != metrics.core_util)
        )
        .groupBy("uuid", "metric_name", "band")
        .agg(_approx_median("value").alias("level"), F.count("*").alias("minutes"))
    )


def compute_anomaly_scores(
    readings_df: DataFrame, metrics: MetricNames = MetricNames(), threshold: float = 3.0
) -> DataFrame:
    """Rank all cards by how far they drift from their peers.

    ``score`` is the largest drift of any metric in robust standard deviations; ``metric_name`` and ``drift``
    give that metric and its drift in the original units. Cards that cannot be compared rank last, with a null
    score and a reason in ``unscored``: ``no_readings`` (no comparable metric) or ``no_peers`` (at any of its loads).
    """
    cards_df = checkpointed(summarise_cards(readings_df, metrics))
    profiles_df = checkpointed(
        build_card_profiles(readings_df, metrics).join(cards_df.drop("faults"), "uuid")
    )
    peer_keys = ["model_name", "metric_name", "band"]
    baselines_df = (
        profiles_df.groupBy(*peer_keys)
        .agg(_approx_median("level").alias("healthy"), F.count("*").alias("peers"))
        .filter(F.col("peers") >= MIN_PEERS)
    )

    def time_weighted_avg(value: Column) -> Column:
        return F.sum(value * F.col("minutes")) / F.sum("minutes")

    drifts_df = checkpointed(
        join_skewed(profiles_df, baselines_df, peer_keys)
        .groupBy("uuid", "model_name", "metric_name")
        .agg(
            time_weighted_avg(F.col("level") - F.col("healthy")).alias("drift"),
            time_weighted_avg(F.greatest(F.abs("level"), F.abs("healthy"))).alias(
                "magnitude"
            ),
            F.sum("minutes").alias("minutes"),
        )
    )
    history_weight = F.col("minutes") / (F.col("minutes") + _HALF_WEIGHT_MINUTES)
    score = F.round(history_weight * F.col("deviations"), 6).alias("score")
    max_scores_df = (
        _with_robust_z_scores(drifts_df)
        .groupBy("uuid")
        .agg(F.max(F.struct(score, "metric_name", "drift", "minutes")).alias("worst"))
        .select("uuid", "worst.*")
    )
    profiled_df = profiles_df.select(
        "uuid", F.lit("no_peers").alias("unscored")
    ).distinct()
    scored_df = (
        cards_df.join(max_scores_df, "uuid", "left")
        .join(profiled_df, "uuid", "left")
        .fillna(0, ["minutes"])
    )
    is_anomalous = F.coalesce(F.col("score") > threshold, F.lit(False)).alias(
        "anomalous"
    )
    unscored_reason = F.when(
        F.isnull("score"), F.coalesce("unscored", F.lit("no_readings"))
    ).alias("unscored")
    return with_position(scored_df, [F.desc("score"), "uuid"], "rank").select(
        "rank",
        "uuid",
        "model_name",
        "score",
        is_anomalous,
        "metric_name",
        "drift",
        "minutes",
        "faults",
        unscored_reason,
    )


def _with_robust_z_scores(drifts_df: DataFrame) -> DataFrame:
    """Add ``deviations``: the absolute drift divided by the robust spread for its model and metric.

    If over 10% of the fleet deviates widely, as with memory usage, the metric reflects the workload more than
    the card. Its scores are then scaled down so their 90th percentile matches that of a normal distribution.
    The maximum is excluded from that percentile so that an outlier cannot mask itself in a small fleet.
    """
    group_keys = ["model_name", "metric_name"]
    deviations = F.col("deviations")
    spread = F.greatest(
        _MAD_TO_SD * _approx_median(F.abs("drift")),
        SENSOR_PRECISION * _approx_median("magnitude"),
    )
    spreads_df = drifts_df.groupBy(*group_keys).agg(spread.alias("spread"))
    z_score = F.try_divide(
        F.abs("drift"), F.greatest("spread", SENSOR_PRECISION * F.col("magnitude"))
    )
    scaled_df = checkpointed(
        join_skewed(drifts_df, spreads_df, group_keys).withColumn(
            "deviations", F.coalesce(z_score, F.lit(0.0))
        )
    )

    max_deviations_df = scaled_df.groupBy("metric_name").agg(
        F.max(deviations).alias("farthest")
    )
    trimmed_deviations = F.when(deviations < F.col("farthest"), deviations)
    tail_factor = F.greatest(
        F.percentile_approx(trimmed_deviations, 0.9, QUANTILE_ACCURACY) / _Z_SCORE_90,
        F.lit(1.0),
    )
    tail_factors_df = (
        join_skewed(scaled_df, max_deviations_df, ["metric_name"])
        .groupBy("metric_name")
        .agg(tail_factor.alias("widening"))
    )
    return join_skewed(scaled_df, tail_factors_df, ["metric_name"]).withColumn(
        "deviations", deviations / F.col("widening")
    )

"""Per-GPU baselines, outlier detection and the readings preceding a fault."""

import math
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite, merge_moments
from fleetgauge.functions.times import HOUR, floor_to, shift_timestamp
from fleetgauge.operators.rows import join_skewed, with_computed
from fleetgauge.operators.samples import finite_readings, value_of
from fleetgauge.operators.trailing import Over, with_trailing_aggregate
from fleetgauge.schema import STORE_KEY, MetricNames
from fleetgauge.session import checkpointed

SERIES_KEY = ["uuid", "metric_name"]


def rolling_outliers(
    readings: DataFrame,
    metrics: tuple[str, ...] = (MetricNames.core_temp, MetricNames.power_draw),
    lookback: timedelta = HOUR,
    sigmas: float = 4.0,
    min_count: int = 5,
    min_sd: float = 0.001,
) -> DataFrame:
    """Return readings more than ``sigmas`` standard deviations from their series' rolling mean over ``lookback``."""

    def compute_moments(value: Column, over: Over) -> Column:
        aggregates = {
            "n": F.count(value),
            "mean": F.avg(value),
            "variance": F.var_pop(value),
        }
        return F.struct(*(over(agg).alias(name) for name, agg in aggregates.items()))

    columns = (*STORE_KEY, "uuid", "value")
    candidates = finite_readings(readings, *metrics).select(*columns)
    value = F.col("value")
    count = F.col("trailing.n")
    mean = F.col("trailing.mean")
    sd = F.sqrt(F.col("trailing.variance") * F.try_divide(count, count - 1))
    return (
        with_trailing_aggregate(
            candidates,
            SERIES_KEY,
            value,
            lookback,
            compute_moments,
            merge_moments,
            include_current=False,
        )
        .filter(
            (count >= min_count) & (sd > min_sd) & (F.abs(value - mean) > sigmas * sd)
        )
        .select(
            *columns,
            count.alias("baseline_count"),
            mean.alias("baseline_mean"),
            sd.alias("baseline_sd"),
        )
    )


def fault_context(
    readings: DataFrame,
    metrics: MetricNames = MetricNames(),
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Return each fault with its GPU's latest temperature, latest power and peak temperature within ``lookback``."""
    is_fault = F.col("metric_name") == metrics.fault_code
    period = floor_to("ts", lookback)
    lookback_periods = F.explode(F.array(period, shift_timestamp(period, -lookback)))
    fault_periods = (
        readings.filter(is_fault)
        .select("uuid", lookback_periods.alias("period"))
        .distinct()
    )
    is_gauge = F.col("metric_name").isin(metrics.core_temp, metrics.power_draw)
    candidates = readings.filter(is_fault | (is_gauge & is_finite("value")))
    readings_near_faults = join_skewed(
        candidates.select(*STORE_KEY, "uuid", "value", period.alias("period")),
        fault_periods,
        ["uuid", "period"],
    )

    def timestamped_value(metric: str) -> Column:
        return F.when(F.col("metric_name") == metric, F.struct("ts", "value"))

    temp = metrics.core_temp
    power = metrics.power_draw
    context_cols = {
        "temp": timestamped_value(temp),
        "power": timestamped_value(power),
        "peak": value_of(temp),
    }
    context = with_trailing_aggregate(
        readings_near_faults,
        key=["uuid"],
        value=F.struct(*(column.alias(name) for name, column in context_cols.items())),
        length=lookback,
        summarise=lambda value, over: F.struct(
            *(over(F.max(value[name])).alias(name) for name in context_cols)
        ),
        merge=lambda partials: F.struct(
            *(F.array_max(partials[name]).alias(name) for name in context_cols)
        ),
        include_current=True,
    )
    return context.filter(is_fault).select(
        "ts",
        "hostname",
        "gpu_id",
        "uuid",
        F.col("value").alias("code"),
        F.col("trailing.temp.value").alias("last_temp"),
        F.col("trailing.power.value").alias("last_power"),
        F.col("trailing.peak").alias("peak_temp"),
    )


@dataclass(frozen=True)
class SigmaClipping:
    """Iterative sigma clipping: discard values far from the mean until no outliers remain.

    The retained values are always defined by an interval, so the state of a series fits in one small struct.
    """

    sigmas: float = 3.0
    slack: float = 1e-6
    max_passes: int = 10

    def start(self) -> Column:
        """Return the initial clipping state of a series."""
        null_double = F.lit(None).cast("double")
        return self._progress(
            F.lit(-1),
            F.lit(0),
            null_double,
            null_double,
            F.lit(-math.inf),
            F.lit(math.inf),
            F.lit(False),
        )

    def advance(
        self, state: Column, retained_count: Column, mean: Column, sd: Column
    ) -> Column:
        """Return the next state, given the statistics of the values within the current bounds."""
        count_changed = retained_count != state["kept"]
        passes = state["passes"] + count_changed.cast("int")
        max_deviation = self.sigmas * sd + self.slack
        low = F.greatest(state["low"], mean - max_deviation)
        high = F.least(state["high"], mean + max_deviation)
        done = ~count_changed | (passes >= self.max_passes) | F.isnan(low)
        return self._progress(passes, retained_count, mean, sd, low, high, done)

    @staticmethod
    def _progress(*values: Column) -> Column:
        fields = "passes:bigint, kept:bigint, mean:double, sd:double, low:double, high:double, done:boolean"
        return F.struct(*values).cast(f"struct<{fields}>")


def compute_clipped_baselines(
    readings: DataFrame,
    clipping: SigmaClipping = SigmaClipping(),
    longest_in_row: int = 50_000,
    metrics: MetricNames = MetricNames(),
) -> DataFrame:
    """Compute the mean and standard deviation of each GPU's gauges after sigma-clipping sensor glitches.

    A series of up to ``longest_in_row`` values is collected into an array and clipped with a single
    shuffle. Longer series stay distributed and require one aggregation per pass.
    """
    gauges = finite_readings(readings).filter(
        ~F.col("metric_name").isin(metrics.energy_total, metrics.fault_code)
    )
    values = gauges.select(*SERIES_KEY, "value")
    sizes = checkpointed(values.groupBy(*SERIES_KEY).agg(F.count("*").alias("size")))
    is_short = F.col("size") <= longest_in_row

    clipped = _clip_in_row(values.join(sizes.filter(is_short), SERIES_KEY), clipping)
    if not sizes.filter(~is_short).isEmpty():
        clipped = clipped.unionByName(
            _clip_iteratively(values, sizes.filter(~is_short), clipping)
        )
    return clipped.select(
        *SERIES_KEY,
        F.col("progress.passes").alias("rounds"),
        "progress.kept",
        (F.col("size") - F.col("progress.kept")).alias("discarded"),
        F.col("progress.mean").alias("mean_value"),
        "progress.sd",
    )


def _clip_in_row(values: DataFrame, clipping: SigmaClipping) -> DataFrame:
    def run_pass(state: Column, _: Column) -> Column:
        def update_moments(acc: Column, value: Column) -> Column:
            # Welford's update of the count, the mean and the sum of squared deviations.
            n, delta = acc["n"] + 1, value - acc["mean"]
            updated = F.struct(
                n.alias("n"),
                (acc["mean"] + delta / n).alias("mean"),
                (acc["squares"] + delta * (delta - delta / n)).alias("squares"),
            )
            return F.when(
                value.between(state["low"], state["high"]), updated
            ).otherwise(acc)

        def finish_pass(acc: Column) -> Column:
            sd = F.sqrt(F.try_divide(acc["squares"], acc["n"] - 1))
            return clipping.advance(state, acc["n"], acc["mean"], sd)

        initial_acc = F.struct(
            *(F.lit(0.0).alias(name) for name in ("n", "mean", "squares"))
        )
        return F.when(state["done"], state).otherwise(
            F.aggregate("values", initial_acc, update_moments, finish_pass)
        )

    series = values.groupBy(*SERIES_KEY, "size").agg(
        F.collect_list("value").alias("values")
    )
    passes = F.sequence(F.lit(0), F.lit(clipping.max_passes))
    return with_computed(
        series, progress=F.aggregate(passes, clipping.start(), run_pass)
    ).drop("values")


def _clip_iteratively(
    values: DataFrame, sizes: DataFrame, clipping: SigmaClipping
) -> DataFrame:
    values = checkpointed(values.join(sizes, SERIES_KEY, "left_semi"))
    series = sizes.withColumn("progress", clipping.start())
    state = F.col("progress")
    # Clamp to [min, max] so that floating-point error in a long sum cannot shift the mean of a constant series.
    mean = F.greatest(F.min("value"), F.least(F.avg("value"), F.max("value")))
    next_state = clipping.advance(state, F.count("*"), mean, F.stddev_samp("value"))
    while not (pending_series := series.filter(~state["done"])).isEmpty():
        updated_series = (
            values.join(pending_series, SERIES_KEY)
            .filter(F.col("value").between(state["low"], state["high"]))
            .groupBy(*SERIES_KEY, "size", state)
            .agg(next_state.alias("next"))
            .select(*SERIES_KEY, "size", F.col("next").alias("progress"))
        )
        series = checkpointed(series.filter(state["done"]).unionByName(updated_series))
    return series

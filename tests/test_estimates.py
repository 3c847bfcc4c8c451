"""Tests comparing approximations and alternative implementations with exact results."""

import numpy as np
import pytest

from fleetgauge.operators import baselines
from fleetgauge.plans.cardinality import update_cardinality
from fleetgauge.queries import deliveries, deliveries_sql, fleet, fleet_sql
from fleetgauge.sources.archive import read_table
from tests.build import reading, table, values
from tests.compare import assert_matches_sql, connect


def assert_is_quantile(estimate, population, probability):
    population = np.asarray(population)
    assert estimate in population
    assert np.mean(population < estimate) <= probability + 0.005
    assert np.mean(population <= estimate) >= probability - 0.005


def test_metric_quantile_rank_error_is_within_half_a_percent(spark, large_archive):
    sql = "SELECT (model_name, metric_name), list(value) FROM gpu_metrics WHERE isfinite(value) GROUP BY 1"
    populations = dict(connect(large_archive).execute(sql).fetchall())
    for row in fleet.metric_quantiles(spark, large_archive).collect():
        for percentile in (50, 95, 99):
            assert_is_quantile(
                row[f"p{percentile}"],
                populations[row.model_name, row.metric_name],
                percentile / 100,
            )


def test_latency_quantile_rank_error_is_within_half_a_percent(spark, large_archive):
    sql = f"SELECT day, list(micros) FROM ({deliveries_sql.MESSAGE_LATENCIES}) GROUP BY day"
    populations = dict(connect(large_archive).execute(sql).fetchall())
    for row in deliveries.delivery_latency_quantiles(spark, large_archive).collect():
        assert_is_quantile(row.p50_micros, populations[row.day], 0.5)
        assert_is_quantile(row.p99_micros, populations[row.day], 0.99)


@pytest.mark.parametrize("which", ["large_archive", "awkward_archive"])
def test_cardinality_estimates_are_within_five_percent(spark, request, which):
    archive = request.getfixturevalue(which)
    exact_counts = sorted(
        connect(archive).execute(fleet_sql.EXACT_CARDINALITY).fetchall()
    )
    estimates = values(
        fleet.series_cardinality(spark, archive),
        "day",
        "gpus",
        "series",
        "series_to_date",
    )
    for estimated_row, exact_row in zip(estimates, exact_counts, strict=True):
        assert estimated_row[1:] == pytest.approx(exact_row[1:], rel=0.05, abs=2)


def test_series_to_date_is_computed_from_stored_sketches(spark, tmp_path):
    update_cardinality(
        table(spark, "gpu_metrics", [reading(-1), reading(-2, uuid="")]), str(tmp_path)
    )
    next_day_df = table(spark, "gpu_metrics", [reading(1), reading(2, labels='a="1"')])
    for _ in range(2):
        estimates_df = update_cardinality(next_day_df, str(tmp_path))
        assert values(estimates_df, "series_to_date", "gpus", "series") == [
            (2, 2, 2),
            (3, 1, 2),
        ]


@pytest.mark.parametrize("longest_in_row", [0, 100])
def test_sigma_clipping_matches_sql_for_long_and_short_series(
    spark, awkward_archive, longest_in_row
):
    readings_df = read_table(spark, awkward_archive, "gpu_metrics")
    baselines_df = baselines.compute_clipped_baselines(
        readings_df, longest_in_row=longest_in_row
    )
    assert_matches_sql(
        baselines_df.toArrow(), fleet_sql.CLIPPED_BASELINES, awkward_archive
    )


@pytest.mark.parametrize("longest_in_row", [0, 100])
def test_sigma_clipping_stops_at_max_passes_or_convergence(spark, longest_in_row):
    samples = [1e12 + 0.1] * 30 + [1e12 + 100.0**power for power in range(1, 5)]
    readings_df = table(
        spark,
        "gpu_metrics",
        [reading(second, value) for second, value in enumerate(samples)],
    )
    for max_passes, expected in ((2, (2, 32, 2)), (10, (4, 30, 4))):
        baselines_df = baselines.compute_clipped_baselines(
            readings_df, baselines.SigmaClipping(max_passes=max_passes), longest_in_row
        )
        assert values(baselines_df, "rounds", "kept", "discarded") == [expected]

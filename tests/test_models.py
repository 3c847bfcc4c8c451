"""Tests for the ML models: held-out accuracy, no leakage of future data, and reproducibility."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions.times import instant
from fleetgauge.models import anomalies, clusters
from fleetgauge.plans import training
from fleetgauge.queries import TRAINING_CUTOFF, models
from fleetgauge.sources.archive import read_table
from tests.build import at, reading, table, values

JOBS = {
    "risk": (training.train_fault_risk, training.score_fault_risk),
    "forecast": (training.train_forecast, training.score_forecast),
}


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def spread(points):
    return ((points - points.mean(axis=0)) ** 2).sum()


def test_fault_risk_meets_auc_and_brier_baselines_on_held_out_data(
    spark, large_archive
):
    held_out = models.fault_risk(spark, large_archive).drop("minute").toPandas()
    assert held_out.risk.between(0, 1).all()
    baseline_auc = area_under_curve(held_out.mean_temp, held_out.faulted)
    assert area_under_curve(held_out.risk, held_out.faulted) >= baseline_auc - 0.01
    assert ((held_out.risk - held_out.faulted) ** 2).mean() < held_out.faulted.astype(
        float
    ).var()


def test_forecast_beats_persistence_baseline(spark, large_archive):
    held_out = (
        models.temperature_forecast(spark, large_archive).drop("minute").toPandas()
    )
    mse = {
        name: ((held_out[name] - held_out.actual) ** 2).mean()
        for name in ("forecast", "previous")
    }
    assert mse["forecast"] < mse["previous"]


@pytest.mark.parametrize("column", JOBS)
def test_predictions_are_independent_of_future_readings_and_partitioning(
    spark, sample_archive, tmp_path, column
):
    train, _ = JOBS[column]
    readings = read_table(spark, sample_archive, "gpu_metrics")
    as_of = instant(TRAINING_CUTOFF + timedelta(hours=47, minutes=55))
    future_start = as_of + timedelta(minutes=1) if column == "risk" else as_of
    perturbed_df = readings.withColumn(
        "value", F.when(F.col("ts") >= future_start, 99.0).otherwise(F.col("value"))
    )

    def collect_as_of(predictions):
        rows = values(
            predictions.where(F.col("minute") <= as_of), "uuid", "minute", column
        )
        return {(uuid, minute): prediction for uuid, minute, prediction in rows}

    original = collect_as_of(train(readings, TRAINING_CUTOFF, str(tmp_path)))
    assert len(set(original.values())) > 100
    assert (
        collect_as_of(
            train(perturbed_df.repartition(5), TRAINING_CUTOFF, str(tmp_path))
        ).items()
        >= original.items()
    )


@pytest.mark.parametrize("column", JOBS)
def test_saved_model_reproduces_held_out_prediction(
    spark, sample_archive, tmp_path, column
):
    train, score = JOBS[column]
    readings = read_table(spark, sample_archive, "gpu_metrics")
    minute, uuid, expected = values(
        train(readings, TRAINING_CUTOFF, str(tmp_path)), "minute", "uuid", column
    )[-50]
    history_df = readings.where(
        F.col("ts") < instant(minute + timedelta(minutes=column == "risk"))
    )
    assert (
        dict(values(score(history_df, str(tmp_path)), "uuid", column))[uuid] == expected
    )


def test_models_fall_back_to_baselines_without_training_data(spark, tmp_path):
    readings = table(
        spark, "gpu_metrics", [reading(0, 50.0), reading(60, 52.0), reading(120, 255.0)]
    )
    assert (
        values(training.train_fault_risk(readings, at(0), f"{tmp_path}/risk"), "risk")
        == [0.5] * 3
    )
    forecasts = training.train_forecast(readings, at(0), f"{tmp_path}/heat")
    assert values(forecasts, "previous", "forecast") == [(50.0, 50.0)]


def test_forecast_fits_small_training_set(spark, tmp_path):
    readings = table(
        spark, "gpu_metrics", [reading(60 * n, 40.0 + 5 * (n % 2)) for n in range(20)]
    )
    forecasts = training.train_forecast(readings, at(900), str(tmp_path))
    assert all(
        abs(actual - forecast) < 0.5
        for actual, forecast in values(forecasts, "actual", "forecast")
    )


def test_models_handle_constant_and_perfectly_separating_features(spark, tmp_path):
    rows = [reading(60 * n, 40.0 + n % 2) for n in range(200)]
    for metric in ("core_temp_c", "fault_code"):
        rows += [reading(60 * n, 90.0, "GPU-hot", metric, slot="1") for n in range(200)]
    readings = table(spark, "gpu_metrics", rows)
    risks = training.train_fault_risk(readings, at(9000), f"{tmp_path}/risk")
    assert all(
        (risk > 0.5) == (uuid == "GPU-hot")
        for uuid, risk in values(risks, "uuid", "risk")
    )
    forecasts = training.train_forecast(readings, at(9000), f"{tmp_path}/heat")
    assert all(
        abs(actual - forecast) < 0.1
        for actual, forecast in values(forecasts, "actual", "forecast")
    )


def test_clusters_converge_and_match_or_beat_equal_frequency_bins(spark, large_archive):
    gpus = (
        models.usage_clusters(spark, large_archive)
        .toPandas()
        .sort_values(["core_util", "uuid"])
    )
    points = gpus[["core_util", "mem_util"]].to_numpy()
    labels = gpus.cluster.to_numpy()
    groups = [points[labels == label] for label in range(4)]
    assert sum(map(spread, groups)) <= sum(map(spread, np.array_split(points, 4)))
    distances = [((points - group.mean(axis=0)) ** 2).sum(axis=1) for group in groups]
    assert (np.argmin(distances, axis=0) == labels).all()

    rerun_df = clusters.usage_clusters(
        read_table(spark, large_archive, "gpu_metrics").repartition(3)
    )
    assert values(rerun_df, "uuid", "cluster") == sorted(zip(gpus.uuid, gpus.cluster))


@pytest.mark.parametrize("busy_cards", [0, 1, 3])
def test_every_cluster_label_is_used_when_most_gpus_are_identical(spark, busy_cards):
    loads = [0.0] * 30 + [10.0 * n for n in range(1, busy_cards + 1)]
    metrics = ("core_util_pct", "mem_util_pct")
    rows = [
        reading(n, load, f"GPU-{n}", metric)
        for n, load in enumerate(loads)
        for metric in metrics
    ]
    clusters_df = (
        clusters.usage_clusters(table(spark, "gpu_metrics", rows))
        .select("core_util", "cluster")
        .distinct()
    )
    assert values(clusters_df, "core_util", "cluster") == [
        (10.0 * n, n) for n in range(busy_cards + 1)
    ]


def test_anomaly_scores_flag_poor_cooling_but_not_high_load_or_sensor_spikes(spark):
    rng, rows = random.Random(2), []
    for gpu in range(16):
        for minute in range(60):
            load = (
                rng.uniform(90, 100)
                if gpu == 1
                else rng.uniform(0, 40 if gpu == 0 else 100)
            )
            temperature = (
                255.0
                if (gpu, minute) == (2, 7)
                else 30 + load / 2 + rng.gauss(0, 1) + 12 * (gpu == 0)
            )
            metrics = {
                "core_util_pct": load,
                "core_temp_c": temperature,
                "power_draw_w": 60 + 3 * load,
            }
            rows += [
                reading(60 * minute, value, f"GPU-{gpu}", name, slot=str(gpu))
                for name, value in metrics.items()
            ]
    scores = anomalies.compute_anomaly_scores(
        table(spark, "gpu_metrics", [*rows, reading(-1, uuid="GPU-new")])
    )
    assert values(scores, "rank") == list(range(1, 18))
    ((rank, uuid, metric, drift),) = values(
        scores.where("anomalous"), "rank", "uuid", "metric_name", "drift"
    )
    assert (rank, uuid, metric, drift) == (
        1,
        "GPU-0",
        "core_temp_c",
        pytest.approx(12, abs=1.5),
    )


def test_outlier_in_any_metric_is_flagged_and_gpu_without_peers_is_not_scored(spark):
    outliers = {
        "GPU-0": "mem_util_pct",
        "GPU-1": "mem_used_mib",
        "GPU-2": "energy_total_j",
        "GPU-3": "fan.speed",
    }
    rows = []
    for uuid in (f"GPU-{gpu}" for gpu in range(8)):
        for minute in range(20):
            baseline = {
                "core_util_pct": 50,
                "mem_util_pct": 0,
                "mem_used_mib": 0,
                "fan.speed": 30,
            }
            baseline["energy_total_j"] = 1e6 * int(uuid[-1]) + 9000 * minute
            extreme = {
                "mem_util_pct": 100,
                "mem_used_mib": 92_160,
                "energy_total_j": 900_000 * minute,
                "fan.speed": 90,
            }
            metrics = baseline | {
                name: value
                for name, value in extreme.items()
                if outliers.get(uuid) == name
            }
            rows += [
                reading(60 * minute, float(value), uuid, name)
                for name, value in metrics.items()
            ]
    rows += [
        reading(0, uuid="GPU-no-load"),
        reading(0, uuid="GPU-only-faults", metric="fault_code"),
    ]
    scores = anomalies.compute_anomaly_scores(table(spark, "gpu_metrics", rows))
    assert dict(values(scores.where("anomalous"), "uuid", "metric_name")) == outliers
    assert values(scores.where("score IS NULL"), "rank", "unscored") == [
        (9, "no_peers"),
        (10, "no_readings"),
    ]


def test_anomalous_gpus_have_higher_fault_rate_although_score_excludes_faults(
    spark, large_archive
):
    gpus = models.gpu_anomaly_scores(spark, large_archive).toPandas()
    totals = gpus.groupby("anomalous")[["faults", "minutes"]].sum()
    fault_rates = totals.faults / totals.minutes
    assert fault_rates[True] > 3 * fault_rates[False]

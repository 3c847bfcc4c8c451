"""Test each built-in report against its independent reference SQL on realistic, edge-case and empty archives."""

import importlib
import inspect
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple
from functools import cache

import pytest

from fleetgauge.queries.catalog import REPORTS
from fleetgauge.schema import MetricNames
from tests.awkward import EdgeCaseGenerator, write_archive
from tests.compare import assert_matches_sql, assert_same_rows

# Columns the reference SQL cannot reproduce: arbitrary IDs, approximations, model outputs and race-dependent values.
# Each report's own tests validate these separately.
NONDETERMINISTIC_COLUMNS = {
    "publish_intake": ("message_id",),
    "wire_encode": ("payload",),
    "parallel_collectors_ingest": (
        "value",
        "device",
        "uuid",
        "model_name",
        "labels_raw",
        "message_id",
    ),
    "redelivery_worklist": ("delivery_id",),
    "delivery_latency_quantiles": ("p50_micros", "p99_micros"),
    "metric_quantiles": ("p50", "p95", "p99"),
    "series_cardinality": ("gpus", "series", "series_to_date"),
    "usage_clusters": ("cluster",),
    "fault_risk": ("risk",),
    "temperature_forecast": ("forecast",),
}
REPORTS_WITHOUT_SQL = ("incident_diagnosis", "gpu_anomaly_scores")
REPORTS_WITH_METRIC_NAMES = [
    name
    for name, report in REPORTS.items()
    if "metrics" in inspect.signature(report).parameters
]


@pytest.fixture(scope="module")
def result_of(spark):
    """Run each archive's reports concurrently, since Spark scheduling overhead dominates on small tables."""

    def run_report(report, archive):
        return report(spark, archive).toArrow()

    @cache
    def submit_reports(archive):
        return {
            name: pool.submit(run_report, report, archive)
            for name, report in REPORTS.items()
        }

    pool = ThreadPoolExecutor(4)
    yield lambda name, archive: submit_reports(archive)[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in REPORTS_WITHOUT_SQL]
)
def test_report_matches_reference_sql(result_of, name, archive):
    sql = getattr(
        importlib.import_module(f"{REPORTS[name].__module__}_sql"), name.upper()
    )
    assert_matches_sql(
        result_of(name, archive), sql, archive, NONDETERMINISTIC_COLUMNS.get(name, ())
    )


@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_report_has_rows_unless_archive_is_empty(
    result_of, name, archive, empty_archive
):
    assert (result_of(name, archive).num_rows == 0) == (archive == empty_archive)


def test_custom_metric_names_produce_same_results(
    spark, result_of, awkward_archive, tmp_path
):
    renamed_rows = [
        (*row[:3], f"gpu.{row[3]}", *row[4:])
        for row in EdgeCaseGenerator(1).tables()["gpu_metrics"]
    ]
    archive = write_archive(tmp_path, {"gpu_metrics": renamed_rows})
    metrics = MetricNames(*(f"gpu.{name}" for name in astuple(MetricNames())[:-1]))

    def run_report(name):
        result_df = REPORTS[name](spark, archive, metrics=metrics)
        return result_df.replace(
            {row[3]: row[3].removeprefix("gpu.") for row in renamed_rows}
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        for name, result in zip(
            REPORTS_WITH_METRIC_NAMES, pool.map(run_report, REPORTS_WITH_METRIC_NAMES)
        ):
            assert_same_rows(result, result_of(name, awkward_archive))


@pytest.mark.parametrize("name", ["fault_context", "rolling_outliers"])
def test_trailing_window_scans_materialized_input_twice_without_rereading_source(
    spark, sample_archive, name, capsys
):
    REPORTS[name](spark, sample_archive).explain()
    plan = capsys.readouterr().out
    assert plan.count("Scan ") == 2
    assert "parquet" not in plan

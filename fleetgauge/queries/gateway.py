"""Gateway API responses built from the archived readings and requests."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.defaults import RESPONSE_LIMIT
from fleetgauge.operators import lookups
from fleetgauge.plans.gateway import Gateway, UnknownGpu
from fleetgauge.queries import REPORT_TIME
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.archive import read_table, table_path

logger = logging.getLogger(__name__)

# The burn-in GPU, which reports far more often than any other.
BURN_IN_GPU = "GPU-7e57c0de-41aa-4b0b-9d2e-0c5a11ab0001"


def _create_gateway(
    spark: SparkSession, archive: str, cap: int = RESPONSE_LIMIT
) -> Gateway:
    return Gateway(spark, table_path(archive, "gpu_metrics"), cap=cap)


def _read_requests_and_readings(
    spark: SparkSession, archive: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, archive, "api_requests"), read_table(
        spark, archive, "gpu_metrics"
    )


def list_gpus(spark: SparkSession, archive: str) -> DataFrame:
    """Write the list of all GPUs as JSON, sorted by host and slot."""
    return _create_gateway(spark, archive).export_gpus(new_scratch_path(spark, "gpus"))


def telemetry_window(
    spark: SparkSession,
    archive: str,
    uuid: str = BURN_IN_GPU,
    start: str | None = "2026-03-03T00:00:00Z",
    end: str | None = "2026-03-08T12:00:00Z",
    now: datetime = REPORT_TIME,
    cap: int = RESPONSE_LIMIT,
) -> DataFrame:
    """Return a GPU's readings in an inclusive time range, oldest first.

    Log a warning and return an empty DataFrame if the GPU is unknown.
    """
    try:
        return _create_gateway(spark, archive, cap).telemetry(uuid, start, end, now)
    except UnknownGpu:
        logger.warning("the store has never seen the GPU %s", uuid)
        return lookups.telemetry_window(
            read_table(spark, archive, "gpu_metrics"), uuid, lookups.ALL_TIME
        )


def serve_lookups(spark: SparkSession, archive: str) -> DataFrame:
    """Write the response to every logged telemetry request."""
    requests = read_table(spark, archive, "api_requests")
    return (
        _create_gateway(spark, archive)
        .serve(requests, new_scratch_path(spark, "responses"))
        .drop("error")
    )


def lookup_statuses(spark: SparkSession, archive: str) -> DataFrame:
    """Return each telemetry request's resolved time window and HTTP status."""
    statuses = lookups.request_statuses(*_read_requests_and_readings(spark, archive))
    return statuses.select(
        "request_id", "status", "error", "window_start", "window_end"
    )


def lookup_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Return the readings in each telemetry response as flat rows."""
    return lookups.lookup_rows(*_read_requests_and_readings(spark, archive))


def truncated_lookups(spark: SparkSession, archive: str) -> DataFrame:
    """Find requests whose results were truncated by the response limit, with the timestamp to resume from."""
    return lookups.truncated_lookups(*_read_requests_and_readings(spark, archive))


def gateway_counters(spark: SparkSession, archive: str) -> DataFrame:
    """Count requests, successes and errors per gateway."""
    return lookups.gateway_counters(*_read_requests_and_readings(spark, archive))


def recent_envelopes(
    spark: SparkSession, archive: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Write the default last-hour response for every known GPU."""
    return _create_gateway(spark, archive).export_recent(
        new_scratch_path(spark, "recent"), now
    )


def history_pages(spark: SparkSession, archive: str) -> DataFrame:
    """Write each GPU's full history as ordered pages and return the page index."""
    return _create_gateway(spark, archive).export_history(
        new_scratch_path(spark, "history")
    )

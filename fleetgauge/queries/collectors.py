"""Collector jobs and reports that run on the archived poll responses."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import polls
from fleetgauge.plans import collector
from fleetgauge.schema import READING_COLUMNS, WIRE_FIELDS
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.archive import read_table

logger = logging.getLogger(__name__)


def _read_polls(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "consume_responses")


def consume_unpack(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per delivered message with its lease, and log the number of undecodable responses."""
    messages, undecodable_count = collector.unpack_polls(_read_polls(spark, archive))
    logger.info("%d poll responses could not be decoded", undecodable_count)
    return messages.select(
        "poll_id",
        "position",
        "consumer_id",
        "delivery_id",
        "lease_expires",
        *WIRE_FIELDS,
    )


def collector_ingest(spark: SparkSession, archive: str) -> DataFrame:
    """Load the polled messages into a copy of the store and return the inserted readings."""
    scratch_path = new_scratch_path(spark, "collector")
    stored_readings = read_table(spark, archive, "gpu_metrics")
    result = collector.collect(
        _read_polls(spark, archive),
        f"{scratch_path}/store",
        scratch_path,
        seed=stored_readings,
    )
    return result.added.rows().select(*READING_COLUMNS)


def parallel_collectors_ingest(
    spark: SparkSession, archive: str, writers: int = 2
) -> DataFrame:
    """Like ``collector_ingest``, but distribute the polls across concurrent writers."""
    scratch_path = new_scratch_path(spark, "collectors")
    stored_readings = read_table(spark, archive, "gpu_metrics")
    results = collector.collect_in_parallel(
        _read_polls(spark, archive),
        f"{scratch_path}/store",
        scratch_path,
        writers,
        seed=stored_readings,
    )
    return reduce(
        DataFrame.unionByName, (result.added.rows() for result in results)
    ).select(*READING_COLUMNS)


def collector_acks(spark: SparkSession, archive: str) -> DataFrame:
    """Store the polled readings, then write the acknowledgements for the collectors to send."""
    scratch_path = new_scratch_path(spark, "acks")
    return collector.collect_and_acknowledge(
        _read_polls(spark, archive), f"{scratch_path}/store", scratch_path
    )


def collector_quarantine(spark: SparkSession, archive: str) -> DataFrame:
    """Quarantine each poison message (one that always fails conversion) once, with its delivery count."""
    return collector.report_poison_messages(
        _read_polls(spark, archive), new_scratch_path(spark, "poison")
    ).drop("message")


def collector_counters(spark: SparkSession, archive: str) -> DataFrame:
    """Reconstruct each collector's status metrics from the poll responses it received."""
    return polls.collector_counters(_read_polls(spark, archive))

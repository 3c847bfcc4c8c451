"""Service health queries over streamer event logs and status endpoint scrapes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import incidents, scrapes, streamers
from fleetgauge.queries import REPORT_TIME
from fleetgauge.sources.archive import has_table, read_table


def streamer_counters(spark: SparkSession, archive: str) -> DataFrame:
    """Return the counters and last-activity gauges for each streamer."""
    return streamers.aggregate_counters(read_table(spark, archive, "streamer_events"))


def streamer_processes(spark: SparkSession, archive: str) -> DataFrame:
    """Return the uptime and counters for each run of a streamer process."""
    return streamers.summarize_processes(read_table(spark, archive, "streamer_events"))


def streamer_stall_signals(
    spark: SparkSession, archive: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report whether each streamer is sending, failing, stuck, or reading without sending."""
    return streamers.stall_signals(read_table(spark, archive, "streamer_events"), now)


def streamer_stall_episodes(spark: SparkSession, archive: str) -> DataFrame:
    """Return each gap of more than a minute between a streamer's sends, with its likely cause."""
    return streamers.stall_episodes(read_table(spark, archive, "streamer_events"))


def streamer_halts(spark: SparkSession, archive: str) -> DataFrame:
    """Return the events at which a streamer halted after ten consecutive bad records."""
    return streamers.detect_halts(read_table(spark, archive, "streamer_events"))


def counter_increases(spark: SparkSession, archive: str) -> DataFrame:
    """Return the hourly increase per instance and counter, accounting for counter resets."""
    return scrapes.hourly_increases(read_table(spark, archive, "counter_scrapes"))


def service_restarts(spark: SparkSession, archive: str) -> DataFrame:
    """Return process restarts, with the last known in-memory message count for restarted queues."""
    return scrapes.detect_restarts(read_table(spark, archive, "counter_scrapes"))


def loss_alerts(spark: SparkSession, archive: str) -> DataFrame:
    """Return alerts for sustained increases in dropped messages, redeliveries and failed writes."""
    return scrapes.loss_alerts(read_table(spark, archive, "counter_scrapes"))


def incident_diagnosis(spark: SparkSession, archive: str) -> DataFrame:
    """Return incidents across the four services, each attributed to the stage that caused it.

    Also uses the optional ``deployment_scrapes`` and ``service_links`` (instance-to-queue mapping) tables if present.
    """
    scrapes_df = read_table(spark, archive, "counter_scrapes")
    if has_table(spark, archive, "deployment_scrapes"):
        scrapes_df = scrapes_df.union(read_table(spark, archive, "deployment_scrapes"))
    links_df = (
        read_table(spark, archive, "service_links")
        if has_table(spark, archive, "service_links")
        else None
    )
    return incidents.diagnose_incidents(scrapes_df, links_df)

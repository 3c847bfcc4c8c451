"""Streamer health metrics derived from their event logs. Rows with the same ``event_id`` are duplicates."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.defaults import (
    BAD_RECORD_LIMIT,
    READ_FRESHNESS_THRESHOLD,
    STALL_TIMEOUT,
)
from fleetgauge.functions.times import (
    epoch_seconds,
    instant,
    micros,
    micros_between,
    seconds_between,
)
from fleetgauge.operators import ordered
from fleetgauge.session import checkpointed

BAD_RECORD_KINDS = ("malformed", "invalid")
ERROR_KINDS = (*BAD_RECORD_KINDS, "send_failed")
# Events that reset the count of consecutive bad records.
RESET_KINDS = ("sent", "end_of_file", "started")


def count_events(*kinds: str) -> Column:
    """Count the events of the given kinds in each group."""
    return F.count_if(F.col("kind").isin(*kinds))


def _last_event_time(*kinds: str) -> Column:
    return F.max(F.when(F.col("kind").isin(*kinds), F.col("logged_at")))


def aggregate_counters(events: DataFrame) -> DataFrame:
    """Compute each streamer's status page counters over its entire log, across restarts."""
    return (
        events.distinct()
        .groupBy("streamer_id")
        .agg(
            count_events("sent").alias("rows_sent_total"),
            count_events(*ERROR_KINDS).alias("errors_total"),
            epoch_seconds(_last_event_time("sent")).alias(
                "last_sent_timestamp_seconds"
            ),
            epoch_seconds(_last_event_time("read")).alias(
                "last_row_read_timestamp_seconds"
            ),
        )
    )


def summarize_processes(events: DataFrame) -> DataFrame:
    """Return one row per streamer process, with its uptime and final counter values.

    Events before a streamer's first logged start belong to a process whose ``started_at`` is null.
    """
    start_event = F.when(F.col("kind") == "started", F.struct("logged_at", "event_id"))
    history = ordered.scan(
        events.distinct(),
        ["streamer_id"],
        ["logged_at", "event_id"],
        last_start=ordered.max_before(start_event),
    )
    process = F.coalesce(start_event, "last_start")
    return (
        history.groupBy(
            "streamer_id",
            process["event_id"].alias("start_id"),
            process["logged_at"].alias("started_at"),
        )
        .agg(
            F.max("logged_at").alias("last_event_at"),
            count_events("sent").alias("rows_sent_total"),
            count_events(*ERROR_KINDS).alias("errors_total"),
        )
        .withColumn("uptime_seconds", seconds_between("started_at", "last_event_at"))
    )


def stall_signals(
    events: DataFrame,
    now: datetime,
    stall_timeout: timedelta = STALL_TIMEOUT,
    max_read_age: timedelta = READ_FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Evaluate each streamer's alert flags as of ``now``: sending, failing, stuck, and reading without sending."""

    def has_recent_event(lookback: timedelta, *kinds: str) -> Column:
        return F.coalesce(
            _last_event_time(*kinds) > instant(now - lookback), F.lit(False)
        )

    is_stalled = F.coalesce(
        _last_event_time("sent") < instant(now - stall_timeout), F.lit(True)
    )
    return (
        events.filter(F.col("logged_at") <= instant(now))
        .groupBy("streamer_id")
        .agg(
            _last_event_time("sent").alias("last_sent"),
            _last_event_time("read").alias("last_read"),
            has_recent_event(stall_timeout, "sent").alias("sending"),
            has_recent_event(stall_timeout, *ERROR_KINDS).alias("failing"),
            is_stalled.alias("stuck"),
            (is_stalled & has_recent_event(max_read_age, "read")).alias(
                "output_bottleneck"
            ),
        )
    )


def stall_episodes(
    events: DataFrame, stall_timeout: timedelta = STALL_TIMEOUT
) -> DataFrame:
    """Find gaps longer than ``stall_timeout`` between consecutive sends, with event counts and an inferred cause."""
    categories = {
        "reads": ["read"],
        "send_failures": ["send_failed"],
        "starts": ["started"],
        "bad": BAD_RECORD_KINDS,
    }
    event_counts = checkpointed(
        events.distinct()
        .groupBy("streamer_id", "logged_at")
        .agg(
            _last_event_time("sent").alias("sent_at"),
            *(count_events(*kinds).alias(name) for name, kinds in categories.items()),
        )
    )
    is_between_sends = F.col("sent_at").isNull()
    cause = (
        F.when(F.col("starts") > 0, "restart")
        .when(F.col("send_failures") > 0, "output")
        .when(F.col("bad") > 0, "input")
        .otherwise("blocked")
    )
    return (
        ordered.scan(
            event_counts,
            ["streamer_id"],
            ["logged_at"],
            stalled_at=ordered.max_before(F.col("sent_at")),
        )
        .groupBy("streamer_id", "stalled_at")
        .agg(
            F.max("sent_at").alias("resumed_at"),
            *(
                F.sum(F.when(is_between_sends, F.col(name)).otherwise(0)).alias(name)
                for name in categories
            ),
        )
        .filter(micros_between("stalled_at", "resumed_at") > micros(stall_timeout))
        .select(
            "streamer_id",
            "stalled_at",
            "resumed_at",
            "reads",
            "send_failures",
            cause.alias("cause"),
        )
    )


def detect_halts(events: DataFrame, limit: int = BAD_RECORD_LIMIT) -> DataFrame:
    """Return the events at which ``limit`` consecutive bad records halt a streamer.

    A failed send is unrelated to the input file, so it neither increments nor resets the count.
    """
    relevant_events = events.filter(
        F.col("kind").isin(*BAD_RECORD_KINDS, *RESET_KINDS)
    ).distinct()
    event = F.struct("logged_at", "event_id", "kind")
    runs = ordered.runs(
        relevant_events.withColumn("bad", F.col("kind").isin(*BAD_RECORD_KINDS)),
        key=["streamer_id"],
        edge=["logged_at", "event_id", "bad"],
        continues=lambda prev, curr: prev["bad"] == curr["bad"],
        measures={"leading": ordered.leading(limit, F.when(F.col("bad"), event))},
    )
    halt_event = F.array_max("leading")
    return runs.filter(F.size("leading") == limit).select(
        halt_event["event_id"].alias("event_id"),
        "streamer_id",
        halt_event["logged_at"].alias("halted_at"),
        F.col("first.logged_at").alias("run_started_at"),
        F.size(F.filter("leading", lambda x: x["kind"] == "malformed"))
        .cast("bigint")
        .alias("malformed"),
    )

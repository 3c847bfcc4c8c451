"""Queue traffic metrics over time: backlog, peak publish rate, arrival lag and latency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.defaults import DEFAULT_WINDOW, QUANTILE_ACCURACY, QUEUE_CAPACITY
from fleetgauge.functions.times import (
    MINUTE,
    floor_to,
    micros_between,
    seconds_between,
    shift_timestamp,
    to_utc_date,
)
from fleetgauge.operators import ordered
from fleetgauge.operators.convert import queued_readings
from fleetgauge.operators.ledger import QueueLogs, message_facts
from fleetgauge.session import checkpointed

_EVENTS = ("published", "leased", "acked", "requeued", "dropped")


def depth_timeline(logs: QueueLogs, step: timedelta = MINUTE) -> DataFrame:
    """Count queue events per ``step``, with the queue depth and in-flight count at the end of each interval."""
    publishes = (
        logs.publishes()
        .distinct()
        .select(F.lit("published").alias("event"), F.col("published_at").alias("at"))
    )
    lease_events = logs.outcomes().select(
        F.stack(F.lit(2), F.lit("leased"), "leased_at", "outcome", "ended_at").alias(
            "event", "at"
        )
    )
    event_counts = (
        publishes.unionByName(lease_events)
        .groupBy(floor_to("at", step).alias("minute"))
        .agg(*(F.count_if(F.col("event") == event).alias(event) for event in _EVENTS))
    )
    published, leased, acked, requeued, dropped = map(F.col, _EVENTS)
    # There is at most one row per interval regardless of traffic, so an unpartitioned window is safe.
    cumulative_window = Window.orderBy("minute")
    return event_counts.withColumns(
        {
            "depth": F.sum(published + requeued - leased).over(cumulative_window),
            "in_flight": F.sum(leased - acked - requeued - dropped).over(
                cumulative_window
            ),
        }
    )


def peak_publish_rate(
    messages: DataFrame, window: timedelta = MINUTE, capacity: int = QUEUE_CAPACITY
) -> DataFrame:
    """Find each day's peak number of messages published in a sliding ``window``, and when it was first reached.

    Each message contributes +1 when it is published and -1 one ``window`` later, so the sliding count is a
    running sum.
    """
    published = messages.select("message_id", "published_at").distinct()
    deltas = F.stack(
        F.lit(2),
        "published_at",
        F.lit(1),
        shift_timestamp("published_at", window),
        F.lit(-1),
    )
    net_changes = checkpointed(
        published.select(deltas.alias("at", "change"))
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("arrivals"),
        )
    )
    return (
        ordered.scan(net_changes, [], ["at"], load=ordered.total(F.col("change")))
        .filter(F.col("arrivals") > 0)
        .groupBy(to_utc_date("at").alias("day"))
        .agg(
            F.sum("arrivals").alias("messages"),
            F.max("load").alias("peak_messages"),
            F.min_by("at", F.struct(-F.col("load"), "at")).alias("peak_at"),
            (F.max("load") / capacity).alias("capacity_share"),
        )
    )


def arrival_lag(messages: DataFrame) -> DataFrame:
    """Compute the lag from event time to publish time and the number of out-of-order readings per GPU."""
    columns = ("message_id", "uuid", "metric_name", "published_at", "ts")
    readings = checkpointed(queued_readings(messages).select(*columns).distinct())
    # Break ties by event time, so readings published together are not out of order relative to each other.
    history = ordered.scan(
        readings,
        ["uuid", "metric_name"],
        ["published_at", "ts"],
        newest_before=ordered.max_before(F.col("ts")),
    )
    lag = seconds_between("ts", "published_at")
    return history.groupBy("uuid").agg(
        F.count("*").alias("messages"),
        F.max(lag).alias("max_lag_seconds"),
        F.count_if(lag > DEFAULT_WINDOW.total_seconds()).alias("over_one_hour"),
        F.count_if(lag < 0).alias("ahead_of_clock"),
        F.count_if(F.col("newest_before") > F.col("ts")).alias("out_of_order"),
    )


def latency_quantiles(logs: QueueLogs, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Compute quantiles of the latency from publish to first ack per publish date, including redeliveries."""
    latency = micros_between("published_at", "acked_at")
    quantiles = F.percentile_approx(latency, [0.5, 0.99], accuracy)
    return (
        message_facts(logs)
        .filter(F.col("acked_at").isNotNull())
        .groupBy(to_utc_date("published_at").alias("day"))
        .agg(
            F.count("*").alias("messages"),
            quantiles[0].alias("p50_micros"),
            quantiles[1].alias("p99_micros"),
            F.max(latency).alias("max_micros"),
        )
    )

"""Derive lease outcomes from the queue's delivery and ack logs.

A delivery is in flight from ``leased_at`` until it is acked or reaped. The reaper runs periodically, so
an ack that arrives after ``lease_expires`` but before the next run is still valid.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.defaults import MAX_ATTEMPTS, REAPER_INTERVAL
from fleetgauge.functions.text import null_to_empty
from fleetgauge.functions.times import (
    ceil_to,
    seconds_between,
    shift_timestamp,
    to_utc_date,
)
from fleetgauge.operators import ordered

# An ack applies only to a delivery leased by the same consumer.
LEASE_KEY = ["delivery_id", "consumer_id"]
ATTEMPT_ORDER = ("leased_at", "delivery_id")
ACK_ORDER = ("acked_at", "ack_id", "position")


@dataclass(frozen=True)
class QueueRules:
    """Configuration of the queue that produced the logs."""

    reaper_interval: timedelta = REAPER_INTERVAL
    max_attempts: int = MAX_ATTEMPTS


def with_reap_time(deliveries: DataFrame, rules: QueueRules) -> DataFrame:
    """Add ``reap_at``, the time at which the queue reclaims an unacked delivery."""
    return deliveries.withColumn(
        "reap_at", ceil_to("lease_expires", rules.reaper_interval)
    )


def acked_in_time() -> Column:
    """Check whether ``acked_at`` is between ``leased_at`` (inclusive) and ``reap_at`` (exclusive)."""
    return (F.col("leased_at") <= F.col("acked_at")) & (
        F.col("acked_at") < F.col("reap_at")
    )


def explode_acks(acks: DataFrame) -> DataFrame:
    """Explode ack requests into one row per delivery ID, with a 1-based ``position``."""
    exploded_ids = F.posexplode("delivery_ids").alias("position", "delivery_id")
    exploded_acks = acks.select("*", exploded_ids).drop("delivery_ids")
    return exploded_acks.withColumn("position", F.col("position").cast("bigint") + 1)


def filter_acks_with_consumer(acks: DataFrame) -> DataFrame:
    """Return ack requests with a non-empty ``consumer_id``. The queue rejects all others."""
    return acks.filter(F.col("consumer_id") != "")


def join_timely_acks(leases: DataFrame, acks: DataFrame) -> DataFrame:
    """Join each lease from ``with_reap_time`` to the acks its consumer sent while it was active.

    Uses an inner join because Spark cannot split skewed partitions on the nullable side of an outer join,
    and a repeatedly acked delivery would skew that side.
    """
    return leases.join(explode_acks(acks), LEASE_KEY).filter(acked_in_time())


def _first_ack_times(leases: DataFrame, acks: DataFrame) -> DataFrame:
    return (
        join_timely_acks(leases, acks)
        .groupBy(*LEASE_KEY)
        .agg(F.min("acked_at").alias("acked_at"))
    )


def resolve_leases(
    deliveries: DataFrame, acks: DataFrame, rules: QueueRules = QueueRules()
) -> DataFrame:
    """Add ``reap_at`` and ``acked_at``. The latter is null unless the delivery was acked in time."""
    leases = with_reap_time(deliveries, rules)
    return leases.join(_first_ack_times(leases, acks), LEASE_KEY, "left")


def lease_outcomes(
    deliveries: DataFrame, acks: DataFrame, rules: QueueRules = QueueRules()
) -> DataFrame:
    """Return the ``resolve_leases`` columns plus each delivery's ``attempt``, ``outcome`` and ``ended_at``."""
    leases = with_reap_time(deliveries, rules)
    attempts = ordered.scan_small_groups(
        leases, ["message_id"], ATTEMPT_ORDER, attempt=ordered.row_number()
    )
    outcome = (
        F.when(F.col("acked_at").isNotNull(), "acked")
        .when(F.col("attempt") >= rules.max_attempts, "dropped")
        .otherwise("requeued")
    )
    return attempts.join(_first_ack_times(leases, acks), LEASE_KEY, "left").withColumns(
        {"outcome": outcome, "ended_at": F.coalesce("acked_at", "reap_at")}
    )


def ack_outcomes(
    deliveries: DataFrame, acks: DataFrame, rules: QueueRules = QueueRules()
) -> DataFrame:
    """Return whether each delivery ID in an ack request is accepted, with the rejection reason if not.

    The first valid ack completes a delivery, so later acks are rejected as unknown. An ack from another
    consumer is rejected and leaves the delivery in flight. Requests without a consumer ID are skipped.
    """
    acks = filter_acks_with_consumer(acks)
    ack_key = F.struct(*ACK_ORDER)
    leases = with_reap_time(deliveries, rules)
    first_acks = (
        join_timely_acks(leases, acks)
        .groupBy(*LEASE_KEY)
        .agg(F.min(ack_key).alias("first_ack"))
    )
    is_in_flight = acked_in_time() & (
        F.col("first_ack").isNull() | (ack_key <= F.col("first_ack"))
    )
    is_accepted = ack_key.eqNullSafe(F.col("first_ack"))
    reason = F.when(
        ~is_accepted,
        F.when(is_in_flight, "consumer_id mismatch").otherwise("unknown delivery_id"),
    )
    return (
        explode_acks(acks)
        .join(
            leases.join(first_acks, LEASE_KEY, "left").drop("consumer_id"),
            "delivery_id",
            "left",
        )
        .select(
            "ack_id",
            "position",
            null_to_empty("delivery_id").alias("delivery_id"),
            is_accepted.alias("accepted"),
            reason.alias("reason"),
        )
    )


def ack_results(
    deliveries: DataFrame, acks: DataFrame, rules: QueueRules = QueueRules()
) -> DataFrame:
    """Build the response to each ack request: 400 if it is incomplete, 207 if any ID is rejected, otherwise 200."""
    rejected_entry = F.when(~F.col("accepted"), F.struct("position", "delivery_id"))
    totals = (
        ack_outcomes(deliveries, acks, rules)
        .groupBy("ack_id")
        .agg(
            F.count_if("accepted").alias("acked"),
            F.sort_array(F.collect_list(rejected_entry))["delivery_id"].alias(
                "rejected_ids"
            ),
        )
    )
    is_incomplete = (null_to_empty("consumer_id") == "") | F.col(
        "delivery_ids"
    ).isNull()
    rejected_ids = F.coalesce("rejected_ids", F.array())
    return (
        acks.select("ack_id", is_incomplete.alias("incomplete"))
        .join(totals, "ack_id", "left")
        .select(
            "ack_id",
            F.when(F.col("incomplete"), 400)
            .when(F.size(rejected_ids) > 0, 207)
            .otherwise(200)
            .alias("status"),
            F.coalesce("acked", F.lit(0)).alias("acked"),
            F.size(rejected_ids).cast("bigint").alias("rejected"),
            rejected_ids.alias("rejected_ids"),
        )
    )


def consumer_scorecard(resolved_leases: DataFrame) -> DataFrame:
    """Aggregate lease counts, outcomes and ack latency per consumer and day."""
    ack_seconds = seconds_between("leased_at", "acked_at")
    return resolved_leases.groupBy(
        "consumer_id", to_utc_date("leased_at").alias("day")
    ).agg(
        F.count("*").alias("leases"),
        F.count_distinct("leased_at").alias("batches"),
        F.count("acked_at").alias("acked"),
        F.count_if(F.col("acked_at") > F.col("lease_expires")).alias("acked_late"),
        F.count_if(F.col("acked_at").isNull()).alias("expired"),
        F.avg(ack_seconds).alias("mean_ack_seconds"),
        F.max(ack_seconds).alias("max_ack_seconds"),
    )


def lease_tuning(
    deliveries: DataFrame,
    acks: DataFrame,
    durations: Sequence[timedelta],
    rules: QueueRules = QueueRules(),
) -> DataFrame:
    """For each candidate lease duration, count the deliveries that would be acked in time, late or never.

    A lease that is too short causes completed work to be reprocessed; a longer one only delays retries.
    """
    first_acks = (
        deliveries.join(explode_acks(acks), LEASE_KEY)
        .filter(F.col("acked_at") >= F.col("leased_at"))
        .groupBy(*LEASE_KEY)
        .agg(F.min("acked_at").alias("at"))
    )
    deliveries_with_acks = deliveries.join(first_acks, LEASE_KEY, "left")

    def count_outcomes(duration: timedelta) -> Column:
        is_timely = F.col("at") < ceil_to(
            shift_timestamp("leased_at", duration), rules.reaper_interval
        )
        return F.struct(
            F.lit(duration.total_seconds()).alias("lease_seconds"),
            F.count_if(is_timely).alias("in_time"),
            F.count_if(~is_timely).alias("too_late"),
            F.count_if(F.col("at").isNull()).alias("unanswered"),
        )

    outcome_counts = F.when(F.count("*") > 0, F.array(*map(count_outcomes, durations)))
    return deliveries_with_acks.agg(outcome_counts.alias("tallies")).select(
        F.inline("tallies")
    )

"""Derive message and queue state from the queue's message, delivery and ack logs."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import ids
from fleetgauge.functions.text import null_to_empty
from fleetgauge.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP, instant
from fleetgauge.operators import leases, ordered
from fleetgauge.operators.convert import convert_message_fields
from fleetgauge.operators.leases import QueueRules
from fleetgauge.operators.rows import keep_first
from fleetgauge.schema import STORE_KEY
from fleetgauge.session import checkpointed


@dataclass(frozen=True)
class QueueLogs:
    """A queue's logs of accepted messages (which may contain duplicates), deliveries and ack requests."""

    messages: DataFrame
    deliveries: DataFrame
    acks: DataFrame
    rules: QueueRules = QueueRules()

    def until(self, cutoff: datetime) -> "QueueLogs":
        """Return the logs filtered to events at or before ``cutoff``."""
        return replace(
            self,
            messages=self.messages.filter(F.col("published_at") <= instant(cutoff)),
            deliveries=self.deliveries.filter(F.col("leased_at") <= instant(cutoff)),
            acks=self.acks.filter(F.col("acked_at") <= instant(cutoff)),
        )

    def settled(self) -> DataFrame:
        """See ``leases.resolve_leases``."""
        return leases.resolve_leases(self.deliveries, self.acks, self.rules)

    def outcomes(self) -> DataFrame:
        """See ``leases.lease_outcomes``."""
        return leases.lease_outcomes(self.deliveries, self.acks, self.rules)

    def publishes(self) -> DataFrame:
        """Return ``message_id`` and ``published_at``, including duplicates."""
        return self.messages.select("message_id", "published_at")


def message_events(
    publishes: DataFrame, deliveries: DataFrame, timely_acks: DataFrame
) -> DataFrame:
    """Union batch or streaming publishes, leases and timely acks into one schema for ``aggregate_message_facts``."""
    attempts = deliveries.select(
        "message_id", "leased_at", "reap_at", F.lit(1).alias("attempts")
    )
    return (
        publishes.select("message_id", "published_at")
        .unionByName(attempts, allowMissingColumns=True)
        .unionByName(
            timely_acks.select("message_id", "acked_at"), allowMissingColumns=True
        )
    )


def aggregate_message_facts(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate facts to one row per message, from which its state can be derived.

    Partial results can be re-aggregated in any order, which lets the streaming ledger update incrementally.
    """
    return facts.groupBy("message_id").agg(
        F.min("published_at").alias("published_at"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"),
        F.max("leased_at").alias("leased_at"),
        F.max("reap_at").alias("reap_at"),
        F.min("acked_at").alias("acked_at"),
        *extra_aggs,
    )


def message_facts(logs: QueueLogs) -> DataFrame:
    """Return ``aggregate_message_facts`` for published messages. A single aggregation avoids two outer joins."""
    deliveries = leases.with_reap_time(logs.deliveries, logs.rules)
    events = message_events(
        logs.messages, deliveries, leases.join_timely_acks(deliveries, logs.acks)
    )
    return aggregate_message_facts(events).filter(F.col("published_at").isNotNull())


def with_state(facts: DataFrame, now: Column, rules: QueueRules) -> DataFrame:
    """Add ``state`` and ``state_since`` to the output of ``aggregate_message_facts``."""
    is_acked = F.col("acked_at").isNotNull()
    is_in_flight = F.col("reap_at") > now
    state = (
        F.when(is_acked, "acked")
        .when(is_in_flight, "in_flight")
        .when(F.col("attempts") >= rules.max_attempts, "dropped")
        .otherwise("pending")
    )
    state_since = F.coalesce(
        "acked_at", F.when(is_in_flight, F.col("leased_at")), "reap_at", "published_at"
    )
    return facts.withColumns({"state": state, "state_since": state_since})


def message_states(logs: QueueLogs, now: datetime) -> DataFrame:
    """Return each message's state as of ``now`` (pending, in flight, acked or dropped) and when it began."""
    states = with_state(message_facts(logs.until(now)), instant(now), logs.rules)
    return states.select("message_id", "state", "attempts", "state_since")


def queue_snapshot(logs: QueueLogs, now: datetime) -> DataFrame:
    """Return the queue's status metrics as of ``now`` in a single row."""
    history = logs.until(now)
    is_requeued = (F.col("outcome") == "requeued") & (F.col("ended_at") <= instant(now))
    events = (
        history.outcomes()
        .withColumn("attempts", F.lit(1))
        .unionByName(history.publishes(), allowMissingColumns=True)
    )
    facts = aggregate_message_facts(
        events, F.count_if(is_requeued).alias("requeues")
    ).filter(F.col("published_at").isNotNull())
    gauges = {
        "pending": "queue_depth",
        "in_flight": "in_flight",
        "acked": "total_acked",
        "dropped": "total_dropped",
    }
    return with_state(facts, instant(now), logs.rules).agg(
        F.count("*").alias("total_published"),
        *(
            F.count_if(F.col("state") == state).alias(name)
            for state, name in gauges.items()
        ),
        F.coalesce(F.sum("requeues"), F.lit(0)).alias("total_redelivered"),
    )


def redelivery_worklist(logs: QueueLogs, now: datetime) -> DataFrame:
    """Return the messages pending at ``now``, with their next attempt number and delivery ID."""
    next_attempt = F.col("attempts") + 1
    return (
        message_states(logs, now)
        .filter(F.col("state") == "pending")
        .select(
            "message_id",
            next_attempt.alias("next_attempt"),
            (F.col("attempts") > 0).alias("requeued"),
            F.col("state_since").alias("waiting_since"),
            ids.delivery_id("message_id", next_attempt).alias("delivery_id"),
        )
    )


def audit_leases(logs: QueueLogs) -> DataFrame:
    """Validate deliveries against the queue's guarantees, returning one row per delivery and violation."""
    # Sort publishes before their message's leases so that the same scan propagates published_at to each lease.
    publishes = (
        logs.publishes().distinct().withColumn("leased_at", instant(MIN_TIMESTAMP))
    )
    resolved_leases = logs.settled().drop("consumer_id", "lease_expires")
    is_lease = F.col("delivery_id").isNotNull()
    history = ordered.scan_small_groups(
        checkpointed(resolved_leases.unionByName(publishes, allowMissingColumns=True)),
        ["message_id"],
        leases.ATTEMPT_ORDER,
        attempt=ordered.total(is_lease.cast("bigint")),
        published_at=ordered.min_before(F.col("published_at")),
        held_until=ordered.max_before(F.coalesce("acked_at", "reap_at")),
        acked_before=ordered.min_before(F.col("acked_at")),
    )
    leased_at = F.col("leased_at")
    violations = {
        "unknown_message": F.col("published_at").isNull(),
        "before_publish": leased_at < F.col("published_at"),
        "overlap": F.col("held_until") > leased_at,
        "after_ack": F.col("acked_before") <= leased_at,
        "too_many_attempts": F.col("attempt") > logs.rules.max_attempts,
    }
    violation = F.explode(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    )
    return (
        history.filter(is_lease)
        .select("delivery_id", violation.alias("violation"), "message_id", "attempt")
        .filter(F.col("violation").isNotNull())
    )


def _with_stored_message_id(messages: DataFrame, readings: DataFrame) -> DataFrame:
    """Convert messages and add ``stored_message_id`` from the reading with the same store key, if any."""
    join_keys = [f"_{name}" for name in STORE_KEY]
    stored = readings.select(*STORE_KEY, "message_id").toDF(
        *join_keys, "stored_message_id"
    )
    key_exprs = {
        f"_{name}": F.col(name) if name == "ts" else null_to_empty(name)
        for name in STORE_KEY
    }
    return (
        convert_message_fields(messages)
        .withColumns(key_exprs)
        .join(stored, join_keys, "left")
        .drop(*join_keys)
    )


def find_exhausted_messages(logs: QueueLogs) -> DataFrame:
    """Return the full unacked messages that exhausted their attempts, with ``attempts`` and ``dropped_at``."""
    final_states = with_state(message_facts(logs), instant(MAX_TIMESTAMP), logs.rules)
    dropped = final_states.filter(F.col("state") == "dropped").selectExpr(
        "message_id", "attempts", "reap_at AS dropped_at"
    )
    return keep_first(logs.messages, ["message_id"], ["published_at"]).join(
        dropped, "message_id"
    )


def dropped_messages(logs: QueueLogs, readings: DataFrame) -> DataFrame:
    """Return ``find_exhausted_messages`` with a ``verdict`` indicating whether each message is replayable."""
    messages = find_exhausted_messages(logs)
    store_status = F.when(F.col("stored_message_id").isNull(), "replayable").otherwise(
        "key_stored"
    )
    verdict = F.coalesce("reason", store_status)
    return _with_stored_message_id(messages, readings).select(
        *messages.columns, verdict.alias("verdict")
    )


def reconcile_store(logs: QueueLogs, readings: DataFrame) -> DataFrame:
    """Reconcile published messages against the store, returning the ack and storage status of each."""
    messages = logs.messages.select(
        "message_id", "timestamp", "value", *STORE_KEY[1:]
    ).distinct()
    deliveries = leases.with_reap_time(logs.deliveries, logs.rules)
    acked = (
        leases.join_timely_acks(deliveries, logs.acks)
        .groupBy("message_id")
        .agg(F.min("acked_at").alias("acked_at"))
    )
    status = (
        F.when(F.col("reason").isNotNull(), "invalid")
        .when(F.col("stored_message_id").isNull(), "missing")
        .when(F.col("stored_message_id") == F.col("message_id"), "stored")
        .otherwise("shadowed")
    )
    return _with_stored_message_id(
        messages.join(acked, "message_id", "left"), readings
    ).select(
        "message_id",
        F.col("acked_at").isNotNull().alias("acked"),
        status.alias("status"),
        "stored_message_id",
    )

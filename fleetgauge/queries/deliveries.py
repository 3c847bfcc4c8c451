"""Reports on the outcomes of the queue's leases, acks and messages."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import leases, ledger, traffic
from fleetgauge.plans import queue
from fleetgauge.queries import REPORT_TIME
from fleetgauge.session import new_scratch_path
from fleetgauge.sources.archive import read_queue_logs, read_table


def ack_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Return whether the queue accepts each acknowledged delivery ID, with the reason for any rejection."""
    logs = read_queue_logs(spark, archive)
    return leases.ack_outcomes(logs.deliveries, logs.acks)


def ack_results(spark: SparkSession, archive: str) -> DataFrame:
    """Return the queue's response to each ack request."""
    logs = read_queue_logs(spark, archive)
    return leases.ack_results(logs.deliveries, logs.acks)


def lease_outcomes(spark: SparkSession, archive: str) -> DataFrame:
    """Return each lease's attempt number, outcome and end time. Ack requests without a consumer ID are ignored."""
    logs = read_queue_logs(spark, archive)
    outcomes = leases.lease_outcomes(
        logs.deliveries, leases.filter_acks_with_consumer(logs.acks)
    )
    return outcomes.select(
        "delivery_id", "message_id", "attempt", "outcome", "ended_at"
    )


def consumer_scorecard(spark: SparkSession, archive: str) -> DataFrame:
    """Return lease counts, expiry counts and ack latency per consumer and day."""
    return leases.consumer_scorecard(read_queue_logs(spark, archive).settled())


def lease_duration_tuning(spark: SparkSession, archive: str) -> DataFrame:
    """Count the deliveries that would have been acked in time for lease durations from 5 seconds to 2 minutes."""
    logs = read_queue_logs(spark, archive)
    durations = [timedelta(seconds=seconds) for seconds in (5, 10, 20, 30, 45, 60, 120)]
    return leases.lease_tuning(logs.deliveries, logs.acks, durations)


def lease_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Return the leases that violate one of the queue's guarantees."""
    return ledger.audit_leases(read_queue_logs(spark, archive))


def message_states(
    spark: SparkSession, archive: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Write and return the ledger of message states: pending, in flight, acked or dropped."""
    return queue.write_ledger(
        read_queue_logs(spark, archive), now, new_scratch_path(spark, "ledger")
    )


def queue_snapshot(
    spark: SparkSession, archive: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Reconstruct the queue's status metrics as of ``now`` from its logs."""
    return ledger.queue_snapshot(read_queue_logs(spark, archive), now)


def redelivery_worklist(
    spark: SparkSession, archive: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the messages pending delivery, each with its next attempt."""
    return ledger.redelivery_worklist(read_queue_logs(spark, archive), now)


def queue_depth_timeline(spark: SparkSession, archive: str) -> DataFrame:
    """Return the backlog and in-flight message counts for each minute."""
    return traffic.depth_timeline(read_queue_logs(spark, archive))


def delivery_latency_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Return daily quantiles of publish-to-ack latency."""
    return traffic.latency_quantiles(read_queue_logs(spark, archive))


def dropped_messages(spark: SparkSession, archive: str) -> DataFrame:
    """Recover the messages the queue dropped, distinguishing poison messages from replayable ones."""
    stored_readings = read_table(spark, archive, "gpu_metrics")
    dropped_df = queue.recover_dropped(
        read_queue_logs(spark, archive),
        stored_readings,
        new_scratch_path(spark, "dropped"),
    )
    return dropped_df.select(
        "message_id", "uuid", "metric_name", "attempts", "dropped_at", "verdict"
    )


def store_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile all published messages against the store to find acknowledged readings that are missing."""
    return ledger.reconcile_store(
        read_queue_logs(spark, archive), read_table(spark, archive, "gpu_metrics")
    )

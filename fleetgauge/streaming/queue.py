"""Streaming tables maintained from the queue's message, lease and ack logs."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.defaults import LIVE_PERIOD
from fleetgauge.functions.times import (
    instant,
    micros_between,
    seconds_between,
    to_utc_date,
)
from fleetgauge.operators import leases, ledger
from fleetgauge.operators.leases import LEASE_KEY, QueueRules
from fleetgauge.operators.rows import keep_first
from fleetgauge.session import cached, run_concurrently
from fleetgauge.storage.folders import Folder, format_sequence_number
from fleetgauge.storage.table import MicroBatch, Table
from fleetgauge.streaming import batches

_LEASE_COLUMNS = (*LEASE_KEY, "message_id", "leased_at", "lease_expires", "reap_at")
_ACK_COLUMNS = (*LEASE_KEY, "ack_id", "acked_at")


def deduplicate_messages(
    messages: DataFrame,
    location: str,
    progress: str,
    idle_wait: timedelta | None = None,
) -> StreamingQuery:
    """Append each message to a table exactly once, no matter how late its duplicates arrive.

    Duplicates share a ``published_at``, so each batch is only checked against its own time range of the table.
    Unlike ``dropDuplicates`` without a watermark, this avoids unbounded streaming state.
    """
    table = Table(messages.sparkSession, location, partition_by="day")

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        with cached(batch_df):
            table.insert_absent(
                batch_df, ["message_id", "published_at"], order=["published_at"]
            )

    return batches.start(
        messages.withColumn("day", to_utc_date("published_at")),
        process_batch,
        progress,
        idle_wait,
    )


class LeaseLog:
    """Time-partitioned log of all leases and acks, used to join them regardless of arrival order.

    Acks are partitioned by ``period``. Leases are partitioned by ``shelf``, a time bucket sized to their duration:
    a lease lasting up to ``2 ** scale`` periods goes in the bucket of that width in which it starts. The partition
    value thus bounds when its leases can be acked, so a few very long leases don't defeat pruning for the rest.
    """

    _SCALES = 64

    def __init__(self, spark: SparkSession, location: str, period: timedelta) -> None:
        self._leases = Table(spark, f"{location}/leases", partition_by="shelf")
        self._acks = Table(spark, f"{location}/acks", partition_by="period")
        self._period = period
        self._seconds = int(period.total_seconds())

    @staticmethod
    def events(deliveries: DataFrame, acks: DataFrame, rules: QueueRules) -> DataFrame:
        """Union leases and acks into one stream, exploding ack requests to one row per delivery id."""
        exploded_acks = leases.explode_acks(acks).dropna(subset=LEASE_KEY)
        return leases.with_reap_time(deliveries, rules).unionByName(
            exploded_acks, allowMissingColumns=True
        )

    def add(self, events: DataFrame, batch: MicroBatch) -> tuple[DataFrame, DataFrame]:
        """Write a batch of ``events`` and return its new leases and the on-time lease/ack pairs it completes.

        Replaying a batch returns the same result. These are batch joins, so Spark can split a skewed delivery key.
        """
        arrival = F.lit(f"{batch.stream}/{batch.number}").alias("arrival")
        batch_leases = events.filter(F.isnotnull("leased_at")).select(
            *_LEASE_COLUMNS, arrival, self._shelf().alias("shelf")
        )
        acks = events.filter(F.isnotnull("acked_at")).select(*_ACK_COLUMNS, arrival)
        acks = acks.withColumn("period", batches.period_start("acked_at", self._period))
        lease_spans, ack_spans, *_ = run_concurrently(
            events.sparkSession,
            lambda: list(
                map(self._shelf_span, self._leases.partitions_of(batch_leases))
            ),
            lambda: list(map(self._period_span, self._acks.partitions_of(acks))),
            lambda: self._leases.insert_absent(
                batch_leases, ["delivery_id", "leased_at"], order=["leased_at"]
            ),
            lambda: self._acks.append(acks, batch),
        )
        candidate_leases = self._leases.read(
            lambda partition: _overlaps_any(
                self._shelf_span(partition), [*ack_spans, *lease_spans]
            )
        )
        candidate_acks = self._acks.read(
            lambda partition: _overlaps_any(self._period_span(partition), lease_spans)
        )

        is_new = F.col("arrival") == arrival
        new_leases, old_leases = (
            candidate_leases.filter(condition).select(*_LEASE_COLUMNS)
            for condition in (is_new, ~is_new)
        )
        pairs = new_leases.join(candidate_acks.select(*_ACK_COLUMNS), LEASE_KEY)
        pairs = pairs.union(old_leases.join(acks.select(*_ACK_COLUMNS), LEASE_KEY))
        return new_leases, pairs.filter(leases.acked_in_time())

    def _shelf(self) -> Column:
        num_periods = F.greatest(
            F.ceil(seconds_between("leased_at", "reap_at") / self._seconds), F.lit(1)
        )
        scale = F.when(num_periods == 1, 0).otherwise(F.length(F.bin(num_periods - 1)))
        return (
            F.floor(F.unix_seconds("leased_at") / (self._seconds * F.pow(2, scale)))
            * self._SCALES
            + scale
        )

    def _shelf_span(self, partition: str) -> range:
        """Return the range of epoch seconds during which a partition's leases may be in flight."""
        bucket, scale = divmod(int(partition), self._SCALES)
        return range(
            bucket * self._seconds << scale, (bucket + 2) * self._seconds << scale
        )

    def _period_span(self, period: str) -> range:
        return range(int(period), int(period) + self._seconds)


def _overlaps_any(span: range, others: Iterable[range]) -> bool:
    return any(span.start < other.stop and other.start < span.stop for other in others)


def match_acks(
    deliveries: DataFrame,
    acks: DataFrame,
    location: str,
    progress: str,
    idle_wait: timedelta | None = None,
    rules: QueueRules = QueueRules(),
    period: timedelta = LIVE_PERIOD,
) -> StreamingQuery:
    """Append each delivery that was acked in time to a table, with its first ack and the ack latency.

    Leases may have any duration, and rows may arrive out of order. ``period`` must not change for a location.
    """
    table = Table(deliveries.sparkSession, location, partition_by="period")
    lease_log = LeaseLog(deliveries.sparkSession, location, period)
    order_by = ["ack_micros", "ack_id"]

    def select_first_acks(pairs: DataFrame) -> DataFrame:
        matches = pairs.select(
            "delivery_id",
            "message_id",
            "consumer_id",
            "ack_id",
            micros_between("leased_at", "acked_at").alias("ack_micros"),
            (F.col("acked_at") > F.col("lease_expires")).alias("after_expiry"),
            batches.period_start("leased_at", period).alias("period"),
        )
        return keep_first(matches, ["delivery_id"], order_by)

    def process_batch(events: DataFrame, batch: MicroBatch) -> None:
        with (
            cached(events),
            cached(select_first_acks(lease_log.add(events, batch)[1])) as matches,
        ):
            if table.insert_absent(matches, ["delivery_id"]).count == matches.count():
                return
            # The earliest ack may arrive in a later batch, in which case it replaces the stored one.
            periods = table.partitions_of(matches)
            existing = table.read(lambda partition: partition in periods).select(
                "delivery_id", F.struct(*order_by).alias("kept")
            )
            earlier_acks = (
                matches.join(existing, "delivery_id")
                .filter(F.struct(*order_by) < F.col("kept"))
                .drop("kept")
            )
            if not earlier_acks.isEmpty():
                table.upsert(earlier_acks, ["delivery_id"])

    return batches.start(
        LeaseLog.events(deliveries, acks, rules), process_batch, progress, idle_wait
    )


class MessageStateTable:
    """Table of each message's state, maintained from streams whose events may arrive out of order.

    The event-time clock is the latest publish, lease or on-time ack, so a lease can expire without an event for its
    message. Each batch rewrites only the *open* partition, which holds the messages still in the queue. Acked and
    dropped messages are appended to their publish-time partition. ``period`` must not change for a location.

    Leases and acks with no open message stay in the open partition, in a row with a null state. Such a row either
    awaits its publish event or is a late update to a finished message. ``states`` merges these updates on read, so
    batches never have to scan the full history, and ``tidy`` compacts them into the historical partitions.
    """

    _OPEN = -(2**62)

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: QueueRules = QueueRules(),
        period: timedelta = LIVE_PERIOD,
    ) -> None:
        self.table = Table(spark, location, partition_by="period")
        self._log = LeaseLog(spark, location, period)
        self._clocks = Folder(spark, f"{location}/_clock")
        self._rules = rules
        self._period = period

    def follow(
        self,
        messages: DataFrame,
        deliveries: DataFrame,
        acks: DataFrame,
        progress: str,
        idle_wait: timedelta | None = None,
    ) -> StreamingQuery:
        """Start updating the table from the three streams."""
        publishes = messages.select("message_id", "published_at")
        events = LeaseLog.events(deliveries, acks, self._rules).unionByName(
            publishes, allowMissingColumns=True
        )
        return batches.start(events, self._apply, progress, idle_wait)

    def states(self, now: datetime | None = None) -> DataFrame:
        """Return published messages' states as of the last batch, or at a later ``now`` assuming no new events."""
        facts = ledger.aggregate_message_facts(self.table.read()).filter(
            F.isnotnull("published_at")
        )
        states = ledger.with_state(
            facts, instant(now) if now else self._now(), self._rules
        )
        return states.select("message_id", "state", "attempts", "state_since")

    def tidy(self) -> None:
        """Compact late updates into their messages' partitions. Scans all ids; run it while the stream is idle."""
        base = self.table.existing_version()
        snapshot = self.table.scan(base.folders, base.schema)
        pending_updates = self.table.read(self._is_open).filter(
            F.isnull("published_at")
        )
        periods = self.table.partitions_of(
            snapshot.join(pending_updates, "message_id", "left_semi")
        )
        self.table.rewrite(
            lambda period: period in periods, base.schema, self._settled, base=base
        )

    def _apply(self, events: DataFrame, batch: MicroBatch) -> None:
        with (
            cached(events),
            cached(
                ledger.message_events(
                    self._unfinished(events), *self._log.add(events, batch)
                )
            ) as new_events,
        ):
            self._advance_clock(new_events)

            def merge_events(existing: DataFrame) -> DataFrame:
                return self._settled(
                    new_events.unionByName(existing.select(*new_events.columns))
                )

            self.table.rewrite(
                self._is_open, self._settled(new_events).schema, merge_events, batch
            )

    def _unfinished(self, events: DataFrame) -> DataFrame:
        """Return the batch's publishes, excluding late duplicates of finished messages, which share their period."""
        publishes = events.filter(F.isnotnull("published_at"))
        if not self.table.exists():
            return publishes
        periods = self.table.partitions_of(
            publishes.withColumn("period", self._publish_period())
        )
        return publishes.join(
            self.table.read(lambda period: period in periods), "message_id", "left_anti"
        )

    def _settled(self, facts: DataFrame) -> DataFrame:
        states = ledger.with_state(
            ledger.aggregate_message_facts(facts), self._now(), self._rules
        )
        states = states.withColumn(
            "state", F.when(F.isnotnull("published_at"), F.col("state"))
        )
        is_finished = F.col("state").isin("acked", "dropped")
        return states.withColumn(
            "period", F.when(is_finished, self._publish_period()).otherwise(self._OPEN)
        )

    def _publish_period(self) -> Column:
        return batches.period_start("published_at", self._period)

    def _is_open(self, period: str) -> bool:
        return int(period) == self._OPEN

    def _now(self) -> Column:
        version = self._clocks.last_number()
        epoch_micros = (
            self._clocks.read_text(f"{format_sequence_number(version)}/micros")
            if version
            else None
        )
        return F.timestamp_micros(F.lit(epoch_micros).cast("bigint"))

    def _advance_clock(self, events: DataFrame) -> None:
        max_event_time = F.max(
            F.greatest("published_at", "leased_at", "acked_at", self._now())
        )
        (epoch_micros,) = events.agg(F.unix_micros(max_event_time)).first()
        if epoch_micros is not None:
            self._clocks.publish_text(
                format_sequence_number(self._clocks.last_number() + 1),
                "micros",
                str(epoch_micros),
            )

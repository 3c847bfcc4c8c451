"""Streaming per-streamer event rates for alerting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.defaults import LIVE_PERIOD
from fleetgauge.functions.times import MINUTE, floor_to
from fleetgauge.operators.streamers import ERROR_KINDS, count_events
from fleetgauge.session import cached
from fleetgauge.storage.table import MicroBatch, Table
from fleetgauge.streaming import batches

_KINDS_BY_COUNTER = {"reads": ("read",), "sent": ("sent",), "errors": ERROR_KINDS}


def keep_rates(
    events: DataFrame,
    location: str,
    progress: str,
    idle_wait: timedelta | None = None,
    period: timedelta = LIVE_PERIOD,
) -> StreamingQuery:
    """Maintain per-minute read, send and error counts for each streamer. Duplicate events are counted once.

    ``<location>/events`` holds the deduplicated events. Duplicates share a timestamp, so each batch is only checked
    against its own time range. New rows in that table are merged incrementally into the affected rate partitions.
    """
    rates = Table(events.sparkSession, location, partition_by="period")
    event_log = Table(events.sparkSession, f"{location}/events", partition_by="period")

    def aggregate_rates(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy("streamer_id", "minute").agg(
            *(F.sum(name).alias(name) for name in _KINDS_BY_COUNTER)
        )
        return totals.withColumns(
            {
                "sent_per_second": F.col("sent") / MINUTE.total_seconds(),
                "failing": F.col("errors") > 0,
                "period": batches.period_start("minute", period),
            }
        )

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        with cached(batch_df):
            event_log.insert_absent(
                batch_df, ["event_id", "logged_at"], order=["logged_at"]
            )
        base = rates.version()
        new_events, batch = event_log.unseen_by(base)
        counts = new_events.groupBy(
            "streamer_id", floor_to("logged_at", MINUTE).alias("minute")
        ).agg(
            *(
                count_events(*kinds).alias(name)
                for name, kinds in _KINDS_BY_COUNTER.items()
            )
        )
        new_rates = aggregate_rates(counts)
        rates.merge(
            new_rates,
            lambda existing: aggregate_rates(new_rates.unionByName(existing)),
            batch,
            base,
        )

    events_with_period = events.withColumn(
        "period", batches.period_start("logged_at", period)
    )
    return batches.start(events_with_period, process_batch, progress, idle_wait)

"""Shared micro-batch runner. A batch is committed to the checkpoint only after it has been processed.

No stream uses Spark's state store or a watermark. State is kept in tables partitioned by time, so late
data is never dropped, and a batch touches only the partitions that its rows belong to.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.functions.times import floor_to, micros
from fleetgauge.session import overridden
from fleetgauge.storage.table import MicroBatch

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for triggers and windows."""
    return f"{micros(duration)} microseconds"


def period_start(ts: Column | str, period: timedelta) -> Column:
    """Return the start of the period containing ``ts`` in epoch seconds, for use as a partition value."""
    return F.unix_seconds(floor_to(ts, period))


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], object],
    checkpoint: str,
    interval: timedelta | None,
) -> StreamingQuery:
    """Start a query that runs ``handler`` on each micro-batch. A failed or interrupted batch is replayed on restart.

    ``interval`` is the trigger interval. If it is None, the query processes all available input and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        # A streaming query may disable AQE. The jobs within a batch need it to handle skew and size output files.
        with overridden(
            session, {_AQE_ENABLED_KEY: stream.sparkSession.conf.get(_AQE_ENABLED_KEY)}
        ):
            handler(
                batch_df,
                MicroBatch(
                    session.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )

    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": format_interval(interval)}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()

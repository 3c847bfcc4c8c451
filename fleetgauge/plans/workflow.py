"""An end-to-end job that ingests queued messages into the store and queries the result."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.defaults import RESPONSE_LIMIT
from fleetgauge.operators import lookups
from fleetgauge.operators.lookups import TimeWindow
from fleetgauge.plans.queue import merge_messages
from fleetgauge.storage.store import ReadingStore


def ingest_then_serve(
    messages: DataFrame,
    store_location: str,
    now: datetime,
    cap: int = RESPONSE_LIMIT,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Ingest messages, then return each stored GPU's inserted row count and a summary of its default response."""
    store = ReadingStore(messages.sparkSession, store_location).create(seed)
    added_counts_df = (
        merge_messages(messages, store)
        .rows()
        .groupBy("uuid")
        .agg(F.count("*").alias("added"))
    )

    gpu_stats_df = (
        store.read()
        .groupBy("uuid", "hostname", "gpu_id", "model_name")
        .count()
        .groupBy("uuid")
        .agg(F.count("*").alias("placements"), F.sum("count").alias("stored"))
    )
    window = TimeWindow.resolve(None, None, now)
    response_stats_df = (
        lookups.oldest_in_window(store.read(window.start, window.end), window, cap)
        .groupBy("uuid")
        .agg(
            F.count("*").alias("count"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
    )
    return (
        gpu_stats_df.join(added_counts_df, "uuid", "left")
        .join(response_stats_df, "uuid", "left")
        .fillna(0, ["added", "count"])
        .withColumns({"id": F.col("uuid"), "is_new": F.col("added") == F.col("stored")})
        .select("id", "placements", "added", "is_new", "count", "first_ts", "last_ts")
    )

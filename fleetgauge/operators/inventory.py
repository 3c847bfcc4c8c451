"""GPU inventory: placement history and detection of inactive or noisy GPUs."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.defaults import DEFAULT_WINDOW, UNKNOWN_HOST
from fleetgauge.functions.times import instant, micros_between
from fleetgauge.operators import ordered
from fleetgauge.operators.components import find_component_roots
from fleetgauge.operators.rows import join_skewed, keep_first
from fleetgauge.session import checkpointed

SLOT = ["hostname", "gpu_id"]


def _has_host() -> Column:
    return ~F.col("hostname").isin("", UNKNOWN_HOST)


def get_latest_readings(readings: DataFrame, key: list[str]) -> DataFrame:
    """Return the latest reading per key, breaking timestamp ties by the lowest slot."""
    return keep_first(readings, key, [-F.unix_micros("ts"), *SLOT])


def find_inactive_gpus(
    readings: DataFrame, now: datetime, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Return GPUs with no readings in the ``window`` before ``now``, and whether their host is still reporting."""
    latest_per_slot = (
        readings.filter(F.col("ts") <= instant(now))
        .groupBy("uuid", *SLOT)
        .agg(F.max("ts").alias("ts"))
    )
    is_recent = F.col("ts") >= instant(now - window)
    hosts = latest_per_slot.groupBy("hostname").agg(
        F.bool_or(is_recent).alias("host_reporting")
    )
    inactive_seconds = F.unix_seconds(
        F.timestamp_micros(micros_between("ts", instant(now)))
    )
    return join_skewed(
        get_latest_readings(latest_per_slot, ["uuid"]).filter(~is_recent),
        hosts,
        ["hostname"],
    ).select(
        "uuid",
        *SLOT,
        F.col("ts").alias("last_ts"),
        inactive_seconds.alias("silent_seconds"),
        "host_reporting"
    )


def placement_history(readings: DataFrame) -> DataFrame:
    """Return each GPU's host and slot placements, numbered chronologically. Each is valid until the next starts."""
    placements = readings.filter(_has_host()).select("uuid", "ts", *SLOT).distinct()
    runs = ordered.runs(
        keep_first(placements, ["uuid", "ts"], SLOT).withColumn(
            "slot", F.struct(*SLOT)
        ),
        key=["uuid"],
        edge=["ts", "slot"],
        continues=lambda prev, curr: prev["slot"] == curr["slot"],
        measures={"instants": (F.sum, F.lit(1))},
    )
    intervals = checkpointed(runs).select(
        "uuid",
        "first.slot.*",
        F.col("first.ts").alias("valid_from"),
        F.col("last.ts").alias("last_seen"),
        "instants",
    )
    numbered = ordered.scan(
        intervals,
        ["uuid"],
        ["valid_from"],
        stay=ordered.row_number(),
        valid_to=ordered.following(F.col("valid_from")),
    )
    return numbered.select(
        "uuid", "stay", *SLOT, "valid_from", "last_seen", "valid_to", "instants"
    )


def slot_sharing_groups(readings: DataFrame) -> DataFrame:
    """Group GPUs into connected components, where GPUs are connected if they have occupied the same slot.

    Each GPU is linked only to the minimum UUID of each of its slots, avoiding pairwise edges for high-churn slots.
    """
    slot = F.when(_has_host() & (F.col("gpu_id") != ""), F.struct(*SLOT))
    placements = checkpointed(
        readings.select("uuid", *SLOT).distinct().select("uuid", slot.alias("slot"))
    )
    slot_parents = (
        placements.filter(F.col("slot").isNotNull())
        .groupBy("slot")
        .agg(F.min("uuid").alias("parent"))
    )
    edges = join_skewed(placements, slot_parents, ["slot"], "left").withColumnRenamed(
        "uuid", "node"
    )
    roots = find_component_roots(edges.filter(F.col("parent") < F.col("node")))

    gpus = checkpointed(
        edges.groupBy("node")
        .agg(F.count_if(F.col("parent") == F.col("node")).alias("slots_owned"))
        .join(roots, "node", "left")
        .select(
            F.col("node").alias("uuid"),
            F.coalesce("parent", "node").alias("group_id"),
            "slots_owned",
        )
    )
    groups = gpus.groupBy("group_id").agg(
        F.count("*").alias("group_gpus"), F.sum("slots_owned").alias("group_slots")
    )
    return join_skewed(gpus, groups, ["group_id"]).select(
        "uuid", "group_id", "group_gpus", "group_slots"
    )


def find_noisy_gpus(readings: DataFrame, threshold: float = 0.002) -> DataFrame:
    """Return GPUs whose fraction of all readings exceeds ``threshold``.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than an approximate sketch.
    """
    counts = readings.groupBy("uuid").agg(F.count("*").alias("readings"))
    total = counts.agg(F.sum("readings")).scalar()
    return counts.withColumn("total_readings", total).filter(
        F.col("readings") > threshold * F.col("total_readings")
    )

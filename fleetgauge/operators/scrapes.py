"""Analyse counters from the services' scraped status pages. Counters reset to zero when a process restarts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.json_members import parse_count_members
from fleetgauge.functions.numbers import counter_increase
from fleetgauge.functions.times import HOUR, floor_to
from fleetgauge.operators import ordered
from fleetgauge.operators.rows import with_computed, deduplicate_map_entries
from fleetgauge.session import checkpointed

INSTANCE_KEY = ("service", "instance_id")
SERIES_KEY = (*INSTANCE_KEY, "counter")
SCRAPE_ORDER = ("scraped_at", "scrape_id")
# An increase in these counters means that readings are being lost or retried.
LOSS_COUNTERS = ("total_dropped", "total_redelivered", "db_writes_error_total")


def _is_counter(name: Column) -> Column:
    return name.startswith("total_") | name.endswith("_total")


def parse_status_pages(scrapes: DataFrame) -> DataFrame:
    """Parse each body into ``page``, a map of member name to integer or null. Drop bodies that aren't JSON objects."""
    members = F.map_entries(parse_count_members(F.col("body")))
    parsed = with_computed(scrapes, members=members).filter(
        F.col("members").isNotNull()
    )
    return deduplicate_map_entries(parsed, "members").select(
        *INSTANCE_KEY, *SCRAPE_ORDER, F.map_from_entries("members").alias("page")
    )


def pair_consecutive_pages(scrapes: DataFrame) -> DataFrame:
    """Return each status page after an instance's first, with ``previous_at``, ``previous_page`` and ``restarted``."""
    pairs = ordered.scan(
        checkpointed(parse_status_pages(scrapes)),
        INSTANCE_KEY,
        SCRAPE_ORDER,
        previous_at=ordered.previous(F.col("scraped_at")),
        previous_page=ordered.previous(F.col("page")),
    )

    def is_reset(name: Column, value: Column) -> Column:
        return (_is_counter(name) | (name == "uptime_seconds")) & (
            value < F.col("previous_page")[name]
        )

    return pairs.filter(F.col("previous_at").isNotNull()).withColumn(
        "restarted", F.size(F.map_filter("page", is_reset)) > 0
    )


def counter_samples(pages: DataFrame) -> DataFrame:
    """Explode the output of ``parse_status_pages`` into one row per counter with a non-null ``value``."""
    members = pages.select(
        *INSTANCE_KEY, *SCRAPE_ORDER, F.explode("page").alias("counter", "value")
    )
    return members.filter(_is_counter(F.col("counter")) & F.col("value").isNotNull())


def hourly_increases(scrapes: DataFrame) -> DataFrame:
    """Compute each counter's hourly increase, attributing an increase to the hour in which it was scraped."""
    value = F.col("value")
    previous_value = F.col("before")
    samples = counter_samples(checkpointed(parse_status_pages(scrapes)))
    return (
        ordered.scan(samples, SERIES_KEY, SCRAPE_ORDER, before=ordered.previous(value))
        .groupBy(*SERIES_KEY, floor_to("scraped_at", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("samples"),
            F.coalesce(F.sum(counter_increase(value, previous_value)), F.lit(0)).alias(
                "increase"
            ),
            F.count_if(value < previous_value).alias("resets"),
        )
    )


def detect_restarts(scrapes: DataFrame) -> DataFrame:
    """Return the scrapes that indicate a restart, with a queue's last known in-memory message count before it."""
    previous_page = F.col("previous_page")
    return (
        pair_consecutive_pages(scrapes)
        .filter("restarted")
        .select(
            "scrape_id",
            *INSTANCE_KEY,
            "scraped_at",
            "previous_at",
            F.col("page")["uptime_seconds"].alias("uptime_seconds"),
            (previous_page["queue_depth"] + previous_page["in_flight"]).alias(
                "messages_at_risk"
            ),
        )
    )


def loss_alerts(
    scrapes: DataFrame, counters: Sequence[str] = LOSS_COUNTERS, min_increases: int = 3
) -> DataFrame:
    """Find runs in which one of ``counters`` increased for at least ``min_increases`` consecutive scrapes."""
    samples = (
        counter_samples(parse_status_pages(scrapes))
        .filter(F.col("counter").isin(*counters))
        .groupBy(*SERIES_KEY, "scraped_at")
        .agg(F.max_by("value", "scrape_id").alias("value"))
    )
    # Each run includes the baseline sample before its first increase.
    increasing_runs = ordered.runs(
        samples,
        key=SERIES_KEY,
        edge=["scraped_at", "value"],
        continues=lambda prev, curr: curr["value"] > prev["value"],
        measures={
            "samples": (F.sum, F.lit(1)),
            "earliest": ordered.leading(2, F.col("scraped_at")),
        },
    )
    return increasing_runs.filter(F.col("samples") > min_increases).select(
        *SERIES_KEY,
        F.array_max("earliest").alias("first_at"),
        F.col("last.scraped_at").alias("last_at"),
        (F.col("samples") - 1).alias("rises"),
        (F.col("last.value") - F.col("first.value")).alias("increase"),
    )

"""Detect incidents from the four services' status pages and identify the root-cause stage of each.

A *deployment* is a queue and its streamers, collectors and gateways. Failures cascade between stages.
When the store fails, collectors stop acking, the queue redelivers, drops messages and fills up, and streamers
can no longer send. When the streamers stop or the queue is down, healthy collectors go idle. Each scrape
is therefore assigned a symptom, which is interpreted using the state of its deployment at that minute.

A scrape is compared with its instance's last successful scrape regardless of age, since an outage often appears
as a gap. Every dropped message and every lost buffer is thus attributed to an incident.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, floor_to, seconds_between
from fleetgauge.operators import ordered
from fleetgauge.operators.rows import join_skewed, keep_first
from fleetgauge.operators.scrapes import (
    INSTANCE_KEY,
    pair_consecutive_pages,
    parse_status_pages,
)
from fleetgauge.session import checkpointed

# Pipeline stages, from upstream to downstream.
STAGES = ("streamer", "queue", "collector", "store")
# Default deployment for all instances when there is no instance-to-queue mapping.
WHOLE_FLEET = "all"

# Counters summed per incident, keyed by output column name.
IMPACT_COUNTERS = {
    "streamer_errors": "errors_total",
    "redelivered": "total_redelivered",
    "dropped": "total_dropped",
    "failed_writes": "db_writes_error_total",
    "failed_queries": "db_query_errors_total",
}
# A single missing or stale page can trigger these symptoms, so they are reported only if they persist.
_TRANSIENT_SYMPTOMS = ("unreachable", "idle", "not_sending", "starved")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds that distinguish symptoms from background noise.

    ``error_share`` is the tolerated error rate of an instance, and ``redelivery_share`` the tolerated redelivery
    rate of a queue. A queue has a backlog if its pending messages are stalled, or if its depth is at least
    ``backlog_share`` of capacity and not decreasing; at ``full_share`` or above it applies backpressure to
    streamers. An incident ends after ``quiet`` elapses without symptoms.
    """

    error_share: float = 0.05
    redelivery_share: float = 0.01
    backlog_share: float = 0.5
    full_share: float = 0.95
    quiet: timedelta = 3 * MINUTE


def symptoms(scrapes: DataFrame, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Return one row per scrape with its ``symptom``, if any, and the impact over the interval from ``since``."""
    scrapes = checkpointed(
        keep_first(
            scrapes, [*INSTANCE_KEY, "scraped_at"], [F.desc("scrape_id"), "body"]
        )
    )
    scrape_key = [*INSTANCE_KEY, "scraped_at"]
    failed = scrapes.join(
        parse_status_pages(scrapes), scrape_key, "left_anti"
    ).selectExpr(*scrape_key, "'unreachable' AS symptom")
    symptoms_df = checkpointed(
        _detect_symptoms(pair_consecutive_pages(scrapes), thresholds).unionByName(
            failed, allowMissingColumns=True
        )
    )

    symptom = F.col("symptom")
    adjacent_symptoms = {
        "before": ordered.previous(symptom),
        "after": ordered.following(symptom),
    }
    is_long_gap = (
        seconds_between("since", "scraped_at") > thresholds.quiet.total_seconds()
    )
    is_persistent = (
        (symptom == F.col("before")) | (symptom == F.col("after")) | is_long_gap
    )
    return (
        ordered.scan(symptoms_df, INSTANCE_KEY, ["scraped_at"], **adjacent_symptoms)
        .withColumn(
            "symptom",
            F.when(~symptom.isin(*_TRANSIENT_SYMPTOMS) | is_persistent, symptom),
        )
        .withColumn("since", F.coalesce("since", "scraped_at"))
        .drop(*adjacent_symptoms)
    )


def diagnose_incidents(
    scrapes: DataFrame,
    links: DataFrame | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one row per incident with its ``deployment``, root-cause ``stage``, symptoms and impact.

    ``links`` has ``link_id, instance_id, queue_id``; if it is omitted or empty, all instances form one deployment.
    An incident's ``instance_id`` is null unless all its symptoms come from a single instance.
    """
    symptoms_df = _with_deployment(symptoms(scrapes, thresholds), links).withColumn(
        "minute", floor_to("scraped_at", MINUTE)
    )
    symptoms_df = checkpointed(symptoms_df)
    unhealthy = join_skewed(
        symptoms_df.filter(F.isnotnull("symptom")),
        _deployment_context(symptoms_df),
        ["deployment", "minute"],
    )

    impact_aggs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*IMPACT_COUNTERS, "lost_messages")
    ]
    per_minute = (
        unhealthy.withColumn("stage", _root_cause_stage())
        .filter(F.col("stage").isin(*STAGES))
        .groupBy("deployment", "stage", "minute")
        .agg(
            F.min("since").alias("started_at"),
            F.max("scraped_at").alias("ended_at"),
            F.count_distinct(*INSTANCE_KEY).alias("instances"),
            F.min("instance_id").alias("first_id"),
            F.max("instance_id").alias("last_id"),
            F.collect_set(F.concat_ws(":", "service", "symptom")).alias("symptoms"),
            *impact_aggs,
        )
    )
    gap_seconds = (
        seconds_between("started_at", "ended_at") + thresholds.quiet.total_seconds()
    )
    incident_window = F.session_window(
        "started_at", F.make_interval(secs=gap_seconds.cast("decimal(18,6)"))
    )
    return (
        per_minute.groupBy("deployment", "stage", incident_window)
        .agg(
            F.when(F.min("first_id") == F.max("last_id"), F.min("first_id")).alias(
                "instance_id"
            ),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.max("instances").alias("peak_instances"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("symptoms")))).alias(
                "symptoms"
            ),
            *impact_aggs,
        )
        .drop("session_window")
    )


def _counter_increase(counter: str) -> Column:
    value = F.col("page")[counter]
    return F.when(F.col("restarted"), value).otherwise(
        value - F.col("previous_page")[counter]
    )


def _detect_symptoms(page_pairs: DataFrame, thresholds: Thresholds) -> DataFrame:
    def exceeds_rate(
        error_counter: str, ops_counter: str, max_rate: float = thresholds.error_share
    ) -> Column:
        return _counter_increase(error_counter) > F.greatest(
            max_rate * _counter_increase(ops_counter), F.lit(1)
        )

    def is_stalled(counter: str) -> Column:
        return ~F.col("restarted") & (_counter_increase(counter) == 0)

    def count_buffered(page: Column) -> Column:
        return page["queue_depth"] + F.coalesce(page["in_flight"], F.lit(0))

    page = F.col("page")
    prev_page = F.col("previous_page")
    depth = page["queue_depth"]
    lost_messages = F.when(F.col("restarted"), count_buffered(prev_page))
    is_backlog_high = (depth >= thresholds.backlog_share * page["capacity"]) & (
        depth >= prev_page["queue_depth"]
    )
    is_backlog_growing = (
        is_stalled("total_acked")
        & (depth > prev_page["queue_depth"])
        & (_counter_increase("total_published") > 0)
    )
    symptom = (
        F.when(
            exceeds_rate("db_writes_error_total", "db_writes_success_total"),
            "writes_failing",
        )
        .when(
            exceeds_rate("db_query_errors_total", "requests_total"), "queries_failing"
        )
        .when(lost_messages > 0, "lost_buffer")
        .when(_counter_increase("total_dropped") > 0, "dropping")
        .when(
            exceeds_rate(
                "total_redelivered", "total_published", thresholds.redelivery_share
            ),
            "not_acked",
        )
        .when(is_backlog_high | is_backlog_growing, "backlog")
        .when(is_stalled("total_published"), "starved")
        .when(is_stalled("messages_consumed_total"), "idle")
        .when(
            exceeds_rate("validation_errors_total", "messages_consumed_total"),
            "bad_messages",
        )
        .when(
            is_stalled("rows_sent_total") & (_counter_increase("errors_total") > 0),
            "refused",
        )
        .when(is_stalled("rows_sent_total"), "not_sending")
        .when(exceeds_rate("errors_total", "rows_sent_total"), "bad_input")
    )
    return page_pairs.select(
        *INSTANCE_KEY,
        "scraped_at",
        F.col("previous_at").alias("since"),
        symptom.alias("symptom"),
        (
            F.greatest(count_buffered(page), count_buffered(prev_page))
            >= thresholds.full_share * page["capacity"]
        ).alias("is_full"),
        (
            (F.least(depth, prev_page["queue_depth"]) > 0) & is_stalled("total_acked")
        ).alias("is_stuck"),
        _counter_increase("validation_errors_total").alias("rejected"),
        lost_messages.alias("lost_messages"),
        *(
            _counter_increase(counter).alias(name)
            for name, counter in IMPACT_COUNTERS.items()
        ),
    )


def _with_deployment(symptoms_df: DataFrame, links: DataFrame | None) -> DataFrame:
    """Add ``deployment`` from each instance's latest link. Queues and unlinked instances use their own ID."""
    if links is None or links.isEmpty():
        return symptoms_df.withColumn("deployment", F.lit(WHOLE_FLEET))
    latest_links = links.groupBy("instance_id").agg(
        F.max_by("queue_id", "link_id").alias("queue_id")
    )
    is_linked = (F.col("service") != "queue") & (F.col("queue_id") != "")
    deployment = F.when(is_linked, F.col("queue_id")).otherwise(F.col("instance_id"))
    return (
        join_skewed(symptoms_df, latest_links, ["instance_id"], "left")
        .withColumn("deployment", deployment)
        .drop("queue_id")
    )


def _deployment_context(symptoms_df: DataFrame) -> DataFrame:
    """Compute health flags per deployment and minute, including adjacent minutes to tolerate missed scrapes."""
    symptom = F.col("symptom")
    service = F.col("service")
    refused_count = F.count_if(symptom == "refused")
    not_sending_count = F.count_if(symptom == "not_sending")
    reachable_count = F.count_if(
        (service == "streamer") & F.isnotnull("streamer_errors")
    )
    unacked_count = F.sum(F.col("redelivered") + F.col("dropped"))
    flags = {
        "store_failing": F.bool_or(symptom.isin("writes_failing", "queries_failing")),
        "queue_gone": F.bool_or(
            (service == "queue") & symptom.isin("unreachable", "lost_buffer")
        ),
        # The queue is the streamers' only shared dependency.
        "all_refused": (refused_count >= 2)
        & (refused_count + not_sending_count >= reachable_count),
        "queue_full": F.bool_or("is_full"),
        "messages_wait": F.bool_or(F.col("is_stuck") | (symptom == "backlog")),
        # A poison message fails conversion and is never acked, so it is redelivered until it is dropped.
        "poisoned": (unacked_count > 0) & (F.sum("rejected") > unacked_count / 2),
    }
    context_window = (
        Window.partitionBy("deployment")
        .orderBy(F.unix_seconds("minute"))
        .rangeBetween(-60, 60)
    )
    per_minute = symptoms_df.groupBy("deployment", "minute").agg(
        *(flag.alias(name) for name, flag in flags.items())
    )
    return per_minute.withColumns(
        {
            name: F.coalesce(F.max(name).over(context_window), F.lit(False))
            for name in flags
        }
    )


def _root_cause_stage() -> Column:
    """Return the root-cause stage for a row's symptom given its ``_deployment_context``, or null if there is none."""
    symptom = F.col("symptom")
    is_queue_down = F.col("queue_gone") | (F.col("all_refused") & ~F.col("queue_full"))
    downstream_stage = F.when(F.col("store_failing"), "store").otherwise("collector")
    is_ingest_failing = symptom.isin("refused", "not_sending", "bad_input", "starved")
    return (
        F.when(symptom.isin("writes_failing", "queries_failing"), "store")
        .when(symptom.isin("unreachable", "lost_buffer"), F.col("service"))
        .when(
            symptom.isin("dropping", "not_acked")
            & F.col("poisoned")
            & ~F.col("store_failing"),
            "streamer",
        )
        .when(symptom.isin("dropping", "not_acked", "backlog"), downstream_stage)
        .when((is_ingest_failing | (symptom == "idle")) & is_queue_down, "queue")
        .when(symptom == "idle", F.when(F.col("messages_wait"), downstream_stage))
        .when(is_ingest_failing & F.col("queue_full"), downstream_stage)
        .otherwise("streamer")
    )

"""Tests for attributing outages to their root-cause stage, using simulated traffic that is consistent across stages."""

import json
from collections import Counter

import pytest

from fleetgauge.operators import incidents
from tests.build import at, table, values

CAPACITY = 5000
COUNTERS = {
    "streamer": ["rows_sent_total", "errors_total"],
    "queue": ["total_published", "total_acked", "total_redelivered", "total_dropped"],
    "collector": [
        "messages_consumed_total",
        "db_writes_success_total",
        "db_writes_error_total",
    ],
}


def deployment(name, outages, unscraped=(), depth=0):
    """Simulate an hour of scrapes of two streamers, a queue and two collectors.

    ``outages`` maps each outage type to the minutes in which it is active.
    """
    instances = [
        ("streamer", 0),
        ("streamer", 1),
        ("queue", 0),
        ("collector", 0),
        ("collector", 1),
    ]
    counters = {
        service: Counter(dict.fromkeys(names, 0)) for service, names in COUNTERS.items()
    }
    baseline_depth, rows = depth, []
    for minute in range(60):
        outage = next(
            (outage for outage, minutes in outages.items() if minute in minutes), None
        )
        sent = (
            0
            if outage in ("streamers stop", "queue down")
            else min(1200, CAPACITY - depth)
        )
        is_consuming = outage not in (
            "queue down",
            "collectors hang",
            "collectors down",
        )
        consumed = min(max(depth + sent - baseline_depth, 0), 4000) * is_consuming
        failed = consumed * (outage == "store down")
        depth += sent - consumed
        is_rejected = not sent and outage != "streamers stop"
        counters["streamer"].update(
            rows_sent_total=sent // 2, errors_total=12 * is_rejected
        )
        counters["queue"].update(
            total_published=sent,
            total_acked=consumed - failed,
            total_redelivered=2 * failed,
            total_dropped=failed,
        )
        counters["collector"].update(
            messages_consumed_total=consumed // 2 + failed,
            db_writes_success_total=(consumed - failed) // 20,
            db_writes_error_total=3 * failed // 20,
        )
        if outage == "queue down":
            counters["queue"], depth, baseline_depth = Counter(), 0, 0
        for service, replica in instances if minute not in unscraped else ():
            gauges = (
                {"queue_depth": depth, "in_flight": 0, "capacity": CAPACITY}
                if service == "queue"
                else {}
            )
            is_down = outage in (f"{service} down", f"{service}s down")
            body = None if is_down else json.dumps({**counters[service], **gauges})
            rows.append(
                (
                    len(rows),
                    at(60 * minute),
                    service,
                    f"{name}-{service}-{replica}",
                    body,
                )
            )
    return rows


def diagnose(spark, rows, links=()):
    return incidents.diagnose_incidents(
        table(spark, "counter_scrapes", rows),
        table(spark, "service_links", list(links)),
    )


def test_gaps_and_isolated_malformed_or_stale_scrapes_are_not_incidents(spark):
    rows = deployment("a", {}, unscraped=range(20, 40))
    for malformed_index in (7, 31):
        rows[malformed_index] = (*rows[malformed_index][:-1], "<html>")
    for stale_index in (50, 62, 73):
        rows[stale_index] = (*rows[stale_index][:-1], rows[stale_index - 5][-1])
    assert diagnose(spark, rows + rows[:9]).isEmpty()


@pytest.mark.parametrize(
    ("trouble", "stage", "evidence"),
    [
        ("streamers stop", "streamer", "streamer:not_sending"),
        ("queue down", "queue", "queue:unreachable"),
        ("collectors hang", "collector", "collector:idle"),
        ("collectors down", "collector", "streamer:refused"),
        ("store down", "store", "collector:writes_failing"),
    ],
)
def test_outage_produces_one_incident_for_root_cause_stage(
    spark, trouble, stage, evidence
):
    incidents_df = diagnose(spark, deployment("a", {trouble: range(10, 20)}))
    ((*incident, symptoms),) = values(
        incidents_df, "stage", "started_at", "ended_at", "symptoms"
    )
    # A collector outage fills the queue, so backpressure blocks the streamers for one extra minute.
    assert incident == [
        stage,
        at(9 * 60),
        at((20 if stage == "collector" else 19) * 60),
    ]
    assert evidence in symptoms


@pytest.mark.parametrize(
    "unscraped", [(), [*range(8, 22), *range(38, 52)]], ids=["scraped", "in gaps"]
)
def test_incidents_count_all_lost_and_dropped_messages(spark, unscraped):
    rows = deployment(
        "a",
        {"queue down": range(10, 20), "store down": range(40, 50)},
        unscraped,
        depth=2000,
    )
    losses = values(diagnose(spark, rows), "stage", "lost_messages", "dropped")
    assert losses == [("queue", 2000, 0), ("store", 0, 12_000)]


def test_deployments_are_diagnosed_independently(spark):
    rows = deployment("a", {"queue down": range(10, 20)}) + deployment(
        "b", {"streamers stop": range(10, 20)}
    )
    instances = sorted({row[3] for row in rows})
    links = [
        (link_id, instance, f"{instance[0]}-queue-0")
        for link_id, instance in enumerate(instances)
    ]
    incidents_df = diagnose(spark, rows, [(-1, "b-streamer-0", "a-queue-0"), *links])
    assert values(incidents_df, "deployment", "stage") == [
        ("a-queue-0", "queue"),
        ("b-queue-0", "streamer"),
    ]

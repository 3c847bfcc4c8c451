"""Boundary tests for the queue's lease and ack semantics."""

from datetime import timedelta

import pytest

from fleetgauge.operators import leases, ledger
from fleetgauge.operators.leases import QueueRules
from fleetgauge.operators.ledger import QueueLogs
from tests.build import ack, at, lease, queued_message, table, values


@pytest.fixture
def logs(spark):
    def build_logs(deliveries, acks=(), messages=("m1",), config=QueueRules()):
        return QueueLogs(
            table(
                spark,
                "queue_messages",
                [queued_message(message_id, 0) for message_id in messages],
            ),
            table(spark, "deliveries", deliveries),
            table(spark, "ack_requests", list(acks)),
            config,
        )

    return build_logs


def test_ack_is_accepted_until_lease_is_reaped(logs):
    # Leased at 1 s, expired at 31 s, reaped at 35 s.
    ack_times = {"early": 0.5, "instant": 1, "expired": 34.999999, "reaped": 35}
    acks = [
        ack(ack_id, seconds, name)
        for ack_id, (name, seconds) in enumerate(ack_times.items())
    ]
    outcomes = logs([lease(name, name, 1) for name in ack_times], acks).outcomes()
    assert values(outcomes, "delivery_id", "outcome", "ended_at") == [
        ("early", "requeued", at(35)),
        ("expired", "acked", at(34.999999)),
        ("instant", "acked", at(1)),
        ("reaped", "requeued", at(35)),
    ]


def test_only_first_ack_from_matching_consumer_completes_delivery(logs):
    acks = [
        ack(1, 2, "d1", consumer="C1"),
        ack(2, 3, None, "d1", "d1"),
        ack(3, 4, "d1", consumer="c2"),
    ]
    queue = logs(
        [lease("d1", "m1", 0)], [*acks, ack(4, 1, "d1", consumer=""), ack(5, 1)]
    )
    assert values(
        leases.ack_outcomes(queue.deliveries, queue.acks),
        "ack_id",
        "position",
        "reason",
    ) == [
        (1, 1, "consumer_id mismatch"),
        (2, 1, "unknown delivery_id"),
        (2, 2, None),
        (2, 3, "unknown delivery_id"),
        (3, 1, "unknown delivery_id"),
    ]
    assert values(
        leases.ack_results(queue.deliveries, queue.acks),
        "ack_id",
        "status",
        "acked",
        "rejected_ids",
    ) == [
        (1, 207, 0, ["d1"]),
        (2, 207, 1, ["", "d1"]),
        (3, 207, 0, ["d1"]),
        (4, 400, 0, []),
        (5, 200, 0, []),
    ]


@pytest.mark.parametrize(
    ("now", "expected"),
    [
        (-1, []),
        (0, [("pending", 0, at(0))]),
        (39.9, [("in_flight", 1, at(1))]),
        (40, [("pending", 1, at(40))]),
        (50, [("in_flight", 2, at(50))]),
        (80, [("dropped", 2, at(80))]),
    ],
)
def test_unacked_message_is_redelivered_then_dropped(logs, now, expected):
    config = QueueRules(reaper_interval=timedelta(seconds=10), max_attempts=2)
    queue = logs(
        [lease("d1", "m1", 1), lease("d2", "m1", 50), lease("d3", "stray", 1)],
        config=config,
    )
    assert (
        values(
            ledger.message_states(queue, at(now)), "state", "attempts", "state_since"
        )
        == expected
    )


def test_queue_snapshot_accounts_for_every_message(logs):
    deliveries = [
        lease("d1", "m1", 0),
        lease("d2", "m1", 40),
        lease("d3", "m2", 40),
        lease("d4", "m3", 0),
    ]
    queue = logs(
        deliveries,
        [ack(1, 41, "d2"), ack(2, 55, "d3")],
        messages=("m1", "m1", "m2", "m3", "m4"),
    )
    assert ledger.queue_snapshot(queue, at(50)).first().asDict() == {
        "total_published": 4,
        "queue_depth": 2,
        "in_flight": 1,
        "total_acked": 1,
        "total_dropped": 0,
        "total_redelivered": 2,
    }
    worklist = ledger.redelivery_worklist(queue, at(50))
    assert values(worklist, "message_id", "next_attempt", "requeued") == [
        ("m3", 2, True),
        ("m4", 1, False),
    ]
    assert len(set(values(worklist, "delivery_id"))) == 2

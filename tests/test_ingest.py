"""Tests for queue intake and the collector jobs. The malformed payloads are synthetic."""

import json

import pytest

from fleetgauge.operators import polls
from fleetgauge.operators.convert import to_readings
from fleetgauge.operators.intake import validate_requests
from fleetgauge.plans import collector, queue
from fleetgauge.queries import collectors, messages
from fleetgauge.schema import READING_COLUMNS, WIRE_FIELDS
from fleetgauge.sources.archive import read_table
from fleetgauge.sources.streams import kafka_records_to_requests
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import Table
from tests.build import at, message, poll, table, values

MIXED_VALIDITY_POLL = poll(
    1,
    message(1),
    message(timestamp="not-a-time", value="x"),
    message(3),
    message(value="not-a-number"),
)


def test_intake_is_idempotent_and_assigns_distinct_ids_to_identical_bodies(
    spark, tmp_path
):
    valid_body = json.dumps(message(labels_raw="ee"), ensure_ascii=False)
    bodies = [
        valid_body,
        valid_body,
        valid_body.replace("ee", "eé"),
        json.dumps(message(uuid="", value="")),
        "{",
    ]
    requests = table(
        spark,
        "publish_requests",
        [(n, at(n), "s1", body) for n, body in enumerate(bodies)],
    )

    ids = values(
        queue.accept_requests(requests, f"{tmp_path}/one", len(valid_body))[0],
        "request_id",
        "message_id",
    )
    assert len({message_id for _, message_id in ids}) == 2
    for output in ("one", "another"):
        accepted_df, rejected_df = queue.accept_requests(
            requests, f"{tmp_path}/{output}", len(valid_body)
        )
        assert values(accepted_df, "request_id", "message_id") == ids
        assert values(rejected_df, "request_id", "reason", "body") == [
            (2, "too_large", bodies[2]),
            (3, "missing_uuid", bodies[3]),
            (4, "bad_json", "{"),
        ]


def test_kafka_records_become_requests_with_distinct_ids(spark):
    body = json.dumps(message()).encode()
    records = [(None, body, 0, 1, at(0)), (b"s1", body, 1, 0, at(0))]
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    validated_df = validate_requests(
        kafka_records_to_requests(spark.createDataFrame(records, schema))
    )
    assert values(validated_df, "uuid") == ["GPU-a"] * 2
    assert len(set(values(validated_df, "message_id"))) == 2


def test_wire_encode_writes_ordered_string_members_and_omits_empty_labels(
    spark, awkward_archive
):
    for row in messages.wire_encode(spark, awkward_archive).collect():
        members = [
            (name, row[name])
            for name in WIRE_FIELDS
            if name != "labels_raw" or row.labels_raw
        ]
        assert list(json.loads(row.payload).items()) == members
        assert row.payload.splitlines() == [row.payload]


def test_invalid_items_are_quarantined_and_valid_items_in_same_poll_are_stored(
    spark, tmp_path
):
    fields = {
        "hostname": "h",
        "gpu_id": "g",
        "metric_name": "n",
        "value": "2.5",
        "device": "d",
        "uuid": "u",
    }
    fields |= {"model_name": "o", "labels_raw": "l", "message_id": "m"}
    responses = table(
        spark,
        "consume_responses",
        [MIXED_VALIDITY_POLL, poll(2, message(1, value="9"), message(4, **fields))],
    )
    for added in (3, 0):
        result = collector.collect(responses, f"{tmp_path}/store", str(tmp_path))
        assert result.counts() == {
            "consumed": 6,
            "invalid": 2,
            "added": added,
            "taken": 4 - added,
        }

    stored_rows = values(
        ReadingStore(spark, f"{tmp_path}/store").read(), *READING_COLUMNS
    )
    assert [(row[0], row[4]) for row in stored_rows[:2]] == [(at(1), 1.0), (at(3), 1.0)]
    assert stored_rows[2] == (at(4), "h", "g", "n", 2.5, "d", "u", "o", "l", "m")
    quarantine_df = Table(spark, tmp_path / "quarantine").read()
    assert values(quarantine_df, "delivery_id", "reason") == [
        ("d1.2", "invalid_timestamp"),
        ("d1.4", "invalid_value"),
    ]


def test_nothing_is_stored_or_acked_when_all_items_are_invalid(spark, tmp_path):
    responses = table(spark, "consume_responses", [poll(1, message(value="x"))])
    assert collector.collect_and_acknowledge(
        responses, f"{tmp_path}/store", str(tmp_path)
    ).isEmpty()
    assert not list(tmp_path.glob("store/**/*.parquet"))


def test_acks_require_successful_write_and_include_duplicate_keys(
    spark, tmp_path, monkeypatch
):
    def raise_unavailable(*_):
        raise OSError("the store is unavailable")

    responses = table(
        spark, "consume_responses", [MIXED_VALIDITY_POLL, poll(2, message(1))]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ReadingStore, "insert", raise_unavailable)
        collector.collect_and_acknowledge(responses, f"{tmp_path}/store", str(tmp_path))
    assert not (tmp_path / "acks").exists()

    collector.collect_and_acknowledge(responses, f"{tmp_path}/store", str(tmp_path))
    acks_df = spark.read.json(f"{tmp_path}/acks")
    assert values(acks_df, "consumer_id", "delivery_ids") == [
        ("c1", ["d1.1", "d1.3"]),
        ("c1", ["d2.1"]),
    ]


def test_each_poll_is_acked_once_across_reruns_and_interruption(
    spark, tmp_path, monkeypatch
):
    def acknowledge(*poll_ids):
        responses = table(
            spark,
            "consume_responses",
            [poll(poll_id, message(poll_id)) for poll_id in poll_ids],
        )
        return values(
            collector.collect_and_acknowledge(
                responses, f"{tmp_path}/store", str(tmp_path)
            ),
            "poll_id",
        )

    def raise_interrupted(*_):
        raise InterruptedError

    assert (acknowledge(1), acknowledge(1)) == ([1], [])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(collector, "write_json_lines", raise_interrupted)
        acknowledge(1, 2)
    assert acknowledge(2, 3) == [2, 3]
    assert values(spark.read.json(f"{tmp_path}/acks"), "delivery_ids") == [
        ["d1.1"],
        ["d2.1"],
        ["d3.1"],
    ]


def test_truncated_response_yields_no_items_and_counts_as_undecodable(spark):
    body = MIXED_VALIDITY_POLL[-1]
    rows = [
        MIXED_VALIDITY_POLL,
        (2, at(2), "c1", 200, body[:-30]),
        (3, at(3), "c1", 500, body),
        (4, at(4), "c1", 204, None),
    ]
    items, undecodable_count = collector.unpack_polls(
        table(spark, "consume_responses", rows)
    )
    assert (values(items, "poll_id"), undecodable_count) == ([1] * 4, 1)


def test_poison_message_is_deduplicated_and_retains_full_payload(spark, tmp_path):
    poison_message = message(value="x", message_id="m1")
    responses = table(
        spark, "consume_responses", [poll(1, poison_message), poll(2, poison_message)]
    )
    for _ in range(2):
        report_df = collector.report_poison_messages(responses, str(tmp_path))
        assert values(report_df, "deliveries", "message") == [(2, poison_message)]


def test_poison_report_accumulates_across_batches(spark, tmp_path):
    for poll_id in (1, 2):
        batch = table(
            spark,
            "consume_responses",
            [poll(poll_id, message(value="x"), message(value=f"only {poll_id}"))],
        )
        report_df = collector.report_poison_messages(batch, str(tmp_path))
    assert values(report_df, "value", "deliveries", "first_polled", "last_polled") == [
        ("only 1", 1, at(1), at(1)),
        ("only 2", 1, at(2), at(2)),
        ("x", 2, at(1), at(2)),
    ]


def test_parallel_collectors_insert_only_rows_matching_source_items(
    spark, awkward_archive
):
    inserted_df = collectors.parallel_collectors_ingest(
        spark, awkward_archive, writers=3
    )
    source_df = to_readings(
        polls.converted_items(read_table(spark, awkward_archive, "consume_responses"))
    )
    assert not inserted_df.isEmpty()
    assert inserted_df.subtract(source_df).isEmpty()

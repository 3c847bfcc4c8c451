"""Test streaming jobs under restarts, failures, batch replays and late data. All malformed input is synthetic."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.sources.streams import read_line_stream, read_log_stream
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import Table, partition_of
from fleetgauge.streaming import fleet, ingest, queue, streamers
from tests.build import (
    HEADER,
    ack,
    at,
    write_landing_file,
    lease,
    message,
    poll,
    queued_message,
    reading,
    record,
    values,
    write_export,
)

DAY = 86_400


def period(seconds):
    return str(int(at(seconds).timestamp()))


def run_and_assert_stateless(query):
    query.awaitTermination()
    assert not any(progress.stateOperators for progress in query.recentProgress)


class StreamHarness:
    """Manage a streaming query's directories, write its input and run it until all input is processed."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.progress = f"{folder}/progress"

    def feed(self, log_name, *batches):
        for rows in batches:
            write_landing_file(self.folder, log_name, rows)
        return read_log_stream(
            self.spark, f"{self.folder}/{log_name}", log_name, files_per_batch=1
        )

    def keep(self, job, *streams, **options):
        run_and_assert_stateless(
            job(*streams, f"{self.folder}/table", self.progress, **options)
        )
        return self.read("table")

    def follow(self, state_table, messages=(), deliveries=(), acks=()):
        logs = {
            "queue_messages": messages,
            "deliveries": deliveries,
            "ack_requests": acks,
        }
        run_and_assert_stateless(
            state_table.follow(
                *(self.feed(name, list(rows)) for name, rows in logs.items()),
                self.progress,
            )
        )
        return values(
            state_table.states(), "message_id", "state", "attempts", "state_since"
        )

    def folders(self):
        return set(Table(self.spark, self.folder / "table").version().folders)

    def written_since(self, folders_before):
        return set(map(partition_of, self.folders() - folders_before))

    def ingest(self, job, stream, **options):
        job(
            stream, f"{self.folder}/store", str(self.folder), self.progress, **options
        ).awaitTermination()
        return self.read("store")

    def read(self, table_name):
        return Table(self.spark, self.folder / table_name).read()

    def stop_before_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between a batch's writes and its commit."""
        commits_dir = self.folder / "progress/commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            *commits_dir.glob(f"{last_batch_id}*"),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()


@pytest.fixture
def stage(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def unavailable(*_, **__):
    raise OSError("the file system is unavailable")


def test_collector_stores_quarantines_and_logs_exactly_once_despite_failure_and_replay(
    spark, stage, monkeypatch
):
    stage.ingest(
        ingest.collect_polls, stage.feed("consume_responses", [poll(1, message(0))])
    )
    second_batch = [
        poll(
            2, message(0, value="2"), message(-90 * DAY, value="3"), message(value="x")
        )
    ]
    polls = stage.feed("consume_responses", second_batch)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ReadingStore, "insert", unavailable)
        stage.ingest(ingest.collect_polls, polls)
    assert stage.read("store").count() == 1

    stage.ingest(ingest.collect_polls, polls)
    stage.stop_before_last_commit()
    assert values(stage.ingest(ingest.collect_polls, polls), "ts", "value") == [
        (at(-90 * DAY), 3.0),
        (at(0), 1.0),
    ]
    assert values(stage.read("quarantine"), "batch_id", "reason") == [
        (1, "invalid_value")
    ]
    batch_log_df = ingest.read_batch_log(spark, str(stage.folder))
    assert values(batch_log_df, "batch_id", "consumed", "invalid", "added") == [
        (0, 1, 0, 1),
        (1, 3, 1, 1),
    ]


def test_running_stream_processes_new_files(stage):
    requests = stage.feed("publish_requests", [(1, at(1), "s1", json.dumps(message()))])
    store_path = f"{stage.folder}/store"
    poll_interval = timedelta(milliseconds=100)
    query = ingest.load_requests(
        requests, store_path, str(stage.folder), stage.progress, idle_wait=poll_interval
    )
    try:
        query.processAllAvailable()
        stage.feed(
            "publish_requests",
            [(2, at(2), "s1", json.dumps(message(value="2"))), (3, at(3), "s1", None)],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(stage.read("store"), "value") == [1.0]
    assert values(stage.read("quarantine"), "request_id", "reason") == [(3, "bad_json")]


def test_stream_continues_after_rejected_or_aborted_export(spark, stage):
    write_export(stage.folder / "in/a.csv", "bad,header", record())
    write_export(
        stage.folder / "in/b.csv",
        HEADER,
        record(value="2"),
        "broken",
        record(gpu_id="1"),
    )
    lines = read_line_stream(spark, f"{stage.folder}/in")
    stage.ingest(ingest.load_exports, lines, bad_limit=1)
    stage.stop_before_last_commit()
    write_export(stage.folder / "in/c.csv", "pod," + HEADER, "p," + record(value="3"))

    assert values(
        stage.ingest(ingest.load_exports, lines, bad_limit=1), "ts", "value"
    ) == [(at(2), 2.0), (at(3), 3.0)]
    file_statuses = values(stage.read("files"), "status", "stop_record_no")
    assert file_statuses == [("missing_columns", None), ("ok", None), ("ok", 3)]
    assert values(stage.read("quarantine"), "record_text") == ["broken"]


@pytest.mark.parametrize("files_per_batch", [1, 9])
def test_earliest_export_takes_precedence_regardless_of_batch_size(
    spark, stage, files_per_batch
):
    for index, name in enumerate("dcba"):
        write_export(
            stage.folder / f"in/{name}.csv", HEADER, *[record(value=str(index))] * 4
        )
    stored_df = stage.ingest(
        ingest.load_exports,
        read_line_stream(spark, f"{stage.folder}/in", files_per_batch),
    )
    assert values(stored_df, "ts", "value") == [
        (at(1 + second), max(second - 3, 0)) for second in range(7)
    ]


def test_keeps_first_json_line_per_key(spark, stage):
    lines = (json.dumps(message(value=str(value))) for value in range(5, 20))
    write_export(stage.folder / "in/a.json", *lines, "", "not json")
    assert values(
        stage.ingest(
            ingest.load_json_lines, read_line_stream(spark, f"{stage.folder}/in")
        ),
        "value",
    ) == [5.0]
    assert values(stage.read("quarantine"), "body") == ["not json"]


def test_failed_refresh_leaves_gpu_list_readable(stage, monkeypatch):
    stage.keep(fleet.keep_gpu_list, stage.feed("gpu_metrics", [reading(0), reading(1)]))
    readings = stage.feed("gpu_metrics", [reading(2), reading(3, host="node-2")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "stage", unavailable)
        stage.keep(fleet.keep_gpu_list, readings)
    assert values(stage.read("table"), "hostname") == ["node-1"]
    assert values(stage.keep(fleet.keep_gpu_list, readings), "hostname") == [
        "node-1",
        "node-2",
    ]


def test_older_reading_does_not_overwrite_latest(stage):
    late_rows = [reading(4, 2.0, host="a"), reading(5, 3.0, host="c")]
    readings = stage.feed("gpu_metrics", [reading(5, 1.0, host="b")], late_rows)
    assert values(stage.keep(fleet.keep_latest_readings, readings), "ts", "value") == [
        (at(5), 1.0)
    ]


def test_host_load_counts_late_reading_once_and_rewrites_only_affected_partition(stage):
    def make_reading(seconds, utilization):
        return reading(seconds, utilization, metric="core_util_pct")

    stage.keep(
        fleet.keep_host_load,
        stage.feed(
            "gpu_metrics",
            [make_reading(600, 10), make_reading(601, 10), make_reading(4200, 5)],
        ),
    )
    folders_before = stage.folders()
    readings = stage.feed("gpu_metrics", [make_reading(602, 40)])
    stage.keep(fleet.keep_host_load, readings)
    stage.stop_before_last_commit()
    assert values(
        stage.keep(fleet.keep_host_load, readings),
        "window_start",
        "readings",
        "mean_util",
        "max_util",
    ) == [
        (at(300), 3, 20.0, 40.0),
        (at(600), 3, 20.0, 40.0),
        (at(3900), 1, 5.0, 5.0),
        (at(4200), 1, 5.0, 5.0),
    ]
    assert stage.written_since(folders_before) == {period(0)}


def test_late_reading_rewrites_only_affected_session_partition(stage):
    long_session_rows = [reading(seconds) for seconds in range(-300, DAY + 1, 300)]
    other_host_rows = [reading(day * DAY + 9, host="node-2") for day in range(-2, 4)]
    stage.keep(
        fleet.keep_sessions,
        stage.feed("gpu_metrics", long_session_rows + other_host_rows),
    )
    folders_before = stage.folders()
    sessions_df = stage.keep(
        fleet.keep_sessions, stage.feed("gpu_metrics", [reading(-600)])
    )
    assert values(sessions_df, "hostname", "readings") == [
        ("node-1", len(long_session_rows) + 1),
        *[("node-2", 1)] * 6,
    ]
    assert stage.written_since(folders_before) == {"2026-03-09"}


def test_late_reading_merges_sessions_across_midnight_and_is_counted_once(stage):
    initial_readings = stage.feed(
        "gpu_metrics",
        [reading(-2 * DAY), reading(-200), reading(400), reading(700.000001)],
    )
    assert stage.keep(fleet.keep_sessions, initial_readings).count() == 4
    readings = stage.feed("gpu_metrics", [reading(100, metric="fault_code")])
    stage.keep(fleet.keep_sessions, readings)
    stage.stop_before_last_commit()
    assert values(
        stage.keep(fleet.keep_sessions, readings),
        "first_ts",
        "last_ts",
        "readings",
        "faults",
    ) == [
        (at(-2 * DAY), at(-2 * DAY), 1, 0),
        (at(-200), at(400), 3, 1),
        (at(700.000001), at(700.000001), 1, 0),
    ]


def test_rates_count_each_event_once_across_restarts(stage):
    sent_event = (1, at(10), "s1", "sent")
    stage.keep(
        streamers.keep_rates,
        stage.feed(
            "streamer_events", [sent_event, sent_event, (2, at(DAY), "s1", "read")]
        ),
    )
    folders_before = stage.folders()
    events = stage.feed("streamer_events", [sent_event, (3, at(59), "s1", "invalid")])
    stage.keep(streamers.keep_rates, events)
    stage.stop_before_last_commit()
    rates_df = stage.keep(streamers.keep_rates, events)
    assert values(rates_df, "minute", "sent", "errors", "failing") == [
        (at(0), 1, 1, True),
        (at(DAY), 0, 0, False),
    ]
    assert stage.written_since(folders_before) == {period(0)}


def test_deduplicates_messages_regardless_of_lateness(stage):
    old_message = queued_message("m1", 0, hostname=None)
    stage.keep(
        queue.deduplicate_messages,
        stage.feed(
            "queue_messages",
            [old_message, old_message],
            [queued_message("m2", 90 * DAY)],
        ),
    )
    stage.stop_before_last_commit()
    deduplicated_df = stage.keep(
        queue.deduplicate_messages,
        stage.feed("queue_messages", [old_message, queued_message("m3", 0)]),
    )
    assert values(deduplicated_df, "message_id", "hostname") == [
        ("m1", None),
        ("m2", "node-1"),
        ("m3", "node-1"),
    ]


def test_matches_early_acks_and_breaks_cross_batch_ties_by_ack_id(stage):
    def run_matching(deliveries, *ack_batches):
        streams = stage.feed("deliveries", deliveries), stage.feed(
            "ack_requests", *ack_batches
        )
        return values(
            stage.keep(queue.match_acks, *streams),
            "delivery_id",
            "ack_id",
            "after_expiry",
        )

    assert run_matching([lease("d1", "m1", 1)], [ack(7, 32, "d1", "d1")]) == [
        ("d1", 7, True)
    ]
    tied_ack = ack(5, 32, "d1")
    duplicate_ack = ack(3, 33, "d1")
    early_ack = ack(8, DAY, "d2")
    assert run_matching(
        [], [tied_ack, duplicate_ack, early_ack], [ack(9, 3 * DAY, "d3")]
    ) == [("d1", 5, True)]
    assert run_matching([lease("d2", "m2", DAY)]) == [("d1", 5, True), ("d2", 8, False)]


def test_matches_leases_regardless_of_duration_age_and_arrival_order(stage):
    epoch_offset = -at(0).timestamp()
    long_leases = [
        lease("day", "m1", 3599, length=DAY),
        lease("years", "m2", -1, length=9000 * DAY),
    ]
    new_lease = lease("new", "m3", 99 * DAY)
    old_lease = lease("old", "m4", epoch_offset)
    deliveries = stage.feed("deliveries", long_leases, [new_lease], [old_lease])
    late_acks = [ack(2, 3598 + DAY, "day"), ack(3, 8999 * DAY, "years")]
    acks = stage.feed(
        "ack_requests",
        [ack(1, epoch_offset, "old")],
        [ack(4, 99 * DAY + 30, "new")],
        late_acks,
    )
    matched_df = stage.keep(queue.match_acks, deliveries, acks)
    assert values(matched_df, "ack_id", "delivery_id") == [
        (1, "old"),
        (2, "day"),
        (3, "years"),
    ]


def test_state_table_expires_leases_and_handles_out_of_order_acks(spark, stage):
    state_table = queue.MessageStateTable(
        spark, f"{stage.folder}/table", period=timedelta(minutes=1)
    )
    first_lease = lease("d1", "m1", 1)
    assert stage.follow(
        state_table, [queued_message("m1", 0)], [first_lease], [ack(1, 125, "d2")]
    ) == [("m1", "in_flight", 1, at(1))]
    assert stage.follow(state_table, deliveries=[lease("d2", "m2", 121)]) == [
        ("m1", "pending", 1, at(35))
    ]
    stage.stop_before_last_commit()
    states = stage.follow(state_table, [queued_message("m2", 2)], [first_lease])
    assert states == [("m1", "pending", 1, at(35)), ("m2", "acked", 1, at(125))]


def test_state_table_skips_historical_partitions_and_applies_late_events(spark, stage):
    state_table = queue.MessageStateTable(spark, f"{stage.folder}/table")
    attempts = [lease(f"d{attempt}", "m1", 40 * attempt) for attempt in range(3)]
    assert stage.follow(
        state_table, [queued_message("m1", 0), queued_message("m2", DAY)], attempts
    )[0] == ("m1", "dropped", 3, at(110))

    folders_before = stage.folders()
    expected = [("m1", "acked", 3, at(41)), ("m2", "in_flight", 1, at(DAY))]
    assert (
        stage.follow(
            state_table,
            [queued_message("m1", 0)],
            [lease("d9", "m2", DAY)],
            [ack(1, 41, "d1")],
        )
        == expected
    )
    assert period(0) not in stage.written_since(folders_before)
    state_table.tidy()
    assert (
        values(stage.read("table"), "message_id", "state", "attempts", "state_since")
        == expected
    )

    for history_glob in (f"**/period={period(0)}", "leases/*/*"):
        for part_file in stage.folder.glob(f"table/{history_glob}/*.parquet"):
            part_file.write_text("made unreadable for the test")
    logs = {
        "queue_messages": [],
        "deliveries": [lease("d5", "m2", 2 * DAY)],
        "ack_requests": [ack(2, 2 * DAY, "d5")],
    }
    state_table.follow(
        *(stage.feed(name, rows) for name, rows in logs.items()), stage.progress
    ).awaitTermination()
    assert values(
        state_table.table.read(lambda partition: partition == period(DAY)),
        "state",
        "attempts",
    ) == [("acked", 2)]

"""Test the reading store and its underlying tables: key uniqueness, failures, concurrent writes and compaction."""

import itertools
import math
import shutil
import sqlite3
from contextlib import closing
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetgauge.plans import compaction, queue, retention
from fleetgauge.plans.rollup import refresh_rollup
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.session import run_concurrently
from fleetgauge.storage import database
from fleetgauge.storage import table as tables
from fleetgauge.storage.folders import Folder, Scratch, format_sequence_number
from fleetgauge.storage.store import InvalidReadings, ReadingStore
from fleetgauge.storage.table import (
    MicroBatch,
    ConcurrentModificationError,
    Table,
    everything,
)
from tests.build import at, queued_message, reading, table, values

DAY = 86_400


@pytest.fixture
def store(spark, tmp_path):
    return ReadingStore(spark, f"{tmp_path}/store")


@pytest.fixture
def readings(spark):
    return lambda *rows: table(spark, "gpu_metrics", list(rows))


def inject_before_first_commit(monkeypatch, action):
    """Run ``action`` once, after a writer has staged its files but before it commits them."""
    original_publish = Folder.publish_text

    def publish_with_hook(*args):
        monkeypatch.setattr(Folder, "publish_text", original_publish)
        action()
        return original_publish(*args)

    monkeypatch.setattr(Folder, "publish_text", publish_with_hook)


def stop():
    raise InterruptedError


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20], ids=["shuffled", "broadcast"])
def test_insert_keeps_first_write_per_key(
    store, readings, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_KEY_BYTES", broadcast_bytes)
    store.load(readings(reading(0, 5.0)))
    conflicting_row = reading(0, 1.0, "GPU-b")
    other_host_row = reading(1, 4.0, host="Node-1")
    batch_df = readings(
        conflicting_row, reading(1, 3.0), reading(1, 2.0, "GPU-b"), other_host_row
    )
    assert store.insert(batch_df, ["value"]).count == 2
    assert store.insert(batch_df, ["value"]).count == 0
    assert values(store.read(), "value", "uuid") == [
        (2.0, "GPU-b"),
        (4.0, "GPU-a"),
        (5.0, "GPU-a"),
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    batches=st.lists(
        st.lists(st.sampled_from([-DAY, -1, 0, 1, DAY]), max_size=5),
        min_size=2,
        max_size=3,
    )
)
def test_store_is_independent_of_batch_boundaries_and_replays(
    spark, tmp_path_factory, batches
):
    store = ReadingStore(spark, tmp_path_factory.mktemp("store"))
    arrival_counter = itertools.count(0.0)
    expected = {}
    for seconds in [*batches, batches[0]]:
        rows = [reading(second, next(arrival_counter)) for second in seconds]
        store.insert(table(spark, "gpu_metrics", rows[::-1]), ["value"])
        expected = {row[0]: row for row in reversed(rows)} | expected
    assert values(store.read(), *READING_COLUMNS) == sorted(expected.values())


def test_empty_batch_and_repeated_create_are_noops(store, readings, tmp_path):
    store.create(readings(reading(0)))
    files = sorted(tmp_path.rglob("*"))
    store.insert(readings(), ["value"])
    store.create(readings(reading(1)))
    assert sorted(tmp_path.rglob("*")) == files


@pytest.mark.parametrize(
    "rows",
    [
        [reading(0, None)],
        [reading(0, host=None)],
        [reading(0), reading(0, uuid="GPU-b")],
    ],
)
def test_load_rejects_nulls_and_duplicate_keys(store, readings, rows):
    with pytest.raises(InvalidReadings):
        store.load(readings(reading(5), *rows))
    assert not store.table.exists()


def test_range_read_prunes_partitions_and_files_are_sorted_by_gpu_and_time(
    store, readings
):
    store.load(readings(*(reading(-n * 977, uuid=f"GPU-{n % 3}") for n in range(300))))
    files = store.read(at(-DAY), at(-1)).inputFiles()
    assert files
    for path in files:
        assert "/ts_date=2026-03-07/" in path
        arrow_table = pq.read_table(
            path.removeprefix("file://"), columns=["uuid", "ts"], partitioning=None
        )
        assert arrow_table == arrow_table.sort_by(
            [("uuid", "ascending"), ("ts", "ascending")]
        )


def test_readings_with_extreme_timestamps_are_stored_once(spark, store):
    timestamps = [
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
        "9999-12-31T23:59:59.999999Z",
    ]
    messages_df = table(
        spark,
        "queue_messages",
        [queued_message(ts, 0, timestamp=ts) for ts in timestamps],
    )
    assert [queue.merge_messages(messages_df, store).count for _ in range(2)] == [3, 0]
    assert [day.isoformat() for day in values(store.read(), "ts_date")] == [
        ts[:10] for ts in timestamps
    ]


def test_range_read_handles_timestamps_after_year_9999(spark, store):
    queue.merge_messages(
        table(
            spark,
            "queue_messages",
            [queued_message("m", 0, timestamp="9999-12-31T23:59:59-05:00")],
        ),
        store,
    )
    assert (store.read(start=at(0)).count(), store.read(end=at(0)).count()) == (1, 0)


def test_finds_latest_version_without_full_listing(spark, tmp_path):
    reused_folder = Folder(spark, tmp_path)
    for version in range(1, 40):
        (tmp_path / format_sequence_number(version)).mkdir()
        assert Folder(spark, tmp_path).last_number() == version
        assert version % 7 or reused_folder.last_number() == version


def test_writer_rechecks_keys_after_concurrent_commit(store, readings, monkeypatch):
    store.create()
    inject_before_first_commit(
        monkeypatch, lambda: store.load(readings(reading(1, 9.0), reading(2, 9.0)))
    )
    write_result = store.load(readings(reading(0), reading(1)))
    assert values(write_result.rows(), "ts") == [at(0)]
    assert values(store.read(), "ts", "value") == [
        (at(0), 1.0),
        (at(1), 9.0),
        (at(2), 9.0),
    ]


def test_concurrent_writers_store_each_key_once(spark, store, readings):
    batches = [
        readings(*(reading(second, float(writer)) for second in range(writer, 40)))
        for writer in range(5)
    ]
    write_results = run_concurrently(
        spark, *(partial(store.insert, batch_df, ["value"]) for batch_df in batches)
    )
    assert sum(result.count for result in write_results) == 40
    assert values(store.read(), "ts") == [at(second) for second in range(40)]


def test_exactly_one_concurrent_publish_succeeds_per_name(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    for name in map(str, range(15)):
        results = run_concurrently(
            spark,
            *(
                partial(folder.publish_text, name, "by", str(writer))
                for writer in range(8)
            ),
        )
        assert results.count(True) == 1
        assert folder.read_text(f"{name}/by") == str(results.index(True))
    assert not list(tmp_path.rglob("_draft-*"))


def test_failed_or_interrupted_write_leaves_table_unchanged(
    store, readings, monkeypatch
):
    store.load(readings(reading(0)))
    with pytest.raises(PySparkException):
        store.insert(
            readings(reading(1)).withColumn(
                "device", F.raise_error("lost").cast("string")
            ),
            ["value"],
        )
    inject_before_first_commit(monkeypatch, stop)
    with pytest.raises(InterruptedError):
        store.load(readings(reading(1)))
    assert store.read().count() == 1
    assert len(store.table.retired_folders()) == 1
    assert store.load(readings(reading(1))).count == 1


def test_batch_replay_is_idempotent_and_returns_original_count(
    spark, store, readings, tmp_path
):
    assert [
        store.insert(readings(reading(0)), ["value"], MicroBatch("s", 0)).count
        for _ in range(2)
    ] == [1, 1]
    assert store.read().count() == 1

    target = Table(spark, tmp_path / "tally")
    single_row_df = spark.range(1)
    for batch in (
        MicroBatch("s", 0),
        MicroBatch("s", 1),
        MicroBatch("s", 1),
        MicroBatch("other", 0),
    ):
        target.rewrite(everything, single_row_df.schema, single_row_df.union, batch)
    assert target.read().count() == 3


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    def make_df(*rows):
        return spark.createDataFrame(rows, "id int, part int, text string")

    target = Table(spark, tmp_path, partition_by="part")
    target.upsert(make_df((1, 1, "old"), (2, 1, "old"), (3, -2, "old")), ["id"])
    target.upsert(make_df((2, 1, "new"), (4, 1, "new")), ["id"])
    assert values(target.read(), "id", "text") == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
        (4, "new"),
    ]
    assert [Path(folder).name for folder in target.retired_folders()] == ["part=1"]

    inject_before_first_commit(
        monkeypatch, lambda: target.upsert(make_df((5, 1, "rival")), ["id"])
    )
    with pytest.raises(ConcurrentModificationError):
        target.upsert(make_df((6, 1, "late")), ["id"])
    assert values(target.read(), "id") == [1, 2, 3, 4, 5]


def test_scratch_folder_is_under_checkpoint_dir_and_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.save(spark.range(3)).count() == 3
        assert scratch.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not scratch.exists()


@pytest.fixture
def compact(spark, store, readings):
    for batch_index in range(3):
        store.load(
            readings(
                *(reading(day * DAY + batch_index, math.nan) for day in (-2, -1, 0))
            )
        )
    return partial(compaction.compact, spark, store.table.folder.path, date(2026, 3, 8))


def test_compaction_merges_files_in_closed_partitions_and_is_idempotent(store, compact):
    assert values(
        compact(), "day", "closed", "readings", "files_before", "files_after"
    ) == [
        (date(2026, 3, 6), True, 3, 3, 1),
        (date(2026, 3, 7), True, 3, 3, 1),
        (date(2026, 3, 8), False, 3, 3, 3),
    ]
    compacted_version = store.table.version()
    compact()
    assert store.table.version() == compacted_version


def test_compaction_preserves_concurrently_written_late_reading(
    store, readings, compact, monkeypatch
):
    inject_before_first_commit(
        monkeypatch, lambda: store.load(readings(reading(-DAY + 50)))
    )
    compact()
    assert store.read().count() == store.read().distinct().count() == 10


def test_failed_compaction_leaves_store_unchanged(store, compact, monkeypatch):
    version_before = store.table.version()
    original_stage = Table.stage
    inject_before_first_commit(monkeypatch, stop)
    with pytest.raises(InterruptedError):
        compact()
    monkeypatch.setattr(
        Table,
        "stage",
        lambda self, df, files: original_stage(
            self, df.withColumn("value", F.lit(0.0))
        ),
    )
    with pytest.raises(compaction.CompactionMismatchError):
        compact()
    assert store.table.version() == version_before


def test_rollup_counts_each_reading_once_despite_reruns_interruptions_and_compaction(
    spark, store, readings, monkeypatch
):
    store_path = store.table.folder.path

    def load(*messages):
        queue.merge_messages(table(spark, "queue_messages", list(messages)), store)

    def refresh():
        return values(
            refresh_rollup(spark, store_path, f"{store_path}-hourly"),
            "hour",
            "readings",
            "finite",
            "mean_value",
        )

    store.create(readings(reading(0, 2.0)))
    assert refresh() == [(at(0), 1, 1, 2.0)]
    for _ in range(2):
        load(
            queued_message("m1", 0, 0, value="9"),
            queued_message("m2", 0, 5, value="4"),
            queued_message("m3", 0, -40 * DAY, value="nan"),
        )
        assert refresh() == [(at(-40 * DAY), 1, 0, None), (at(0), 2, 2, 3.0)]

    load(queued_message("m4", 0, 6, value="6"))
    compaction.compact(spark, store_path, date.max)
    inject_before_first_commit(monkeypatch, stop)
    with pytest.raises(InterruptedError):
        refresh()
    assert refresh() == [(at(-40 * DAY), 1, 0, None), (at(0), 3, 3, 4.0)]


def test_retention_counts_each_reading_once_despite_earlier_cutoffs_interruptions_and_late_data(
    spark, store, readings, monkeypatch
):
    paths = store.table.folder.path, f"{store.table.folder.path}-summaries"

    def read_history():
        columns = (
            "day",
            "raw_readings",
            "summarised_readings",
            "summary_hours",
            "finite",
            "mean_value",
        )
        return [
            row[1:] for row in values(retention.daily_history(spark, *paths), *columns)
        ]

    store.load(
        readings(
            reading(-DAY, math.nan),
            reading(0, 1.0),
            reading(20, 2.0),
            reading(30, 6.0),
            reading(DAY),
        )
    )
    retention.expire_readings(spark, *paths, cut=at(20))
    inject_before_first_commit(
        monkeypatch, lambda: inject_before_first_commit(monkeypatch, stop)
    )
    with pytest.raises(InterruptedError):
        retention.expire_readings(spark, *paths, cut=at(2 * DAY))
    assert read_history() == [(0, 1, 1, 0, None), (2, 1, 1, 3, 3.0), (1, 0, 0, 1, 1.0)]

    inject_before_first_commit(
        monkeypatch, lambda: store.load(readings(reading(3600, 7.0)))
    )
    for folder in retention.expire_readings(spark, *paths, cut=at(DAY)):
        shutil.rmtree(folder)
    assert read_history()[1] == (1, 3, 1, 4, 4.0)
    retention.expire_readings(spark, *paths, cut=at(DAY))
    assert retention.expire_readings(spark, *paths, cut=at(DAY)) == []
    assert read_history() == [(0, 1, 1, 0, None), (0, 4, 2, 4, 4.0), (1, 0, 0, 1, 1.0)]
    assert values(store.read(), "ts") == [at(DAY)]


def test_database_load_round_trips_and_skips_existing_keys(spark, readings, tmp_path):
    target = database.Database.sqlite(f"{tmp_path}/readings.db")
    edge_values = [math.inf, -math.inf, 0.1 + 0.2, 1e-300, math.nan]
    rows = [
        reading(n / 1e6, value, labels="a='\n\"é😀")
        for n, value in enumerate(edge_values)
    ]
    rows += [reading(0, host="node-1 "), reading(0, slot="00")]
    for batch in (rows[:3], [reading(0, 5.0, "GPU-late"), *rows[1:]], rows):
        database.create_table(target)
        database.insert_readings(target, readings(*batch), ["message_id"])

    stored_df = database.read_table(spark, target)
    assert stored_df.columns == list(READING_COLUMNS)
    assert stored_df.count() == len(rows)
    assert readings(*rows).exceptAll(stored_df).isEmpty()
    assert values(
        database.read_table(spark, target, "GPU-a", at(2e-6), at(3e-6)), "value"
    ) == [1e-300, 0.1 + 0.2]
    assert database.read_table(spark, target, "GPU-late").isEmpty()
    with closing(sqlite3.connect(tmp_path / "readings.db")) as connection:
        assert connection.execute(
            "SELECT name FROM pragma_index_info('idx_gpu_metrics_uuid_ts')"
        ).fetchall() == [
            ("uuid",),
            ("ts",),
        ]


def test_scratch_table_detects_corruption_without_checksum_files(spark):
    with Scratch(spark) as scratch:
        saved_df = scratch.save(
            spark.range(1000, numPartitions=1).select(F.xxhash64("id").alias("noise"))
        )
        assert saved_df.distinct().count() == 1000
        assert not list(Path(scratch.path).rglob("*.crc"))
        (file,) = Path(scratch.path).rglob("*.parquet")
        content = bytearray(file.read_bytes())
        # Simulate corruption by flipping one bit of a value.
        content[4000] ^= 1
        file.write_bytes(content)
        with pytest.raises(Py4JJavaError, match="CRC checksum verification failed"):
            saved_df.collect()

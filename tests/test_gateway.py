"""Tests for gateway lookups and the JSON output of the gateway jobs."""

import json
import math

import pytest

from fleetgauge.operators import lookups
from fleetgauge.plans.gateway import Gateway, UnknownGpu
from fleetgauge.plans.gpu_list import refresh_gpu_list
from fleetgauge.queries.gateway import telemetry_window
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import Table
from tests.build import at, reading, table, values


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    location = str(tmp_path_factory.mktemp("store"))
    rows = [reading(-3600.000001), reading(-3600, math.nan), reading(0, -math.inf)]
    rows += [reading(0, host="Node-1"), reading(1)]
    rows += [
        reading(-90_000, uuid="GPU-b", slot="10"),
        reading(-90_000, uuid="GPU-b", slot="2"),
    ]
    ReadingStore(spark, location).load(table(spark, "gpu_metrics", rows))
    return location


def json_lines(directory):
    def reject_constant(constant):
        raise AssertionError(f"{constant} is not JSON")

    lines = (
        line
        for part in sorted(directory.glob("*.json"))
        for line in part.read_text().splitlines()
    )
    return [json.loads(line, parse_constant=reject_constant) for line in lines]


def request(request_id, uuid, start=None, end=None):
    return request_id, at(0), "g1", "telemetry", uuid, start, end


def test_default_window_is_last_hour_inclusive(spark, store):
    result_df = Gateway(spark, store).telemetry("GPU-a", now=at(0))
    expected = [(1, at(-3600), "node-1"), (2, at(0), "Node-1"), (3, at(0), "node-1")]
    assert values(result_df, "position", "timestamp", "hostname") == expected
    capped_df = Gateway(spark, store, cap=2).telemetry("GPU-a", now=at(0))
    assert values(capped_df, "position", "timestamp", "hostname") == expected[:2]


def test_unknown_gpu_raises_instead_of_returning_empty_result(spark, store):
    assert Gateway(spark, store).telemetry("GPU-b", now=at(0)).isEmpty()
    with pytest.raises(UnknownGpu):
        Gateway(spark, store).telemetry("gpu-a", now=at(0))


@pytest.mark.parametrize(
    "arguments",
    [
        ("",),
        ("GPU-a", "2026-03-08"),
        ("GPU-a", None, "soon"),
        ("GPU-unknown", "2026-03-08T00:00:01Z"),
    ],
)
def test_invalid_requests_are_rejected(spark, store, arguments):
    with pytest.raises(ValueError):
        Gateway(spark, store).telemetry(*arguments, now=at(0))


def test_telemetry_window_uses_predicate_pushdown_without_shuffle(
    spark, sample_archive, capsys
):
    telemetry_window(spark, sample_archive).explain("formatted")
    plan = capsys.readouterr().out
    assert all(
        fragment in plan
        for fragment in (
            "EqualTo(uuid",
            "GreaterThanOrEqual(ts",
            "TakeOrderedAndProject",
        )
    )
    assert "Exchange" not in plan
    assert "labels_raw" not in plan


def test_gpu_export_is_sorted_by_host_and_slot(spark, store, tmp_path):
    Gateway(spark, store).export_gpus(f"{tmp_path}/gpus")
    assert [tuple(gpu.values()) for gpu in json_lines(tmp_path / "gpus")] == [
        ("GPU-a", "Node-1", "0", "M1"),
        ("GPU-a", "node-1", "0", "M1"),
        ("GPU-b", "node-1", "10", "M1"),
        ("GPU-b", "node-1", "2", "M1"),
    ]


def test_responses_are_standard_json_with_data_or_error(spark, store, tmp_path):
    requests = [
        request(1, "GPU-a"),
        request(2, "GPU-b"),
        request(3, "GPU-c"),
        request(4, "GPU-a", "today"),
    ]
    Gateway(spark, store).serve(
        table(spark, "api_requests", requests), f"{tmp_path}/out"
    )
    first, *others = sorted(
        json_lines(tmp_path / "out"), key=lambda response: response["request_id"]
    )
    assert [entry["value"] for entry in first["data"]] == ["NaN", 1.0, "-Infinity"]
    assert first["data"][0]["timestamp"] == "2026-03-07T23:00:00.000000Z"
    assert others == [
        {"request_id": 2, "status": 200, "id": "GPU-b", "count": 0, "data": []},
        {"request_id": 3, "status": 404, "error": "not_found"},
        {"request_id": 4, "status": 400, "error": "invalid_start_time"},
    ]


def test_gateway_with_gpu_list_scans_only_requested_partitions(spark, tmp_path):
    readings = table(
        spark, "gpu_metrics", [reading(0), reading(-900_000, uuid="GPU-old")]
    )
    ReadingStore(spark, f"{tmp_path}/store").load(readings)
    refresh_gpu_list(spark, f"{tmp_path}/store", f"{tmp_path}/list")
    (old_partition_file,) = tmp_path.glob("store/*/ts_date=2026-02-*/*.parquet")
    old_partition_file.write_text("made unreadable for the test")

    gateway = Gateway(spark, f"{tmp_path}/store", f"{tmp_path}/list")
    assert values(gateway.gpus(), "id") == ["GPU-a", "GPU-old"]
    assert gateway.telemetry("GPU-old", now=at(0)).isEmpty()
    assert values(
        gateway.export_recent(f"{tmp_path}/recent", at(0)), "id", "count"
    ) == [("GPU-a", 1), ("GPU-old", 0)]
    requests = [
        request(1, "GPU-a", end="9999-12-31T23:59:59-05:00"),
        request(2, "GPU-old"),
        request(3, "GPU-c"),
    ]
    results = gateway.serve(table(spark, "api_requests", requests), f"{tmp_path}/out")
    assert values(results, "request_id", "status", "count") == [
        (1, 200, 1),
        (2, 200, 0),
        (3, 404, None),
    ]


def test_new_gpu_is_found_before_refresh_and_refresh_is_incremental(
    spark, tmp_path, monkeypatch
):
    def raise_unavailable(*_):
        raise OSError("the file system is unavailable")

    store = ReadingStore(spark, f"{tmp_path}/store")
    locations = (f"{tmp_path}/store", f"{tmp_path}/list")
    store.load(table(spark, "gpu_metrics", [reading(-900_000)]))
    assert Gateway(spark, *locations).telemetry("GPU-a", now=at(0)).isEmpty()
    refresh_gpu_list(spark, *locations)
    store.load(table(spark, "gpu_metrics", [reading(-900_001)]))
    refresh_gpu_list(spark, *locations)
    for processed_file in tmp_path.glob("store/*/*/*.parquet"):
        processed_file.write_text("made unreadable for the test")

    store.load(table(spark, "gpu_metrics", [reading(-90_000, uuid="GPU-new")]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "stage", raise_unavailable)
        refresh_gpu_list(spark, *locations)
    results = Gateway(spark, *locations).serve(
        table(spark, "api_requests", [request(1, "GPU-new")]), f"{tmp_path}/out"
    )
    assert values(results, "status") == [200]
    for _ in range(2):
        assert values(refresh_gpu_list(spark, *locations), "id", "store_version") == [
            ("GPU-a", 1),
            ("GPU-new", 3),
        ]


def test_partitions_between_request_windows_are_pruned(spark, tmp_path):
    ReadingStore(spark, f"{tmp_path}/store").load(
        table(spark, "gpu_metrics", [reading(n * 864_000) for n in range(3)])
    )
    (middle_partition_file,) = tmp_path.glob("store/*/ts_date=2026-03-18/*.parquet")
    refresh_gpu_list(spark, f"{tmp_path}/store", f"{tmp_path}/list")
    middle_partition_file.write_text("made unreadable for the test")
    requests = [
        request(1, "GPU-a"),
        request(2, "GPU-a", at(1_727_000).isoformat(), at(1_729_000).isoformat()),
    ]
    gateway = Gateway(spark, f"{tmp_path}/store", f"{tmp_path}/list")
    assert values(
        gateway.serve(table(spark, "api_requests", requests), f"{tmp_path}/out"),
        "count",
    ) == [1, 1]


def test_readings_between_requests_or_beyond_cap_are_counted_without_row_numbering(
    spark,
):
    readings = table(
        spark, "gpu_metrics", [reading(60 * minute) for minute in range(5000)]
    )
    windows = [(0, 3), (1005, 3000), (4990, 4992)]
    rows = [
        request(start, "GPU-a", at(60 * start).isoformat(), at(60 * end).isoformat())
        for start, end in windows
    ]
    requests = table(spark, "api_requests", rows)
    numbered_df, ranges_df = lookups._resolve_entry_ranges(
        requests, lookups._select_entries(readings), cap=25
    )
    assert values(ranges_df, "request_id", "matched") == [
        (start, end - start + 1) for start, end in windows
    ]
    assert numbered_df.count() <= 70
    assert values(
        lookups.truncated_lookups(requests, readings, cap=25), "resume_at"
    ) == [at(60 * 1030)]


def test_truncated_lookup_reports_resume_timestamp(spark, store):
    requests = table(
        spark,
        "api_requests",
        [request(1, "GPU-a"), request(2, "GPU-a", at(0).isoformat())],
    )
    truncated_df = lookups.truncated_lookups(
        requests, ReadingStore(spark, store).read(), cap=2
    )
    assert values(
        truncated_df, "request_id", "omitted", "resume_at", "splits_instant"
    ) == [(1, 1, at(0), True)]


def test_history_pages_contain_every_reading_once_in_order(spark, store, tmp_path):
    page_index = Gateway(spark, store, cap=2).export_history(str(tmp_path))
    assert values(page_index, "uuid", "page", "count", "is_last") == [
        ("GPU-a", 1, 2, False),
        ("GPU-a", 2, 2, False),
        ("GPU-a", 3, 1, True),
        ("GPU-b", 1, 2, True),
    ]
    pages = sorted(
        json_lines(tmp_path / "pages"), key=lambda page: (page["id"], page["page"])
    )
    entries = [
        (page["id"], *map(entry.get, lookups.ENTRY_ORDER))
        for page in pages
        for entry in page["data"]
    ]
    assert entries == sorted(set(entries))
    assert len(entries) == 7

"""Tests for reading CSV files from disk and running streamer jobs on them. The corrupt records are synthetic."""

import gzip
import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.exports import InvalidHeaderError, TimeSource
from fleetgauge.plans import streamer
from fleetgauge.schema import MESSAGE_FIELDS
from fleetgauge.session import overridden
from fleetgauge.sources.csv_files import single_reader_provenance, read_csv_files
from fleetgauge.storage.folders import Scratch
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import Table
from tests.build import HEADER, at, reading, record, table, values, write_export


def read(spark, input_dir):
    return single_reader_provenance()(
        read_csv_files(spark, str(input_dir), Scratch(spark))
    )


def with_file_name(files_df):
    return files_df.withColumn("name", F.url_decode(F.substring_index("path", "/", -1)))


def load(spark, base_dir, **options):
    return streamer.load_exports(
        spark, f"{base_dir}/in", f"{base_dir}/store", f"{base_dir}/out", **options
    )


@pytest.mark.parametrize("block_bytes", ["61", "1000", "128m"])
def test_record_boundaries_are_independent_of_input_splits(
    spark, tmp_path, block_bytes
):
    texts = [
        "a,b",
        "",
        'a,"b\nc"',
        '"\n",x',
        '"a\n\n,b\n","\n"',
        '19" rack,x',
        '"a""\n""b"',
    ]
    texts.append('"' + "long,\n" * 40 + '"')
    records = [*random.Random(5).choices(texts, k=120), '"never\nclosed']
    write_export(tmp_path / "big.csv", "", '"first\nname",second', *records)
    expected, line_no = [], 4
    for text in records:
        expected += [(line_no, text)] if text else []
        line_no += 1 + text.count("\n")
    expected[-1] = (expected[-1][0], '"never')

    with overridden(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        exports = read(spark, tmp_path)
    assert values(exports.files, "header_text") == ['"first\nname",second']
    assert values(exports.records, "record_no", "record_text") == expected


def test_large_multiline_record_loads_intact(spark, tmp_path):
    labels = "a" + "\n" * 300_000 + "b"
    write_export(
        tmp_path / "in/a.csv", HEADER, record(labels_raw=f'"{labels}"'), record()
    )
    assert values(load(spark, tmp_path).added.rows(), "labels_raw") == ["", labels]


def test_unclosed_quote_makes_rest_of_file_one_malformed_record(spark, tmp_path):
    write_export(
        tmp_path / "in/a.csv", HEADER, record(value="7"), 'a,"b', *[record()] * 260_000
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        assert load(spark, tmp_path).counts() == {
            "consumed": 2,
            "invalid": 1,
            "added": 1,
            "taken": 0,
        }
    quarantine_df = Table(spark, f"{tmp_path}/out/quarantine").read()
    assert values(quarantine_df, "record_no", "record_text", "reason") == [
        (3, 'a,"b', "malformed")
    ]


def test_multi_scrape_file_preserves_history_by_default(spark, tmp_path):
    write_export(
        tmp_path / "in/a.csv", HEADER, *(record(value=str(n)) for n in range(1000))
    )
    assert values(load(spark, tmp_path).added.rows(), "ts", "value") == [
        (at(1 + n), n) for n in range(1000)
    ]
    assert load(spark, tmp_path).counts() == {
        "consumed": 1000,
        "invalid": 0,
        "added": 0,
        "taken": 1000,
    }


def test_backfill_deduplication_prefers_earliest_arriving_file(spark, tmp_path):
    for index, name in enumerate("fedcba"):
        write_export(
            tmp_path / f"in/{name}.csv",
            HEADER,
            *(record(n, value=str(index)) for n in range(index + 1)),
        )
    added_df = load(spark, tmp_path, time_source=TimeSource.SOURCE).added.rows()
    assert values(added_df, "ts", "value") == [(at(index), index) for index in range(6)]


def test_json_lines_relay_preserves_file_order_and_is_idempotent(spark, tmp_path):
    def relay(run_dir):
        paths = (f"{tmp_path}/{run_dir}/{name}" for name in ("lines", "store", "out"))
        options = {
            "provenance": single_reader_provenance(start=at(0)),
            "seed": table(spark, "gpu_metrics", [reading(0, 5.0)]),
        }
        return streamer.relay_exports(
            spark, f"{tmp_path}/in", *paths, max_bytes=300, **options
        )

    first_file_records = [
        record(),
        record(value="2", labels_raw='"é=""a\nb"""'),
        record(value="x"),
        record(labels_raw="l" * 200),
    ]
    write_export(tmp_path / "in/b.csv", HEADER, *first_file_records)
    write_export(
        tmp_path / "in/a.csv", HEADER, "broken", record(value="8"), record(value="9")
    )
    load_result = relay("one")
    assert load_result.counts() == {"consumed": 6, "invalid": 2, "added": 2, "taken": 2}
    assert values(load_result.added.rows(), "ts", "value", "labels_raw") == [
        (at(1), 2.0, 'é="a\nb"'),
        (at(2), 9.0, ""),
    ]
    assert relay("one").added.count == 0
    assert values(Table(spark, f"{tmp_path}/one/out/quarantine").read(), "reason") == [
        "invalid_value",
        "too_large",
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        uncoalesced_df = relay("two").added.rows()
    assert values(uncoalesced_df, "value", "message_id") == values(
        load_result.added.rows(), "value", "message_id"
    )


def test_line_endings_and_compression_do_not_affect_records(spark, tmp_path):
    lines = (HEADER, record(labels_raw='"a\r\nb"'), "", record(1))
    write_export(tmp_path / "windows.csv", *lines, line_end="\r\n")
    (tmp_path / "unended.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\n".join(lines).encode()))
    exports = read(spark, tmp_path)
    assert values(exports.files, "header_text") == [HEADER] * 3
    assert (
        values(exports.records, "record_no", "record_text")
        == [(2, lines[1])] * 3 + [(5, lines[3])] * 3
    )


def test_header_is_preserved_regardless_of_compressed_file_size(spark, tmp_path):
    content = f"{HEADER}\n{record(labels_raw='l' * 80)}\n".encode()
    size_deltas = set()
    for name_length in range(1, 150):
        path = tmp_path / f"{name_length}.csv.gz"
        # Use the filename in the gzip header to pad the file one byte at a time.
        with path.open("wb") as file, gzip.GzipFile(
            "n" * name_length, "wb", fileobj=file
        ) as gzip_file:
            gzip_file.write(content)
        size_deltas.add(path.stat().st_size - len(content))
    assert {2, 3} <= size_deltas
    assert set(values(read(spark, tmp_path).files, "header_text")) == {HEADER}


def test_header_validation_reports_status_for_every_file(spark, tmp_path):
    write_export(tmp_path / "good one.csv", " pod ," + HEADER)
    write_export(
        tmp_path / "marked.csv", "\N{ZERO WIDTH NO-BREAK SPACE}" + HEADER, record()
    )
    write_export(tmp_path / "nothing.csv")
    write_export(tmp_path / "quote.csv", HEADER + ',a"b')
    files_df = read(spark, tmp_path).files
    assert values(
        with_file_name(streamer.check_exports(files_df)),
        "name",
        "status",
        "missing",
        "extra",
    ) == [
        ("good one.csv", "ok", [], ["pod"]),
        (
            "marked.csv",
            "missing_columns",
            ["timestamp"],
            ["\N{ZERO WIDTH NO-BREAK SPACE}timestamp"],
        ),
        ("nothing.csv", "empty", None, None),
        ("quote.csv", "malformed", None, None),
    ]
    with pytest.raises(InvalidHeaderError, match="quote.csv"):
        streamer.check_exports(files_df, strict=True)


def test_file_ingestion_stops_after_ten_consecutive_bad_records(spark, tmp_path):
    nine_bad_records = ["only,two"] * 5 + [""] + [record(uuid=" ")] * 4
    write_export(
        tmp_path / "in/nine.csv",
        HEADER,
        *nine_bad_records,
        record(1, value="x"),
        *nine_bad_records,
        record(2),
    )
    write_export(
        tmp_path / "in/ten.csv",
        HEADER,
        record(3),
        *nine_bad_records,
        " ",
        "unseen",
        record(4),
    )
    write_export(tmp_path / "in/wrong.csv", "bad,header", record(5))

    load_result = load(spark, tmp_path, time_source=TimeSource.SOURCE)
    assert values(load_result.added.rows(), "ts") == [at(2), at(3)]
    files_df = with_file_name(Table(spark, f"{tmp_path}/out/files").read())
    assert values(files_df, "name", "status", "longest_run", "stop_record_no") == [
        ("nine.csv", "ok", 9, None),
        ("ten.csv", "ok", 11, 13),
        ("wrong.csv", "missing_columns", 0, None),
    ]
    reason_counts_df = (
        Table(spark, f"{tmp_path}/out/quarantine").read().groupBy("reason").count()
    )
    assert values(reason_counts_df, "reason", "count") == [
        ("invalid_value", 1),
        ("malformed", 16),
        ("missing_uuid", 12),
    ]


def test_read_time_overrides_timestamp_and_rerun_is_idempotent(spark, tmp_path):
    reversed_header = ",".join(reversed(HEADER.split(",")))
    write_export(
        tmp_path / "in/a.csv",
        reversed_header,
        ",7, ,M1,GPU-a,accel0,0,core_temp_c,",
        ",8, ,M1,GPU-b,accel0,0,core_temp_c,",
        ",9,node-1,M1,GPU-a,accel0,0,core_temp_c,whenever",
        "broken",
    )
    fixed_time_provenance = single_reader_provenance(
        "reader-1", at(60.9), interval=timedelta(0)
    )
    options = {
        "provenance": fixed_time_provenance,
        "seed": table(spark, "gpu_metrics", [reading(60, 5.0)]),
    }
    assert load(spark, tmp_path, **options).counts() == {
        "consumed": 4,
        "invalid": 1,
        "added": 1,
        "taken": 2,
    }
    assert load(spark, tmp_path, **options).added.count == 0
    stored_df = ReadingStore(spark, f"{tmp_path}/store").read()
    assert values(stored_df, "ts", "hostname", "value") == [
        (at(60), "node-1", 5.0),
        (at(60), "reader-1", 7.0),
    ]
    assert [
        Table(spark, f"{tmp_path}/out/{name}").read().count()
        for name in ("quarantine", "files")
    ] == [1, 1]


def test_each_export_is_sent_once(spark, tmp_path):
    def send():
        return streamer.send_exports(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", Scratch(spark), bad_limit=2
        ).counts()

    write_export(
        tmp_path / "in/a.csv",
        HEADER,
        record(value="not checked"),
        "bad",
        "bad",
        record(),
    )
    assert send() == {"sent": 1, "bad": 2}
    assert send() == {"sent": 0, "bad": 0}
    write_export(tmp_path / "in/b.csv", HEADER, record(hostname=""))
    assert send() == {"sent": 1, "bad": 0}

    part_files = sorted(tmp_path.glob("out/run-*/messages/*.json"))
    messages = [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert [tuple(message) for message in messages] == [MESSAGE_FIELDS] * 2
    assert [
        (message["timestamp"], message["hostname"], message["value"])
        for message in messages
    ] == [
        ("2026-03-08T00:00:01Z", "node-1", "not checked"),
        ("2026-03-08T00:00:02Z", "unknown-host", "1"),
    ]

"""Test that compacting streaming sink tables is transparent to their writers and incremental readers."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetgauge import cli
from fleetgauge.plans import compaction
from fleetgauge.schema import READING_COLUMNS
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import MicroBatch, Table
from tests.build import values


def make_range_df(spark, start, stop):
    return spark.range(start, stop, numPartitions=1).withColumn(
        "period", F.col("id") % 2 - 1
    )


@pytest.fixture(params=["period", None])
def log(request, spark, tmp_path):
    table = Table(spark, f"{tmp_path}/log", partition_by=request.param)
    for batch_id in range(3):
        table.append(
            make_range_df(spark, 2 * batch_id, 2 * batch_id + 2),
            MicroBatch("stream", batch_id),
        )
    return table


def test_compaction_preserves_rows_idempotent_writes_and_incremental_reads(
    spark, log, capsys
):
    version_before = log.version()
    num_partitions = len(log.partitions_of(log.read()))
    assert cli.main(["compact-table", log.folder.path]) == 0
    assert json.loads(capsys.readouterr().out) == {
        "folders_before": 3 * num_partitions,
        "folders_after": num_partitions,
    }
    compacted_version = log.version()
    compaction.compact_table(spark, log.folder.path)
    assert log.version() == compacted_version

    log.append(make_range_df(spark, 4, 6), MicroBatch("stream", 2))
    assert log.insert_absent(make_range_df(spark, 5, 7), ["id"]).count == 1
    assert values(log.read(), "id", "period") == [
        (row_id, row_id % 2 - 1) for row_id in range(7)
    ]
    assert values(log.appended(version_before.number, log.version()), "id") == [6]


def test_compaction_preserves_concurrent_appends(spark, log, monkeypatch):
    monkeypatch.setattr(
        compaction, "_verify", lambda *_: log.append(make_range_df(spark, 6, 8))
    )
    compaction.compact_table(spark, log.folder.path)
    assert values(log.read(), "id") == list(range(8))


def test_mismatched_rewrite_is_not_committed(spark, log, monkeypatch):
    version_before = log.version()
    original_stage = Table.stage
    monkeypatch.setattr(
        Table,
        "stage",
        lambda table, df: original_stage(table, df.withColumn("id", F.col("id") + 2)),
    )
    with pytest.raises(compaction.CompactionMismatchError):
        compaction.compact_table(spark, log.folder.path)
    assert log.version() == version_before


def test_compaction_skips_empty_table_and_rejects_reading_store_or_missing_table(
    spark, tmp_path
):
    Table(spark, f"{tmp_path}/empty").create_empty(make_range_df(spark, 0, 0).schema)
    assert compaction.compact_table(spark, f"{tmp_path}/empty") == {
        "folders_before": 0,
        "folders_after": 0,
    }
    ReadingStore(spark, f"{tmp_path}/store").create()
    assert [
        cli.main(["compact-table", f"{tmp_path}/{name}"])
        for name in ("store", "absent")
    ] == [2, 2]


@pytest.fixture
def sorted_at_once(spark, monkeypatch):
    """Record the number of rows each task sorts, with the sort size limited to about 200 rows of 1 KB each."""
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartitionByRange
    row_counts = []

    def repartition_and_count(*args):
        repartitioned_df = original_repartition(*args)
        row_counts.extend(
            values(repartitioned_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return repartitioned_df

    monkeypatch.setattr("fleetgauge.storage.table.SORT_BYTES", 200_000)
    monkeypatch.setattr(dataframe_cls, "repartitionByRange", repartition_and_count)
    return row_counts


def test_partition_exceeding_sort_limit_compacts_to_one_file(
    spark, tmp_path, monkeypatch, sorted_at_once
):
    string_columns = {name: F.lit("x" * 125) for name in READING_COLUMNS}
    columns = string_columns | {"ts": F.timestamp_seconds("id"), "value": F.lit(1.0)}
    for start in (0, 1000):
        ReadingStore(spark, str(tmp_path)).append(
            make_range_df(spark, start, start + 1000).withColumns(columns)
        )
    sorted_at_once.clear()
    monkeypatch.setattr(compaction, "_SMALL_FILE_BYTES", 0)
    assert values(
        compaction.compact(spark, str(tmp_path), date(2026, 1, 1)),
        "readings",
        "files_after",
    ) == [(2000, 1)]
    assert max(sorted_at_once) < 250


@pytest.mark.parametrize("partition_by", ["period", None])
def test_large_files_are_sorted_in_chunks_and_preserve_order(
    spark, tmp_path, sorted_at_once, partition_by
):
    df = make_range_df(spark, 0, 2000).withColumn("labels", F.lit("x" * 1000))
    write_result = Table(
        spark, str(tmp_path), partition_by, sort_by=["id"]
    ).stage_in_pieces(df, files=4)

    assert max(sorted_at_once) < 250
    files = sorted(tmp_path.rglob("part-*.parquet"))
    assert (
        len(files)
        == sum(
            write_result.table.folder.usage(folder)[0]
            for folder in write_result.folders
        )
        == 4
    )
    expected_ids = (
        [*range(0, 2000, 2), *range(1, 2000, 2)] if partition_by else list(range(2000))
    )
    assert [
        row_id
        for file in files
        for row_id in pq.ParquetFile(file).read()["id"].to_pylist()
    ] == expected_ids
    assert write_result.count == 2000
    assert sorted(write_result.rows().collect()) == df.collect()

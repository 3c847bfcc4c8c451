"""The streamer's rules for CSV exports: header and record validation, the bad-record limit and timestamps."""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.defaults import BAD_RECORD_LIMIT
from fleetgauge.functions import ids
from fleetgauge.functions.numbers import parse_number
from fleetgauge.functions.rfc4180 import raw_fields, unquote_field
from fleetgauge.functions.text import (
    missing_field_reason,
    null_to_empty,
    resolve_hostname,
    trimmed,
)
from fleetgauge.functions.times import SECOND, floor_to, format_rfc3339
from fleetgauge.operators import ordered
from fleetgauge.operators.rows import join_skewed, with_computed, with_first_row
from fleetgauge.schema import EXPORT_HEADERS, MESSAGE_FIELDS, REQUIRED_FIELDS, STORE_KEY
from fleetgauge.session import checkpointed

RECORD_KEY = ("file_id", "record_no")
FILE_ORDER = ("file_order", "record_no")
READ_ORDER = ("read_at", *FILE_ORDER)
RECORDS_PER_SLICE = 4_096


class TimeSource(StrEnum):
    """Whether a reading is stored with its read time or its source timestamp."""

    READ = "read"
    SOURCE = "source"


class InvalidHeaderError(ValueError):
    """Raised when one or more exports lack the required header."""


@dataclass(frozen=True)
class Exports:
    """CSV files split into records.

    ``files`` has ``file_id, path, reader_host, header_text`` and ``file_order``, by which earlier files sort
    first. ``records`` has ``file_id, record_no, read_at, record_text`` for everything after the header.
    """

    files: DataFrame
    records: DataFrame


def validate_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, header ``names``, column count, and missing and extra columns."""
    required = F.lit(list(EXPORT_HEADERS.values()))
    names = F.transform(
        raw_fields(F.nullif("header_text", F.lit(""))),
        lambda name: trimmed(unquote_field(name)),
    )
    missing = F.array_except(required, "names")
    status = (
        F.when(null_to_empty("header_text") == "", "empty")
        .when(F.col("names").isNull(), "malformed")
        .when(F.size(missing) > 0, "missing_columns")
        .otherwise("ok")
    )
    return with_computed(files, names=names).withColumns(
        {
            "status": status,
            "column_count": F.array_size("names").cast("bigint"),
            "missing": missing,
            "extra": F.sort_array(F.array_except("names", required)),
        }
    )


def require_valid_headers(files: DataFrame) -> None:
    """Raise ``InvalidHeaderError`` if any header is invalid, listing up to five affected files."""
    invalid_files = (
        validate_headers(files)
        .filter(F.col("status") != "ok")
        .select("path", "status")
        .take(5)
    )
    if invalid_files:
        raise InvalidHeaderError(
            "refused exports: "
            + ", ".join(f"{path} ({status})" for path, status in invalid_files)
        )


def parse_records(
    exports: Exports, time_source: TimeSource = TimeSource.READ
) -> DataFrame:
    """Parse the non-empty records of files with valid headers, selecting trimmed fields by header name.

    Duplicate header names resolve to the last occurrence. A ``bad`` record has a ``reason``: ``malformed`` or
    ``missing_<field>``. The record's own timestamp is required only with ``TimeSource.SOURCE``.
    """
    required_names = F.lit(list(EXPORT_HEADERS.values()))
    negative_indices = F.transform(
        required_names,
        lambda name: -F.array_position(F.reverse("names"), name).cast("int"),
    )
    layouts = (
        validate_headers(exports.files)
        .filter(F.col("status") == "ok")
        .select(
            "file_id",
            "file_order",
            "path",
            "reader_host",
            "column_count",
            negative_indices.alias("places"),
        )
    )
    records = join_skewed(
        exports.records.filter(F.col("record_text") != ""), layouts, ["file_id"]
    )
    split_records = with_computed(records, fields=raw_fields(F.col("record_text")))
    selected_fields = F.transform(
        "places", lambda position: F.try_element_at("fields", position)
    )
    field_values = F.col("texts")
    parsed = with_computed(
        split_records,
        texts=F.transform(selected_fields, lambda field: trimmed(unquote_field(field))),
    ).select(
        *exports.records.columns,
        "file_order",
        "path",
        "reader_host",
        F.array_size("fields").eqNullSafe(F.col("column_count")).alias("well_formed"),
        *(
            field_values[index].alias(field)
            for index, field in enumerate(EXPORT_HEADERS)
        ),
    )
    required = [
        name
        for name in REQUIRED_FIELDS
        if name != "timestamp" or time_source == TimeSource.SOURCE
    ]
    reason = F.when(F.col("well_formed"), missing_field_reason(required)).otherwise(
        "malformed"
    )
    return parsed.withColumns({"reason": reason, "bad": reason.isNotNull()})


def scan(exports: Exports) -> DataFrame:
    """Return the nine message fields of each well-formed record, without timestamping, defaults or validation."""
    return (
        parse_records(exports)
        .filter("well_formed")
        .select(*RECORD_KEY, *MESSAGE_FIELDS)
    )


def record_runs(parsed: DataFrame, limit: int = BAD_RECORD_LIMIT) -> DataFrame:
    """Group each file's records into runs of consecutive good or bad records.

    A reader aborts the file after ``limit`` consecutive bad records, at ``stop_record_no``.
    """
    if limit < 1:
        raise ValueError("the bad-record limit must be at least 1")
    runs = ordered.runs(
        parsed,
        key=["file_id"],
        edge=["record_no", "bad"],
        continues=lambda previous, current: previous["bad"] == current["bad"],
        measures={
            "records": (F.sum, F.lit(1)),
            "malformed": (F.sum, (~F.col("well_formed")).cast("int")),
            "leading": ordered.leading(limit, F.when(F.col("bad"), F.col("record_no"))),
        },
        slice_by=F.floor(F.col("record_no") / RECORDS_PER_SLICE),
    )
    stop_record_no = F.get("leading", limit - 1)
    return runs.select(
        "file_id",
        "first.*",
        "records",
        "malformed",
        stop_record_no.alias("stop_record_no"),
    )


def file_report(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per file with its header status, stop position and counts across all its ``record_runs``."""
    is_bad = F.col("bad")
    record_count = F.col("records")
    counts = {
        "good": F.sum(F.when(~is_bad, record_count)),
        "malformed": F.sum("malformed"),
        "invalid": F.sum(F.when(is_bad, record_count - F.col("malformed"))),
        "longest_run": F.max(F.when(is_bad, record_count)),
        "runs_at_limit": F.count("stop_record_no"),
    }
    file_stats = runs.groupBy("file_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min("stop_record_no").alias("stop_record_no"),
    )
    headers = validate_headers(files).select("file_id", "path", "status", "missing")
    return headers.join(file_stats, "file_id", "left").fillna(0, list(counts))


def with_good_after_stop(report: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``good_after_stop`` to a ``file_report``: the number of good records skipped after the reader aborts."""
    stop_record_no = F.col("stop_record_no")
    stops = (
        runs.filter(stop_record_no.isNotNull())
        .groupBy("file_id")
        .agg(F.min(stop_record_no).alias("stop"))
    )
    skipped_counts = (
        join_skewed(runs, stops, ["file_id"])
        .filter(~F.col("bad") & (F.col("record_no") > F.col("stop")))
        .groupBy("file_id")
        .agg(F.sum("records").alias("good_after_stop"))
    )
    return report.join(skipped_counts, "file_id", "left").fillna(0, ["good_after_stop"])


def filter_until_stop(parsed: DataFrame, report: DataFrame) -> DataFrame:
    """Keep each file's records up to and including its stop position in ``file_report``, if it has one."""
    stop_record_no = F.col("stop_record_no")
    stops = report.filter(stop_record_no.isNotNull()).select("file_id", stop_record_no)
    return (
        parsed.join(stops, "file_id", "left")
        .filter(stop_record_no.isNull() | (F.col("record_no") <= stop_record_no))
        .drop(stop_record_no)
    )


def to_messages(
    parsed: DataFrame, time_source: TimeSource = TimeSource.READ
) -> DataFrame:
    """Resolve each record's hostname, add a ``message_id``, and overwrite ``timestamp`` when using read time."""
    columns = {
        "hostname": resolve_hostname("hostname", "reader_host")["name"],
        "message_id": ids.message_id("export", *RECORD_KEY),
    }
    if time_source == TimeSource.READ:
        columns["timestamp"] = format_rfc3339("read_at")
    return parsed.withColumns(columns)


def summarize_hostname_sources(parsed: DataFrame) -> DataFrame:
    """Count records, files and GPUs by resolved hostname and its origin."""
    host = resolve_hostname("hostname", "reader_host")
    return (
        parsed.filter("well_formed")
        .groupBy(
            host["name"].alias("hostname"),
            host["origin"].alias("origin"),
            "file_id",
            "uuid",
        )
        .count()
        .groupBy("hostname", "origin")
        .agg(
            F.sum("count").alias("records"),
            F.count_distinct("file_id").alias("files"),
            F.count_distinct(F.nullif("uuid", F.lit(""))).alias("gpus"),
        )
    )


def count_timestamp_collisions(parsed: DataFrame) -> DataFrame:
    """Count, per file, the readings lost to store key collisions because read times are truncated to seconds."""
    messages = to_messages(parsed, TimeSource.SOURCE)
    readings = messages.filter(
        ~F.col("bad") & parse_number(F.col("value")).isNotNull()
    ).select(
        floor_to("read_at", SECOND).alias("ts"),
        *STORE_KEY[1:],
        *READ_ORDER,
        "file_id",
        "uuid",
        "timestamp",
        "value",
    )

    def matches_first_row(*names: str) -> Column:
        return F.struct(*names) == F.struct(*(f"winner.{name}" for name in names))

    outcome = (
        F.when(matches_first_row(*RECORD_KEY), "kept")
        .when(~matches_first_row("uuid"), "lost_other_gpu")
        .when(~matches_first_row("timestamp", "value"), "lost_other_reading")
        .otherwise("lost_repeat")
    )
    outcomes = ("kept", "lost_other_gpu", "lost_other_reading", "lost_repeat")
    return (
        with_first_row(checkpointed(readings), STORE_KEY, READ_ORDER)
        .withColumn("fate", outcome)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in outcomes),
        )
    )


def find_duplicate_files(exports: Exports) -> DataFrame:
    """Find files with the same header and records as an earlier file, identified by ``original_id``.

    When using read time, a duplicate file gets new timestamps, so its readings would be stored twice. Each
    file is fingerprinted with two sums of its record hashes, which tasks can aggregate in any order.
    """
    records = exports.records.filter(F.col("record_text") != "")
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "record_no", "record_text").cast("decimal(20,0)"))
        for seed in (1, 2)
    )
    fingerprints = records.groupBy("file_id").agg(
        F.count("*").alias("records"), F.concat_ws("/", *hash_sums).alias("content")
    )
    files = exports.files.join(fingerprints, "file_id").select(
        "file_id",
        "path",
        "records",
        "content",
        null_to_empty("header_text").alias("header_text"),
    )
    return (
        with_first_row(files, ["header_text", "records", "content"], ["file_id"])
        .filter(F.col("file_id") != F.col("winner.file_id"))
        .select(
            "file_id", "path", F.col("winner.file_id").alias("original_id"), "records"
        )
    )

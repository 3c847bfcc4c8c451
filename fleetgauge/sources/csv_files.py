"""Split directories of CSV exports into records in parallel, even within a single large file.

A quoted field may contain line breaks, so a task that starts mid-file cannot know whether it is inside
quotes. Spark's ``multiLine`` mode therefore reads each file in a single task. This module instead reads
lines in regular blocks (input splits), evaluates each block for both initial quote states, and resolves
the actual state from one summary row per block.

A record may span any number of lines. If a file ends with an unclosed quote, everything from the start of that
record is one malformed record. The block summaries locate its start, and only its first line is kept to represent it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.defaults import READ_INTERVAL
from fleetgauge.functions.rfc4180 import ends_inside_quotes
from fleetgauge.functions.times import instant, micros
from fleetgauge.operators.exports import Exports
from fleetgauge.sources.lines import (
    BLOCK_KEY,
    block_window,
    lines_with_file_metadata,
    normalize_file_uri,
    read_text,
    with_index_in_block,
)
from fleetgauge.storage.folders import Scratch

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# File extensions that Spark recognizes as compressed.
_COMPRESSED = r"\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$"


@dataclass(frozen=True)
class CsvFiles:
    """CSV files split into headers and non-blank records.

    ``headers`` has ``path, landed_at, header_text``, and ``records`` has ``path, line_no, landed_at, record_text``,
    where ``line_no`` is the record's starting line and ``landed_at`` is the file's modification time.
    """

    headers: DataFrame
    records: DataFrame


# Supplies each file's reader host and read timestamps, which the files themselves do not contain.
Provenance = Callable[[CsvFiles], Exports]


def single_reader_provenance(
    reader_host: str | None = None,
    start: datetime | None = None,
    interval: timedelta = READ_INTERVAL,
) -> Provenance:
    """Return a ``Provenance`` that attributes all files to one host reading one line per ``interval``.

    Read timestamps begin at ``start``, or at each file's ``landed_at`` by default. Files are ordered by ``landed_at``,
    then by path, and an overwritten file counts as a new file. A record's number is its starting line number.
    Timestamps do not depend on the wall clock, so reruns are deterministic.
    """

    def add_provenance(files: CsvFiles) -> Exports:
        file_id = F.xxhash64("path", "landed_at").alias("file_id")
        file_order = F.struct("landed_at", "path").alias("file_order")
        host = F.lit(reader_host).cast("string").alias("reader_host")
        # The first line after the header has a time offset of zero.
        offset_micros = (F.col("line_no") - 2) * micros(interval)
        read_at = F.timestamp_micros(
            F.unix_micros(instant(start) if start else F.col("landed_at"))
            + offset_micros
        )
        return Exports(
            files.headers.select(file_id, "path", host, "header_text", file_order),
            files.records.select(
                file_id,
                F.col("line_no").alias("record_no"),
                read_at.alias("read_at"),
                "record_text",
            ),
        )

    return add_provenance


def read_csv_files(spark: SparkSession, input_dir: str, scratch: Scratch) -> CsvFiles:
    """Split every file under ``input_dir`` into its header and records. An empty file has a null header."""
    text_df = read_text(spark, input_dir)
    files = assemble_records(lines_with_file_metadata(text_df), scratch)
    # Zero-byte files produce no rows, so they appear only in Spark's file listing.
    input_files_df = spark.createDataFrame(
        pa.table({"path": pa.array(text_df.inputFiles(), pa.string())})
    )
    paths_df = input_files_df.select(normalize_file_uri("path").alias("path"))
    return CsvFiles(paths_df.join(files.headers, "path", "left"), files.records)


def assemble_records(lines_df: DataFrame, scratch: Scratch) -> CsvFiles:
    """Assemble ``lines_with_file_metadata`` rows of whole files into records. A file's first record is its header."""
    numbered_df = scratch.save(_number_lines(lines_df))
    record_key = ["path", "landed_at", "is_header", "line_no"]
    single_line_df = numbered_df.filter(~F.col("joined")).select(
        *record_key, F.col("line").alias("text")
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("own_line_no", "line")))["line"]
    multiline_df = (
        numbered_df.filter("joined")
        .groupBy(*record_key)
        .agg(F.array_join(sorted_lines, "\n").alias("text"))
    )

    text = F.col("text")
    without_trailing_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    records_df = single_line_df.unionByName(multiline_df).withColumn(
        "text", without_trailing_cr
    )
    data_records_df = records_df.filter(~F.col("is_header") & (text != ""))
    return CsvFiles(
        headers=records_df.filter("is_header").select(
            "path", "landed_at", text.alias("header_text")
        ),
        records=data_records_df.select(
            "path", "line_no", "landed_at", text.alias("record_text")
        ),
    )


def _propagate_quote_state(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state over a file's lines or blocks (a prefix scan).

    ``if_outside`` and ``if_inside`` indicate whether a row ends inside quotes for each initial state.
    They are replaced with the cumulative result from the start of the window to the current row. Each transition
    sets, preserves or toggles the state, so only the last state set and a count of toggles are needed.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if_outside = F.col("if_outside")
    if_inside = F.col("if_inside")
    flips = F.col("flips")
    flip_counts_df = transitions_df.withColumn(
        "flips", F.count_if(if_outside & ~if_inside).over(running_window)
    )
    last_reset = F.last(
        F.when(if_outside == if_inside, if_outside.cast("int") + flips),
        ignorenulls=True,
    ).over(running_window)
    from_outside, from_inside = (
        (F.coalesce(last_reset, F.lit(state)) + flips) % 2 == 1 for state in (0, 1)
    )
    return flip_counts_df.withColumns(
        {"if_outside": from_outside, "if_inside": from_inside}
    )


def _number_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's number, its record's starting line number, and header and multiline record flags."""
    line, index = F.col("line"), F.col("index")
    transitions_df = lines_df.withColumns(
        {
            "if_outside": ends_inside_quotes(line, starts_inside=False),
            "if_inside": ends_inside_quotes(line, starts_inside=True),
            "bytes": F.octet_length(line) + 1,
            "blank": line.isin("", "\r"),
        }
    )
    transitions_df = _propagate_quote_state(
        with_index_in_block(transitions_df), block_window()
    )

    own_line_no = F.col("lines_before") + index
    in_quotes = F.when(F.col("starts_inside"), F.col("if_inside")).otherwise(
        F.col("if_outside")
    )
    last_end = F.max(F.when(~in_quotes, own_line_no)).over(
        block_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_df = transitions_df.join(
        _compute_block_offsets(transitions_df), BLOCK_KEY
    ).withColumn("line_no", F.coalesce(last_end, "last_end") + 1)
    return numbered_df.filter(own_line_no <= F.col("final_end") + 1).select(
        "path",
        "landed_at",
        "line_no",
        own_line_no.alias("own_line_no"),
        (F.col("line_no") == F.col("header_line")).alias("is_header"),
        (in_quotes | (F.col("line_no") < own_line_no)).alias("joined"),
        F.concat_ws(
            "", F.when(F.col("has_mark") & (own_line_no == 1), _BYTE_ORDER_MARK), line
        ).alias("line"),
    )


def _compute_block_offsets(transitions_df: DataFrame) -> DataFrame:
    """Return one row per block with its initial quote state, line offset, record boundaries and file-level metadata."""
    index = F.col("index")
    blocks_df = transitions_df.groupBy(*BLOCK_KEY, "file_bytes").agg(
        F.count("*").alias("lines"),
        F.sum("bytes").alias("bytes"),
        F.min(F.when(~F.col("blank"), index)).alias("first_text"),
        *(F.max_by(name, index).alias(name) for name in ("if_outside", "if_inside")),
        *(
            F.max(F.when(~F.col(name), index)).alias(f"end_{name}")
            for name in ("if_outside", "if_inside")
        ),
    )
    file_window = Window.partitionBy("path")
    ordered_window = file_window.orderBy("block")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    blocks_df = _propagate_quote_state(blocks_df, ordered_window).withColumns(
        {
            "starts_inside": F.lag("if_outside", default=False).over(ordered_window),
            "lines_before": F.coalesce(F.sum("lines").over(preceding_window), F.lit(0)),
        }
    )
    record_end = F.when(F.col("starts_inside"), F.col("end_if_inside")).otherwise(
        F.col("end_if_outside")
    )
    # Spark silently strips the byte order mark (BOM), leaving the total three bytes short, or two without a
    # trailing newline. This size check does not work for compressed files, so their BOM is not restored.
    has_bom = (F.col("file_bytes") - F.sum("bytes").over(file_window)).isin(
        2, 3
    ) & ~F.col("path").rlike(_COMPRESSED)
    return blocks_df.select(
        *BLOCK_KEY,
        "starts_inside",
        "lines_before",
        F.coalesce(
            F.max(F.col("lines_before") + record_end).over(preceding_window), F.lit(0)
        ).alias("last_end"),
        F.coalesce(
            F.max(F.col("lines_before") + record_end).over(file_window), F.lit(0)
        ).alias("final_end"),
        F.coalesce(
            F.min(F.col("lines_before") + F.col("first_text")).over(file_window),
            F.lit(1),
        ).alias("header_line"),
        has_bom.alias("has_mark"),
    )

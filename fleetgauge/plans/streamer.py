"""Jobs that read folders of CSV exports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.defaults import BAD_RECORD_LIMIT, MAX_BODY_BYTES
from fleetgauge.operators import exports as rules
from fleetgauge.operators.convert import convert_message_fields
from fleetgauge.operators.exports import (
    FILE_ORDER,
    READ_ORDER,
    RECORD_KEY,
    Exports,
    TimeSource,
)
from fleetgauge.operators.intake import validate_requests
from fleetgauge.plans.ingest import (
    IngestResult,
    SourceSpec,
    daily_table,
    ingest,
    ingest_materialized,
    quarantine,
)
from fleetgauge.plans.queue import PUBLISH_REQUEST
from fleetgauge.schema import MESSAGE_FIELDS
from fleetgauge.session import run_concurrently
from fleetgauge.sources.csv_files import (
    Provenance,
    single_reader_provenance,
    read_csv_files,
)
from fleetgauge.sources.lines import (
    lines_with_file_metadata,
    read_text,
    with_line_number,
)
from fleetgauge.storage.folders import (
    Folder,
    OwnedFolder,
    Scratch,
    format_sequence_number,
)
from fleetgauge.storage.json_lines import write_json_lines
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import MicroBatch, ConcurrentModificationError, Table

logger = logging.getLogger(__name__)

EXPORT_RECORD = SourceSpec(RECORD_KEY, "read_at", ("path", "record_text"))


@dataclass(frozen=True)
class ParsedExports:
    """The parsed ``records``, truncated at each file's bad-record limit, and a per-file report in ``files``."""

    records: DataFrame
    files: DataFrame

    def sent(self) -> DataFrame:
        """Return the record key and message fields of each valid record."""
        return self.records.filter(~F.col("bad")).select(*RECORD_KEY, *MESSAGE_FIELDS)

    def lines(self) -> DataFrame:
        """Return the nine message fields of each valid record, in file order."""
        return (
            self.records.filter(~F.col("bad"))
            .orderBy(*FILE_ORDER)
            .select(*MESSAGE_FIELDS)
        )

    def counts(self) -> dict[str, int]:
        """Return the counts of ``sent`` and ``bad`` records."""
        sent_count, bad_count = self.records.agg(
            F.count_if(~F.col("bad")), F.count_if("bad")
        ).first()
        return {"sent": sent_count, "bad": bad_count}


def check_exports(files: DataFrame, strict: bool = False) -> DataFrame:
    """Validate each file's header. If ``strict``, raise ``InvalidHeaderError`` when any is invalid."""
    if strict:
        rules.require_valid_headers(files)
    return rules.validate_headers(files).select(
        "file_id", "path", "status", "column_count", "missing", "extra"
    )


def quarantine_rejects(exports: Exports, output: str) -> DataFrame:
    """Quarantine all bad records, including those past the bad-record limit, and return the quarantine table."""
    quarantine(rules.parse_records(exports), EXPORT_RECORD, output)
    return daily_table(exports.files.sparkSession, output, "quarantine").read()


def load_exports(
    spark: SparkSession,
    folder: str,
    store_location: str,
    output: str,
    time_source: TimeSource = TimeSource.READ,
    bad_limit: int = BAD_RECORD_LIMIT,
    provenance: Provenance = single_reader_provenance(),
    seed: DataFrame | None = None,
) -> IngestResult:
    """Load the exports under ``folder`` into a store, creating it from ``seed`` if it does not exist.

    With read timestamps, deduplication keeps the first record read for each key. With source timestamps, as in a
    backfill, it keeps the first in file order. Writes the ``quarantine`` and ``files`` tables under ``output``.
    """
    order = READ_ORDER if time_source == TimeSource.READ else FILE_ORDER
    store = ReadingStore(spark, store_location)
    with Scratch(spark) as scratch:
        _, parsed = run_concurrently(
            spark,
            lambda: store.create(seed),
            lambda: read_messages(
                provenance(read_csv_files(spark, folder, scratch)),
                scratch,
                time_source,
                bad_limit,
            ),
        )
        return ingest_exports(parsed, order, store, output)


def read_messages(
    exports: Exports, scratch: Scratch, time_source: TimeSource, bad_limit: int
) -> ParsedExports:
    """Parse the exports once and apply the bad-record limit to each file."""
    exports = Exports(scratch.save(exports.files), exports.records)
    records = convert_message_fields(
        rules.to_messages(rules.parse_records(exports, time_source), time_source)
    )
    # The raw text is only needed for quarantined records.
    records = scratch.save(
        records.withColumn(
            "record_text", F.when(F.col("reason").isNotNull(), F.col("record_text"))
        )
    )
    report = scratch.save(
        rules.file_report(exports.files, rules.record_runs(records, bad_limit))
    )
    return ParsedExports(rules.filter_until_stop(records, report), report)


def ingest_exports(
    parsed: ParsedExports,
    order: Sequence[str],
    store: ReadingStore,
    output: str,
    batch: MicroBatch | None = None,
) -> IngestResult:
    """Insert valid records, quarantine invalid ones and write the per-file report to ``<output>/files``."""
    spark = parsed.files.sparkSession
    result, _ = run_concurrently(
        spark,
        lambda: ingest_materialized(
            parsed.records, EXPORT_RECORD, order, store, output, batch
        ),
        lambda: Table(spark, f"{output}/files").insert_absent(
            parsed.files, ["file_id"]
        ),
    )
    return result


def send_exports(
    spark: SparkSession,
    folder: str,
    output: str,
    scratch: Scratch,
    bad_limit: int = BAD_RECORD_LIMIT,
    provenance: Provenance = single_reader_provenance(),
) -> ParsedExports:
    """Convert the exports under ``folder`` to JSON messages, skipping files processed by earlier runs.

    Each run is published atomically as ``<output>/run-<number>``, with JSON Lines in file order under
    ``messages`` and the report under ``files``. Nothing is written if there are no new files. The result is
    readable only while ``scratch`` exists.
    """
    target = Folder(spark, output)
    runs = _list_runs(target)
    exports = provenance(read_csv_files(spark, folder, scratch))
    if runs:
        processed_files = spark.read.parquet(*(target / f"{run}/files" for run in runs))
        exports = Exports(
            exports.files.join(processed_files, "file_id", "left_anti"), exports.records
        )

    parsed = read_messages(exports, scratch, TimeSource.READ, bad_limit)
    if not parsed.files.isEmpty():
        staging_folder = OwnedFolder(target, "_draft-")
        counts, *_ = run_concurrently(
            spark,
            parsed.counts,
            lambda: write_json_lines(parsed.lines(), staging_folder / "messages"),
            lambda: parsed.files.write.parquet(staging_folder / "files"),
        )
        if not staging_folder.publish(f"run-{format_sequence_number(len(runs) + 1)}"):
            raise ConcurrentModificationError(output)
        logger.info("sent %(sent)d records and skipped %(bad)d bad ones", counts)
    return parsed


def load_sent(
    spark: SparkSession,
    folder: str,
    store: ReadingStore,
    output: str,
    max_bytes: int = MAX_BODY_BYTES,
) -> IngestResult:
    """Load the JSON Lines that ``send_exports`` wrote to ``folder``, applying the queue's request validation.

    Deduplication keeps the first line per key, ordered by run and line number. Request IDs derive from that position
    and the line's text, so they do not depend on file boundaries. Invalid lines go to ``<output>/quarantine``.
    """
    source = Folder(spark, folder)
    lines = lines_with_file_metadata(
        read_text(spark, *(source / f"{run}/messages" for run in _list_runs(source)))
    )
    lines = with_line_number(
        lines.withColumn("run", F.element_at(F.split("path", "/"), -3)), within="run"
    )
    requests = lines.select(
        F.format_string("%s/%019d/%016x", "run", "line_no", F.xxhash64("line")).alias(
            "request_id"
        ),
        F.col("landed_at").alias("received_at"),
        F.lit(None).cast("string").alias("streamer_id"),
        F.col("line").alias("body"),
    )
    return ingest(
        convert_message_fields(validate_requests(requests, max_bytes)),
        PUBLISH_REQUEST,
        ["request_id"],
        store,
        output,
    )


def relay_exports(
    spark: SparkSession,
    folder: str,
    lines_folder: str,
    store_location: str,
    output: str,
    bad_limit: int = BAD_RECORD_LIMIT,
    max_bytes: int = MAX_BODY_BYTES,
    provenance: Provenance = single_reader_provenance(),
    seed: DataFrame | None = None,
) -> IngestResult:
    """Run ``send_exports`` and then ``load_sent`` via ``lines_folder``, creating the store from ``seed`` if needed."""
    store = ReadingStore(spark, store_location)
    with Scratch(spark) as scratch:
        run_concurrently(
            spark,
            lambda: store.create(seed),
            lambda: send_exports(
                spark, folder, lines_folder, scratch, bad_limit, provenance
            ),
        )
    return load_sent(spark, lines_folder, store, output, max_bytes)


def _list_runs(folder: Folder) -> list[str]:
    return [name for name in folder.names() if name.startswith("run-")]

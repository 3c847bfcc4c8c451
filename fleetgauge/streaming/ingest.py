"""Streaming ingestion jobs for the reading store.

The store deduplicates against its existing keys, so no watermark is needed: late readings are never dropped, and
batch replays are idempotent. Under ``output``, each job writes a ``quarantine`` table and a ``batches`` log.
"""

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.defaults import BAD_RECORD_LIMIT, MAX_BODY_BYTES
from fleetgauge.operators.exports import FILE_ORDER, TimeSource
from fleetgauge.plans.collector import ingest_polls
from fleetgauge.plans.ingest import IngestResult
from fleetgauge.plans.queue import ingest_requests
from fleetgauge.plans.streamer import ingest_exports, read_messages
from fleetgauge.sources.csv_files import (
    Provenance,
    assemble_records,
    single_reader_provenance,
)
from fleetgauge.sources.lines import lines_to_requests
from fleetgauge.storage.folders import Folder, Scratch, format_sequence_number
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import MicroBatch
from fleetgauge.streaming import batches

BATCH_LOG_SCHEMA = "stream string, batch_id bigint, written_at timestamp, consumed bigint, invalid bigint, added bigint, taken bigint"


def collect_polls(
    polls: DataFrame,
    store_location: str,
    output: str,
    progress: str,
    idle_wait: timedelta | None = None,
) -> StreamingQuery:
    """Load a stream of poll responses into the store."""

    def ingest_batch(
        batch_df: DataFrame, store: ReadingStore, batch: MicroBatch
    ) -> IngestResult:
        return ingest_polls(batch_df, store, output, batch)

    return _start_ingest_query(
        polls, ingest_batch, store_location, output, progress, idle_wait
    )


def load_requests(
    requests: DataFrame,
    store_location: str,
    output: str,
    progress: str,
    idle_wait: timedelta | None = None,
    max_bytes: int = MAX_BODY_BYTES,
) -> StreamingQuery:
    """Load a stream of raw publish requests into the store."""

    def ingest_batch(
        batch_df: DataFrame, store: ReadingStore, batch: MicroBatch
    ) -> IngestResult:
        return ingest_requests(batch_df, store, output, max_bytes, batch)

    return _start_ingest_query(
        requests, ingest_batch, store_location, output, progress, idle_wait
    )


def load_json_lines(
    lines: DataFrame,
    store_location: str,
    output: str,
    progress: str,
    idle_wait: timedelta | None = None,
    max_bytes: int = MAX_BODY_BYTES,
) -> StreamingQuery:
    """Load JSON lines from ``read_line_stream``, one publish request body per line, as the streamer job writes."""

    def ingest_batch(
        batch_df: DataFrame, store: ReadingStore, batch: MicroBatch
    ) -> IngestResult:
        return ingest_requests(
            lines_to_requests(batch_df), store, output, max_bytes, batch
        )

    return _start_ingest_query(
        lines, ingest_batch, store_location, output, progress, idle_wait
    )


def load_exports(
    lines: DataFrame,
    store_location: str,
    output: str,
    progress: str,
    idle_wait: timedelta | None = None,
    time_source: TimeSource = TimeSource.READ,
    bad_limit: int = BAD_RECORD_LIMIT,
    provenance: Provenance = single_reader_provenance(),
) -> StreamingQuery:
    """Load CSV exports from ``read_line_stream``. A rejected or aborted file does not stop the stream.

    On a key conflict, the file that arrived first takes precedence, both within and across batches.
    """

    def ingest_batch(
        batch_df: DataFrame, store: ReadingStore, batch: MicroBatch
    ) -> IngestResult:
        with Scratch(batch_df.sparkSession) as scratch:
            messages = read_messages(
                provenance(assemble_records(batch_df, scratch)),
                scratch,
                time_source,
                bad_limit,
            )
            return ingest_exports(messages, FILE_ORDER, store, output, batch)

    return _start_ingest_query(
        lines, ingest_batch, store_location, output, progress, idle_wait
    )


def read_batch_log(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per completed batch, with counts of consumed, invalid and added rows and of key conflicts."""
    return spark.read.json(
        f"{output}/batches", BATCH_LOG_SCHEMA, recursiveFileLookup=True
    )


def _start_ingest_query(
    stream: DataFrame,
    ingest_batch: Callable[[DataFrame, ReadingStore, MicroBatch], IngestResult],
    store_location: str,
    output: str,
    progress: str,
    idle_wait: timedelta | None,
) -> StreamingQuery:
    store = ReadingStore(stream.sparkSession, store_location).create()
    batch_log = Folder(stream.sparkSession, f"{output}/batches")

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        counts = ingest_batch(batch_df, store, batch).counts()
        entry = {
            "stream": batch.stream,
            "batch_id": batch.number,
            "written_at": datetime.now(UTC).isoformat(),
        }
        # On replay an entry with this name already exists, so each batch is logged only once.
        batch_log.publish_text(
            f"{batch.stream}-{format_sequence_number(batch.number)}",
            "counts.json",
            json.dumps(entry | counts),
        )

    return batches.start(stream, process_batch, progress, idle_wait)

"""Jobs that process the queue's requests and logs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.defaults import MAX_BODY_BYTES
from fleetgauge.operators import ledger
from fleetgauge.operators.convert import (
    PUBLISH_ORDER,
    convert_message_fields,
    queued_readings,
    to_readings,
)
from fleetgauge.operators.intake import REQUEST_ORDER, validate_requests
from fleetgauge.operators.ledger import QueueLogs
from fleetgauge.plans.ingest import (
    IngestResult,
    SourceSpec,
    daily_table,
    ingest,
    insert_new_rows,
    quarantine,
)
from fleetgauge.schema import MESSAGE_FIELDS
from fleetgauge.session import cached, run_concurrently
from fleetgauge.storage import database
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import MicroBatch, Table, WriteResult

PUBLISH_REQUEST = SourceSpec(("request_id",), "received_at", ("streamer_id", "body"))
QUEUED_MESSAGE = SourceSpec(("message_id",), "published_at", MESSAGE_FIELDS)


def accept_requests(
    requests: DataFrame, output: str, max_bytes: int = MAX_BODY_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Route publish requests to the ``messages`` and ``quarantine`` tables under ``output`` and return both."""
    with cached(validate_requests(requests, max_bytes)) as validated_df:
        valid_df = validated_df.filter(F.col("reason").isNull()).drop("body", "reason")
        return _write_valid_and_quarantine(
            validated_df, valid_df, PUBLISH_REQUEST, output, "messages"
        )


def convert_messages(messages: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Route logged messages to the ``converted`` and ``quarantine`` tables under ``output`` and return both."""
    with cached(convert_message_fields(messages.distinct())) as validated_df:
        return _write_valid_and_quarantine(
            validated_df,
            to_readings(validated_df, "published_at"),
            QUEUED_MESSAGE,
            output,
            "converted",
        )


def _write_valid_and_quarantine(
    validated_df: DataFrame,
    valid_df: DataFrame,
    source_spec: SourceSpec,
    output: str,
    table_name: str,
) -> tuple[DataFrame, DataFrame]:
    spark = validated_df.sparkSession
    table = daily_table(spark, output, table_name)
    run_concurrently(
        spark,
        lambda: insert_new_rows(valid_df, source_spec, table),
        lambda: quarantine(validated_df, source_spec, output),
    )
    return table.read(), daily_table(spark, output, "quarantine").read()


def ingest_requests(
    requests: DataFrame,
    store: ReadingStore,
    output: str,
    max_bytes: int = MAX_BODY_BYTES,
    batch: MicroBatch | None = None,
) -> IngestResult:
    """Validate and convert publish requests, then ingest them directly into the store."""
    return ingest(
        convert_message_fields(validate_requests(requests, max_bytes)),
        PUBLISH_REQUEST,
        REQUEST_ORDER,
        store,
        output,
        batch,
    )


def merge_messages(messages: DataFrame, store: ReadingStore) -> WriteResult:
    """Insert the earliest published message for each new key into the store, skipping invalid messages."""
    return store.insert(queued_readings(messages), PUBLISH_ORDER)


def load_database(messages: DataFrame, target: database.Database) -> None:
    """Like ``merge_messages``, but load a relational table, creating it if it does not exist."""
    database.create_table(target)
    database.insert_readings(target, queued_readings(messages), PUBLISH_ORDER)


def write_ledger(logs: QueueLogs, now: datetime, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with each message's state as of ``now``, according to ``logs.rules``."""
    table = Table(logs.messages.sparkSession, location)
    table.replace(ledger.message_states(logs, now))
    return table.read()


def recover_dropped(logs: QueueLogs, readings: DataFrame, location: str) -> DataFrame:
    """Overwrite the table at ``location`` with the full payload and ``verdict`` of each dropped message."""
    table = Table(logs.messages.sparkSession, location)
    table.replace(ledger.dropped_messages(logs, readings))
    return table.read()


def replay_dropped(logs: QueueLogs, store: ReadingStore) -> WriteResult:
    """Insert the valid readings from messages that were dropped after exhausting their delivery attempts."""
    with cached(ledger.find_exhausted_messages(logs)) as messages:
        return merge_messages(messages, store)

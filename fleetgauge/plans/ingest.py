"""The final step of every ingestion path: insert valid rows, quarantine invalid rows and count both."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import to_utc_date
from fleetgauge.operators.convert import filter_invalid, to_readings
from fleetgauge.session import cached, run_concurrently
from fleetgauge.storage.store import ReadingStore
from fleetgauge.storage.table import MicroBatch, Table, WriteResult

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceSpec:
    """An input source's key columns, arrival time column and additional columns to keep in quarantine."""

    key: Sequence[str]
    arrived_at: str
    shown: Sequence[str]


@dataclass(frozen=True)
class IngestResult:
    """The result of ingesting a batch. Rows that are neither invalid nor added had a duplicate key."""

    consumed: int
    invalid: int
    added: WriteResult

    def counts(self) -> dict[str, int]:
        """Return the row counts by name, where ``taken`` counts readings skipped for a duplicate key."""
        duplicate_count = self.consumed - self.invalid - self.added.count
        return {
            "consumed": self.consumed,
            "invalid": self.invalid,
            "added": self.added.count,
            "taken": duplicate_count,
        }


def daily_table(spark: SparkSession, output: str, table_name: str) -> Table:
    """Return the table ``table_name`` in a job's output folder, partitioned by ``day``."""
    return Table(spark, f"{output}/{table_name}", partition_by="day")


def insert_new_rows(
    df: DataFrame, source_spec: SourceSpec, table: Table
) -> WriteResult:
    """Insert the rows that are not already in ``table``, partitioned by arrival date."""
    return table.insert_absent(
        df.withColumn("day", to_utc_date(source_spec.arrived_at)), source_spec.key
    )


def quarantine(
    validated_df: DataFrame,
    source_spec: SourceSpec,
    output: str,
    batch: MicroBatch | None = None,
) -> WriteResult:
    """Write rows with a rejection ``reason`` to ``<output>/quarantine``, skipping duplicates."""
    batch_id = F.lit(batch.number if batch else None).cast("bigint").alias("batch_id")
    invalid_df = filter_invalid(validated_df).select(
        *source_spec.key, source_spec.arrived_at, *source_spec.shown, "reason", batch_id
    )
    return insert_new_rows(
        invalid_df,
        source_spec,
        daily_table(validated_df.sparkSession, output, "quarantine"),
    )


def ingest(
    converted_df: DataFrame,
    source_spec: SourceSpec,
    order: Sequence[str],
    store: ReadingStore,
    output: str,
    batch: MicroBatch | None = None,
) -> IngestResult:
    """Insert the first valid row by ``order`` for each new key, and quarantine invalid rows.

    Both writes are idempotent, so the same rows can be retried after a failure.
    """
    with cached(converted_df):
        # Materialize the cache first so the concurrent writes do not block each other while populating it.
        converted_df.count()
        return ingest_materialized(
            converted_df, source_spec, order, store, output, batch
        )


def ingest_materialized(
    converted_df: DataFrame,
    source_spec: SourceSpec,
    order: Sequence[str],
    store: ReadingStore,
    output: str,
    batch: MicroBatch | None = None,
) -> IngestResult:
    """Like ``ingest``, but without caching, for input that is cheap to read again."""
    (consumed_count, invalid_count), write_result, _ = run_concurrently(
        converted_df.sparkSession,
        converted_df.agg(F.count("*"), F.count("reason")).first,
        lambda: store.insert(to_readings(converted_df, *order), order, batch),
        lambda: quarantine(converted_df, source_spec, output, batch),
    )
    result = IngestResult(consumed_count, invalid_count, write_result)
    logger.info(
        "consumed %(consumed)d rows: %(invalid)d invalid, %(added)d added, %(taken)d taken",
        result.counts(),
    )
    return result

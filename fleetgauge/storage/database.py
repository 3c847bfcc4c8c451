"""The relational readings table that existing gateways query.

Spark's JDBC writer cannot skip existing keys, so executors insert through a Python DB-API driver
instead, with ``ON CONFLICT DO NOTHING``. The SQL works on both PostgreSQL and SQLite.
"""

import sqlite3
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from importlib import import_module
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP, format_rfc3339
from fleetgauge.operators.rows import keep_first
from fleetgauge.schema import READING_COLUMNS, STORE_KEY

_SQL_TYPES = dict.fromkeys(READING_COLUMNS, "TEXT") | {
    "ts": "TIMESTAMPTZ",
    "value": "DOUBLE PRECISION",
}
_FETCH_ROWS = 10_000
# Many short ranges are assigned to connections round-robin, to balance the load when the data is skewed in time.
_RANGES_PER_CONNECTION = 64

# A column with a comparison operator, such as "ts >=", and the value to bind.
Condition = tuple[str, str]


@dataclass(frozen=True)
class Database:
    """Connection settings for the readings table.

    ``connect`` opens a DB-API connection and must be picklable, such as ``partial(psycopg.connect, dsn)``.
    ``placeholder`` is the driver's parameter marker. ``connections`` limits the number of concurrent connections.
    """

    connect: Callable[[], Any]
    placeholder: str = "%s"
    table: str = "gpu_metrics"
    connections: int = 8

    @classmethod
    def at(cls, url_or_path: str) -> "Database":
        """Build settings from a ``postgresql://`` URL (requires psycopg on every executor) or a SQLite path."""
        if url_or_path.startswith(("postgresql://", "postgres://")):
            return cls(partial(import_module("psycopg").connect, url_or_path))
        return cls.sqlite(url_or_path)

    @classmethod
    def sqlite(cls, path: str) -> "Database":
        """Build settings for a SQLite file, which must be at the same path on every executor. Writes are serialised."""
        return cls(partial(sqlite3.connect, path, timeout=600), placeholder="?")


def create_table(database: Database) -> None:
    """Create the table and its lookup index if they do not exist."""
    column_defs = ", ".join(
        f"{name} {sql_type} NOT NULL" for name, sql_type in _SQL_TYPES.items()
    )
    table = database.table
    with closing(database.connect()) as connection:
        cursor = connection.cursor()
        cursor.execute(
            f"CREATE TABLE IF NOT EXISTS {table} ({column_defs}, PRIMARY KEY ({', '.join(STORE_KEY)}))"
        )
        cursor.execute(
            f"CREATE INDEX IF NOT EXISTS idx_{table}_uuid_ts ON {table} (uuid, ts DESC)"
        )
        connection.commit()


def insert_readings(
    database: Database, readings: DataFrame, order: Sequence[str]
) -> None:
    """Deduplicate readings by key, keeping the first by ``order``, and insert those not already in the table.

    Each task inserts a key range in index order and commits after every batch. Task retries and
    reruns are idempotent, because existing keys are skipped.
    """
    statement = (
        f"INSERT INTO {database.table} ({', '.join(READING_COLUMNS)}) "
        f"VALUES ({', '.join([database.placeholder] * len(READING_COLUMNS))}) "
        f"ON CONFLICT ({', '.join(STORE_KEY)}) DO NOTHING"
    )
    connect = database.connect

    def insert_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as connection:
            for batch in batches:
                columns = batch.to_pydict()
                # SQLite would store a floating-point NaN as NULL. Both databases accept the string "NaN".
                columns["value"] = [
                    value if value == value else "NaN" for value in columns["value"]
                ]
                connection.cursor().executemany(statement, list(zip(*columns.values())))
                connection.commit()
        yield from ()

    deduplicated_df = keep_first(readings, STORE_KEY, order).select(*READING_COLUMNS)
    sorted_df = deduplicated_df.repartitionByRange(
        database.connections, *STORE_KEY
    ).sortWithinPartitions(*STORE_KEY)
    formatted_df = sorted_df.withColumn("ts", format_rfc3339("ts", with_micros=True))
    formatted_df.mapInArrow(insert_partition, "inserted bigint").write.save(
        format="noop", mode="append"
    )


def read_table(
    spark: SparkSession,
    database: Database,
    uuid: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read the table in parallel by ``ts`` range, optionally filtered by GPU and an inclusive time range."""
    filters = {
        "uuid =": uuid,
        "ts >=": start and _format_timestamp(start),
        "ts <=": end and _format_timestamp(end),
    }
    conditions = [
        (comparison, value)
        for comparison, value in filters.items()
        if value is not None
    ]
    boundaries = _compute_range_boundaries(database, conditions)
    lower = [[], *([("ts >=", ts)] for ts in boundaries)]
    upper = [*([("ts <", ts)] for ts in boundaries), []]
    connect, names = database.connect, READING_COLUMNS
    queries = [
        _build_select(database, ", ".join(names), conditions + low + high)
        for low, high in zip(lower, upper)
    ]

    def fetch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as connection:
            cursor = connection.cursor()
            for index in (
                index for batch in batches for index in batch["index"].to_pylist()
            ):
                cursor.execute(*queries[index])
                while rows := cursor.fetchmany(_FETCH_ROWS):
                    columns = dict(zip(names, zip(*rows)))
                    # SQLite returns timestamps and NaN as strings, while PostgreSQL returns typed values.
                    columns["ts"] = pa.array(columns["ts"]).cast(pa.string())
                    columns["value"] = np.array(columns["value"], float)
                    yield pa.record_batch(columns)

    task_ids_df = spark.range(
        min(database.connections, len(queries)), numPartitions=database.connections
    )
    query_indices = F.sequence(
        "id", F.lit(len(queries) - 1), F.lit(database.connections)
    )
    schema = ", ".join(
        f"{name} {'double' if name == 'value' else 'string'}" for name in names
    )
    fetched_df = task_ids_df.select(F.explode(query_indices).alias("index")).mapInArrow(
        fetch_ranges, schema
    )
    return fetched_df.withColumn("ts", F.col("ts").cast("timestamp"))


def _build_select(
    database: Database, columns: str, conditions: list[Condition]
) -> tuple[str, list[str]]:
    where = "".join(
        f" AND {comparison} {database.placeholder}" for comparison, _ in conditions
    )
    return f"SELECT {columns} FROM {database.table} WHERE true{where}", [
        value for _, value in conditions
    ]


def _compute_range_boundaries(
    database: Database, conditions: list[Condition]
) -> list[str]:
    """Return evenly spaced timestamps between the min and max matching ``ts``, each found by an index lookup."""
    # Readings outside the ``datetime`` range fall into the first and last ranges, which are unbounded.
    bounded = [
        *conditions,
        ("ts >=", _format_timestamp(MIN_TIMESTAMP)),
        ("ts <=", _format_timestamp(MAX_TIMESTAMP)),
    ]
    with closing(database.connect()) as connection:
        cursor, bounds = connection.cursor(), []
        for aggregate in ("min(ts)", "max(ts)"):
            cursor.execute(*_build_select(database, aggregate, bounded))
            bounds += cursor.fetchone()
    if None in bounds:
        return []
    min_ts, max_ts = (datetime.fromisoformat(str(bound)) for bound in bounds)
    num_ranges = database.connections * _RANGES_PER_CONNECTION
    return sorted(
        {
            _format_timestamp(min_ts + (max_ts - min_ts) // num_ranges * i)
            for i in range(1, num_ranges)
        }
    )


def _format_timestamp(ts: datetime) -> str:
    """Format a timestamp like the stored values, so that SQLite can compare them as strings."""
    return ts.astimezone(UTC).isoformat(timespec="microseconds").replace("+00:00", "Z")

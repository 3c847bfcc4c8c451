"""The readings store: one immutable row per key, with first-write-wins semantics."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.times import MIN_TIMESTAMP, MAX_TIMESTAMP, to_utc_date
from fleetgauge.schema import READING_COLUMNS, READING_SCHEMA, STORE_KEY
from fleetgauge.storage.table import (
    MicroBatch,
    PartitionFilter,
    Table,
    WriteResult,
    everything,
)

# A (start, end) time range, inclusive at both ends.
TimeRange = tuple[datetime, datetime]


class InvalidReadings(ValueError):
    """Raised when readings being loaded contain nulls or duplicate keys."""


class ReadingStore:
    """Readings partitioned by UTC day (``ts_date``) and sorted by GPU and timestamp.

    Lookups prune partitions outside their time range, and use Parquet statistics to skip other GPUs' rows.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = Table(
            spark, location, partition_by="ts_date", sort_by=("uuid", "ts")
        )

    def create(self, source_df: DataFrame | None = None) -> "ReadingStore":
        """Create the store if it does not exist, either empty or as a copy of another store's readings."""
        if source_df is None:
            self.table.create_empty(
                StructType(list(READING_SCHEMA)).add("ts_date", "date")
            )
        else:
            self.table.create(_with_date_partition(source_df))
        return self

    def append(self, readings: DataFrame) -> None:
        """Append readings whose keys are known to be unique and new, such as an increment from another store."""
        self.table.append(_with_date_partition(readings))

    def load(self, readings: DataFrame) -> WriteResult:
        """Validate and insert external readings. Raises ``InvalidReadings`` and inserts nothing if any are invalid."""
        has_null = F.array_contains(
            F.array(*(F.col(name).isNull() for name in READING_COLUMNS)), True
        )
        keys_df = readings.groupBy(*STORE_KEY).agg(
            F.count("*").alias("rows"), F.bool_or(has_null).alias("has_null")
        )
        invalid_df = keys_df.filter((F.col("rows") > 1) | F.col("has_null"))
        invalid_count, example = invalid_df.agg(
            F.count("*"), F.to_json(F.min(F.struct(*keys_df.columns)))
        ).first()
        if invalid_count:
            raise InvalidReadings(
                f"{invalid_count} keys are repeated or have nulls, for example {example}"
            )
        return self.table.insert_absent(_with_date_partition(readings), STORE_KEY)

    def insert(
        self, readings: DataFrame, order: Sequence[str], batch: MicroBatch | None = None
    ) -> WriteResult:
        """Deduplicate readings by key, keeping the first by ``order``, and insert those not already stored."""
        extra_cols = [name for name in order if name not in READING_COLUMNS]
        return self.table.insert_absent(
            _with_date_partition(readings, *extra_cols),
            STORE_KEY,
            order,
            extra_cols,
            batch,
        )

    def read(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the whole daily partitions from ``start`` to ``end`` inclusive. Either bound may be omitted."""
        return self.table.read(
            day_partition_filter([(start or MIN_TIMESTAMP, end or MAX_TIMESTAMP)])
        )


def day_partition_filter(time_ranges: Sequence[TimeRange]) -> PartitionFilter:
    """Build a filter for daily partitions overlapping any time range. Dates are clamped to the ``datetime`` range."""
    date_ranges = [
        (start.astimezone(UTC).date(), end.astimezone(UTC).date())
        for start, end in time_ranges
    ]

    def overlaps_any_range(partition: str) -> bool:
        year = int(partition.rsplit("-", 2)[0])
        day = (
            date.min
            if year < date.min.year
            else date.max if year > date.max.year else date.fromisoformat(partition)
        )
        return any(
            start_date <= day <= end_date for start_date, end_date in date_ranges
        )

    return overlaps_any_range


def _with_date_partition(readings: DataFrame, *extra_cols: str) -> DataFrame:
    return readings.select(
        *READING_COLUMNS, to_utc_date("ts").alias("ts_date"), *extra_cols
    )


def read_readings(
    spark: SparkSession, location: str, time_ranges: Sequence[TimeRange] | None = None
) -> DataFrame:
    """Read the store, optionally pruning partitions by time. Plain Parquet, such as a database dump, is not pruned."""
    table = ReadingStore(spark, location).table
    if not table.exists():
        return spark.read.schema(READING_SCHEMA).parquet(location)
    return table.read(
        everything if time_ranges is None else day_partition_filter(time_ranges)
    )

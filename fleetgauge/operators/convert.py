"""Convert text messages into typed readings and report those dropped by keep-first deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import parse_number
from fleetgauge.functions.text import null_to_empty
from fleetgauge.functions.times import parse_rfc3339
from fleetgauge.operators.rows import with_computed, with_first_row
from fleetgauge.schema import READING_COLUMNS, STORE_KEY

# The order in which the messages of a queue's log reach the store.
PUBLISH_ORDER = ("published_at", "message_id")


def convert_message_fields(messages: DataFrame) -> DataFrame:
    """Add the parsed ``ts`` and ``number``, or a rejection ``reason`` if parsing fails.

    The timestamp is validated first and fields are not trimmed. An existing ``reason`` is preserved.
    """
    parsed = with_computed(
        messages,
        ts=parse_rfc3339(F.col("timestamp")),
        number=parse_number(F.col("value")),
    )
    reason = F.when(F.col("ts").isNull(), "invalid_timestamp").when(
        F.col("number").isNull(), "invalid_value"
    )
    if "reason" in messages.columns:
        reason = F.coalesce("reason", reason)
    return parsed.withColumns(
        {"reason": reason}
        | {name: F.when(reason.isNull(), F.col(name)) for name in ("ts", "number")}
    )


def filter_invalid(validated: DataFrame) -> DataFrame:
    """Return the rows that have a rejection ``reason``."""
    return validated.filter(F.col("reason").isNotNull())


def to_readings(converted: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the store columns, followed by ``extra_cols``, from the valid rows of ``convert_message_fields``."""
    typed_cols = {"ts": F.col("ts"), "value": F.col("number")}
    return converted.filter(F.col("reason").isNull()).select(
        *(
            typed_cols.get(name, null_to_empty(name)).alias(name)
            for name in READING_COLUMNS
        ),
        *(name for name in extra_cols if name not in READING_COLUMNS),
    )


def queued_readings(messages: DataFrame) -> DataFrame:
    """Convert a queue's message log into readings, retaining the ``PUBLISH_ORDER`` columns."""
    return to_readings(convert_message_fields(messages), *PUBLISH_ORDER)


def key_conflicts(messages: DataFrame) -> DataFrame:
    """Return the messages that duplicate an earlier message's store key, classified by conflict type."""
    readings = (
        queued_readings(messages)
        .select(*STORE_KEY, *PUBLISH_ORDER, "uuid", "value")
        .distinct()
    )
    conflict_type = (
        F.when(F.col("uuid") != F.col("winner.uuid"), "other_gpu")
        .when(F.col("value") != F.col("winner.value"), "other_value")
        .otherwise("retry")
    )
    return (
        with_first_row(readings, STORE_KEY, PUBLISH_ORDER)
        .filter(F.col("message_id") != F.col("winner.message_id"))
        .select(
            "message_id",
            *STORE_KEY,
            F.col("winner.message_id").alias("winner_id"),
            conflict_type.alias("kind"),
        )
    )

"""JSON Lines input and output, for consumers outside Spark."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.text import null_to_empty
from fleetgauge.schema import WIRE_FIELDS

# Timestamps are RFC 3339 in UTC. Spark writes NaN and infinities as strings, since JSON has no such numbers.
_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# JSON allows these unescaped in strings, but some line-based readers treat them as line breaks.
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def row_to_json() -> Column:
    """Serialise a whole row to JSON in the same format as ``write_json_lines``."""
    return F.to_json(F.struct("*"), _JSON_OPTIONS)


def write_json_lines(df: DataFrame, path: str, append: bool = False) -> None:
    """Write one JSON object per row, omitting null fields. Unless appending, ``path`` must not exist."""
    df.write.options(**_JSON_OPTIONS).json(
        path, mode="append" if append else "errorifexists", ignoreNullFields=True
    )


def wire_payload() -> Column:
    """Serialise a message to wire-format JSON: ten string fields, with ``labels_raw`` omitted when empty."""
    fields = {name: null_to_empty(name) for name in WIRE_FIELDS} | {
        "labels_raw": F.nullif("labels_raw", F.lit(""))
    }
    payload = F.to_json(
        F.struct(*(col.alias(name) for name, col in fields.items())),
        {"ignoreNullFields": "true"},
    )
    for line_break in _UNICODE_LINE_BREAKS:
        payload = F.replace(
            payload, F.lit(line_break), F.lit(json.dumps(line_break).strip('"'))
        )
    return payload


def write_messages(messages: DataFrame, path: str) -> None:
    """Write messages to a new folder in wire format, one per line."""
    messages.select(wire_payload()).write.text(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read wire-format lines as the raw ``payload``, a ``has_labels`` flag and the parsed fields (``''`` if absent)."""
    message = F.from_json("value", ", ".join(f"{name} string" for name in WIRE_FIELDS))
    parsed_df = spark.read.text(path).select(
        F.col("value").alias("payload"), message.alias("message")
    )
    return parsed_df.select(
        "payload",
        F.col("message.labels_raw").isNotNull().alias("has_labels"),
        *(null_to_empty(f"message.{name}").alias(name) for name in WIRE_FIELDS),
    )

"""Deterministic ids derived from a row's source, so they are stable across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_id(source_type: str, *position: Column | str) -> Column:
    """Return a 128-bit id for the message at ``position`` in the given source type."""
    return F.substring(
        F.sha2(F.concat_ws("/", F.lit(source_type), *position), 256), 1, 32
    )


def delivery_id(message: Column | str, attempt: Column | str) -> Column:
    """Return the id of a message's delivery attempt."""
    return F.concat(F.lit("dlv-"), message_id("attempt", attempt, message))

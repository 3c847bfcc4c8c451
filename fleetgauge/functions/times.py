"""Strict RFC 3339 parsing and formatting, and UTC timestamp arithmetic."""

import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)

# Checks RFC 3339 syntax only. The calendar date is validated during conversion.
RFC3339_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.,][0-9]+)?"
    r"(?:Z|[+-][0-9]{2}:[0-5][0-9])"
)


def parse_rfc3339(text: Column) -> Column:
    """Parse ``text`` as a timestamp truncated to microseconds, returning null if it is invalid.

    A plain cast would also accept date-only strings, padding and timestamps without an offset.
    """
    parsed = F.replace(text, F.lit(","), F.lit(".")).try_cast("timestamp")
    return F.when(text.rlike(rf"\A{RFC3339_PATTERN}\z"), parsed)


def format_rfc3339(ts: Column | str, with_micros: bool = False) -> Column:
    """Format ``ts`` as a UTC string such as ``2026-03-02T08:05:09Z``, truncated to seconds or with microseconds."""
    utc_ntz = F.timestamp_add(
        "SECOND", F.unix_seconds(ts), F.expr("TIMESTAMP_NTZ'1970-01-01'")
    )
    fraction = (
        F.format_string(".%06d", F.pmod(F.unix_micros(ts), F.lit(10**6)))
        if with_micros
        else F.lit("")
    )
    return F.concat(
        F.replace(utc_ntz.cast("string"), F.lit(" "), F.lit("T")), fraction, F.lit("Z")
    )


def parse_instant(text: str) -> datetime:
    """Parse a job argument with the same rules as ``parse_rfc3339``. Raises ``ValueError`` if it is invalid."""
    if not re.fullmatch(RFC3339_PATTERN, text):
        raise ValueError(f"not an RFC 3339 time: {text!r}")
    return datetime.fromisoformat(text)


def micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a ``datetime``, clamped to the supported range."""
    return EPOCH + max(
        MIN_TIMESTAMP - EPOCH,
        min(timedelta(microseconds=epoch_micros), MAX_TIMESTAMP - EPOCH),
    )


def instant(dt: datetime) -> Column:
    """Return a timestamp literal. ``dt`` must be timezone-aware."""
    return F.timestamp_micros(F.lit(micros(dt - EPOCH)))


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Shift ``ts`` by an exact duration, which may be negative."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(duration))


def floor_to(ts: Column | str, period: timedelta) -> Column:
    """Round ``ts`` down to a multiple of ``period`` since the epoch."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(period)))
    )


def ceil_to(ts: Column | str, period: timedelta) -> Column:
    """Round ``ts`` up to a multiple of ``period`` since the epoch."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros + F.pmod(-epoch_micros, F.lit(micros(period)))
    )


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / 1e6


def epoch_seconds(ts: Column | str) -> Column:
    """Return epoch seconds for a status-page gauge, or 0.0 if ``ts`` is null (the event never occurred)."""
    return F.coalesce(F.unix_micros(ts) / 1e6, F.lit(0.0))

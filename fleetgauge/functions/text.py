"""Cleaning of text fields."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.defaults import UNKNOWN_HOST

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` strips spaces only."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''``, the project-wide representation of missing text."""
    return F.coalesce(text, F.lit(""))


def missing_field_reason(columns: Iterable[str]) -> Column:
    """Return ``missing_<name>`` for the first of ``columns`` that is null or empty, or null if there is none."""
    return F.coalesce(
        *(F.when(null_to_empty(name) == "", f"missing_{name}") for name in columns)
    )


def resolve_hostname(hostname: Column | str, reader_host: Column | str) -> Column:
    """Return a ``(name, origin)`` struct for the first non-blank hostname: the record's, reader's or default."""

    def build_candidate(text: Column | str, origin: str) -> Column:
        name = trimmed(text)
        return F.when(
            name != "", F.struct(name.alias("name"), F.lit(origin).alias("origin"))
        )

    return F.coalesce(
        build_candidate(hostname, "record"),
        build_candidate(reader_host, "reader"),
        build_candidate(F.lit(UNKNOWN_HOST), "default"),
    )

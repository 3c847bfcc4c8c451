"""Strict numeric parsing, and arithmetic on counters and statistical moments."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_NON_FINITE_PATTERN = r"(?i)\A(?:nan|[+-]?inf(?:inity)?)\z"


def is_finite(number: Column | str) -> Column:
    """Return whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < math.inf


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double, returning null if it is invalid.

    A plain cast would also accept padding, suffixes and hex, and would overflow to infinity.
    """
    number = text.try_cast("double")
    return F.when(
        (text.rlike(_DECIMAL_PATTERN) & is_finite(number))
        | text.rlike(_NON_FINITE_PATTERN),
        number,
    )


def counter_increase(value: Column, previous: Column) -> Column:
    """Return a counter's increase since ``previous``. A decrease is treated as a reset to zero."""
    return F.when(value < previous, value).otherwise(value - previous)


def merge_moments(parts: Column) -> Column:
    """Merge an array of ``(n, mean, variance)`` structs into one; null and empty parts are skipped.

    Uses the pairwise update of Chan, Golub and LeVeque, which avoids subtracting large sums of squares.
    ``variance`` is the population variance.
    """

    def build_moments(n: Column, mean: Column, variance: Column) -> Column:
        return F.struct(n.alias("n"), mean.alias("mean"), variance.alias("variance"))

    def merge(left: Column, right: Column) -> Column:
        n = left["n"] + right["n"]
        weight = F.try_divide(right["n"], n)
        delta = right["mean"] - left["mean"]
        variance = (1 - weight) * (
            left["variance"] + weight * delta * delta
        ) + weight * right["variance"]
        return (
            F.when(
                (left["n"] > 0) & (right["n"] > 0),
                build_moments(n, left["mean"] + weight * delta, variance),
            )
            .when(right["n"] > 0, right)
            .otherwise(left)
        )

    return F.aggregate(
        parts, F.lit(None).cast("struct<n:bigint,mean:double,variance:double>"), merge
    )

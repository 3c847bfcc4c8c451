"""Strict JSON parsing and canonical serialisation, as column expressions on Spark's variant type."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a string literal, an unsigned number, or the text between them.
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|\d[\d.eE+-]*+|[^"\d]++'
_EXTREME_NUMBER_PATTERN = r"\d[eE][+-]?\d|\d{309}"
_SCIENTIFIC_PATTERN = r"^(\d+)\.?(\d*)[eE](.+)"
# Beyond this exponent a double underflows or overflows, even with the 1,000 digits that the parser allows.
_MAX_EXPONENT = 1400


def parse_strict_json(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value.

    Return null for malformed JSON, trailing content, duplicate keys, or a number that overflows a double.
    """
    # Spark stops parsing after the first value, so wrap the text in an array with a sentinel to detect trailing content.
    wrapped = F.try_parse_json(
        F.concat(F.lit("[["), text, F.lit("],"), F.xxhash64(text), F.lit("]"))
    )

    def is_fully_parsed(parsed: Column) -> Column:
        is_single_value = (
            F.size(F.try_variant_get(parsed, "$[0]", "array<variant>")) == 1
        )
        return is_single_value & (
            F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(text)
        )

    expanded = F.when(
        text.rlike(_EXTREME_NUMBER_PATTERN), _expand_exponents(text)
    ).otherwise(text)
    # Round-trip through JSON so that a long number that rounds to a shorter one compares equal to it.
    return F.when(
        bind_once(wrapped, is_fully_parsed),
        F.try_parse_json(F.to_json(F.try_parse_json(expanded))),
    )


def to_canonical_json(value: Column) -> Column:
    """Serialise to compact JSON. Variants get sorted keys and normalised escapes and numbers.

    A number from ``parse_strict_json`` is an exact plain decimal if it fits in 38 digits, otherwise the nearest double.
    """
    return F.to_json(value, {"ignoreNullFields": "true"})


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _expand_exponents(text: Column) -> Column:
    """Expand scientific notation so that Spark parses numbers as decimals. An overflow makes the JSON invalid."""

    def expand_token(token: Column) -> Column:
        integer_part, fraction, exponent = (
            F.regexp_extract(token, _SCIENTIFIC_PATTERN, group) for group in (1, 2, 3)
        )
        shift = exponent.try_cast("int")
        digits = F.concat(
            F.repeat(F.lit("0"), -shift),
            integer_part,
            fraction,
            F.repeat(F.lit("0"), shift),
        )
        decimal = F.overlay(
            digits,
            F.lit("."),
            F.length(integer_part) + F.greatest(shift, F.lit(0)) + 1,
            0,
        )
        return (
            F.when(token.try_cast("double") == float("inf"), "overflow")
            .when(
                shift.between(-_MAX_EXPONENT, _MAX_EXPONENT),
                F.regexp_replace(decimal, r"^0+(?=\d)|\.?0*$", ""),
            )
            .otherwise(token)
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), expand_token),
        "",
    )

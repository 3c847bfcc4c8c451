"""Type-aware parsing of JSON object members.

A string schema would silently coerce ``3`` to ``"3"``. Variants preserve the JSON type.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Disable the non-standard JSON extensions that Spark accepts by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Fast path: a compact object with lowercase keys and string values, which nearly every producer writes.
_PLAIN_OBJECT_PATTERN = r'\A\{(?:"[a-z_]++":"(?:[^"\\]++|\\.)*+",?)*+\}\z'
# Capitalised so that it cannot collide with the lowercase keys of a plain object.
CORRUPT_RECORD_FIELD = "Corrupt"
# Placeholder substituted for invalid input to force a parse failure.
_INVALID_JSON = "?"


def parse_object(body: Column, fields: str) -> Column:
    """Parse into a struct of ``fields`` and ``CORRUPT_RECORD_FIELD``, which is null only for valid, matching JSON."""
    return F.from_json(
        body,
        f"{fields}, {CORRUPT_RECORD_FIELD} string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD},
    )


def parse_object_members(body: Column) -> Column:
    """Return a map from member name to variant, or null unless ``body`` is a single standard JSON object.

    Spark's parser ignores anything after the first JSON value. Wrapping the body in an array forces it to continue.
    """
    objects = F.from_json(
        F.concat(F.lit("["), body, F.lit("]")),
        "array<map<string,variant>>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(
        F.flatten(F.filter(F.array(objects), lambda parsed: F.array_size(parsed) == 1)),
        0,
    )


def parse_string_members(body: Column, names: Sequence[str]) -> Column:
    """Like ``parse_object``, for members that must be strings, null or absent. Names are ASCII case-insensitive.

    Other members are ignored, and duplicate keys take the last value. Variant parsing is several times
    slower than a plain parse, so it is only used to normalise bodies that do not match the fast path.
    """

    def normalize_member(member: Column) -> Column:
        name = F.translate(member["key"], ascii_uppercase, ascii_lowercase)
        is_string_or_null = F.schema_of_variant(member["value"]).isin("STRING", "VOID")
        value = F.when(is_string_or_null, F.to_json(member["value"])).otherwise(
            _INVALID_JSON
        )
        return F.when(name.isin(*names), F.concat(F.lit('"'), name, F.lit('":'), value))

    members = F.array_join(
        F.transform(F.map_entries(parse_object_members(body)), normalize_member), ","
    )
    normalized = F.concat(F.lit("{"), members, F.lit("}"))
    plain_json = F.coalesce(
        F.when(body.rlike(_PLAIN_OBJECT_PATTERN), body),
        normalized,
        F.lit(_INVALID_JSON),
    )
    return parse_object(plain_json, ", ".join(f"{name} string" for name in names))


def parse_count_members(body: Column) -> Column:
    """Like ``parse_object_members``, but values are non-negative JSON integers of at most 15 digits, or else null."""

    def to_integer(_: Column, member: Column) -> Column:
        return F.when(
            F.schema_of_variant(member) == "BIGINT", member.try_cast("bigint")
        )

    integers = F.transform_values(parse_object_members(body), to_integer)
    return F.transform_values(
        integers, lambda _, number: F.when(number.between(0, 10**15 - 1), number)
    )

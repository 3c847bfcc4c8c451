"""Parsing of label strings of the form ``name="text",name="text"``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LABEL_PAIR_PATTERN = r'([A-Za-z0-9_]++)="((?:[^"\\]++|\\[\s\S])*+)"'


def parse_label_pairs(labels: Column) -> Column:
    """Return an array of ``(key, value)`` in input order, or null unless the entire string consists of pairs.

    Escape sequences are not decoded.
    """
    names, values = (
        F.regexp_extract_all(labels, F.lit(_LABEL_PAIR_PATTERN), group)
        for group in (1, 2)
    )
    pairs = F.arrays_zip(names.alias("key"), values.alias("value"))
    return F.when(
        labels.rlike(rf"\A{_LABEL_PAIR_PATTERN}(?:, *+{_LABEL_PAIR_PATTERN})*+\z"),
        pairs,
    )


def label_value(labels: Column, name: str) -> Column:
    """Return the last value of the label ``name``, or ``''`` if it is missing or the labels are malformed."""
    matches = F.filter(parse_label_pairs(labels), lambda pair: pair["key"] == name)
    return F.coalesce(F.try_element_at(matches, F.lit(-1))["value"], F.lit(""))

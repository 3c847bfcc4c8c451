"""Tests for the strict parsers, using synthetic inputs that a plain cast or Spark's built-in readers mishandle."""

import csv
import io
import math
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.functions import ids, times
from fleetgauge.functions.json_members import (
    CORRUPT_RECORD_FIELD,
    parse_count_members,
    parse_string_members,
)
from fleetgauge.functions.labels import parse_label_pairs
from fleetgauge.functions.numbers import parse_number
from fleetgauge.functions.rfc4180 import ends_inside_quotes, raw_fields, unquote_field
from fleetgauge.functions.text import resolve_hostname, trimmed
from fleetgauge.session import overridden

NOON = datetime(2025, 7, 21, 12, tzinfo=UTC)
VALID_TIMESTAMPS = {
    "2025-07-21T12:00:00Z": NOON,
    "2025-07-21T17:30:00+05:30": NOON,
    "2025-07-21T12:00:00-00:00": NOON,
    "2025-07-21T12:00:00,5Z": NOON.replace(microsecond=500_000),
    "2025-07-21T12:00:00.123456999Z": NOON.replace(microsecond=123_456),
    "2024-02-29T00:00:00Z": datetime(2024, 2, 29, tzinfo=UTC),
    "0001-01-01T00:00:00Z": times.MIN_TIMESTAMP,
}
INVALID_TIMESTAMPS = [
    "",
    "2025-07-21",
    "2025-07-21 12:00:00Z",
    "2025-07-21T12:00:00",
    "2025-07-21T12:00:00z",
    "2025-07-21T12:00:00Z\n",
    " 2025-07-21T12:00:00Z",
    "2025-7-1T1:00:00Z",
    "2025-02-29T00:00:00Z",
    "2025-13-01T00:00:00Z",
    "2025-07-21T24:00:00Z",
    "2025-07-21T12:00:60Z",
    "2025-07-21T12:00:00.Z",
    "2025-07-21T12:00:00+0530",
    "２025-07-21T12:00:00Z",
]
VALID_NUMBERS = {
    "75.5": 75.5,
    ".5": 0.5,
    "5.": 5.0,
    "+6.1E1": 61.0,
    "1e-400": 0.0,
    "+Inf": math.inf,
}
INVALID_NUMBERS = [
    "",
    ".",
    "-",
    "2e",
    "1.0d",
    "1f",
    " 5",
    "5\n",
    "1e400",
    "+nan",
    "0x1p-2",
    "1_000",
    "６４",
    "1,5",
]


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return df.select(column_fn(F.col("text"))).toArrow().column(0).to_pylist()


def fields_of(record):
    return F.transform(raw_fields(record), lambda field: unquote_field(field))


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def either_mode(spark, request):
    with overridden(spark, {"spark.sql.ansi.enabled": request.param}):
        yield spark


def test_timestamps_are_parsed_strictly(either_mode):
    texts = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
    parsed = evaluate(
        either_mode, lambda text: F.unix_micros(times.parse_rfc3339(text)), texts
    )
    expected = [times.micros(ts - times.EPOCH) for ts in VALID_TIMESTAMPS.values()]
    assert parsed == expected + [None] * len(INVALID_TIMESTAMPS)


def test_parse_instant_matches_column_parser():
    assert {
        text: times.parse_instant(text) for text in VALID_TIMESTAMPS
    } == VALID_TIMESTAMPS
    for text in INVALID_TIMESTAMPS:
        with pytest.raises(ValueError):
            times.parse_instant(text)


def test_timestamps_are_formatted_in_utc_during_dst_gap(spark):
    texts = [
        "2026-03-08T02:30:00.000250Z",
        "2026-03-08T05:45:00.000000Z",
        "1969-12-31T23:59:59.999999Z",
    ]
    assert (
        evaluate(
            spark,
            lambda text: times.format_rfc3339(times.parse_rfc3339(text), True),
            texts,
        )
        == texts
    )


def test_period_rounding_handles_pre_epoch_timestamps(spark):
    def round_timestamp(text):
        ts = times.parse_rfc3339(text)
        period = timedelta(seconds=5)
        bounds = (
            F.unix_seconds(round_fn(ts, period))
            for round_fn in (times.floor_to, times.ceil_to)
        )
        return F.array(*bounds, F.unix_date(times.to_utc_date(ts)))

    texts = [
        "1969-12-31T23:59:59.5Z",
        "1970-01-01T00:00:05Z",
        "1970-01-01T00:00:05.000001Z",
    ]
    assert evaluate(spark, round_timestamp, texts) == [
        [-5, 0, -1],
        [5, 5, 0],
        [5, 10, 0],
    ]


def test_numbers_are_parsed_strictly(either_mode):
    *parsed, parsed_nan = evaluate(
        either_mode, parse_number, [*VALID_NUMBERS, *INVALID_NUMBERS, "nAn"]
    )
    assert parsed == [*VALID_NUMBERS.values()] + [None] * len(INVALID_NUMBERS)
    assert math.isnan(parsed_nan)


def test_trim_strips_unicode_whitespace_but_keeps_zero_width_characters(spark):
    texts = [
        "\t\N{NO-BREAK SPACE} a b\x85\N{IDEOGRAPHIC SPACE}\n",
        "\N{ZERO WIDTH SPACE}a\x1f",
        " ",
    ]
    assert evaluate(spark, trimmed, texts) == ["a b", texts[1], ""]


@pytest.mark.parametrize(
    ("reader_host", "fallback"),
    [
        (" Reader ", ["Reader", "reader"]),
        (" ", ["unknown-host", "default"]),
        (None, ["unknown-host", "default"]),
    ],
)
def test_blank_hostname_uses_fallback(spark, reader_host, fallback):
    hosts = evaluate(
        spark,
        lambda text: resolve_hostname(text, F.lit(reader_host)),
        ["  Mixed-Case ", "N/A", "\t"],
    )
    assert [list(host.values()) for host in hosts] == [
        ["Mixed-Case", "record"],
        ["N/A", "record"],
        fallback,
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('ab,"\n\r\\ é😀', max_size=6), min_size=1, max_size=5),
        min_size=30,
    )
)
def test_csv_records_round_trip(spark, records):
    def to_csv_record(fields):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    assert evaluate(spark, fields_of, map(to_csv_record, records)) == records


def test_malformed_csv_quoting_is_rejected(spark):
    records = ['19" rack,b', '"a"b,c', 'a,"open', ' "a",b', '"a" ,b', "a\nb", '"']
    assert evaluate(spark, raw_fields, records) == [None] * len(records)


def test_multiline_record_requires_valid_opening_quote(spark):
    def quote_states(line):
        return F.array(ends_inside_quotes(line, False), ends_inside_quotes(line, True))

    cases = {
        "a,b": [False, True],
        'a,"b': [True, False],
        'a",b': [False, False],
        '","': [False, True],
    }
    cases |= {'a"b,"c': [False, False], '"a""': [True, False], "": [False, True]}
    assert evaluate(spark, quote_states, cases) == list(cases.values())


def test_long_inputs_do_not_cause_stack_overflow(spark):
    size = 200_000
    assert evaluate(spark, fields_of, ['"' + 'a""' * size + '"']) == [['a"' * size]]
    assert evaluate(
        spark,
        lambda text: F.size(parse_label_pairs(text)),
        [",".join(['a="\\""'] * size)],
    ) == [size]
    body = '{"uuid":"' + "\\n" * size + '"}'
    assert evaluate(
        spark, lambda text: parse_string_members(text, ["uuid"])["uuid"], [body]
    ) == ["\n" * size]


def test_json_members_must_be_strings_and_match_case_insensitively(spark):
    valid = {
        '{"uuid":"a"}': "a",
        '{ "UUID": "a\\"b" }': 'a"b',
        '{"uuid":null,"n":3}': None,
        '{"corrupt":"x"}': None,
    }
    invalid = [
        '{"uuid":3}',
        '{"Uuid":{}}',
        "{'uuid':'a'}",
        '{"uuid":"a",}',
        '{"n":NaN}',
        "[{}]",
        "null",
        "",
        None,
    ]
    decoded = evaluate(
        spark, lambda text: parse_string_members(text, ["uuid"]), [*valid, *invalid]
    )
    assert decoded[: len(valid)] == [
        {"uuid": uuid, CORRUPT_RECORD_FIELD: None} for uuid in valid.values()
    ]
    assert all(members[CORRUPT_RECORD_FIELD] for members in decoded[len(valid) :])


def test_counts_must_be_plain_json_integers(spark):
    cases = {"0": 0, "999999999999999": 10**15 - 1} | dict.fromkeys(
        ["1000000000000000", "-1", "1.0", "1e3", '"7"']
    )
    counts = evaluate(
        spark,
        lambda text: parse_count_members(text)["n"],
        (f'{{"n":{n}}}' for n in cases),
    )
    assert counts == list(cases.values())


def test_delivery_ids_are_deterministic_and_unique_per_attempt(spark):
    def delivery_ids(message_id):
        return F.array(
            ids.delivery_id(message_id, F.lit(1)), ids.delivery_id(message_id, F.lit(2))
        )

    first_ids, repeated_ids, other_ids = evaluate(
        spark, delivery_ids, ["m1", "m1", "m2"]
    )
    assert first_ids == repeated_ids
    assert len({*first_ids, *other_ids}) == 4
    assert all(delivery_id.startswith("dlv-") for delivery_id in first_ids)

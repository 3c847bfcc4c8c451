"""Tests for linking, ordering, validating and serializing tool calls. All conversations are synthetic."""

import json
import random
import re
from decimal import Decimal
from graphlib import TopologicalSorter

from pyspark.sql import functions as F

from fleetgauge.llm.canonical_json import to_canonical_json, parse_strict_json
from fleetgauge.llm.json_schemas import find_violations
from fleetgauge.llm.tool_calls import CALLS_TYPE, format_messages
from fleetgauge.session import overridden
from tests.llm.corpora import get_executed_plan

SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
WEATHER_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None, 1]},
        "rain": {
            "type": ["number", "null"],
            "exclusiveMinimum": 0,
            "exclusiveMaximum": 1,
        },
        "a.b": {"const": {"x": 1, "y": [True]}},
        "stops": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {"type": "object", "required": ["at"]},
        },
        "tags": {"additionalProperties": {"type": "boolean"}},
    },
}
TOOLS = [
    ("weather", json.dumps(WEATHER_SCHEMA)),
    ("any", "{}"),
    ("any", "{}"),
    ("broken", "{"),
    (None, "{}"),
    ("none", None),
]


def call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_tool_call_turn(turn, *calls, conv=1):
    return conv, turn, "assistant", None, list(calls), None


def result(turn, call_id, conv=1):
    return conv, turn, "tool", f"result {turn}", None, call_id


def formatted(spark, rows, tools=TOOLS):
    conflicting_columns = dict.fromkeys(["key", "place", "call", "conv"], F.lit(0))
    messages_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    formatted_df = format_messages(
        messages_df, spark.createDataFrame(tools, "name string, parameters string")
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(formatted_df))
    return formatted_df.orderBy("conv_id", "position").collect()


def test_arguments_are_validated_against_nested_schemas(spark):
    expected = {
        '{"city": "Bern", "days": 2.0, "unit": null, "rain": null, "a.b": {"y": [true], "x": 1.0}}': [],
        '{"city": "Bern", "unit": 1, "rain": 0.5, "stops": [{"at": 1}], "tags": {"hot": true}}': [],
        "{}": ["$.city: required"],
        "[]": ["$: type"],
        "null": ["$: type"],
        '{"city": null, "days": "3", "unit": "1"}': [
            "$.city: type",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"city": "B", "days": 0, "rain": 0}': [
            "$.city: minLength",
            "$.days: minimum",
            "$.rain: exclusiveMinimum",
        ],
        '{"city": "Llanfairpwll", "days": 8, "rain": 1}': [
            "$.city: maxLength",
            "$.days: maximum",
            "$.rain: exclusiveMaximum",
        ],
        '{"city": "Bern", "days": 1.5, "a.b": 1, "x": 0}': [
            "$.a.b: const",
            "$.days: type",
            "$.x: not allowed",
        ],
        '{"city": "Bern", "days": true, "stops": [], "tags": {"k": 1}}': [
            "$.days: type",
            "$.stops: minItems",
            "$.tags.k: type",
        ],
        '{"city": "Bern", "stops": [{"at": 1}, {}, 3]}': [
            "$.stops: maxItems",
            "$.stops[1].at: required",
            "$.stops[2]: type",
        ],
    }
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    violations = find_violations(
        parse_strict_json(F.col("text")),
        F.parse_json(F.lit(json.dumps(WEATHER_SCHEMA))),
    )
    assert dict(df.select("text", violations).collect()) == expected


def test_equivalent_values_have_same_canonical_json(spark):
    expected = {
        ' { "b" : 1.50, "a": [1e3, {"z": null, "y": "\\u00e9\\n"}] } ': '{"a":[1000,{"y":"é\\n","z":null}],"b":1.5}',
        '{"a":[1000.0,{"y":"é\\u000a","z":null}],"b":15e-1}': '{"a":[1000,{"y":"é\\n","z":null}],"b":1.5}',
    } | dict.fromkeys(
        [
            "",
            "{",
            "{} x",
            "{}, {}",
            "{}]",
            "{}],1]",
            "{'a': 1}",
            '{"a": 1, "a": 2}',
            '{"a": NaN}',
        ]
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            df.select(
                "text", to_canonical_json(parse_strict_json(F.col("text")))
            ).collect()
        )
        == expected
    )


def test_numbers_are_canonicalized_regardless_of_notation(spark):
    rng = random.Random(2)
    numbers = [
        f"{rng.randint(-999, 999)}.{rng.randint(0, 99)}e{rng.randint(-35, 34)}"
        for _ in range(300)
    ]
    long_json = json.dumps('1e5 "\n' * 100_000)
    expected = {text: f"{Decimal(text).normalize():f}" for text in numbers} | {
        "[1e7, 10000000.0, 1E+7, 2e23]": "[10000000,10000000,10000000,200000000000000000000000]",
        "[1e-4, 0.00010, -0e0, 1e-99999999999]": "[0.0001,0.0001,0,0]",
        f"[1e40, {10**40}]": "[1.0E40,1.0E40]",
        '{"1e3": "\\" 1e999", "b": [true, 1e1]}': '{"1e3":"\\" 1e999","b":[true,10]}',
        long_json: long_json,
    }
    expected |= dict.fromkeys(
        ["1e999", "[-1e99999999999]", "9" * 400, "01e3", "1e", "1.e3"]
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            df.select(
                "text", to_canonical_json(parse_strict_json(F.col("text")))
            ).collect()
        )
        == expected
    )


def test_invalid_regex_in_one_tool_does_not_affect_other_tools(spark):
    tools = [
        ("code", '{"anyOf": [{"pattern": "^[A-Z]+$"}, {"type": "null"}]}'),
        ("odd", '{"pattern": "("}'),
    ]
    calls = [
        call(name + text, name=name, arguments=f'"{text}"')
        for name, _ in tools
        for text in "Aa"
    ]
    messages = [
        make_tool_call_turn(0, *calls),
        *(result(1, tool_call[0]) for tool_call in calls),
    ]
    output_rows = formatted(spark, messages, tools)
    assert output_rows[0].problems == [
        "codea $: anyOf",
        "oddA $: unchecked pattern",
        "odda $: unchecked pattern",
    ]


def test_calls_follow_their_dependencies_and_results_follow_their_calls(spark):
    output_rows = formatted(
        spark,
        [
            (1, 0, "user", 'Weather in "Bern"?\n', None, None),
            make_tool_call_turn(
                1,
                call("b", "a", name="weather", arguments='{"days": 2, "city": "Bern"}'),
                call("a"),
            ),
            result(2, "b"),
            (1, 3, "user", "Hello?", [], None),
            result(4, "a"),
        ],
    )
    assert [row.problems for row in output_rows] == [[]] * 5
    assert [row.json for row in output_rows] == [
        json.dumps(message, sort_keys=True, separators=(",", ":"))
        for message in (
            {"role": "user", "content": 'Weather in "Bern"?\n'},
            {
                "role": "assistant",
                "content": "",
                "tool_calls": [
                    {"id": "a", "name": "any", "arguments": {}},
                    {
                        "id": "b",
                        "name": "weather",
                        "arguments": {"days": 2, "city": "Bern"},
                        "depends_on": ["a"],
                    },
                ],
            },
            {"role": "tool", "content": "result 4", "tool_call_id": "a", "name": "any"},
            {
                "role": "tool",
                "content": "result 2",
                "tool_call_id": "b",
                "name": "weather",
            },
            {"role": "user", "content": "Hello?"},
        )
    ]


def test_topological_order_matches_graphlib_on_random_dependencies(spark):
    rng, messages, expected = random.Random(1), [], []
    for conv_id in range(25):
        call_ids = [f"c{i}" for i in range(rng.randint(1, 14))]
        dependencies = {
            call_id: rng.sample(call_ids[:index], min(index, rng.randint(0, 2)))
            for index, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        messages.append(
            make_tool_call_turn(
                0,
                *(call(call_id, *dependencies[call_id]) for call_id in call_ids),
                conv=conv_id,
            )
        )
        sorter = TopologicalSorter(dependencies)
        order = []
        sorter.prepare()
        while ready := sorter.get_ready():
            order += sorted(ready, key=call_ids.index)
            sorter.done(*ready)
        expected.append(order)
    assert [
        [tool_call["id"] for tool_call in json.loads(row.json)["tool_calls"]]
        for row in formatted(spark, messages)
    ] == expected


def test_reports_all_link_error_types(spark):
    rows = [
        result(0, "early"),
        make_tool_call_turn(
            1, call("early"), call("ok"), call(None), None, call("ahead", "later")
        ),
        result(2, "ok"),
        result(3, "ok"),
        result(4, None),
        result(5, "ok", conv=2),
        make_tool_call_turn(6, call("ok"), call("later", "ok", None, name="broken")),
        make_tool_call_turn(
            7,
            call("x", "y"),
            call("y", "x"),
            call("z", "y"),
            call("self", "self", "nowhere"),
        ),
        make_tool_call_turn(
            8,
            call("cut", name="weather", arguments='{"city'),
            call("bare", name=None, arguments=None),
        ),
        make_tool_call_turn(9, call("empty", name="weather")),
        *(
            result(10 + i, call_id)
            for i, call_id in enumerate("ahead later x y z self cut bare empty".split())
        ),
    ]
    output_rows = formatted(spark, rows)
    assert {row.turn: row.problems for row in output_rows if row.problems} == {
        0: ["orphan_result"],
        1: ["ahead unknown_dependency", "early unanswered", "missing_id"],
        3: ["duplicate_result"],
        4: ["orphan_result"],
        5: ["orphan_result"],
        6: ["later unknown_tool", "ok duplicate_id"],
        7: ["self cycle", "self unknown_dependency", "x cycle", "y cycle", "z cycle"],
        8: ["bare invalid_json", "bare unknown_tool", "cut invalid_json"],
        9: ["empty $.city: required"],
    }
    assert len(output_rows) == len(rows)
    assert (
        next(json.loads(row.json) for row in output_rows if row.turn == 8)[
            "tool_calls"
        ][0]["arguments"]
        == '{"city'
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 1_000_000
    rows = [
        (None,) * 6,
        make_tool_call_turn(1, call("a"), conv=None),
        result(2, "a", conv=None),
    ] * 2
    output_rows = formatted(
        spark,
        [*rows, (3, 0, "user", long_text, None, None), (3, 0, "user", "", None, None)],
    )
    assert [row[:3] for row in output_rows[:3]] == [
        (None, None, "unknown"),
        (None, 1, "assistant"),
        (None, 2, "tool"),
    ]
    assert output_rows[0].json == '{"content":"","role":"unknown"}'
    assert {json.loads(row.json)["content"] for row in output_rows[3:]} == {
        long_text,
        "",
    }
    assert len({row.position for row in output_rows}) == len(output_rows) == 5
    assert not any(row.problems for row in output_rows)


def test_join_shuffles_texts_arguments_and_links_once_each(spark):
    messages_df = spark.createDataFrame(
        [make_tool_call_turn(0, call("a")), result(1, "a")], SCHEMA
    ).fillna({"conv_id": 0})
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        formatted_df = format_messages(
            messages_df, spark.createDataFrame(TOOLS, "name string, parameters string")
        )
        assert get_executed_plan(formatted_df).count("Exchange") == 3


def test_empty_input_returns_no_rows(spark):
    assert formatted(spark, []) == []

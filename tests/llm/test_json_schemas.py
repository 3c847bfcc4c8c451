"""Test JSON Schema validation against a recursive reference validator and on typical tool definition schemas."""

import json
import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from fleetgauge.llm.canonical_json import parse_strict_json
from fleetgauge.llm.json_schemas import find_violations
from fleetgauge.operators.rows import with_computed

JSON_TYPES = {
    type(None): "null",
    bool: "boolean",
    int: "number",
    float: "number",
    str: "string",
    list: "array",
}
SCALARS = [None, True, False, 0, 1, 2, 6, 0.3, 2.5, "", "a", "ab", "ba", "1"]
PROPERTY_NAMES = ["a", "ab", "b"]


def collect_validation_errors(spark, cases):
    rows = [
        (index, json.dumps(value), json.dumps(schema))
        for index, (value, schema) in enumerate(cases)
    ]
    cases_df = spark.createDataFrame(rows, "number int, text string, definition string")
    parsed_df = with_computed(
        cases_df,
        value=parse_strict_json(F.col("text")),
        schema=parse_strict_json(F.col("definition")),
    )
    violations_df = parsed_df.select(
        "number", find_violations(F.col("value"), F.col("schema"))
    )
    return [messages for _, messages in sorted(violations_df.collect())]


def holds(value, schema, root_schema):
    if isinstance(schema, bool):
        return schema
    json_type = JSON_TYPES.get(type(value), "object")

    def is_valid(subschema, instance=value):
        return holds(instance, subschema, root_schema)

    def to_json(instance):
        return json.dumps(instance, sort_keys=True)

    def is_declared(name):
        patterns = schema.get("patternProperties", ())
        return name in schema.get("properties", ()) or any(
            re.search(pattern, name) for pattern in patterns
        )

    def check_contains(subschema):
        return (
            schema.get("minContains", 1)
            <= sum(is_valid(subschema, item) for item in value)
            <= schema.get("maxContains", 99)
        )

    common_validators = {
        "type": lambda name: name == json_type
        or (name == "integer" and type(value) is int),
        "enum": lambda choices: to_json(value) in map(to_json, choices),
        "const": lambda constant: to_json(value) == to_json(constant),
        "allOf": lambda subschemas: all(map(is_valid, subschemas)),
        "anyOf": lambda subschemas: any(map(is_valid, subschemas)),
        "oneOf": lambda subschemas: sum(map(is_valid, subschemas)) == 1,
        "not": lambda subschema: not is_valid(subschema),
        "if": lambda subschema: is_valid(
            schema.get("then" if is_valid(subschema) else "else", True)
        ),
        "$ref": lambda pointer: is_valid(
            root_schema if pointer == "#" else root_schema["$defs"]["part"]
        ),
    }
    validators_by_type = {
        "number": {
            "minimum": lambda limit: value >= limit,
            "multipleOf": lambda divisor: Fraction(str(value)) % Fraction(str(divisor))
            == 0,
        },
        "string": {
            "pattern": lambda pattern: re.search(pattern, value),
            "maxLength": lambda n: len(value) <= n,
        },
        "array": {
            "prefixItems": lambda subschemas: all(map(is_valid, subschemas, value)),
            "items": lambda subschema: all(
                is_valid(subschema, item)
                for item in value[len(schema.get("prefixItems", ())) :]
            ),
            "uniqueItems": lambda require_unique: not require_unique
            or len(set(map(to_json, value))) == len(value),
            "contains": check_contains,
        },
        "object": {
            "required": lambda names: set(names) <= set(value),
            "minProperties": lambda n: len(value) >= n,
            "properties": lambda subschemas: all(
                is_valid(subschemas[name], value[name])
                for name in value
                if name in subschemas
            ),
            "patternProperties": lambda subschemas: all(
                is_valid(subschemas[pattern], value[name])
                for pattern in subschemas
                for name in value
                if re.search(pattern, name)
            ),
            "additionalProperties": lambda subschema: all(
                is_declared(name) or is_valid(subschema, value[name]) for name in value
            ),
            "propertyNames": lambda subschema: all(
                is_valid(subschema, name) for name in value
            ),
            "dependentRequired": lambda dependencies: all(
                set(dependencies.get(name, ())) <= set(value) for name in value
            ),
            "dependentSchemas": lambda subschemas: all(
                is_valid(subschemas.get(name, True)) for name in value
            ),
        },
    }
    validators = common_validators | validators_by_type.get(json_type, {})
    return all(
        validators[keyword](argument)
        for keyword, argument in schema.items()
        if keyword in validators
    )


def random_value(rng, depth):
    shape = rng.randrange(3) if depth else 0
    if shape == 0:
        return rng.choice(SCALARS)
    members = {
        name: random_value(rng, depth - 1)
        for name in rng.sample(PROPERTY_NAMES, rng.randint(0, 3))
    }
    return members if shape == 1 else list(members.values())


def random_schema(rng, depth, allow_defs_ref=True):
    def subschema():
        return (
            rng.random() < 0.5
            if rng.random() < 0.1
            else random_schema(rng, depth - 1, allow_defs_ref)
        )

    def member_schema():
        return {"$ref": "#"} if rng.random() < 0.15 else subschema()

    leaf_schemas = [
        {"type": rng.choice([*JSON_TYPES.values(), "object", "integer"])},
        {"enum": rng.sample(SCALARS, 7)},
        {"const": random_value(rng, 1)},
        {"minimum": 1, "maxLength": 1, "minProperties": 2},
        {
            "multipleOf": rng.choice([0.1, 0.5, 2]),
            "pattern": rng.choice(["^a", "a$", "b"]),
        },
        {"required": rng.sample(PROPERTY_NAMES, 1), "uniqueItems": rng.random() < 0.8},
        {"dependentRequired": {"a": ["b"]}},
        {"$ref": "#/$defs/part"} if allow_defs_ref else {},
    ]
    nested_factories = [
        lambda: {
            rng.choice(["allOf", "anyOf", "oneOf"]): [
                subschema() for _ in range(rng.randint(1, 3))
            ]
        },
        lambda: {"not": subschema()},
        lambda: {
            name: subschema()
            for name in rng.sample(["if", "then", "else"], rng.randint(2, 3))
        },
        lambda: {"items": member_schema()},
        lambda: {"prefixItems": [member_schema(), member_schema()]},
        lambda: {"contains": member_schema()}
        | rng.choice([{}, {"minContains": 0}, {"minContains": 2}, {"maxContains": 1}]),
        lambda: {
            "properties": {
                name: member_schema() for name in rng.sample(PROPERTY_NAMES, 2)
            }
        },
        lambda: {"patternProperties": {"^a": member_schema()}},
        lambda: {"additionalProperties": member_schema()},
        lambda: {"propertyNames": subschema()},
        lambda: {"dependentSchemas": {"a": subschema()}},
    ]
    if not depth:
        return rng.choice(leaf_schemas)
    return {
        keyword: argument
        for factory in rng.sample(nested_factories, rng.randint(1, 3))
        for keyword, argument in factory().items()
    }


def test_matches_reference_validator_on_random_schemas(spark):
    rng, cases = random.Random(1), []
    for _ in range(600):
        schema = random_schema(rng, rng.randint(0, 3)) | {
            "$defs": {"part": random_schema(rng, 1, False)}
        }
        cases += [(random_value(rng, 2), schema) for _ in range(5)]
    expected = [holds(value, schema, schema) for value, schema in cases]
    assert 0.3 < sum(expected) / len(cases) < 0.7
    assert [
        case
        for case, errors, valid in zip(
            cases, collect_validation_errors(spark, cases), expected
        )
        if bool(errors) == valid
    ] == []


def test_violations_under_ref_and_any_of_report_json_path(spark):
    stop_schema = {
        "required": ["at"],
        "properties": {
            "at": {"pattern": r"^\d\d:\d\d$"},
            "next": {"$ref": "#/$defs/a~1b%20+"},
        },
    }
    schema = {
        "$defs": {"a/b +": stop_schema},
        "properties": {
            "first": {"$ref": "#/$defs/a~1b%20+"},
            "note": {"anyOf": [{"type": "string"}, {"type": "null"}]},
            "title": {"$ref": "#/properties/note/anyOf/0"},
        },
    }
    chain = {"at": "noon"}
    for _ in range(40):
        chain = {"at": "12:00", "next": chain}
    values = [
        {"first": {"at": "09:30"}, "note": None},
        {"first": {}, "note": 1, "title": 1},
        {"first": chain},
    ]
    assert collect_validation_errors(spark, [(value, schema) for value in values]) == [
        [],
        ["$.first.at: required", "$.note: anyOf", "$.title: type"],
        ["$.first" + ".next" * 40 + ".at: pattern"],
    ]


def test_invalid_or_unsupported_keywords_are_reported_as_unchecked(spark):
    cases = [
        ("a", {"pattern": "("}, "pattern"),
        ({"a": 1}, {"patternProperties": {"[": {}}}, "patternProperties"),
        (1, {"$ref": "other.json"}, "$ref"),
        (1, {"$ref": "#/$defs/absent"}, "$ref"),
        (1, {"$ref": None}, "$ref"),
        (1, {"anyOf": [{"$ref": "#"}, {"$ref": "#"}]}, "$ref"),
        ({}, {"anyOf": [{"unevaluatedProperties": False}]}, "unevaluatedProperties"),
    ]
    assert collect_validation_errors(spark, [case[:2] for case in cases]) == [
        [f"$: unchecked {case[2]}"] for case in cases
    ]


def test_validates_one_of_for_each_element_of_large_array(spark):
    schema = {"items": {"oneOf": [{"type": "integer"}, {"type": "null"}]}}
    assert collect_validation_errors(spark, [([*range(30_000), "x"], schema)]) == [
        ["$[30000]: oneOf"]
    ]

"""JSON Schema (draft 2020-12) validation as a column expression on Spark's variant type.

Each row may have its own schema, of any depth. Column expressions cannot recurse, so validation is breadth-first.
A *node* pairs a value with a schema, and each of its keywords is a *rule*. A rule checks the value directly, yields
child nodes that must all be valid, or is a *choice*, such as ``anyOf``, where only some *branches* must be valid.
A violation in a branch affects only that branch, and choices are resolved bottom-up.

Annotations such as ``format``, and unknown keywords, are ignored. Anything that cannot be validated is reported as
``$.path: unchecked keyword`` rather than silently accepted: the keywords in ``UNSUPPORTED_KEYWORDS``, a pattern that
Java cannot compile, and a ``$ref`` that is not a JSON pointer into the same schema or is circular for the same value.
"""

from operator import ge, gt, le, lt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.llm.canonical_json import bind_once

UNSUPPORTED_KEYWORDS = (
    "unevaluatedProperties",
    "unevaluatedItems",
    "$dynamicRef",
    "$recursiveRef",
    "dependencies",
    "additionalItems",
)

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_NODES_TYPE = "array<struct<path: string, value: variant, schema: variant, branch: string, followed: array<string>>>"
_VIOLATION_TYPE = "struct<branch: string, message: string>"
_CHOICES_TYPE = f"array<struct<nodes: {_NODES_TYPE}, least: double, most: double, fault: {_VIOLATION_TYPE}>>"
# Branch ID for nodes that are not nested under any choice.
_ROOT_BRANCH = ""
_CHOICE_KEYWORDS = ("anyOf", "oneOf", "not", "then", "else", "contains")

# Maps each bound keyword to the JSON type it applies to and the comparison that detects a violation.
_BOUNDS = {
    "minimum": ("number", lt),
    "maximum": ("number", gt),
    "exclusiveMinimum": ("number", le),
    "exclusiveMaximum": ("number", ge),
    "minLength": ("string", lt),
    "maxLength": ("string", gt),
    "minItems": ("array", lt),
    "maxItems": ("array", gt),
    "minProperties": ("object", lt),
    "maxProperties": ("object", gt),
}


def find_violations(value: Column, schema: Column) -> Column:
    """Return a sorted array of a variant's schema violations, such as ``$.limit: maximum``."""

    def validate_level(state: Column, depth: Column) -> Column:
        def apply_rules(rules: Column) -> Column:
            required_nodes = F.flatten(
                F.array_compact(
                    F.transform(rules, lambda rule: _get_required_nodes(rule, schema))
                )
            )
            violations = F.flatten(
                F.array_compact(
                    F.transform(
                        rules, lambda rule: _find_local_violations(rule, schema)
                    )
                )
            )
            return bind_once(
                F.transform(
                    F.filter(
                        rules, lambda rule: rule["keyword"].isin(*_CHOICE_KEYWORDS)
                    ),
                    _build_choice,
                ),
                lambda choices: F.struct(
                    F.concat(required_nodes, F.flatten(choices["nodes"])).alias(
                        "nodes"
                    ),
                    F.concat(state["faults"], violations).alias("faults"),
                    F.concat(F.array(choices), state["choices"]).alias("choices"),
                ),
            )

        rules = F.transform(
            state["nodes"],
            lambda node, index: _rules(node, F.concat_ws("/", depth, index)),
        )
        return F.when(
            F.size(state["nodes"]) > 0,
            bind_once(F.flatten(F.array_compact(rules)), apply_rules),
        ).otherwise(state)

    def collect_messages(state: Column) -> Column:
        violations = F.aggregate(state["choices"], state["faults"], _settled)
        return F.sort_array(
            F.array_distinct(
                F.filter(violations, lambda v: v["branch"] == _ROOT_BRANCH)["message"]
            )
        )

    initial = F.struct(
        F.array(F.struct(F.lit("$"), value, schema, F.lit(_ROOT_BRANCH), F.array())),
        F.array(),
        F.array(),
    )
    initial = initial.cast(
        f"struct<nodes: {_NODES_TYPE}, faults: array<{_VIOLATION_TYPE}>, choices: array<{_CHOICES_TYPE}>>"
    )
    return F.aggregate(
        F.sequence(F.lit(0), _max_validation_depth(value, schema)),
        initial,
        validate_level,
        collect_messages,
    )


def _max_validation_depth(value: Column, schema: Column) -> Column:
    """Return an upper bound on the number of levels to traverse.

    A path visits each schema object once (once per nested value with ``$ref``), using at most two levels per visit.
    """

    def compute_depth(schema_json: Column) -> Column:
        # The parser limits nesting to this depth.
        max_nesting = F.least(
            F.regexp_count(F.to_json(value), F.lit(r"[\[{]")), F.lit(1000)
        )
        return (
            2
            * F.regexp_count(schema_json, F.lit(r"\{"))
            * F.when(schema_json.contains("$ref"), max_nesting + 1).otherwise(1)
        )

    return bind_once(F.to_json(schema), compute_depth)


def _rules(node: Column, label: Column) -> Column:
    """Build one rule per keyword, with its ``argument`` and the value's context. Return null if there is no schema."""
    reject_all = F.when(
        F.to_json(node["schema"]) == "false",
        F.create_map(F.lit("not allowed"), node["schema"]),
    )
    members = node["value"].try_cast(_OBJECT)
    elements = node["value"].try_cast(_ARRAY)
    context_fields = {
        "kind": _json_type(node["value"]),
        "members": members,
        "elements": elements,
        "label": label,
    }

    def build_keyword_rules(context: Column) -> Column:
        entries = F.map_entries(
            F.coalesce(node["schema"].try_cast(_OBJECT), reject_all)
        )
        shared_fields = node.alias("node"), *(
            context[name].alias(name) for name in context_fields
        )
        return F.transform(
            entries,
            lambda entry: F.struct(
                entry["key"].alias("keyword"),
                entry["value"].alias("argument"),
                *shared_fields,
            ),
        )

    return bind_once(
        F.struct(*(field.alias(name) for name, field in context_fields.items())),
        build_keyword_rules,
    )


def _json_type(value: Column) -> Column:
    def to_json_type(spark_type: Column) -> Column:
        has_same_name = spark_type.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN")
        return (
            F.when(has_same_name, F.lower(spark_type))
            .when(F.is_variant_null(value), "null")
            .otherwise("number")
        )

    return bind_once(
        F.substring_index(F.schema_of_variant(value), "<", 1), to_json_type
    )


def _dispatch_by_keyword(rule: Column, cases: dict[str, Column]) -> Column:
    """Return the case matching the rule's keyword, or null. Other cases are not evaluated."""
    (first_keyword, result), *remaining_cases = cases.items()
    case_expr = F.when(rule["keyword"] == first_keyword, result)
    for keyword, result in remaining_cases:
        case_expr = case_expr.when(rule["keyword"] == keyword, result)
    return case_expr


def _get_sibling_keyword(
    rule: Column, keyword: str, data_type: str = "variant"
) -> Column:
    return F.try_variant_get(rule["node"]["schema"], f"$.{keyword}", data_type)


def _find_local_violations(rule: Column, root_schema: Column) -> Column:
    """Return the violations of the value itself, excluding nested values. May be null if there are none."""
    node = rule["node"]
    argument = rule["argument"]
    keyword = rule["keyword"]

    def report_missing(required_names: Column) -> Column:
        missing_names = F.array_except(required_names, F.map_keys(rule["members"]))
        return F.transform(
            missing_names,
            lambda name: _build_violation(
                node["branch"], _member_path(node, name), keyword
            ),
        )

    dependencies = F.map_filter(
        argument.try_cast("map<string, array<string>>"),
        lambda name, _: _has_member(rule, name),
    )
    pointer = argument.try_cast("string")
    is_unsupported = {
        "pattern": (rule["kind"] == "string")
        & ~_is_valid_regex(argument.try_cast("string")),
        "patternProperties": ~F.forall(
            F.map_keys(argument.try_cast(_OBJECT)), _is_valid_regex
        ),
        "$ref": F.array_contains(node["followed"], pointer)
        | F.isnull(_resolve_pointer(root_schema, pointer)),
    }
    unchecked_violation = _build_violation(
        F.lit(_ROOT_BRANCH), node["path"], F.concat(F.lit("unchecked "), keyword)
    )
    return (
        F.when(
            keyword == "required", report_missing(argument.try_cast("array<string>"))
        )
        .when(
            keyword == "dependentRequired",
            report_missing(F.flatten(F.map_values(dependencies))),
        )
        .when(
            keyword.isin(*UNSUPPORTED_KEYWORDS)
            | _dispatch_by_keyword(rule, is_unsupported),
            F.array(unchecked_violation),
        )
        .when(
            _is_violated(rule),
            F.array(_build_violation(node["branch"], node["path"], keyword)),
        )
    )


def _is_violated(rule: Column) -> Column:
    value = rule["node"]["value"]
    argument = rule["argument"]
    kind = rule["kind"]
    number = value.try_cast("double")
    text = value.try_cast("string")
    limit = F.to_json(argument).try_cast("double")
    measures = {
        "number": number,
        "string": F.length(text),
        "array": F.size(rule["elements"]),
        "object": F.size(rule["members"]),
    }

    def to_json_strings(values: Column) -> Column:
        return F.transform(values, lambda x: F.to_json(x))

    def has_type(allowed_types: Column) -> Column:
        is_integer = (
            F.array_contains(allowed_types, "integer")
            & (kind == "number")
            & (F.rint(number) == number)
        )
        return F.array_contains(allowed_types, kind) | is_integer

    # Use decimals because 0.3 is not a multiple of 0.1 in floating point.
    exact_remainder = F.try_mod(
        *(operand.try_cast("decimal(38, 18)") for operand in (value, argument))
    )
    keyword_checks = {
        "type": ~bind_once(
            F.coalesce(
                argument.try_cast("array<string>"), F.array(argument.try_cast("string"))
            ),
            has_type,
        ),
        "enum": ~F.array_contains(
            to_json_strings(argument.try_cast(_ARRAY)), F.to_json(value)
        ),
        "const": F.to_json(argument) != F.to_json(value),
        "not allowed": F.lit(True),
        "pattern": (kind == "string")
        & ~_try_regex_match(text, argument.try_cast("string")),
        "multipleOf": (kind == "number")
        & (F.coalesce(exact_remainder, F.try_mod(number, limit)) != 0),
        "uniqueItems": (F.to_json(argument) == "true")
        & (
            F.size(F.array_distinct(to_json_strings(rule["elements"])))
            < measures["array"]
        ),
    }
    bound_checks = {
        name: (kind == json_type) & op(measures[json_type], limit)
        for name, (json_type, op) in _BOUNDS.items()
    }
    return _dispatch_by_keyword(rule, keyword_checks | bound_checks)


def _get_required_nodes(rule: Column, root_schema: Column) -> Column:
    """Return the child nodes that must all be valid for the rule to pass. May be null if there are none."""
    node, argument = rule["node"], rule["argument"]
    members = F.map_entries(rule["members"])
    pointer = argument.try_cast("string")

    def build_member_node(entry: Column, schema: Column) -> Column:
        return _inner(node, _member_path(node, entry["key"]), entry["value"], schema)

    def build_property_nodes(schemas: Column) -> Column:
        return F.transform(
            members,
            lambda entry: build_member_node(
                entry, F.try_element_at(schemas, entry["key"])
            ),
        )

    def build_pattern_nodes(pattern: Column) -> Column:
        matching_members = F.filter(
            members, lambda entry: _try_regex_match(entry["key"], pattern["key"])
        )
        return F.transform(
            matching_members, lambda entry: build_member_node(entry, pattern["value"])
        )

    def build_additional_nodes(keys: Column) -> Column:
        def is_declared(entry: Column) -> Column:
            return F.array_contains(keys[0], entry["key"]) | F.exists(
                keys[1], lambda regex: _try_regex_match(entry["key"], regex)
            )

        additional_members = F.filter(
            members, lambda entry: ~is_declared(entry).eqNullSafe(True)
        )
        return F.transform(
            additional_members, lambda entry: build_member_node(entry, argument)
        )

    def build_name_node(entry: Column) -> Column:
        return _inner(
            node,
            _member_path(node, entry["key"]),
            entry["key"].cast("variant"),
            argument,
        )

    def build_item_node(value: Column, index: Column) -> Column:
        prefix_length = F.when(
            rule["keyword"] == "items",
            F.array_size(_get_sibling_keyword(rule, "prefixItems", _ARRAY)),
        )
        schema = F.coalesce(F.get(argument.try_cast(_ARRAY), index), argument)
        return _build_element_node(
            node,
            value,
            index,
            F.when(index >= F.coalesce(prefix_length, F.lit(0)), schema),
        )

    declared_keys = F.array(
        *(
            F.map_keys(_get_sibling_keyword(rule, name, _OBJECT))
            for name in ("properties", "patternProperties")
        )
    )
    dependencies = F.map_filter(
        argument.try_cast(_OBJECT), lambda name, _: _has_member(rule, name)
    )
    ref_node = _with_subschema(node, _resolve_pointer(root_schema, pointer)).withField(
        "followed", F.array_append(node["followed"], pointer)
    )
    item_nodes = F.transform(rule["elements"], build_item_node)
    cases = {
        "properties": bind_once(argument.try_cast(_OBJECT), build_property_nodes),
        "additionalProperties": bind_once(declared_keys, build_additional_nodes),
        "patternProperties": F.flatten(
            F.transform(F.map_entries(argument.try_cast(_OBJECT)), build_pattern_nodes)
        ),
        "propertyNames": F.transform(members, build_name_node),
        "items": item_nodes,
        "prefixItems": item_nodes,
        "allOf": _with_each_subschema(node, argument.try_cast(_ARRAY)),
        "dependentSchemas": _with_each_subschema(node, F.map_values(dependencies)),
        "$ref": F.when(~F.array_contains(node["followed"], pointer), F.array(ref_node)),
    }
    return _dispatch_by_keyword(rule, cases)


def _build_choice(rule: Column) -> Column:
    """Build a choice whose ``nodes`` are separate branches, of which between ``least`` and ``most`` must be valid."""
    node = rule["node"]
    argument = rule["argument"]
    condition = _get_sibling_keyword(rule, "if")
    negation = F.to_variant_object(F.struct(condition.alias("not")))
    schemas = {
        "anyOf": argument.try_cast(_ARRAY),
        "oneOf": argument.try_cast(_ARRAY),
        "not": F.array(argument),
        "then": F.when(F.isnotnull(condition), F.array(negation, argument)),
        "else": F.when(F.isnotnull(condition), F.array(condition, argument)),
    }
    element_nodes = F.transform(
        rule["elements"],
        lambda value, index: _build_element_node(node, value, index, argument),
    )
    min_valid = _dispatch_by_keyword(
        rule,
        {
            "not": F.lit(0.0),
            "contains": _get_sibling_keyword(rule, "minContains", "double"),
        },
    )
    max_valid = {
        "not": F.lit(0.0),
        "oneOf": F.lit(1.0),
        "contains": _get_sibling_keyword(rule, "maxContains", "double"),
    }

    def assign_branch(child: Column, index: Column) -> Column:
        return child.withField(
            "branch", F.concat_ws("/", rule["label"], rule["keyword"], index)
        )

    def build_struct(nodes: Column) -> Column:
        return F.struct(
            F.coalesce(F.transform(nodes, assign_branch), F.array()).alias("nodes"),
            # Leave the minimum null if the choice does not apply to the value, so that it cannot fail.
            F.when(F.isnotnull(nodes), F.coalesce(min_valid, F.lit(1.0))).alias(
                "least"
            ),
            _dispatch_by_keyword(rule, max_valid).alias("most"),
            _build_violation(node["branch"], node["path"], rule["keyword"]).alias(
                "fault"
            ),
        )

    alternatives = _with_each_subschema(node, _dispatch_by_keyword(rule, schemas))
    return bind_once(
        F.when(rule["keyword"] == "contains", element_nodes).otherwise(alternatives),
        build_struct,
    )


def _settled(faults: Column, choices: Column) -> Column:
    """Resolve one level's choices and append their violations, given the violations from all deeper levels.

    Branch IDs are flattened with a delimiter after each choice, and failed branches are removed. The distance between
    consecutive delimiters then gives each choice's valid branch count, in time linear in the size of the level.
    """
    delimited = F.transform(
        choices,
        lambda choice, index: F.array_append(
            choice["nodes"]["branch"], index.cast("string")
        ),
    )
    valid_branches = F.array_except(F.flatten(delimited), faults["branch"])
    delimiter_positions = F.array_compact(
        F.transform(valid_branches, lambda name, pos: F.when(~name.contains("/"), pos))
    )

    def get_violations(positions: Column) -> Column:
        def is_out_of_bounds(choice: Column, index: Column) -> Column:
            num_valid = (
                F.get(positions, index)
                - F.coalesce(F.get(positions, index - 1), F.lit(-1))
                - 1
            )
            return (num_valid < choice["least"]) | (num_valid > choice["most"])

        return F.filter(choices, is_out_of_bounds)["fault"]

    return F.when(
        F.size(choices) > 0,
        F.concat(faults, bind_once(delimiter_positions, get_violations)),
    ).otherwise(faults)


def _build_violation(branch: Column, path: Column, reason: Column) -> Column:
    return F.struct(
        branch.alias("branch"), F.concat(path, F.lit(": "), reason).alias("message")
    )


def _has_member(rule: Column, name: Column) -> Column:
    return F.array_contains(F.map_keys(rule["members"]), name)


def _member_path(node: Column, name: Column) -> Column:
    return F.concat(node["path"], F.lit("."), name)


def _with_subschema(node: Column, schema: Column) -> Column:
    """Return the node with its schema replaced."""
    return node.withField("schema", schema)


def _with_each_subschema(node: Column, schemas: Column) -> Column:
    return F.transform(schemas, lambda schema: _with_subschema(node, schema))


def _inner(node: Column, path: Column, value: Column, schema: Column) -> Column:
    """Build a child node for a nested value, with an empty list of ``followed`` references."""
    tracking_fields = node["branch"].alias("branch"), F.array().cast(
        "array<string>"
    ).alias("followed")
    return F.struct(
        path.alias("path"),
        value.alias("value"),
        schema.alias("schema"),
        *tracking_fields,
    )


def _build_element_node(
    node: Column, value: Column, index: Column, schema: Column
) -> Column:
    return _inner(
        node, F.concat(node["path"], F.lit("["), index, F.lit("]")), value, schema
    )


def _resolve_pointer(root_schema: Column, pointer: Column) -> Column:
    """Return the subschema at a JSON pointer such as ``#/$defs/Stop``, or null if it does not resolve."""

    def resolve_token(subschema: Column, token: Column) -> Column:
        name = F.replace(
            F.replace(token, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        by_index = F.get(subschema.try_cast(_ARRAY), token.try_cast("int"))
        return F.coalesce(F.try_element_at(subschema.try_cast(_OBJECT), name), by_index)

    def resolve_path(tokens: Column) -> Column:
        return F.when(
            tokens[0] == "#",
            F.aggregate(F.slice(tokens, 2, F.size(tokens)), root_schema, resolve_token),
        )

    # A plus sign is literal in a URI fragment, so escape it to avoid decoding it as a space.
    return bind_once(
        F.split(F.try_url_decode(F.replace(pointer, F.lit("+"), F.lit("%2B"))), "/"),
        resolve_path,
    )


def _is_valid_regex(pattern: Column) -> Column:
    """Compile the pattern via reflection. Spark fails the job on an invalid regex and has no other way to check it."""
    return F.isnotnull(
        F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern)
    )


def _try_regex_match(text: Column, pattern: Column) -> Column:
    return F.when(_is_valid_regex(pattern), F.regexp_like(text, pattern))

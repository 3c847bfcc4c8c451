"""Chat formatting for tool use: link calls to results, order and validate them, and write canonical JSON.

Messages have ``conv_id``, ``turn``, ``role``, ``text``, ``tool_call_id`` (on results) and ``tool_calls``:
an array of ``(id, name, arguments, depends_on)``, where ``arguments`` is JSON text and ``depends_on`` lists
the ids of calls whose results are needed first. Tools have ``name`` and ``parameters``, a JSON Schema.

Only built-in functions are used. Calls and results are hash-joined on ``(conv_id, id)``, and nothing is
collected per conversation, so conversations can be any length. A call may depend on calls in earlier
messages, which are already ordered by turn, and on calls in the same message, which are sorted topologically.

Invalid messages are never dropped; their errors are reported in ``problems``:

- ``missing_id``: a call has a null id.
- ``duplicate_id``: an earlier call in the conversation has the same id. Results link to that earlier call.
- ``unknown_tool``: no usable schema has that tool name. If several do, the lexicographically smallest is used.
- ``invalid_json``: the arguments are null, not one JSON value, or overflow a double. They are written as a string.
- ``$.path: keyword``: the arguments violate the schema.
- ``$.path: unchecked keyword``: that part of the schema cannot be applied; see ``json_schemas``.
- ``cycle``: a call is part of, or downstream of, a dependency cycle. These calls sort last.
- ``unknown_dependency``: a dependency does not match any call in this message or an earlier one.
- ``unanswered``: the call has no result in a later message.
- ``orphan_result``: a result has no call in an earlier message. It stays at its own turn.
- ``duplicate_result``: the same call already has an earlier result.

Rows are deduplicated. Null ``conv_id`` values form one conversation, a null ``turn`` sorts first, and
ties on ``turn`` are broken by a content hash. Null text defaults to an empty string, a null role defaults
to ``unknown``, and null calls are skipped. Other columns are ignored, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.canonical_json import to_canonical_json, parse_strict_json
from fleetgauge.llm.corpus import Workspace, as_nullable, text_or_empty
from fleetgauge.llm.json_schemas import find_violations
from fleetgauge.operators.rows import join_skewed, keep_first, with_computed

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_MESSAGE_KEY = ["conv", "place"]
_CALL_KEY = [*_MESSAGE_KEY, "step", "id"]


def format_messages(messages_df: DataFrame, tools_df: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``role``, ``position``, ``json`` and sorted ``problems`` for each message.

    Sorting a conversation by ``position`` puts each result right after the message containing its call, in
    call order. Call-level problems are prefixed with the call id.
    """
    workspace = Workspace(messages_df.sparkSession)
    keyed_df = _with_message_keys(messages_df)
    calls_df = workspace.save(_validate_calls(_explode_calls(keyed_df), tools_df))
    first_calls_df = calls_df.groupBy("key").agg(
        F.min(F.struct("place", "step", "name")).alias("call")
    )
    results_df = workspace.save(_link_results_to_calls(keyed_df, first_calls_df))
    link_errors_df = workspace.save(
        _find_link_errors(calls_df, first_calls_df, results_df)
    )

    # Texts and arguments are shuffled only once, here: deduplication and both joins share the partitioning.
    annotated_df = keep_first(keyed_df.drop("tool_calls"), _MESSAGE_KEY, [F.lit(0)])
    for annotations_df in (
        _aggregate_calls_by_message(calls_df, link_errors_df),
        workspace.save(_annotate_results(results_df)),
    ):
        annotated_df = annotated_df.join(annotations_df, _MESSAGE_KEY, "left")
    message = F.struct(
        F.col("text").alias("content"),
        F.col("call.name").alias("name"),
        "role",
        "tool_call_id",
        "tool_calls",
    )
    position = F.struct(
        F.coalesce("call.place", "place").alias("after"),
        F.coalesce("call.step", F.lit(-1)).alias("step"),
        "place",
    )
    problems = F.flatten(F.array_compact(F.array("call_problems", "result_problems")))
    return annotated_df.select(
        "conv.conv_id",
        "place.turn",
        "role",
        position.alias("position"),
        to_canonical_json(message).alias("json"),
        F.sort_array(problems).alias("problems"),
    )


def topological_sort_calls(calls: Column) -> Column:
    """Sort one message's calls into ``ready`` with Kahn's algorithm. Calls blocked by a cycle stay in ``waiting``.

    Each pass appends the calls with no pending dependencies, preserving their input order.
    """

    def move_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return F.coalesce(
                F.arrays_overlap(call["depends_on"], state["waiting"]["id"]),
                F.lit(False),
            )

        ready = F.filter(state["waiting"], lambda call: ~is_blocked(call))
        waiting = F.filter(state["waiting"], is_blocked)
        next_state = F.struct(
            F.concat(state["ready"], ready).alias("ready"),
            waiting.alias("waiting"),
            (F.size(ready) > 0).alias("moved"),
        )
        return F.when(state["moved"], next_state).otherwise(state)

    initial_state = F.struct(F.array(), calls, F.lit(True))
    initial_state = initial_state.cast(
        f"struct<ready: {CALLS_TYPE}, waiting: {CALLS_TYPE}, moved: boolean>"
    )
    return F.aggregate(calls, initial_state, move_ready_calls)


def _with_message_keys(messages_df: DataFrame) -> DataFrame:
    """Add the ``conv`` and ``place`` join keys. They are structs so that null fields compare as equal."""

    def normalise_call(call: Column) -> Column:
        dependencies = F.sort_array(
            F.array_distinct(F.array_compact(call["depends_on"]))
        )
        return F.struct(
            call["id"],
            call["name"],
            call["arguments"],
            F.when(F.size(dependencies) > 0, dependencies),
        )

    optional_cols = {"tool_calls": CALLS_TYPE, "tool_call_id": "string"}
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_cols.items()
        if name not in messages_df.columns
    }
    normalised_df = messages_df.withColumns(missing_cols).select(
        F.struct(as_nullable(F.col("conv_id")).alias("conv_id")).alias("conv"),
        as_nullable(F.col("turn")).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
        "tool_call_id",
        F.transform(F.array_compact("tool_calls"), normalise_call)
        .cast(CALLS_TYPE)
        .alias("tool_calls"),
    )
    digest = as_nullable(
        F.xxhash64("text", F.to_json(F.struct("role", "tool_call_id", "tool_calls")))
    )
    return normalised_df.withColumn(
        "place", F.struct("turn", digest.alias("digest"))
    ).drop("turn")


def _call_join_key(id_col: str) -> Column:
    return F.struct("conv.conv_id", F.col(id_col).alias("id")).alias("key")


def _hash_join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join a lookup that is unique on ``key``. It is the build side, so skew only affects the side Spark splits."""
    return join_skewed(df, lookup_df.hint("shuffle_hash"), ["key"], "left")


def _explode_calls(messages_df: DataFrame) -> DataFrame:
    """Return one row per call, with ``step`` as its order in the message. Duplicate messages yield duplicate calls."""
    call_messages_df = messages_df.filter(F.size("tool_calls") > 0).select(
        "conv", "place", "tool_calls"
    )
    sorted_calls_df = with_computed(
        call_messages_df, plan=topological_sort_calls(F.col("tool_calls"))
    )
    steps = F.posexplode(F.concat("plan.ready", "plan.waiting")).alias("step", "call")
    calls_df = sorted_calls_df.select(
        "conv", "place", F.size("plan.ready").alias("ready"), steps
    )
    calls_df = calls_df.select(
        "conv",
        "place",
        "step",
        "call.*",
        (F.col("step") >= F.col("ready")).alias("in_cycle"),
    )
    return calls_df.select("*", _call_join_key("id"))


def _validate_calls(calls_df: DataFrame, tools_df: DataFrame) -> DataFrame:
    """Canonicalise ``arguments`` and add per-call validation errors as ``faults``."""
    valid_tools_df = tools_df.filter(parse_strict_json(F.col("parameters")).isNotNull())
    schemas_df = valid_tools_df.groupBy("name").agg(
        parse_strict_json(F.min("parameters")).alias("schema")
    )
    parsed_df = with_computed(
        join_skewed(calls_df, schemas_df, ["name"], "left"),
        value=parse_strict_json(F.col("arguments")),
    )
    errors = _matching_condition_names(
        missing_id=F.isnull("id"),
        unknown_tool=F.isnull("schema"),
        invalid_json=F.isnull("value"),
        cycle=F.col("in_cycle"),
    )
    violations = F.when(
        F.isnotnull("value"), find_violations(F.col("value"), F.col("schema"))
    )
    arguments = to_canonical_json(
        F.coalesce("value", F.col("arguments").cast("variant"))
    )
    output_cols = {
        "faults": F.concat(errors, F.coalesce(violations, F.array())),
        "arguments": arguments,
    }
    return parsed_df.withColumns(output_cols).drop("value", "schema", "in_cycle")


def _link_results_to_calls(
    messages_df: DataFrame, first_calls_df: DataFrame
) -> DataFrame:
    """Return one row per result with its matching ``call``, or null if there is none."""
    results_df = messages_df.filter(
        (F.col("role") == "tool") | F.isnotnull("tool_call_id")
    )
    linked_df = _hash_join(
        results_df.select("conv", "place", _call_join_key("tool_call_id")).distinct(),
        first_calls_df,
    )
    has_prior_call = F.isnotnull("key.id") & (F.col("call.place") < F.col("place"))
    return linked_df.withColumn("call", F.when(has_prior_call, F.col("call")))


def _get_first_results(results_df: DataFrame) -> DataFrame:
    return (
        results_df.filter(F.isnotnull("call"))
        .groupBy("key")
        .agg(F.min("place").alias("answer"))
    )


def _annotate_results(results_df: DataFrame) -> DataFrame:
    is_duplicate = F.isnotnull("call") & (F.col("place") != F.col("answer"))
    problems = _matching_condition_names(
        orphan_result=F.isnull("call"), duplicate_result=is_duplicate
    ).alias("result_problems")
    return _hash_join(results_df, _get_first_results(results_df)).select(
        "conv", "place", "call", problems
    )


def _find_link_errors(
    calls_df: DataFrame, first_calls_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Return one row per cross-message ``fault``: a duplicate id, unanswered call or unknown dependency."""
    dependencies_df = calls_df.select(
        *_CALL_KEY, F.explode("depends_on").alias("needed")
    ).select(*_CALL_KEY, _call_join_key("needed"))
    unresolved_df = _hash_join(dependencies_df, first_calls_df).filter(
        F.isnull("call") | (F.col("call.place") > F.col("place"))
    )

    calls_with_id_df = calls_df.filter(F.isnotnull("id")).select(*_CALL_KEY, "key")
    linked_df = _hash_join(
        calls_with_id_df,
        first_calls_df.join(_get_first_results(results_df), "key", "left"),
    )
    is_first = (F.col("call.place") == F.col("place")) & (
        F.col("call.step") == F.col("step")
    )
    errors = _matching_condition_names(
        duplicate_id=~is_first, unanswered=is_first & F.isnull("answer")
    )
    id_errors_df = linked_df.select(*_CALL_KEY, F.explode(errors).alias("fault"))
    return id_errors_df.union(
        unresolved_df.select(*_CALL_KEY, F.lit("unknown_dependency"))
    )


def _aggregate_calls_by_message(
    calls_df: DataFrame, link_errors_df: DataFrame
) -> DataFrame:
    """Collect the ordered ``tool_calls`` and their problems for each message that has calls."""
    errors_df = calls_df.select(*_CALL_KEY, F.explode("faults").alias("fault")).union(
        link_errors_df
    )
    problem = F.struct("step", F.concat_ws(" ", "id", "fault").alias("text")).alias(
        "problem"
    )
    call = F.struct("step", "arguments", "depends_on", "id", "name").alias("call")
    combined_df = calls_df.select(*_MESSAGE_KEY, call).unionByName(
        errors_df.select(*_MESSAGE_KEY, problem), allowMissingColumns=True
    )

    def format_call(tool_call: Column) -> Column:
        return tool_call.withField(
            "arguments", F.try_parse_json(tool_call["arguments"])
        ).dropFields("step")

    return combined_df.groupBy(*_MESSAGE_KEY).agg(
        F.transform(F.sort_array(F.collect_set("call")), format_call).alias(
            "tool_calls"
        ),
        F.collect_set("problem")["text"].alias("call_problems"),
    )


def _matching_condition_names(**conditions: Column) -> Column:
    """Return an array with the name of each condition that is true."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )

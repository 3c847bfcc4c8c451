"""DuckDB SQL fragments shared by the ``*_sql`` modules. They assume a UTC session time zone."""

NOW = "TIMESTAMPTZ '2026-03-09 00:00:00+00'"
KEY = "ts, hostname, gpu_id, metric_name"
READING_COLUMNS = f"{KEY}, value, device, uuid, model_name, labels_raw, message_id"
FIELDS = (
    "timestamp",
    "metric_name",
    "gpu_id",
    "device",
    "uuid",
    "model_name",
    "hostname",
    "value",
    "labels_raw",
)


def format_fields(template: str) -> str:
    """Format ``template`` with each of the nine message field names as ``{0}`` and join the results with commas."""
    return ", ".join(template.format(field) for field in FIELDS)


def try_parse_timestamp(expr: str) -> str:
    """Return SQL that parses ``expr`` as a strict RFC 3339 timestamp, or yields NULL if it is invalid."""
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d([.,]\d+)?(Z|[+-]\d\d:[0-5]\d)"
    )
    truncated = rf"regexp_replace({expr}, '[.,](\d{{1,6}})\d*', '.\1')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({truncated} AS TIMESTAMPTZ) END"


def try_parse_double(expr: str) -> str:
    """Return SQL that parses a strict decimal, NaN or infinity as a double, and yields NULL for anything else."""
    parsed = f"TRY_CAST({expr} AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({expr}, '(?i)nan|[+-]?inf(inity)?')
        OR (regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite({parsed}))
        THEN {parsed} END"""


def is_strict_json(expr: str) -> str:
    """Return a SQL predicate for valid JSON that rejects the trailing commas, NaN and infinities DuckDB accepts."""
    without_strings = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"(json_valid({expr}) AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'))"


def converted(messages_table: str) -> str:
    """Return the CTEs ``converted`` (all messages, with any rejection ``reason``) and ``readings`` (the valid ones)."""
    optional_columns = ", ".join(
        f"coalesce({name}, '') AS {name}"
        for name in ("hostname", "gpu_id", "device", "model_name", "labels_raw")
    )
    return f"""
converted AS (
    SELECT *, CASE WHEN ts IS NULL THEN 'invalid_timestamp' WHEN number IS NULL THEN 'invalid_value' END AS reason
    FROM (SELECT *, {try_parse_timestamp('"timestamp"')} AS ts, {try_parse_double("value")} AS number FROM {messages_table})
),
readings AS (SELECT * REPLACE (number AS value, {optional_columns}) FROM converted WHERE reason IS NULL)"""


def select_first_readings(order_by: str, absent_only: bool) -> str:
    """Return SQL that deduplicates ``readings`` to the first row per store key. ``absent_only`` skips stored keys."""
    return f"""
SELECT {READING_COLUMNS} FROM readings {f"ANTI JOIN gpu_metrics USING ({KEY})" if absent_only else ""}
QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {order_by}) = 1"""


QUEUE_CTES = "messages AS (SELECT DISTINCT * FROM queue_messages), " + converted(
    "messages"
)

"""DuckDB SQL equivalents of the ``messages`` queries."""

from fleetgauge.queries.shared_sql import (
    FIELDS,
    KEY,
    QUEUE_CTES,
    format_fields,
    is_strict_json,
)

REQUEST_CTES = f"""
objects AS (
    SELECT *, CASE WHEN {is_strict_json("body")}
        THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM publish_requests
),
members AS (
    SELECT request_id, lower(member) AS name, json_type(doc, '/' || member) AS kind, doc ->> ('/' || member) AS text
    FROM (SELECT *, unnest(json_keys(doc)) AS member FROM objects)
),
decoded AS (
    SELECT request_id, bool_or(kind NOT IN ('VARCHAR', 'NULL')) AS mistyped,
        {format_fields("max(text) FILTER (name = '{0}') AS {0}_text")}
    FROM members WHERE name IN {FIELDS} GROUP BY request_id
),
filled AS (
    SELECT objects.*, mistyped, {format_fields("coalesce({0}_text, '') AS {0}")}
    FROM objects LEFT JOIN decoded USING (request_id)
),
requests AS (
    SELECT *, CASE WHEN strlen(body) > 65536 THEN 'too_large' WHEN doc IS NULL OR mistyped THEN 'bad_json'
        WHEN "timestamp" = '' THEN 'missing_timestamp' WHEN metric_name = '' THEN 'missing_metric_name'
        WHEN uuid = '' THEN 'missing_uuid' WHEN value = '' THEN 'missing_value' END AS refusal
    FROM filled
)"""

# Excludes ``message_id``, which can be any string that is unique per request.
PUBLISH_INTAKE = f"""
WITH {REQUEST_CTES}
SELECT request_id, refusal AS reason, {format_fields('CASE WHEN refusal IS NULL THEN "{0}" END AS "{0}"')}
FROM requests"""

PUBLISHER_QUALITY = f"""
WITH {REQUEST_CTES}
SELECT coalesce(streamer_id, '') AS streamer_id, received_at::DATE AS day, count(*) AS requests,
    count(*) FILTER (refusal = 'too_large') AS too_large,
    count(*) FILTER (refusal = 'bad_json') AS bad_json,
    count(*) FILTER (refusal LIKE 'missing%') AS incomplete,
    count(*) FILTER (refusal IS NULL) AS accepted,
    accepted - count(DISTINCT body) FILTER (refusal IS NULL) AS resent,
    max(coalesce(strlen(body), 0)) AS max_bytes
FROM requests GROUP BY 1, 2"""

CONVERT_MESSAGES = f"""
WITH {QUEUE_CTES}
SELECT message_id, CASE WHEN reason IS NULL THEN ts END AS ts,
    CASE WHEN reason IS NULL THEN number END AS value, reason
FROM converted"""

# Excludes ``payload``, whose JSON escaping is implementation-specific.
WIRE_ENCODE = f"""
SELECT DISTINCT message_id, coalesce(labels_raw, '') <> '' AS has_labels,
    {format_fields("coalesce(m.{0}, '') AS {0}")}
FROM queue_messages m"""

KEY_CONFLICTS = f"""
WITH {QUEUE_CTES}
SELECT message_id, {KEY}, first(message_id) OVER w AS winner_id,
    CASE WHEN uuid <> first(uuid) OVER w THEN 'other_gpu'
        WHEN value <> first(value) OVER w THEN 'other_value' ELSE 'retry' END AS kind
FROM readings
WINDOW w AS (PARTITION BY {KEY} ORDER BY published_at, message_id)
QUALIFY row_number() OVER w > 1"""

ARRIVAL_LAG = f"""
WITH {QUEUE_CTES},
lags AS (
    SELECT uuid, (epoch_us(published_at) - epoch_us(ts)) / 1e6 AS seconds,
        ts < max(ts) OVER (
            PARTITION BY uuid, metric_name ORDER BY epoch_us(published_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS overtaken
    FROM readings
)
SELECT uuid, count(*) AS messages, max(seconds) AS max_lag_seconds, count(*) FILTER (seconds > 3600) AS over_one_hour,
    count(*) FILTER (seconds < 0) AS ahead_of_clock, count(*) FILTER (overtaken) AS out_of_order
FROM lags GROUP BY uuid"""

PEAK_PUBLISH_RATE = """
WITH loads AS (
    SELECT published_at,
        count(*) OVER (ORDER BY epoch_us(published_at) RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS n
    FROM (SELECT DISTINCT message_id, published_at FROM queue_messages)
)
SELECT published_at::DATE AS day, count(*) AS messages, max(n) AS peak_messages,
    first(published_at ORDER BY n DESC, published_at) AS peak_at, max(n) / 10000 AS capacity_share
FROM loads GROUP BY 1"""

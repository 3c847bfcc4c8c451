"""DuckDB SQL equivalents of the ``gateway`` queries."""

from fleetgauge.queries.shared_sql import NOW, try_parse_timestamp

_ENTRY_ORDER = "ts, metric_name, hostname, gpu_id"
_ENTRY_COLUMNS = 'ts AS "timestamp", metric_name, value, hostname, gpu_id, model_name'
_DATA_ARRAY = f"""coalesce(list({{
    'timestamp': ts, 'metric_name': metric_name, 'value': value,
    'hostname': hostname, 'gpu_id': gpu_id, 'model_name': model_name
}} ORDER BY {_ENTRY_ORDER}) FILTER (ts IS NOT NULL), [])"""

_LOOKUP_CTES = f"""
bounded AS (
    SELECT *,
        CASE WHEN coalesce(start_time, '') = '' THEN requested_at - INTERVAL 1 HOUR
            ELSE {try_parse_timestamp("start_time")} END AS since,
        CASE WHEN coalesce(end_time, '') = '' THEN requested_at ELSE {try_parse_timestamp("end_time")} END AS till
    FROM api_requests WHERE route = 'telemetry'
),
judged AS (
    SELECT *, CASE WHEN coalesce(uuid, '') = '' THEN 'missing_id' WHEN since IS NULL THEN 'invalid_start_time'
        WHEN till IS NULL THEN 'invalid_end_time' WHEN since > till THEN 'start_after_end'
        WHEN uuid NOT IN (SELECT uuid FROM gpu_metrics) THEN 'not_found' END AS error
    FROM bounded
),
lookups AS (
    SELECT *, CASE WHEN error IS NULL THEN 200 WHEN error = 'not_found' THEN 404 ELSE 400 END AS status FROM judged
),
matches AS (
    SELECT request_id, ts, metric_name, value, hostname, gpu_id, model_name,
        row_number() OVER (PARTITION BY request_id ORDER BY {_ENTRY_ORDER}) AS n
    FROM lookups JOIN gpu_metrics USING (uuid) WHERE status = 200 AND ts BETWEEN since AND till
)"""

LIST_GPUS = """
SELECT *, row_number() OVER (ORDER BY hostname, gpu_id, id, model_name) AS "position"
FROM (SELECT DISTINCT uuid AS id, hostname, gpu_id, model_name FROM gpu_metrics)"""

TELEMETRY_WINDOW = f"""
SELECT row_number() OVER (ORDER BY {_ENTRY_ORDER}) AS "position", {_ENTRY_COLUMNS}
FROM gpu_metrics
WHERE uuid = 'GPU-7e57c0de-41aa-4b0b-9d2e-0c5a11ab0001'
    AND ts BETWEEN TIMESTAMPTZ '2026-03-03 00:00:00+00' AND TIMESTAMPTZ '2026-03-08 12:00:00+00'
ORDER BY 1 LIMIT 1000"""

SERVE_LOOKUPS = f"""
WITH {_LOOKUP_CTES},
answers AS (
    SELECT request_id, uuid AS id, count(ts) AS count, {_DATA_ARRAY} AS data
    FROM lookups LEFT JOIN (SELECT * FROM matches WHERE n <= 1000) USING (request_id)
    WHERE status = 200 GROUP BY request_id, uuid
)
SELECT request_id, status, id, count, data FROM lookups LEFT JOIN answers USING (request_id)"""

LOOKUP_STATUSES = f"""
WITH {_LOOKUP_CTES}
SELECT request_id, status, error, CASE WHEN status <> 400 THEN since END AS window_start,
    CASE WHEN status <> 400 THEN till END AS window_end
FROM lookups"""

LOOKUP_ROWS = f'WITH {_LOOKUP_CTES} SELECT request_id, n AS "position", {_ENTRY_COLUMNS} FROM matches WHERE n <= 1000'

TRUNCATED_LOOKUPS = f"""
WITH {_LOOKUP_CTES}
SELECT request_id, uuid, count(*) AS matched, count(*) - 1000 AS omitted, min(ts) FILTER (n = 1001) AS resume_at,
    resume_at = min(ts) FILTER (n = 1000) AS splits_instant
FROM matches JOIN lookups USING (request_id) GROUP BY request_id, uuid HAVING count(*) > 1000"""

GATEWAY_COUNTERS = f"""
WITH {_LOOKUP_CTES},
answered AS (
    SELECT r.gateway_id, CASE WHEN r.route = 'list' THEN 200 ELSE status END AS status
    FROM api_requests r LEFT JOIN lookups USING (request_id)
)
SELECT gateway_id, count(status) AS requests_total, count(*) FILTER (status = 200) AS requests_success_total,
    count(*) FILTER (status >= 400) AS requests_error_total, count(*) FILTER (status = 400) AS bad_requests,
    count(*) FILTER (status = 404) AS not_found
FROM answered GROUP BY gateway_id"""

RECENT_ENVELOPES = f"""
WITH recent AS (
    SELECT * FROM gpu_metrics WHERE ts BETWEEN {NOW} - INTERVAL 1 HOUR AND {NOW}
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY {_ENTRY_ORDER}) <= 1000
)
SELECT uuid AS id, count(ts) AS count, {_DATA_ARRAY} AS data
FROM (SELECT DISTINCT uuid FROM gpu_metrics) LEFT JOIN recent USING (uuid) GROUP BY uuid"""

HISTORY_PAGES = f"""
WITH paged AS (
    SELECT uuid, ts, (row_number() OVER (PARTITION BY uuid ORDER BY {_ENTRY_ORDER}) + 999) // 1000 AS page FROM gpu_metrics
)
SELECT uuid, page, count(*) AS count, min(ts) AS first_ts, max(ts) AS last_ts,
    page = max(page) OVER (PARTITION BY uuid) AS is_last
FROM paged GROUP BY uuid, page"""

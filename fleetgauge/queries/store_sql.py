"""DuckDB SQL equivalents of the queries in ``store``."""

from fleetgauge.queries.collectors_sql import COLLECTOR_INGEST
from fleetgauge.queries.deliveries_sql import leases
from fleetgauge.queries.shared_sql import (
    KEY,
    NOW,
    QUEUE_CTES,
    READING_COLUMNS,
    converted,
    select_first_readings,
)

_MERGED_CTE = f"""
{QUEUE_CTES},
merged AS (
    SELECT {READING_COLUMNS}, false AS is_added FROM gpu_metrics
    UNION ALL SELECT *, true FROM ({select_first_readings("published_at, message_id", absent_only=True)})
)"""

STORE_CREATE = f"SELECT {READING_COLUMNS}, ts::DATE AS ts_date FROM gpu_metrics"

MERGE_QUEUED_MESSAGES = f"WITH {_MERGED_CTE} SELECT {READING_COLUMNS} FROM merged"

REPLAY_DROPPED_MESSAGES = f"""
WITH {leases()},
dropped AS (SELECT * FROM queue_messages WHERE message_id IN (SELECT message_id FROM states WHERE state = 'dropped')),
{converted("dropped")}
{select_first_readings("published_at, message_id", absent_only=True)}"""

INGEST_AND_QUERY_READINGS = f"""
WITH {_MERGED_CTE},
cards AS (
    SELECT uuid, count(DISTINCT (hostname, gpu_id, model_name)) AS placements,
        count(*) FILTER (is_added) AS added, bool_and(is_added) AS is_new
    FROM merged GROUP BY uuid
),
served AS (
    SELECT uuid, ts FROM merged WHERE ts BETWEEN {NOW} - INTERVAL 1 HOUR AND {NOW}
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ts) <= 1000
)
SELECT uuid AS id, placements, added, is_new, count(ts) AS count, min(ts) AS first_ts, max(ts) AS last_ts
FROM cards LEFT JOIN served USING (uuid) GROUP BY ALL"""

MERGE_HOURLY_ROLLUP = f"""
WITH {_MERGED_CTE}
SELECT uuid, metric_name, date_trunc('hour', ts) AS hour, count(*) AS readings, count(v) AS finite,
    min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS v FROM merged) GROUP BY 1, 2, 3"""

TRACK_GPU_LIST_ACROSS_LOADS = f"""
WITH offered AS (
    SELECT {READING_COLUMNS}, 1 + is_added::INT AS load FROM (WITH {_MERGED_CTE} FROM merged)
    UNION ALL SELECT *, 3 FROM ({COLLECTOR_INGEST})
)
SELECT uuid AS id, hostname, gpu_id, model_name, min(load) AS listed_after
FROM (FROM offered QUALIFY load = min(load) OVER (PARTITION BY {KEY})) GROUP BY ALL"""

APPLY_STORE_RETENTION = """
SELECT uuid, metric_name, ts::DATE AS day, count(*) FILTER (NOT expired) AS raw_readings,
    count(*) FILTER (expired) AS summarised_readings, count(DISTINCT hour(ts)) FILTER (expired) AS summary_hours,
    min(ts) AS first_ts, max(ts) AS last_ts, count(v) AS finite, min(v) AS min_value, max(v) AS max_value,
    avg(v) AS mean_value
FROM (
    SELECT *, ts < TIMESTAMPTZ '2026-03-06 00:00:00+00' AS expired, CASE WHEN isfinite(value) THEN value END AS v
    FROM gpu_metrics
)
GROUP BY 1, 2, 3"""

LOAD_DATABASE_STORE = f"""
WITH {QUEUE_CTES}
SELECT uuid, ts::DATE AS day, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) FILTER (NOT isfinite(value)) AS nonfinite, sum(strlen(labels_raw))::BIGINT AS label_bytes
FROM ({select_first_readings("published_at, message_id", absent_only=False)}) GROUP BY 1, 2"""

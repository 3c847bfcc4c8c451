"""DuckDB SQL equivalents of the ``models`` queries, excluding cluster labels and predictions."""

_TRAINING_CUTOFF = "TIMESTAMPTZ '2026-03-07 00:00:00+00'"

POWER_MODEL = """
WITH examples AS (
    SELECT model_name, avg(value) FILTER (metric_name = 'core_util_pct') AS x,
        avg(value) FILTER (metric_name = 'power_draw_w') AS y
    FROM gpu_metrics WHERE isfinite(value) GROUP BY uuid, model_name, date_trunc('minute', ts)
)
SELECT model_name, count(*) AS examples,
    CASE WHEN max(x) - min(x) >= 1e-6 THEN regr_intercept(y, x) END AS idle_watts,
    CASE WHEN max(x) - min(x) >= 1e-6 THEN regr_slope(y, x) END AS watts_per_pct,
    CASE WHEN max(x) - min(x) >= 1e-6 AND max(y) - min(y) >= 1e-6 THEN regr_r2(y, x) END AS r2
FROM examples WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY model_name"""

USAGE_CLUSTERS = """
SELECT uuid, avg(value) FILTER (metric_name = 'core_util_pct') AS core_util,
    avg(value) FILTER (metric_name = 'mem_util_pct') AS mem_util
FROM gpu_metrics WHERE isfinite(value) GROUP BY uuid HAVING core_util IS NOT NULL AND mem_util IS NOT NULL"""

FAULT_RISK = f"""
WITH examples AS (
    SELECT uuid, date_trunc('minute', ts) AS minute, avg(value) AS mean_temp
    FROM gpu_metrics WHERE metric_name = 'core_temp_c' AND isfinite(value) AND ts >= {_TRAINING_CUTOFF} GROUP BY 1, 2
)
SELECT *, EXISTS (
    SELECT 1 FROM gpu_metrics f WHERE f.uuid = e.uuid AND f.metric_name = 'fault_code'
        AND f.ts >= e.minute + INTERVAL 1 MINUTE AND f.ts < e.minute + INTERVAL 11 MINUTES
) AS faulted
FROM examples e"""

TEMPERATURE_FORECAST = f"""
WITH observations AS (
    SELECT uuid, date_trunc('minute', ts) AS minute, avg(value) AS actual
    FROM gpu_metrics WHERE metric_name = 'core_temp_c' AND value BETWEEN 1 AND 120 GROUP BY 1, 2
)
SELECT *, lag(actual) OVER w AS previous
FROM observations WINDOW w AS (PARTITION BY uuid ORDER BY minute)
QUALIFY minute >= {_TRAINING_CUTOFF} AND minute <= lag(minute) OVER w + INTERVAL 5 MINUTES"""

"""DuckDB SQL equivalents of the ``fleet`` queries."""

from fleetgauge.queries.shared_sql import KEY, NOW

_FINITE_CTE = "finite AS (SELECT * FROM gpu_metrics WHERE isfinite(value))"
_LABEL_PATTERN = r'(\w+)="((?:[^"\\]|\\[\s\S])*)"'


def _sample_ctes(metric: str) -> str:
    return f"""{_FINITE_CTE},
samples AS (SELECT uuid, ts, max(value) AS value FROM finite WHERE metric_name = '{metric}' GROUP BY uuid, ts)"""


SILENT_GPUS = f"""
WITH past AS (SELECT *, ts >= {NOW} - INTERVAL 1 HOUR AS recent FROM gpu_metrics WHERE ts <= {NOW})
SELECT uuid, hostname, gpu_id, ts AS last_ts, (epoch_us({NOW}) - epoch_us(ts)) // 1000000 AS silent_seconds,
    hostname IN (SELECT hostname FROM past WHERE recent) AS host_reporting
FROM past QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY ts DESC, hostname, gpu_id) = 1 AND NOT recent"""

GPU_PLACEMENT_HISTORY = """
WITH placed AS (
    SELECT uuid, ts, hostname, gpu_id FROM gpu_metrics WHERE hostname NOT IN ('', 'unknown-host')
    QUALIFY row_number() OVER (PARTITION BY uuid, ts ORDER BY hostname, gpu_id) = 1
),
moves AS (
    SELECT *, [hostname, gpu_id] IS DISTINCT FROM lag([hostname, gpu_id]) OVER (PARTITION BY uuid ORDER BY ts) AS moved
    FROM placed
),
stays AS (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY uuid ORDER BY ts) AS stay FROM moves)
SELECT uuid, stay, hostname, gpu_id, min(ts) AS valid_from, max(ts) AS last_seen,
    lead(min(ts)) OVER (PARTITION BY uuid ORDER BY stay) AS valid_to, count(*) AS instants
FROM stays GROUP BY uuid, stay, hostname, gpu_id"""

SLOT_SHARING_GROUPS = """
WITH RECURSIVE seats AS (
    SELECT DISTINCT uuid, [hostname, gpu_id] AS slot FROM gpu_metrics
    WHERE hostname NOT IN ('', 'unknown-host') AND gpu_id <> ''
),
reach AS (
    SELECT DISTINCT uuid, uuid AS other FROM gpu_metrics
    UNION
    SELECT reach.uuid, b.uuid FROM reach JOIN seats a ON a.uuid = other JOIN seats b ON a.slot = b.slot
),
cards AS (SELECT uuid, min(other) AS group_id FROM reach GROUP BY uuid),
sizes AS (
    SELECT group_id, count(DISTINCT uuid) AS group_gpus, count(DISTINCT slot) AS group_slots
    FROM cards LEFT JOIN seats USING (uuid) GROUP BY group_id
)
SELECT * FROM cards JOIN sizes USING (group_id)"""

NOISY_GPUS = """
SELECT uuid, count(*) AS readings, (sum(count(*)) OVER ())::BIGINT AS total_readings
FROM gpu_metrics GROUP BY uuid QUALIFY readings * 500 > total_readings"""

FLEET_SUMMARY = f"""
WITH {_FINITE_CTE}
SELECT CASE grouping(model_name, hostname) WHEN 0 THEN 'host' WHEN 1 THEN 'model' ELSE 'fleet' END AS level,
    metric_name, model_name, hostname, count(*) AS readings, count(DISTINCT uuid) AS gpus,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM finite GROUP BY metric_name, ROLLUP (model_name, hostname)"""

# Excludes the quantiles, which are approximate.
METRIC_QUANTILES = f"WITH {_FINITE_CTE} SELECT model_name, metric_name, count(*) AS readings FROM finite GROUP BY ALL"

LABEL_USAGE = f"""
WITH listed AS (
    SELECT *, regexp_extract_all(labels_raw, '{_LABEL_PATTERN}', 1) AS names,
        regexp_extract_all(labels_raw, '{_LABEL_PATTERN}', 2) AS texts
    FROM gpu_metrics WHERE regexp_full_match(labels_raw, '{_LABEL_PATTERN}(, *{_LABEL_PATTERN})*')
),
pairs AS (
    SELECT {KEY}, uuid, value, unnest(names) AS label, unnest(texts) AS label_value, generate_subscripts(names, 1) AS n
    FROM listed
)
SELECT label, label_value, count(*) AS readings, count(DISTINCT uuid) AS gpus, max(ts) AS last_ts,
    avg(value) FILTER (metric_name = 'core_util_pct' AND isfinite(value)) AS mean_util
FROM (SELECT * FROM pairs QUALIFY n = max(n) OVER (PARTITION BY {KEY}, label)) GROUP BY label, label_value"""

# Excludes the distinct counts, which are approximate.
SERIES_CARDINALITY = (
    "SELECT ts::DATE AS day, count(*) AS readings FROM gpu_metrics GROUP BY 1"
)

EXACT_CARDINALITY = """
WITH seen AS (
    SELECT ts::DATE AS day, uuid, day = min(day) OVER (PARTITION BY uuid, metric_name, labels_raw) AS is_new
    FROM gpu_metrics GROUP BY day, uuid, metric_name, labels_raw
)
SELECT day, count(DISTINCT uuid) AS gpus, count(*) AS series,
    (sum(count(*) FILTER (is_new)) OVER (ORDER BY day))::BIGINT AS series_to_date
FROM seen GROUP BY day"""

REPORTING_GAPS = """
SELECT uuid, lag(ts) OVER (PARTITION BY uuid ORDER BY ts) AS gap_start, ts AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT uuid, ts FROM gpu_metrics) QUALIFY gap_seconds > 300"""

OVERHEAT_EPISODES = f"""
WITH {_sample_ctes("core_temp_c")},
marked AS (
    SELECT *, coalesce(lag(value) OVER w >= 80 AND ts <= lag(ts) OVER w + INTERVAL 300 SECONDS, false) AS goes_on
    FROM samples WINDOW w AS (PARTITION BY uuid ORDER BY ts)
),
episodes AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY uuid ORDER BY ts) AS episode
    FROM marked WHERE value >= 80
)
SELECT uuid, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS samples, max(value) AS peak
FROM episodes GROUP BY uuid, episode HAVING count(*) >= 3"""

IDLE_TIME = f"""
WITH {_sample_ctes("core_util_pct")},
held AS (
    SELECT *, least(epoch_us(lead(ts, 1, ts) OVER (PARTITION BY uuid ORDER BY ts)) - epoch_us(ts), 3e8) / 1e6 AS s
    FROM samples
)
SELECT uuid, ts::DATE AS day, sum(s) AS covered_seconds, coalesce(sum(s) FILTER (value = 0), 0) AS idle_seconds,
    sum(s * value) / nullif(sum(s), 0) AS mean_util
FROM held GROUP BY 1, 2"""

NAMESPACE_CHARGEBACK = f"""
WITH {_FINITE_CTE},
samples AS (
    SELECT *, list_reverse(regexp_extract_all(labels_raw, '{_LABEL_PATTERN}', 1)) AS names,
        list_reverse(regexp_extract_all(labels_raw, '{_LABEL_PATTERN}', 2)) AS texts,
        regexp_full_match(labels_raw, '{_LABEL_PATTERN}(, *{_LABEL_PATTERN})*') AS usable, metric_name = 'core_util_pct' AS is_util
    FROM finite WHERE metric_name IN ('core_util_pct', 'power_draw_w')
    QUALIFY row_number() OVER (PARTITION BY uuid, metric_name, ts ORDER BY value DESC, hostname, gpu_id) = 1
),
held AS (
    SELECT *, least(epoch_us(lead(ts, 1, ts) OVER series) - epoch_us(ts), 3e8) / 36e8 AS h
    FROM samples WINDOW series AS (PARTITION BY uuid, metric_name ORDER BY ts)
)
SELECT coalesce(CASE WHEN usable THEN texts[list_position(names, 'namespace')] END, '') AS namespace, model_name,
    ts::DATE AS day, count(DISTINCT uuid) AS gpus, coalesce(sum(h) FILTER (is_util), 0) AS gpu_hours,
    coalesce(sum(h * value / 100) FILTER (is_util), 0) AS busy_hours,
    coalesce(sum(h * value / 1000) FILTER (NOT is_util), 0) AS kwh
FROM held GROUP BY 1, 2, 3"""

TOP_ENERGY_GPUS = f"""
WITH {_sample_ctes("energy_total_j")},
steps AS (SELECT *, value - lag(value) OVER (PARTITION BY uuid ORDER BY ts) AS step FROM samples),
daily AS (
    SELECT ts::DATE AS day, uuid, sum(CASE WHEN step < 0 THEN value ELSE step END) AS joules,
        count(*) FILTER (step < 0) AS resets
    FROM steps WHERE step IS NOT NULL GROUP BY 1, 2
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY joules DESC, uuid) AS rank, uuid, joules, resets
FROM daily QUALIFY rank <= 10"""

MINUTE_MATRIX = f"""
WITH {_FINITE_CTE},
observations AS (
    SELECT uuid, metric_name, date_trunc('minute', ts) AS seen, avg(value) AS value FROM finite
    WHERE metric_name IN ('core_util_pct', 'core_temp_c', 'power_draw_w') GROUP BY 1, 2, 3
)
SELECT uuid, seen + to_minutes(age) AS minute,
    arg_min(value, age) FILTER (metric_name = 'core_util_pct') AS core_util_pct,
    arg_min(value, age) FILTER (metric_name = 'core_temp_c') AS core_temp_c,
    arg_min(value, age) FILTER (metric_name = 'power_draw_w') AS power_draw_w,
    min(age) = 0 AS observed
FROM (SELECT *, unnest(range(5)) AS age FROM observations) GROUP BY 1, 2"""

FAULT_CONTEXT = f"""
WITH {_FINITE_CTE}
SELECT f.ts, f.hostname, f.gpu_id, f.uuid, f.value AS code,
    last(c.value ORDER BY c.ts, c.value) FILTER (c.metric_name = 'core_temp_c') AS last_temp,
    last(c.value ORDER BY c.ts, c.value) FILTER (c.metric_name = 'power_draw_w') AS last_power,
    max(c.value) FILTER (c.metric_name = 'core_temp_c') AS peak_temp
FROM gpu_metrics f LEFT JOIN finite c ON c.uuid = f.uuid AND c.ts BETWEEN f.ts - INTERVAL 1 HOUR AND f.ts
WHERE f.metric_name = 'fault_code' GROUP BY 1, 2, 3, 4, 5"""

ROLLING_OUTLIERS = f"""
WITH {_FINITE_CTE}
SELECT {KEY}, uuid, value, count(*) OVER w AS baseline_count, avg(value) OVER w AS baseline_mean,
    stddev_samp(value) OVER w AS baseline_sd
FROM finite WHERE metric_name IN ('core_temp_c', 'power_draw_w')
WINDOW w AS (PARTITION BY uuid, metric_name ORDER BY epoch_us(ts) RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 5 AND baseline_sd > 0.001 AND abs(value - baseline_mean) > 4 * baseline_sd"""

_CLIPPING_PASSES = ", ".join(f"""
pass{iteration} AS (
    SELECT uuid, metric_name, value, size, rounds + bool_or(far) OVER (PARTITION BY uuid, metric_name)::INT AS rounds
    FROM (
        SELECT *, coalesce(abs(value - avg(value) OVER w) > 3 * stddev_samp(value) OVER w + 0.000001, false) AS far
        FROM pass{iteration - 1} WINDOW w AS (PARTITION BY uuid, metric_name)
    )
    QUALIFY NOT far
)""" for iteration in range(1, 11))

CLIPPED_BASELINES = f"""
WITH {_FINITE_CTE},
pass0 AS (
    SELECT uuid, metric_name, value, count(*) OVER (PARTITION BY uuid, metric_name) AS size, 0::BIGINT AS rounds
    FROM finite WHERE metric_name NOT IN ('energy_total_j', 'fault_code')
), {_CLIPPING_PASSES}
SELECT uuid, metric_name, rounds, count(*) AS kept, size - count(*) AS discarded, avg(value) AS mean_value,
    stddev_samp(value) AS sd
FROM pass10 GROUP BY uuid, metric_name, rounds, size"""

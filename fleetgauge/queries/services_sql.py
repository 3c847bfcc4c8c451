"""DuckDB SQL equivalents of the queries in ``services``."""

from fleetgauge.queries.shared_sql import NOW, is_strict_json

_LOG_CTE = "log AS (SELECT DISTINCT * FROM streamer_events)"
_IS_ERROR = "kind IN ('malformed', 'invalid', 'send_failed')"
_SERIES_KEY = "service, instance_id, counter"

_SAMPLE_CTES = rf"""
scrapes AS (
    SELECT * FROM counter_scrapes WHERE CASE WHEN {is_strict_json("body")} THEN json_type(body) = 'OBJECT' END
),
numbers AS (
    SELECT * EXCLUDE (body, raw), raw::BIGINT AS value
    FROM (
        SELECT *, (body -> ('/' || counter))::VARCHAR AS raw
        FROM (SELECT *, unnest(json_keys(body)) AS counter FROM scrapes)
    )
    WHERE regexp_full_match(raw, '\d{{1,15}}')
),
samples AS (SELECT * FROM numbers WHERE starts_with(counter, 'total_') OR ends_with(counter, '_total'))"""

STREAMER_COUNTERS = f"""
WITH {_LOG_CTE}
SELECT streamer_id, count(*) FILTER (kind = 'sent') AS rows_sent_total, count(*) FILTER ({_IS_ERROR}) AS errors_total,
    coalesce(epoch_us(max(logged_at) FILTER (kind = 'sent')) / 1e6, 0) AS last_sent_timestamp_seconds,
    coalesce(epoch_us(max(logged_at) FILTER (kind = 'read')) / 1e6, 0) AS last_row_read_timestamp_seconds
FROM log GROUP BY streamer_id"""

STREAMER_PROCESSES = f"""
WITH {_LOG_CTE},
lives AS (
    SELECT *, count(*) FILTER (kind = 'started') OVER (PARTITION BY streamer_id ORDER BY logged_at, event_id) AS life
    FROM log
)
SELECT streamer_id, min(event_id) FILTER (kind = 'started') AS start_id,
    min(logged_at) FILTER (kind = 'started') AS started_at, max(logged_at) AS last_event_at,
    count(*) FILTER (kind = 'sent') AS rows_sent_total, count(*) FILTER ({_IS_ERROR}) AS errors_total,
    (epoch_us(last_event_at) - epoch_us(started_at)) / 1e6 AS uptime_seconds
FROM lives GROUP BY streamer_id, life"""

STREAMER_STALL_SIGNALS = f"""
SELECT streamer_id, max(logged_at) FILTER (kind = 'sent') AS last_sent,
    max(logged_at) FILTER (kind = 'read') AS last_read,
    bool_or(kind = 'sent' AND age < 60) AS sending, bool_or({_IS_ERROR} AND age < 60) AS failing,
    NOT bool_or(kind = 'sent' AND age <= 60) AS stuck,
    stuck AND bool_or(kind = 'read' AND age < 10) AS output_bottleneck
FROM (SELECT *, (epoch_us({NOW}) - epoch_us(logged_at)) / 1e6 AS age FROM streamer_events)
WHERE age >= 0 GROUP BY streamer_id"""

STREAMER_STALL_EPISODES = f"""
WITH {_LOG_CTE},
pauses AS (
    SELECT streamer_id, lag(logged_at) OVER (PARTITION BY streamer_id ORDER BY logged_at) AS stalled_at,
        logged_at AS resumed_at
    FROM log WHERE kind = 'sent' QUALIFY epoch_us(resumed_at) - epoch_us(stalled_at) > 60000000
)
SELECT p.*, count(*) FILTER (kind = 'read') AS reads, count(*) FILTER (kind = 'send_failed') AS send_failures,
    CASE WHEN bool_or(kind = 'started') THEN 'restart' WHEN send_failures > 0 THEN 'output'
        WHEN bool_or(kind IN ('malformed', 'invalid')) THEN 'input' ELSE 'blocked' END AS cause
FROM pauses p LEFT JOIN log ON log.streamer_id = p.streamer_id AND logged_at > stalled_at AND logged_at < resumed_at
GROUP BY 1, 2, 3"""

STREAMER_HALTS = f"""
WITH {_LOG_CTE},
runs AS (
    SELECT *, count(*) FILTER (kind IN ('sent', 'end_of_file', 'started'))
        OVER (PARTITION BY streamer_id ORDER BY logged_at, event_id) AS run
    FROM log
)
SELECT event_id, streamer_id, logged_at AS halted_at, min(logged_at) OVER w AS run_started_at,
    count(*) FILTER (kind = 'malformed') OVER w AS malformed
FROM runs WHERE kind IN ('malformed', 'invalid')
WINDOW w AS (PARTITION BY streamer_id, run ORDER BY logged_at, event_id)
QUALIFY row_number() OVER w = 10"""

COUNTER_INCREASES = f"""
WITH {_SAMPLE_CTES},
steps AS (
    SELECT *, coalesce(value - lag(value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY scraped_at, scrape_id), 0) AS step
    FROM samples
)
SELECT {_SERIES_KEY}, date_trunc('hour', scraped_at) AS hour, count(*) AS samples,
    sum(CASE WHEN step < 0 THEN value ELSE step END)::BIGINT AS increase, count(*) FILTER (step < 0) AS resets
FROM steps GROUP BY ALL"""

SERVICE_RESTARTS = f"""
WITH {_SAMPLE_CTES},
pairs AS (
    SELECT *, lag(scrape_id) OVER w AS previous_id, lag(scraped_at) OVER w AS previous_at
    FROM scrapes WINDOW w AS (PARTITION BY service, instance_id ORDER BY scraped_at, scrape_id)
),
watched AS (SELECT * FROM samples UNION ALL SELECT * FROM numbers WHERE counter = 'uptime_seconds'),
gauges AS (
    SELECT scrape_id, max(value) FILTER (counter = 'uptime_seconds') AS uptime,
        max(value) FILTER (counter = 'queue_depth') + max(value) FILTER (counter = 'in_flight') AS held
    FROM numbers GROUP BY scrape_id
)
SELECT DISTINCT p.scrape_id, p.service, p.instance_id, p.scraped_at, previous_at,
    own.uptime AS uptime_seconds, earlier.held AS messages_at_risk
FROM pairs p
JOIN watched a ON a.scrape_id = p.scrape_id
JOIN watched b ON b.scrape_id = previous_id AND a.counter = b.counter AND a.value < b.value
JOIN gauges own ON own.scrape_id = p.scrape_id
JOIN gauges earlier ON earlier.scrape_id = previous_id"""

LOSS_ALERTS = f"""
WITH {_SAMPLE_CTES},
watched AS (
    SELECT * FROM samples WHERE counter IN ('total_dropped', 'total_redelivered', 'db_writes_error_total')
    QUALIFY scrape_id = max(scrape_id) OVER (PARTITION BY {_SERIES_KEY}, scraped_at)
),
steps AS (
    SELECT *, coalesce(value - lag(value) OVER (PARTITION BY {_SERIES_KEY} ORDER BY scraped_at), 0) AS step FROM watched
),
runs AS (SELECT *, count(*) FILTER (step <= 0) OVER (PARTITION BY {_SERIES_KEY} ORDER BY scraped_at) AS run FROM steps)
SELECT {_SERIES_KEY}, min(scraped_at) AS first_at, max(scraped_at) AS last_at, count(*) AS rises,
    sum(step)::BIGINT AS increase
FROM runs WHERE step > 0 GROUP BY {_SERIES_KEY}, run HAVING count(*) >= 3"""

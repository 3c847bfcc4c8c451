"""DuckDB SQL reference implementations of the ``collectors`` queries."""

from fleetgauge.queries.shared_sql import (
    KEY,
    converted,
    format_fields,
    select_first_readings,
    is_strict_json,
    try_parse_timestamp,
)

POLL_CTES = f"""
lists AS (
    SELECT *, CASE WHEN http_status = 200 AND {is_strict_json("body")}
        THEN json_extract(body, '$.messages[*]') END AS list
    FROM consume_responses
),
items AS (
    SELECT poll_id, "position", consumer_id, coalesce(item ->> '$.delivery_id', '') AS delivery_id,
        {try_parse_timestamp("(item ->> '$.lease_expires')")} AS lease_expires,
        coalesce(item ->> '$.message.message_id', '') AS message_id,
        {format_fields("coalesce(item ->> '$.message.{0}', '') AS {0}")},
        polled_at
    FROM (SELECT *, unnest(list) AS item, generate_subscripts(list, 1) AS "position" FROM lists)
),
{converted("items")}"""

CONSUME_UNPACK = f"WITH {POLL_CTES} SELECT * EXCLUDE (polled_at) FROM items"

COLLECTOR_INGEST = f"WITH {POLL_CTES}" + select_first_readings(
    'polled_at, poll_id, "position"', absent_only=True
)

# Select only the keys: which row is kept for each key depends on the timing of the concurrent writers.
PARALLEL_COLLECTORS_INGEST = f"SELECT {KEY} FROM ({COLLECTOR_INGEST})"

COLLECTOR_ACKS = f"""
WITH {POLL_CTES}
SELECT poll_id, consumer_id, list(delivery_id ORDER BY "position") FILTER (reason IS NULL) AS delivery_ids,
    count(reason) AS skipped
FROM converted GROUP BY poll_id, consumer_id HAVING count(reason) < count(*)"""

COLLECTOR_QUARANTINE = f"""
WITH {POLL_CTES}
SELECT message_id, "timestamp", value, reason, count(*) AS deliveries, count(DISTINCT consumer_id) AS consumers,
    min(polled_at) AS first_polled, max(polled_at) AS last_polled
FROM converted WHERE reason IS NOT NULL GROUP BY ALL"""

COLLECTOR_COUNTERS = f"""
WITH {POLL_CTES}
SELECT consumer_id, count(poll_id) AS messages_consumed_total, count(reason) AS validation_errors_total,
    count(DISTINCT poll_id) FILTER (reason IS NULL) AS db_writes_success_total,
    coalesce(epoch_us(max(polled_at) FILTER (reason IS NULL)) / 1e6, 0) AS last_db_write_timestamp_seconds
FROM (SELECT DISTINCT consumer_id FROM consume_responses) LEFT JOIN converted USING (consumer_id)
GROUP BY consumer_id"""

"""DuckDB SQL equivalents of the ``deliveries`` queries."""

from fleetgauge.queries.shared_sql import KEY, NOW, QUEUE_CTES

END_OF_TIME = "TIMESTAMPTZ 'infinity'"


def leases(as_of: str = END_OF_TIME, acks: str = "ack_requests") -> str:
    """Build the ``elements``, ``leases`` and ``states`` CTEs from log records at or before ``as_of``."""
    return f"""
elements AS (
    SELECT ack_id, acked_at, consumer_id, unnest(delivery_ids) AS delivery_id,
        generate_subscripts(delivery_ids, 1) AS "position"
    FROM {acks} WHERE acked_at <= {as_of}
),
reaped AS (
    SELECT *, to_timestamp(ceil(epoch_us(lease_expires) / 5e6) * 5) AS reap_at,
        row_number() OVER (PARTITION BY message_id ORDER BY leased_at, delivery_id) AS attempt
    FROM deliveries WHERE leased_at <= {as_of}
),
first_acks AS (
    SELECT delivery_id, acked_at, ack_id, "position"
    FROM reaped JOIN elements USING (delivery_id, consumer_id)
    WHERE leased_at <= acked_at AND acked_at < reap_at
    QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY acked_at, ack_id, "position") = 1
),
leases AS (
    SELECT *, coalesce(acked_at, reap_at) AS ended_at,
        CASE WHEN acked_at IS NOT NULL THEN 'acked' WHEN attempt >= 3 THEN 'dropped' ELSE 'requeued' END AS outcome
    FROM reaped LEFT JOIN first_acks USING (delivery_id)
),
published AS (SELECT DISTINCT message_id, published_at FROM queue_messages WHERE published_at <= {as_of}),
states AS (
    SELECT message_id, published_at, count(delivery_id) AS attempts,
        CASE WHEN count(acked_at) > 0 THEN 'acked' WHEN max(reap_at) > {as_of} THEN 'in_flight'
            WHEN attempts >= 3 THEN 'dropped' ELSE 'pending' END AS state,
        CASE state WHEN 'acked' THEN min(acked_at) WHEN 'in_flight' THEN max(leased_at)
            ELSE coalesce(max(reap_at), published_at) END AS state_since
    FROM published LEFT JOIN leases USING (message_id) GROUP BY message_id, published_at
)"""


_ACKS_WITH_CONSUMER = "(SELECT * FROM ack_requests WHERE consumer_id <> '')"

_STORED_MESSAGE_IDS_CTE = f"""
holders AS (SELECT r.message_id, g.message_id AS stored_message_id FROM readings r JOIN gpu_metrics g USING ({KEY}))"""

ACK_OUTCOMES = f"""
WITH {leases(acks=_ACKS_WITH_CONSUMER)},
judged AS (
    SELECT e.ack_id, e."position", coalesce(e.delivery_id, '') AS delivery_id,
        CASE WHEN l.delivery_id IS NULL THEN 'unknown delivery_id'
            WHEN l.consumer_id <> e.consumer_id THEN 'consumer_id mismatch' END AS reason
    FROM elements e LEFT JOIN leases l
        ON l.delivery_id = e.delivery_id AND l.leased_at <= e.acked_at AND e.acked_at < l.reap_at
        AND (l.acked_at IS NULL OR (e.acked_at, e.ack_id, e."position") <= (l.acked_at, l.ack_id, l."position"))
)
SELECT ack_id, "position", delivery_id, reason IS NULL AS accepted, reason FROM judged"""

ACK_RESULTS = f"""
SELECT ack_id,
    CASE WHEN bool_or(coalesce(consumer_id, '') = '' OR delivery_ids IS NULL) THEN 400
        WHEN count(reason) > 0 THEN 207 ELSE 200 END AS status,
    count(*) FILTER (accepted) AS acked, count(reason) AS rejected,
    coalesce(list(delivery_id ORDER BY "position") FILTER (NOT accepted), []) AS rejected_ids
FROM ack_requests LEFT JOIN ({ACK_OUTCOMES}) USING (ack_id) GROUP BY ack_id"""

LEASE_OUTCOMES = f"""
WITH {leases(acks=_ACKS_WITH_CONSUMER)} SELECT delivery_id, message_id, attempt, outcome, ended_at FROM leases"""

CONSUMER_SCORECARD = f"""
WITH {leases()}
SELECT consumer_id, leased_at::DATE AS day, count(*) AS leases, count(DISTINCT leased_at) AS batches,
    count(acked_at) AS acked, count(*) FILTER (acked_at > lease_expires) AS acked_late,
    count(*) - count(acked_at) AS expired,
    avg(epoch_us(acked_at) - epoch_us(leased_at)) / 1e6 AS mean_ack_seconds,
    max(epoch_us(acked_at) - epoch_us(leased_at)) / 1e6 AS max_ack_seconds
FROM leases GROUP BY 1, 2"""

LEASE_DURATION_TUNING = f"""
WITH {leases()},
answers AS (
    SELECT epoch_us(leased_at) AS leased, epoch_us(min(acked_at) FILTER (acked_at >= leased_at)) AS answered
    FROM deliveries LEFT JOIN elements USING (delivery_id, consumer_id) GROUP BY delivery_id, leased_at
),
trials AS (
    SELECT seconds, answered < ceil((leased + seconds * 1e6) / 5e6) * 5e6 AS timely
    FROM (SELECT *, unnest([5, 10, 20, 30, 45, 60, 120]) AS seconds FROM answers)
)
SELECT seconds::DOUBLE AS lease_seconds, count(*) FILTER (timely) AS in_time, count(*) FILTER (NOT timely) AS too_late,
    count(*) FILTER (timely IS NULL) AS unanswered
FROM trials GROUP BY seconds"""

LEASE_AUDIT = f"""
WITH {leases()},
findings AS (
    SELECT delivery_id, unnest([
        CASE WHEN published_at IS NULL THEN 'unknown_message' END,
        CASE WHEN leased_at < published_at THEN 'before_publish' END,
        CASE WHEN held_until > leased_at THEN 'overlap' END,
        CASE WHEN acked_before <= leased_at THEN 'after_ack' END,
        CASE WHEN attempt > 3 THEN 'too_many_attempts' END
    ]) AS violation, message_id, attempt
    FROM (
        SELECT *, max(ended_at) OVER w AS held_until, min(acked_at) OVER w AS acked_before
        FROM leases LEFT JOIN published USING (message_id)
        WINDOW w AS (PARTITION BY message_id ORDER BY attempt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
)
SELECT * FROM findings WHERE violation IS NOT NULL"""

MESSAGE_STATES = (
    f"WITH {leases(NOW)} SELECT message_id, state, attempts, state_since FROM states"
)

QUEUE_SNAPSHOT = f"""
WITH {leases(NOW)}
SELECT count(*) AS total_published, count(*) FILTER (state = 'pending') AS queue_depth,
    count(*) FILTER (state = 'in_flight') AS in_flight, count(*) FILTER (state = 'acked') AS total_acked,
    count(*) FILTER (state = 'dropped') AS total_dropped,
    (SELECT count(*) FROM leases JOIN published USING (message_id) WHERE outcome = 'requeued' AND reap_at <= {NOW})
        AS total_redelivered
FROM states"""

# Excludes ``delivery_id``, which can be any newly generated ID.
REDELIVERY_WORKLIST = f"""
WITH {leases(NOW)}
SELECT message_id, attempts + 1 AS next_attempt, attempts > 0 AS requeued, state_since AS waiting_since
FROM states WHERE state = 'pending'"""

QUEUE_DEPTH_TIMELINE = f"""
WITH {leases()},
happenings AS (
    SELECT published_at AS ts, 'published' AS kind FROM published
    UNION ALL SELECT leased_at, 'leased' FROM leases
    UNION ALL SELECT ended_at, outcome FROM leases
),
minutes AS (
    SELECT date_trunc('minute', ts) AS minute, count(*) FILTER (kind = 'published') AS published,
        count(*) FILTER (kind = 'leased') AS leased, count(*) FILTER (kind = 'acked') AS acked,
        count(*) FILTER (kind = 'requeued') AS requeued, count(*) FILTER (kind = 'dropped') AS dropped
    FROM happenings GROUP BY 1
)
SELECT *, (sum(published + requeued - leased) OVER w)::BIGINT AS depth,
    (sum(leased - acked - requeued - dropped) OVER w)::BIGINT AS in_flight
FROM minutes WINDOW w AS (ORDER BY minute)"""

MESSAGE_LATENCIES = f"""
WITH {leases()}
SELECT published_at::DATE AS day, epoch_us(state_since) - epoch_us(published_at) AS micros
FROM states WHERE state = 'acked'"""

# Excludes the quantiles, which are approximate.
DELIVERY_LATENCY_QUANTILES = f"""
SELECT day, count(*) AS messages, max(micros) AS max_micros FROM ({MESSAGE_LATENCIES}) GROUP BY day"""

DROPPED_MESSAGES = f"""
WITH {leases()}, {QUEUE_CTES}, {_STORED_MESSAGE_IDS_CTE}
SELECT message_id, uuid, metric_name, attempts, state_since AS dropped_at,
    coalesce(reason, CASE WHEN stored_message_id IS NULL THEN 'replayable' ELSE 'key_stored' END) AS verdict
FROM states JOIN converted USING (message_id) LEFT JOIN holders USING (message_id)
WHERE state = 'dropped'"""

STORE_RECONCILIATION = f"""
WITH {leases()}, {QUEUE_CTES}, {_STORED_MESSAGE_IDS_CTE}
SELECT message_id, state = 'acked' AS acked,
    CASE WHEN reason IS NOT NULL THEN 'invalid' WHEN stored_message_id IS NULL THEN 'missing'
        WHEN stored_message_id = message_id THEN 'stored' ELSE 'shadowed' END AS status,
    stored_message_id
FROM states JOIN converted USING (message_id) LEFT JOIN holders USING (message_id)"""

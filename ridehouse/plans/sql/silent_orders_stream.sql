-- Silences of more than an hour in orders in progress, once all loads have arrived.
WITH steps AS (
    SELECT DISTINCT event."order".id AS order_id, event.event_ts AS ts,
        CASE
            WHEN event.event_type IN ('order_created', 'CREATED') THEN 1
            WHEN event.event_type IN ('order_assigned', 'ASSIGNED') THEN 2
            WHEN event.event_type IN ('order_started', 'STARTED') THEN 3
            WHEN event.event_type IN ('order_delivered', 'order_finished', 'COMPLETED') THEN 4
            WHEN event.event_type IN ('order_cancelled', 'CANCELED') THEN 5
        END AS step
    FROM order_events
),
ordered AS (
    SELECT *,
        lead(ts) OVER w AS next_ts,
        max(step) OVER (PARTITION BY order_id ORDER BY ts, step ROWS UNBOUNDED PRECEDING) AS furthest
    FROM steps
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND step IS NOT NULL
    WINDOW w AS (PARTITION BY order_id ORDER BY ts, step)
),
loads AS (
    SELECT epoch(max(load_date) + INTERVAL 1 DAY)::BIGINT - 10800 AS end_ts FROM order_events
)
SELECT order_id,
    ['created', 'assigned', 'started'][step] AS last_milestone,
    make_timestamp((ts + 10800) * 1000000) AS silent_since,
    make_timestamp((next_ts + 10800) * 1000000) AS resumed_at
FROM ordered, loads
WHERE furthest < 4 AND coalesce(next_ts, end_ts) - ts > 3600

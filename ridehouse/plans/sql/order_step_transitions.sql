-- How often orders move from one step to another.
WITH milestones AS (
    SELECT DISTINCT
        event."order".id AS order_id,
        event.event_ts AS event_ts,
        CASE
            WHEN event.event_type IN ('order_created', 'CREATED') THEN 1
            WHEN event.event_type IN ('order_assigned', 'ASSIGNED') THEN 2
            WHEN event.event_type IN ('order_started', 'STARTED') THEN 3
            WHEN event.event_type IN ('order_delivered', 'order_finished', 'COMPLETED') THEN 4
            WHEN event.event_type IN ('order_cancelled', 'CANCELED') THEN 5
        END AS step
    FROM order_events
    WHERE load_date <= DATE '2024-12-22'
),
moves AS (
    SELECT
        order_id,
        coalesce(lag(step) OVER (PARTITION BY order_id ORDER BY event_ts, step), 0) AS a,
        step AS b
    FROM milestones
    WHERE order_id IS NOT NULL AND event_ts IS NOT NULL AND step IS NOT NULL
)
SELECT
    ['start', 'created', 'assigned', 'started', 'delivered', 'cancelled'][a + 1] AS from_step,
    ['start', 'created', 'assigned', 'started', 'delivered', 'cancelled'][b + 1] AS to_step,
    CASE
        WHEN a = b THEN 'repeated'
        WHEN a >= 4 THEN 'after_end'
        WHEN b = a + 1 OR (b = 5 AND a > 0) THEN 'expected'
        WHEN b < a THEN 'backward'
        ELSE 'skipped'
    END AS kind,
    count(*) AS transitions,
    count(DISTINCT order_id) AS orders
FROM moves
GROUP BY a, b

-- Event rows no order fact can use, with the first problem found.
SELECT load_date, event."order".id AS order_id, event.event_type AS event_type, event.event_ts AS event_ts,
       CASE WHEN event."order".id IS NULL THEN 'no_order_id'
            WHEN event.event_ts IS NULL THEN 'no_event_ts'
            ELSE 'unknown_event_type' END AS problem
FROM order_events
WHERE event."order".id IS NULL OR event.event_ts IS NULL
   OR event.event_type IS NULL
   OR event.event_type NOT IN ('order_created', 'CREATED', 'order_assigned', 'ASSIGNED', 'order_started', 'STARTED',
                               'order_delivered', 'order_finished', 'COMPLETED', 'order_cancelled', 'CANCELED')

-- Event rows delivered more than once, in the same load or a later one.
SELECT event."order".id AS order_id, event.event_type AS event_type, event.event_ts AS event_ts,
       count(*) AS copies, min(load_date) AS first_load, max(load_date) AS last_load
FROM order_events
GROUP BY iso_eventtime, event, source
HAVING count(*) >= 2

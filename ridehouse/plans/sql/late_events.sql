-- Event rows landing after their Moscow event day, per load and days late.
SELECT load_date, CAST(load_date - CAST(make_timestamp((event.event_ts + 10800) * 1000000) AS DATE) AS INTEGER) AS days_late,
       count(*) AS events
FROM order_events
WHERE event.event_ts IS NOT NULL
  AND load_date - CAST(make_timestamp((event.event_ts + 10800) * 1000000) AS DATE) >= 1
GROUP BY ALL

-- Users of the 2024-12-22 dump who appear in the event log.
SELECT CAST(id AS VARCHAR) AS puid, info.first_name AS first_name, info.last_name AS last_name,
       info.age AS age, DATE '2024-12-22' AS msk_dt
FROM user_snapshots
WHERE snapshot_date = DATE '2024-12-22'
  AND CAST(id AS VARCHAR) IN (
      SELECT CAST(event.user_id AS VARCHAR) FROM order_events
      WHERE load_date <= DATE '2024-12-22' AND event.user_id IS NOT NULL)

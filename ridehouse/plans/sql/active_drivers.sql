-- Drivers of the 2024-12-22 dump who appear in the event log.
SELECT id AS driver_id, info.first_name AS first_name, info.last_name AS last_name, info.age AS age,
       coalesce(info.licence_id, info.license_id) AS licence_id, DATE '2024-12-22' AS msk_dt
FROM driver_snapshots
WHERE snapshot_date = DATE '2024-12-22'
  AND id IN (SELECT event.driver_id FROM order_events
             WHERE load_date <= DATE '2024-12-22' AND event.driver_id IS NOT NULL)

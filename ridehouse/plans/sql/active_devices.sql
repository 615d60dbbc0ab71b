-- Devices of the 2024-12-22 dump that appear in the event log.
SELECT info.device_id AS device_id, info.platform AS platform, info.version AS version, DATE '2024-12-22' AS msk_dt
FROM device_snapshots
WHERE snapshot_date = DATE '2024-12-22'
  AND info.device_id IN (SELECT event.device_id FROM order_events
                         WHERE load_date <= DATE '2024-12-22' AND event.device_id IS NOT NULL)

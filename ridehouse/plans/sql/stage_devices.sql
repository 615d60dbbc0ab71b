-- The device dump of 2024-12-22, typed.
SELECT info.device_id AS device_id, info.platform AS platform, info.version AS version, DATE '2024-12-22' AS msk_dt
FROM device_snapshots WHERE snapshot_date = DATE '2024-12-22'

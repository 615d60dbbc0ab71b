-- The user dump of 2024-12-22, typed.
SELECT CAST(id AS VARCHAR) AS puid, info.first_name AS first_name, info.last_name AS last_name,
       info.age AS age, DATE '2024-12-22' AS msk_dt
FROM user_snapshots WHERE snapshot_date = DATE '2024-12-22'

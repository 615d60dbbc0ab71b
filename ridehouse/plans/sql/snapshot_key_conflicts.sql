-- Keys occurring more than once in one day's dump, with row and variant counts.
SELECT 'user' AS entity, snapshot_date, CAST(id AS VARCHAR) AS key, count(*) AS rows,
       count(DISTINCT (iso_eventtime, info)) AS variants
FROM user_snapshots GROUP BY snapshot_date, id HAVING count(*) >= 2
UNION ALL
SELECT 'driver', snapshot_date, id, count(*), count(DISTINCT (iso_eventtime, info))
FROM driver_snapshots GROUP BY snapshot_date, id HAVING count(*) >= 2
UNION ALL
SELECT 'device', snapshot_date, info.device_id, count(*), count(DISTINCT (iso_timestamp, info))
FROM device_snapshots WHERE info.device_id IS NOT NULL GROUP BY snapshot_date, info.device_id HAVING count(*) >= 2

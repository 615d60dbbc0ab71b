-- Type-2 history of devices as of 2024-12-22 from every consistent dump row.
WITH device_hist_rows AS (
    SELECT DISTINCT * FROM device_snapshots WHERE snapshot_date <= DATE '2024-12-22' AND info.device_id IS NOT NULL
),
device_hist_ok AS (
    SELECT snapshot_date, info.device_id AS k FROM device_hist_rows GROUP BY ALL HAVING count(*) = 1
),
device_hist_day AS (
    SELECT r.snapshot_date AS day, r.info.device_id AS device_id,
           r.info.platform AS platform, r.info.version AS version
    FROM device_hist_rows r JOIN device_hist_ok o ON r.snapshot_date = o.snapshot_date AND r.info.device_id = o.k
),
device_hist_lag AS (
    SELECT *, row_number() OVER w AS rn, lag(platform) OVER w AS prev_platform, lag(version) OVER w AS prev_version
    FROM device_hist_day
    WINDOW w AS (PARTITION BY device_id ORDER BY day)
),
device_hist_starts AS (
    SELECT * FROM device_hist_lag WHERE rn = 1 OR platform IS DISTINCT FROM prev_platform OR version IS DISTINCT FROM prev_version
),
device_hist AS (
    SELECT day AS valid_from,
           coalesce(lead(day) OVER (PARTITION BY device_id ORDER BY day) - 1, DATE '9999-12-31') AS valid_to,
           device_id, platform, version
    FROM device_hist_starts
)
SELECT valid_from, valid_to, device_id, platform, version FROM device_hist

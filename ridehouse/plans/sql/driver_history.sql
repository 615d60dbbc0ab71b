-- Type-2 history of drivers as of 2024-12-22 from every consistent dump row.
WITH driver_hist_rows AS (
    SELECT DISTINCT * FROM driver_snapshots WHERE snapshot_date <= DATE '2024-12-22' AND id IS NOT NULL
),
driver_hist_ok AS (
    SELECT snapshot_date, id AS k FROM driver_hist_rows GROUP BY ALL HAVING count(*) = 1
),
driver_hist_day AS (
    SELECT r.snapshot_date AS day, r.id AS driver_id,
           r.info.age AS age, r.info.first_name AS first_name, r.info.last_name AS last_name, coalesce(r.info.licence_id, r.info.license_id) AS licence_id
    FROM driver_hist_rows r JOIN driver_hist_ok o ON r.snapshot_date = o.snapshot_date AND r.id = o.k
),
driver_hist_lag AS (
    SELECT *, row_number() OVER w AS rn, lag(age) OVER w AS prev_age, lag(first_name) OVER w AS prev_first_name, lag(last_name) OVER w AS prev_last_name, lag(licence_id) OVER w AS prev_licence_id
    FROM driver_hist_day
    WINDOW w AS (PARTITION BY driver_id ORDER BY day)
),
driver_hist_starts AS (
    SELECT * FROM driver_hist_lag WHERE rn = 1 OR age IS DISTINCT FROM prev_age OR first_name IS DISTINCT FROM prev_first_name OR last_name IS DISTINCT FROM prev_last_name OR licence_id IS DISTINCT FROM prev_licence_id
),
driver_hist AS (
    SELECT day AS valid_from,
           coalesce(lead(day) OVER (PARTITION BY driver_id ORDER BY day) - 1, DATE '9999-12-31') AS valid_to,
           driver_id, age, first_name, last_name, licence_id
    FROM driver_hist_starts
)
SELECT valid_from, valid_to, driver_id, age, first_name, last_name, licence_id FROM driver_hist

-- Type-2 history of users as of 2024-12-22 from every consistent dump row.
WITH user_hist_rows AS (
    SELECT DISTINCT * FROM user_snapshots WHERE snapshot_date <= DATE '2024-12-22' AND id IS NOT NULL
),
user_hist_ok AS (
    SELECT snapshot_date, id AS k FROM user_hist_rows GROUP BY ALL HAVING count(*) = 1
),
user_hist_day AS (
    SELECT r.snapshot_date AS day, CAST(r.id AS VARCHAR) AS puid,
           r.info.age AS age, r.info.first_name AS first_name, r.info.last_name AS last_name
    FROM user_hist_rows r JOIN user_hist_ok o ON r.snapshot_date = o.snapshot_date AND r.id = o.k
),
user_hist_lag AS (
    SELECT *, row_number() OVER w AS rn, lag(age) OVER w AS prev_age, lag(first_name) OVER w AS prev_first_name, lag(last_name) OVER w AS prev_last_name
    FROM user_hist_day
    WINDOW w AS (PARTITION BY puid ORDER BY day)
),
user_hist_starts AS (
    SELECT * FROM user_hist_lag WHERE rn = 1 OR age IS DISTINCT FROM prev_age OR first_name IS DISTINCT FROM prev_first_name OR last_name IS DISTINCT FROM prev_last_name
),
user_hist AS (
    SELECT day AS valid_from,
           coalesce(lead(day) OVER (PARTITION BY puid ORDER BY day) - 1, DATE '9999-12-31') AS valid_to,
           puid, age, first_name, last_name
    FROM user_hist_starts
)
SELECT valid_from, valid_to, puid, age, first_name, last_name FROM user_hist

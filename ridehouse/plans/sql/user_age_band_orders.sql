-- Orders, deliveries and users by the rider's age band on the creation day.
WITH facts_ev AS (
    SELECT
        CAST(event.user_id AS VARCHAR) AS puid,
        event.event_type AS event_type,
        event.device_id AS device_id,
        event.driver_id AS driver_id,
        event.event_ts AS event_ts,
        CAST(event."order".cost AS DECIMAL(18, 2)) AS cost,
        event."order".currency AS currency,
        event."order".cancel.reason AS cancel_reason,
        event."order".cancel.is_driver_cancellation AS driver_cancel_flg,
        event."order".id AS order_id,
        event."order".region_id AS region_id
    FROM order_events
    WHERE load_date <= DATE '2024-12-22' AND event."order".id IS NOT NULL
),
facts_agg AS (
    SELECT
        order_id,
        max(puid) AS puid,
        max(driver_id) AS driver_id,
        max(device_id) AS device_id,
        max(region_id) AS region_id,
        max(cost) FILTER (WHERE event_type IN ('order_created', 'CREATED')) AS cost_lcl,
        max(currency) FILTER (WHERE event_type IN ('order_created', 'CREATED')) AS currency,
        max(cancel_reason) FILTER (WHERE event_type IN ('order_cancelled', 'CANCELED')) AS cancel_reason,
        bool_or(driver_cancel_flg) FILTER (WHERE event_type IN ('order_cancelled', 'CANCELED')) AS driver_cancel_flg,
        max(event_ts) FILTER (WHERE event_type IN ('order_created', 'CREATED')) AS c_ts,
        max(event_ts) FILTER (WHERE event_type IN ('order_assigned', 'ASSIGNED')) AS a_ts,
        max(event_ts) FILTER (WHERE event_type IN ('order_started', 'STARTED')) AS s_ts,
        max(event_ts) FILTER (WHERE event_type IN ('order_delivered', 'order_finished', 'COMPLETED')) AS d_ts,
        max(event_ts) FILTER (WHERE event_type IN ('order_cancelled', 'CANCELED')) AS x_ts
    FROM facts_ev
    GROUP BY order_id
),
facts AS (
SELECT
    order_id, puid, driver_id, device_id, region_id, cost_lcl, currency, cancel_reason, driver_cancel_flg,
    make_timestamp((c_ts + 10800) * 1000000) AS msk_created_dttm,
    make_timestamp((a_ts + 10800) * 1000000) AS msk_assigned_dttm,
    make_timestamp((s_ts + 10800) * 1000000) AS msk_started_dttm,
    make_timestamp((d_ts + 10800) * 1000000) AS msk_delivered_dttm,
    make_timestamp((x_ts + 10800) * 1000000) AS msk_cancelled_dttm,
    d_ts IS NOT NULL AS delivered_flg,
    s_ts IS NOT NULL AS started_flg,
    a_ts IS NOT NULL AS assigned_flg,
    x_ts IS NOT NULL AS cancelled_flg
FROM facts_agg
),
user_hist_rows AS (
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
),
aged AS (
    SELECT f.puid, f.delivered_flg, h.age
    FROM facts f
    LEFT JOIN user_hist h
      ON f.puid = h.puid AND CAST(f.msk_created_dttm AS DATE) BETWEEN h.valid_from AND h.valid_to
    WHERE f.msk_created_dttm IS NOT NULL
)
SELECT CASE WHEN age IS NULL THEN NULL
            WHEN age < 18 THEN 'under_18'
            WHEN age < 25 THEN '18_24'
            WHEN age < 35 THEN '25_34'
            WHEN age < 45 THEN '35_44'
            WHEN age < 55 THEN '45_54'
            ELSE '55_plus' END AS band,
       count(*) AS orders, count(*) FILTER (WHERE delivered_flg) AS delivered, count(DISTINCT puid) AS users
FROM aged GROUP BY 1

-- Each fact with the user's previous order time and the driver's licence on the creation day.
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
driver_hist_rows AS (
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
),
mart_prev AS (
    SELECT *, lag(msk_created_dttm) OVER (PARTITION BY puid ORDER BY msk_created_dttm ASC NULLS FIRST, order_id) AS previous_order_created_time
    FROM facts
),
mart AS (
    SELECT f.driver_id, f.order_id, f.puid, f.device_id, f.region_id, f.cost_lcl, f.currency, f.cancel_reason, f.driver_cancel_flg, f.msk_created_dttm, f.msk_assigned_dttm, f.msk_started_dttm, f.msk_delivered_dttm, f.msk_cancelled_dttm, f.delivered_flg, f.started_flg, f.assigned_flg, f.cancelled_flg, f.previous_order_created_time, h.licence_id
    FROM mart_prev f
    LEFT JOIN driver_hist h
      ON f.driver_id = h.driver_id AND CAST(f.msk_created_dttm AS DATE) BETWEEN h.valid_from AND h.valid_to
)
SELECT * FROM mart

-- The original per-load facts up to 2024-12-22: one row per (load_date, order id), lower-case step names only.
WITH ev AS (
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
        event."order".region_id AS region_id,
        load_date
    FROM order_events
    WHERE load_date <= DATE '2024-12-22'
),
agg AS (
    SELECT
        load_date,
        order_id,
        max(puid) AS puid,
        max(driver_id) AS driver_id,
        max(device_id) AS device_id,
        max(region_id) AS region_id,
        max(cost) FILTER (WHERE event_type IN ('order_created')) AS cost_lcl,
        max(currency) FILTER (WHERE event_type IN ('order_created')) AS currency,
        max(cancel_reason) FILTER (WHERE event_type IN ('order_cancelled')) AS cancel_reason,
        bool_or(driver_cancel_flg) FILTER (WHERE event_type IN ('order_cancelled')) AS driver_cancel_flg,
        max(event_ts) FILTER (WHERE event_type IN ('order_created')) AS c_ts,
        max(event_ts) FILTER (WHERE event_type IN ('order_assigned')) AS a_ts,
        max(event_ts) FILTER (WHERE event_type IN ('order_started')) AS s_ts,
        max(event_ts) FILTER (WHERE event_type IN ('order_delivered')) AS d_ts,
        max(event_ts) FILTER (WHERE event_type IN ('order_cancelled')) AS x_ts
    FROM ev
    GROUP BY load_date, order_id
)
SELECT
    load_date, order_id, puid, driver_id, device_id, region_id, cost_lcl, currency, cancel_reason, driver_cancel_flg,
    make_timestamp((c_ts + 10800) * 1000000) AS msk_created_dttm,
    make_timestamp((a_ts + 10800) * 1000000) AS msk_assigned_dttm,
    make_timestamp((s_ts + 10800) * 1000000) AS msk_started_dttm,
    make_timestamp((d_ts + 10800) * 1000000) AS msk_delivered_dttm,
    make_timestamp((x_ts + 10800) * 1000000) AS msk_cancelled_dttm,
    d_ts IS NOT NULL AS delivered_flg,
    s_ts IS NOT NULL AS started_flg,
    a_ts IS NOT NULL AS assigned_flg,
    x_ts IS NOT NULL AS cancelled_flg
FROM agg

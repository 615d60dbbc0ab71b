-- Cancelled orders by normalised reason and by who cancelled.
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
)
SELECT lower(regexp_replace(regexp_replace(cancel_reason, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS reason_key,
       driver_cancel_flg, count(*) AS orders
FROM facts WHERE cancelled_flg GROUP BY ALL

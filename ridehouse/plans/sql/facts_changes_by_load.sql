-- Orders the load of 2024-12-22 added to or changed in the facts of 2024-12-21, with the changed columns.
WITH before_facts_ev AS (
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
    WHERE load_date <= DATE '2024-12-21' AND event."order".id IS NOT NULL
),
before_facts_agg AS (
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
    FROM before_facts_ev
    GROUP BY order_id
),
before_facts AS (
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
FROM before_facts_agg
),
after_facts_ev AS (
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
after_facts_agg AS (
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
    FROM after_facts_ev
    GROUP BY order_id
),
after_facts AS (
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
FROM after_facts_agg
),
compared AS (
    SELECT n.order_id, o.order_id IS NULL AS is_new,
           list_filter([
            CASE WHEN n.puid IS DISTINCT FROM o.puid THEN 'puid' END,
            CASE WHEN n.driver_id IS DISTINCT FROM o.driver_id THEN 'driver_id' END,
            CASE WHEN n.device_id IS DISTINCT FROM o.device_id THEN 'device_id' END,
            CASE WHEN n.region_id IS DISTINCT FROM o.region_id THEN 'region_id' END,
            CASE WHEN n.cost_lcl IS DISTINCT FROM o.cost_lcl THEN 'cost_lcl' END,
            CASE WHEN n.currency IS DISTINCT FROM o.currency THEN 'currency' END,
            CASE WHEN n.cancel_reason IS DISTINCT FROM o.cancel_reason THEN 'cancel_reason' END,
            CASE WHEN n.driver_cancel_flg IS DISTINCT FROM o.driver_cancel_flg THEN 'driver_cancel_flg' END,
            CASE WHEN n.msk_created_dttm IS DISTINCT FROM o.msk_created_dttm THEN 'msk_created_dttm' END,
            CASE WHEN n.msk_assigned_dttm IS DISTINCT FROM o.msk_assigned_dttm THEN 'msk_assigned_dttm' END,
            CASE WHEN n.msk_started_dttm IS DISTINCT FROM o.msk_started_dttm THEN 'msk_started_dttm' END,
            CASE WHEN n.msk_delivered_dttm IS DISTINCT FROM o.msk_delivered_dttm THEN 'msk_delivered_dttm' END,
            CASE WHEN n.msk_cancelled_dttm IS DISTINCT FROM o.msk_cancelled_dttm THEN 'msk_cancelled_dttm' END,
            CASE WHEN n.delivered_flg IS DISTINCT FROM o.delivered_flg THEN 'delivered_flg' END,
            CASE WHEN n.started_flg IS DISTINCT FROM o.started_flg THEN 'started_flg' END,
            CASE WHEN n.assigned_flg IS DISTINCT FROM o.assigned_flg THEN 'assigned_flg' END,
            CASE WHEN n.cancelled_flg IS DISTINCT FROM o.cancelled_flg THEN 'cancelled_flg' END
           ], lambda x: x IS NOT NULL) AS diffs
    FROM after_facts n LEFT JOIN before_facts o ON n.order_id = o.order_id
)
SELECT order_id,
       CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change,
       CASE WHEN is_new THEN CAST([] AS VARCHAR[]) ELSE diffs END AS changed_columns
FROM compared
WHERE is_new OR len(diffs) > 0

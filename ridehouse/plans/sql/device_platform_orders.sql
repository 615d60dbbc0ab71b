-- Orders and deliveries by the device platform and version valid on the creation day.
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
device_hist_rows AS (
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
SELECT h.platform, h.version, CAST(f.msk_created_dttm AS DATE) AS day,
       count(*) AS orders, count(*) FILTER (WHERE f.delivered_flg) AS delivered
FROM facts f
LEFT JOIN device_hist h
  ON f.device_id = h.device_id AND CAST(f.msk_created_dttm AS DATE) BETWEEN h.valid_from AND h.valid_to
WHERE f.msk_created_dttm IS NOT NULL
GROUP BY ALL

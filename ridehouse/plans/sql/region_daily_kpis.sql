-- Daily order outcomes and rouble value of delivered orders per region.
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
rate_valutes AS (
    SELECT rate_date, unnest(regexp_extract_all(xml, '<Valute[^>]*>(.*?)</Valute>', 1)) AS body
    FROM rate_feeds
),
rate_rows AS (
    SELECT rate_date,
           regexp_extract(body, '<CharCode>(.*?)</CharCode>', 1) AS currency,
           TRY_CAST(replace(trim(regexp_extract(body, '<VunitRate>(.*?)</VunitRate>', 1)), ',', '.') AS DECIMAL(18, 6)) AS value
    FROM rate_valutes
),
rates AS (
    SELECT rate_date, currency, max(value) AS value
    FROM (
        SELECT rate_date, currency, value FROM rate_rows WHERE currency IN ('RUB', 'BYN', 'KZT')
        UNION ALL
        SELECT DISTINCT rate_date, 'RUB', CAST(1 AS DECIMAL(18, 6)) FROM rate_feeds
    )
    GROUP BY rate_date, currency
),
usable_rates AS (SELECT * FROM rates WHERE value IS NOT NULL),
converted AS (
    SELECT f.*,
           CASE WHEN f.cost_lcl IS NOT NULL THEN r.rate_date END AS rate_date,
           CASE WHEN f.cost_lcl IS NOT NULL THEN r.value END AS rate,
           CASE WHEN f.cost_lcl IS NOT NULL THEN CAST(round(f.cost_lcl * r.value, 2) AS DECIMAL(18, 2)) END AS cost_rub
    FROM facts f ASOF LEFT JOIN usable_rates r
      ON f.currency = r.currency AND CAST(f.msk_created_dttm AS DATE) >= r.rate_date
)
SELECT region_id, CAST(msk_created_dttm AS DATE) AS day, count(*) AS orders,
       count(*) FILTER (WHERE assigned_flg) AS assigned, count(*) FILTER (WHERE delivered_flg) AS delivered,
       count(*) FILTER (WHERE cancelled_flg) AS cancelled, count(*) FILTER (WHERE driver_cancel_flg) AS driver_cancelled,
       CAST(coalesce(sum(cost_rub) FILTER (WHERE delivered_flg), 0) AS DECIMAL(28, 2)) AS gmv_rub
FROM converted WHERE msk_created_dttm IS NOT NULL GROUP BY ALL

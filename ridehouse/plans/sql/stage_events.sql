-- The event load of 2024-12-22, flattened.
SELECT CAST(event.user_id AS VARCHAR) AS puid, event.event_type AS event_type, event.device_id AS device_id,
       event.driver_id AS driver_id, event.event_ts AS event_ts, CAST(event."order".cost AS DECIMAL(18, 2)) AS cost,
       event."order".currency AS currency, event."order".cancel.reason AS cancel_reason,
       event."order".cancel.is_driver_cancellation AS driver_cancel_flg, event."order".id AS order_id,
       event."order".region_id AS region_id
FROM order_events WHERE load_date = DATE '2024-12-22'

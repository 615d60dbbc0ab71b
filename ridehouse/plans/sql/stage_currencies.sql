-- The rate dump of 2024-12-22, typed.
SELECT info.currency AS currency, CAST(info.value AS DECIMAL(18, 6)) AS value, DATE '2024-12-22' AS msk_dt
FROM rate_dumps WHERE dump_date = DATE '2024-12-22'

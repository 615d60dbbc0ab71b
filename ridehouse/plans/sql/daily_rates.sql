-- Every day of December 2024 and currency, with the latest publication on or before it.
WITH rate_valutes AS (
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
calendar AS (
    SELECT CAST(d AS DATE) AS day, c AS currency
    FROM range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d),
         (VALUES ('RUB'), ('BYN'), ('KZT')) cur(c)
),
daily_rates AS (
    SELECT g.day, g.currency, r.rate_date, r.value AS rate
    FROM calendar g ASOF LEFT JOIN rates r ON g.currency = r.currency AND g.day >= r.rate_date
)
SELECT day, currency, rate_date, rate FROM daily_rates

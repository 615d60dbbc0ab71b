-- Roubles per unit for RUB, BYN and KZT from the XML feed, one row per publication day and currency.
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
)
SELECT strftime(rate_date, '%Y-%m-%d') || 'T00:00:00' AS iso_timestamp, rate_date, currency, value FROM rates

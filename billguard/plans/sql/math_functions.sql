-- Minor to major units with exact half-up rounding, net and tax parts at a 21% tax share.
WITH p AS (
    SELECT DISTINCT record.priceplan AS r FROM price_plans WHERE record IS NOT NULL
), v AS (
    SELECT r.id AS plan_id, coalesce(r.price, 0) AS price, coalesce(r.currencyDecimalPoints, 0) AS decimals,
           CAST(coalesce(r.price, 0) AS DECIMAL(38, 0)) / CAST(power(10, coalesce(r.currencyDecimalPoints, 0)) AS DECIMAL(38, 0)) AS major
    FROM p
)
SELECT plan_id, price, decimals,
       CAST(major AS DOUBLE) AS price_major,
       CAST(round(major, 2) AS DOUBLE) AS price_rounded,
       CAST(round(major / CAST(1.21 AS DECIMAL(10, 6)), 2) AS DOUBLE) AS net_major,
       CAST(round(major, 2) - round(major / CAST(1.21 AS DECIMAL(10, 6)), 2) AS DOUBLE) AS tax_major,
       CAST(-major AS DOUBLE) AS negated
FROM v

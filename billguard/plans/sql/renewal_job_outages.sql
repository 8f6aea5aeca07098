-- Days with fewer automated charges than half the median of the same weekday in the 8 weeks before.
WITH charges AS (
    SELECT sourceRegion AS region, CAST(record.transaction.created AT TIME ZONE 'UTC' AS DATE) AS day, record.transaction.id AS id
    FROM payment_transactions
    WHERE record.transaction.type = 'PAYMENT_TRANSACTION_TYPE_AUTOMATED' AND record.transaction.id IS NOT NULL
), days AS (
    SELECT region, CAST(unnest(generate_series(min(day), DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day, min(day) AS first_day
    FROM charges GROUP BY region
), counts AS (
    SELECT d.region, d.day, d.first_day, count(DISTINCT c.id) AS n
    FROM days d LEFT JOIN charges c ON c.region IS NOT DISTINCT FROM d.region AND c.day = d.day GROUP BY ALL
)
SELECT a.region, a.day, a.n AS charge_count, median(b.n) AS expected_count
FROM counts a JOIN counts b ON b.region IS NOT DISTINCT FROM a.region AND a.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
WHERE a.day >= a.first_day + 56
GROUP BY a.region, a.day, a.n HAVING a.n < 0.5 * median(b.n)

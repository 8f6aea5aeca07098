-- Active subscriptions per past renewal date (before 2025-01-01 midnight UTC).
SELECT CAST(timezone('UTC', next_renewal_date) AS DATE) AS renewal_date, count(*) AS subscription_count
FROM {{active}} a
WHERE status = 'ACTIVE' AND next_renewal_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1

-- Direct main subscriptions started in Brazil since 2024-01-01, by plan and start day.
SELECT plan_id, product_name, CAST(timezone('UTC', start_date) AS DATE) AS start_day,
       count(DISTINCT subscription_id) AS subscription_count
FROM (SELECT a.*, s.plan_market FROM {{all_subscriptions}} a JOIN {{subscriptions}} s USING (subscription_id)) x
WHERE channel = 'Direct' AND product_type = 'MAIN' AND status IN ('ACTIVE', 'CANCELED', 'TERMINATED')
  AND start_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND plan_market = 'BRAZIL'
GROUP BY ALL

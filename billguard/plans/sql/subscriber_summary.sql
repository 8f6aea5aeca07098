-- Live direct subscribers counted by plan, date and last-charge attributes.
SELECT a.region, s.plan_market, a.product_type, a.product_name, a.plan_id, a.payment_period, a.plan_price,
       a.plan_currency, a.status, strftime(timezone('UTC', a.start_date), '%Y-%m') AS start_month,
       a.last_charge_result, count(*) AS subscription_count
FROM {{active}} a JOIN {{subscriptions}} s USING (subscription_id)
WHERE a.channel = 'Direct'
GROUP BY ALL

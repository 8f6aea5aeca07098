-- The live direct subscriptions behind the subscriber summary.
SELECT a.subscription_id, a.user_id, a.region, s.plan_market, a.product_name, a.plan_id, a.plan_price, a.status,
       strftime(timezone('UTC', a.start_date), '%Y-%m') AS start_month, a.last_charge_result, a.last_charge_date,
       a.last_charge_amount AS last_invoice_amount
FROM {{active}} a JOIN {{subscriptions}} s USING (subscription_id)
WHERE a.channel = 'Direct'

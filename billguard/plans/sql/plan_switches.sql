-- Direct instalment subscriptions that replaced an earlier one, with the predecessor's plan (one hop).
WITH s AS (SELECT * FROM {{subscriptions}} x)
SELECT s.subscription_id, s.user_id, s.plan_id, s.plan_type, s.start_date, s.previous_subscription_id,
       p.plan_type AS previous_plan_type, p.product_name AS previous_product_name, p.status AS previous_status
FROM s LEFT JOIN s p ON p.subscription_id = s.previous_subscription_id
WHERE s.channel = 'Direct' AND s.plan_type = 'INSTALMENTS' AND s.previous_subscription_id IS NOT NULL

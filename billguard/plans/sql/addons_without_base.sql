-- Live add-ons naming no base subscription, any channel.
SELECT subscription_id, user_id, region, status, channel, product_name, plan_id, start_date
FROM {{active}} a
WHERE product_type = 'ADD_ON' AND base_subscription_id IS NULL

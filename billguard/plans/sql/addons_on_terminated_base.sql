-- Live add-ons whose main base subscription is terminated.
SELECT a.region, a.user_id, a.subscription_id AS add_on_subscription_id, a.channel AS add_on_channel,
       a.product_type AS add_on_product_type, a.status AS add_on_status, b.subscription_id AS base_subscription_id,
       b.channel AS base_channel, b.product_type AS base_product_type, b.status AS base_status,
       b.termination_code AS base_termination_code
FROM {{active}} a
JOIN {{all_subscriptions}} b ON b.subscription_id = a.base_subscription_id
WHERE a.product_type = 'ADD_ON' AND b.product_type = 'MAIN' AND b.status = 'TERMINATED'

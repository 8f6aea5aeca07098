-- Live direct add-on subscriptions.
SELECT subscription_id, user_id, region, status, product_name, base_subscription_id, start_date, next_renewal_date
FROM {{active}} a
WHERE channel = 'Direct' AND product_type = 'ADD_ON'

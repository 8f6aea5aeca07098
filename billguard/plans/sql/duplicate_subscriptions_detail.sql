-- All live subscriptions of users holding more than one live direct main subscription.
WITH a AS (SELECT * FROM {{active}} x),
flagged AS (
    SELECT user_id FROM a WHERE channel = 'Direct' AND product_type = 'MAIN' AND user_id IS NOT NULL
    GROUP BY region, user_id HAVING count(DISTINCT subscription_id) > 1
)
SELECT subscription_id, user_id, region, status, channel, product_type, product_name, plan_price, start_date,
       next_renewal_date
FROM a WHERE user_id IN (SELECT user_id FROM flagged)

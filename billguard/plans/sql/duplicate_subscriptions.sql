-- Users holding more than one live direct main subscription, with the subscriptions sorted by id.
SELECT region, user_id, count(DISTINCT subscription_id) AS subscription_count,
       list(struct_pack(product_name := product_name, status := status, start_date := start_date,
                        subscription_id := subscription_id) ORDER BY subscription_id) AS details
FROM {{active}} a
WHERE channel = 'Direct' AND product_type = 'MAIN'
GROUP BY region, user_id
HAVING count(DISTINCT subscription_id) > 1

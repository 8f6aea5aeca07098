-- Subscriptions to products whose name contains 'sports' (ignoring case) started since 2024-01-01 UTC.
SELECT subscription_id, user_id, product_name, status, channel, start_date, user_email, test_user
FROM {{subscriptions}} s
WHERE contains(lower(product_name), 'sports') AND start_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'

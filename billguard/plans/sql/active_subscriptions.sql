-- Live subscriptions (ACTIVE, or CANCELED running to its period end), any channel, with their last charge.
SELECT * FROM {{all_subscriptions}} a WHERE status IN ('ACTIVE', 'CANCELED')

-- Partial refunds or chargebacks on add-ons whose base is a live partner main subscription.
WITH bases AS (SELECT subscription_id FROM {{active}} a WHERE channel = 'Partner' AND product_type = 'MAIN'),
addons AS (
    SELECT subscription_id FROM {{all_subscriptions}} s
    WHERE product_type = 'ADD_ON' AND base_subscription_id IN (SELECT subscription_id FROM bases)
)
SELECT DISTINCT transaction_id, event_type, event_id, user_id, subscription_id, region, plan_price, billed_amount,
                currency, occurred_at
FROM {{ledger}} l
WHERE event_type IN ('REFUNDED', 'CHARGEBACK') AND plan_price + billed_amount > 0
  AND subscription_id IN (SELECT subscription_id FROM addons)

-- Faults per feed and rule, counted over raw rows.
SELECT 'payment_transactions' AS feed, 'tombstone' AS rule, count(*) FILTER (record IS NULL) AS row_count FROM payment_transactions
UNION ALL
SELECT 'payment_transactions', 'repeated', (SELECT count(*) FROM payment_transactions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_transactions))
UNION ALL
SELECT 'payment_transactions', 'missing_id', count(*) FILTER (record IS NOT NULL AND record.transaction.id IS NULL) FROM payment_transactions
UNION ALL
SELECT 'payment_transactions', 'broken_reference', count(*) FROM payment_transactions f WHERE f.record.transaction.source.reference IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM subscription_records o WHERE o.record.subscription.globalSubscriptionId = f.record.transaction.source.reference)
UNION ALL
SELECT 'subscription_records' AS feed, 'tombstone' AS rule, count(*) FILTER (record IS NULL) AS row_count FROM subscription_records
UNION ALL
SELECT 'subscription_records', 'repeated', (SELECT count(*) FROM subscription_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscription_records))
UNION ALL
SELECT 'subscription_records', 'missing_id', count(*) FILTER (record IS NOT NULL AND record.subscription.globalSubscriptionId IS NULL) FROM subscription_records
UNION ALL
SELECT 'subscription_records', 'broken_reference', count(*) FROM subscription_records f WHERE f.record.subscription.pricePlanId IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM price_plans o WHERE o.record.priceplan.id = f.record.subscription.pricePlanId)
UNION ALL
SELECT 'payment_method_records' AS feed, 'tombstone' AS rule, count(*) FILTER (record IS NULL) AS row_count FROM payment_method_records
UNION ALL
SELECT 'payment_method_records', 'repeated', (SELECT count(*) FROM payment_method_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_method_records))
UNION ALL
SELECT 'payment_method_records', 'missing_id', count(*) FILTER (record IS NOT NULL AND record.paymentMethod.id IS NULL) FROM payment_method_records
UNION ALL
SELECT 'payment_method_records', 'broken_reference', count(*) FROM payment_method_records f WHERE f.record.paymentMethod.userId IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM user_records o WHERE o.record.user.userId = f.record.paymentMethod.userId)
UNION ALL
SELECT 'user_records' AS feed, 'tombstone' AS rule, count(*) FILTER (record IS NULL) AS row_count FROM user_records
UNION ALL
SELECT 'user_records', 'repeated', (SELECT count(*) FROM user_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_records))
UNION ALL
SELECT 'user_records', 'missing_id', count(*) FILTER (record IS NOT NULL AND record.user.userId IS NULL) FROM user_records
UNION ALL
SELECT 'price_plans' AS feed, 'tombstone' AS rule, count(*) FILTER (record IS NULL) AS row_count FROM price_plans
UNION ALL
SELECT 'price_plans', 'repeated', (SELECT count(*) FROM price_plans) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_plans))
UNION ALL
SELECT 'price_plans', 'missing_id', count(*) FILTER (record IS NOT NULL AND record.priceplan.id IS NULL) FROM price_plans
UNION ALL
SELECT 'price_plans', 'broken_reference', count(*) FROM price_plans f WHERE f.record.priceplan.productId IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM products o WHERE o.record.product.id = f.record.priceplan.productId)
UNION ALL
SELECT 'products' AS feed, 'tombstone' AS rule, count(*) FILTER (record IS NULL) AS row_count FROM products
UNION ALL
SELECT 'products', 'repeated', (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
UNION ALL
SELECT 'products', 'missing_id', count(*) FILTER (record IS NOT NULL AND record.product.id IS NULL) FROM products
UNION ALL
SELECT 'campaigns' AS feed, 'tombstone' AS rule, count(*) FILTER (record IS NULL) AS row_count FROM campaigns
UNION ALL
SELECT 'campaigns', 'repeated', (SELECT count(*) FROM campaigns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaigns))
UNION ALL
SELECT 'campaigns', 'missing_id', count(*) FILTER (record IS NOT NULL AND record.campaign.pricePlanId IS NULL) FROM campaigns
UNION ALL
SELECT 'campaigns', 'broken_reference', count(*) FROM campaigns f WHERE f.record.campaign.pricePlanId IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM price_plans o WHERE o.record.priceplan.id = f.record.campaign.pricePlanId)

-- Distinct tier values of the live product catalog, null included.
SELECT DISTINCT record.product.tierType AS tier_type FROM products WHERE record IS NOT NULL

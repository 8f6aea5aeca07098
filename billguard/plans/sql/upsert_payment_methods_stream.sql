-- The upserted payment-method table ends equal to the current payment-method dimension.
SELECT payment_method_id, region, user_id, payment_provider, country_code, card_provider, funding_source, card_expiry,
       status, record_created_date, record_updated_date
FROM {{methods}} m

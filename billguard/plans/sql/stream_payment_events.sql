-- The incrementally maintained event table ends equal to the payment events of the whole feed.
SELECT transaction_id, event_position, event_type, event_id, original_transaction_id, occurred_at, created_at,
       user_id, subscription_id, amount_minor, tax_minor, currency
FROM {{q:payment_events}} e

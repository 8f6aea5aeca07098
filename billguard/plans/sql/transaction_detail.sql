-- Distinct EMEA refund rows created in June 2024 (UTC).
SELECT DISTINCT transaction_id, event_id, event_type, user_id, subscription_id, region, plan_market, launch_wave,
                product_type, created_at, occurred_at, billed_amount, currency
FROM {{ledger}} l
WHERE region = 'EMEA' AND event_type = 'REFUNDED'
  AND created_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'

-- Distinct successful ledger rows with invoices starting on or after 2024-03-01 UTC.
SELECT DISTINCT transaction_id, event_id, user_id, subscription_id, region, plan_market, product_name, plan_price,
                invoice_start, billed_amount, currency
FROM {{ledger}} l
WHERE event_type = 'SUCCESSFUL' AND invoice_start >= TIMESTAMPTZ '2024-03-01 00:00:00+00'

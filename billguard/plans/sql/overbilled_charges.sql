-- Charge attempts since 2024 billed (with tax) above the plan price on transactions without a refund.
WITH l AS (SELECT * FROM {{ledger}} x),
r AS (
    SELECT original_transaction_id AS tid, -sum(coalesce(billed_amount, 0)) AS total
    FROM l WHERE event_type IN ('REFUNDED', 'CHARGEBACK') AND original_transaction_id IS NOT NULL GROUP BY 1
)
SELECT transaction_id, event_position, event_type, event_id, user_id, subscription_id, region, plan_price,
       billed_amount, revenue_amount, currency, created_at,
       CAST(NULL AS VARCHAR) AS refunded_transaction_id, CAST(0.0 AS DOUBLE) AS total_refunded
FROM l LEFT JOIN r ON r.tid = l.transaction_id
WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING') AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND plan_matched AND billed_amount > plan_price AND (r.tid IS NULL OR r.total = 0)

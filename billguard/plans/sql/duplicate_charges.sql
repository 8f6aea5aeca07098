-- Groups of successful charges that look like one purchase billed twice and were never refunded.
WITH l AS (SELECT * FROM {{ledger}} x),
refunded AS (
    SELECT DISTINCT original_transaction_id AS tid FROM l
    WHERE event_type IN ('REFUNDED', 'CHARGEBACK') AND original_transaction_id IS NOT NULL
),
cands AS (
    SELECT l.*, CAST(timezone('UTC', created_at) AS DATE) AS created_day, CAST(timezone('UTC', invoice_start) AS DATE) AS invoice_day,
           r.tid IS NOT NULL AS refunded
    FROM l LEFT JOIN refunded r ON r.tid = l.transaction_id
    WHERE event_type = 'SUCCESSFUL' AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
SELECT user_id, created_day, invoice_day, product_name, plan_price,
       count(DISTINCT event_id) AS charge_count,
       CAST(sum(CAST(billed_amount AS DECIMAL(38, 2))) AS DOUBLE) AS charged_amount,
       CAST(0 AS BIGINT) AS refund_count, CAST(0.0 AS DOUBLE) AS refunded_amount
FROM cands
GROUP BY user_id, created_day, invoice_day, product_name, plan_price
HAVING count(DISTINCT event_id) > 1 AND NOT bool_or(refunded)

-- Duplicate-charge groups by region and amount, test users excluded, with sorted ids and details.
WITH l AS (SELECT * FROM {{ledger}} x),
testers AS (
    SELECT DISTINCT record.user.userId AS user_id FROM user_records
    WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
      AND (contains(lower(record.user.email), 'qa.tester') OR record.user.testUser)
),
refunded AS (
    SELECT DISTINCT original_transaction_id AS tid FROM l
    WHERE event_type IN ('REFUNDED', 'CHARGEBACK') AND original_transaction_id IS NOT NULL
),
c AS (
    SELECT l.*, CAST(timezone('UTC', created_at) AS DATE) AS created_day,
           CAST(timezone('UTC', invoice_start) AS DATE) AS invoice_day, r.tid IS NOT NULL AS refunded
    FROM l LEFT JOIN refunded r ON r.tid = l.transaction_id
    WHERE event_type = 'SUCCESSFUL' AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
      AND (user_id IS NULL OR user_id NOT IN (SELECT user_id FROM testers))
)
SELECT region, user_id, created_day, invoice_day, product_name, plan_price, billed_amount,
       count(DISTINCT event_id) AS charge_count,
       CAST(sum(CAST(billed_amount AS DECIMAL(38, 2))) AS DOUBLE) AS charged_amount,
       CAST(0 AS BIGINT) AS refund_count, CAST(0.0 AS DOUBLE) AS refunded_amount,
       list_sort(list_distinct(list(event_id))) AS event_ids,
       list_sort(list_distinct(list(provider_reference))) AS provider_references,
       list_sort(list_distinct(list(struct_pack(event_id := event_id, provider_reference := provider_reference,
                                                market := plan_market, amount := billed_amount))), 'ASC', 'NULLS FIRST') AS details
FROM c
GROUP BY region, user_id, created_day, invoice_day, product_name, plan_price, billed_amount
HAVING count(DISTINCT event_id) > 1 AND NOT bool_or(refunded)

-- Successful non-legacy charges of marker accounts that still hold a positive balance.
WITH markers AS (
    SELECT DISTINCT record.user.userId AS user_id, record.user.email AS email FROM user_records
    WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
      AND contains(lower(record.user.email), 'qa.tester')
), legacy AS (
    SELECT DISTINCT record.transaction.id AS tid FROM payment_transactions
    WHERE record IS NOT NULL AND record.transaction.legacyExportingSource IS NOT NULL
), l AS (
    SELECT l.* FROM {{ledger}} l
    WHERE user_id IN (SELECT user_id FROM markers)
), charged AS (
    SELECT transaction_id, min(user_id) AS user_id, sum(CAST(billed_amount AS DECIMAL(38, 2))) AS charged,
           min(provider_reference) AS provider_reference
    FROM l WHERE event_type = 'SUCCESSFUL' GROUP BY transaction_id
), refunded AS (
    SELECT original_transaction_id AS tid, sum(CAST(billed_amount AS DECIMAL(38, 2))) AS refunded
    FROM l WHERE event_type IN ('REFUNDED', 'CHARGEBACK') AND original_transaction_id IS NOT NULL GROUP BY 1
)
SELECT c.transaction_id, c.user_id, m.email, c.provider_reference, CAST(c.charged AS DOUBLE) AS charged_amount,
       CAST(coalesce(r.refunded, 0) AS DOUBLE) AS refunded_amount,
       CAST(-(c.charged + coalesce(r.refunded, 0)) AS DOUBLE) AS refund_amount
FROM charged c
LEFT JOIN refunded r ON r.tid = c.transaction_id
JOIN markers m ON m.user_id = c.user_id
WHERE c.charged + coalesce(r.refunded, 0) > 0 AND c.transaction_id NOT IN (SELECT tid FROM legacy)

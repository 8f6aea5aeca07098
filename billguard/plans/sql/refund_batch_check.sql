-- Balances of transactions charged under the provider references of flagged test users.
WITH l AS (SELECT * FROM {{ledger}} x),
flagged AS (
    SELECT DISTINCT record.user.userId AS user_id FROM user_records
    WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND record.user.testUser
      AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
), refs AS (
    SELECT DISTINCT provider_reference AS ref FROM l
    WHERE event_type = 'SUCCESSFUL' AND provider_reference IS NOT NULL AND user_id IN (SELECT user_id FROM flagged)
), listed AS (
    SELECT transaction_id AS tid, min(provider_reference) AS ref FROM l
    WHERE event_type = 'SUCCESSFUL' AND provider_reference IN (SELECT ref FROM refs) GROUP BY 1
), charged AS (
    SELECT transaction_id, sum(CAST(billed_amount AS DECIMAL(38, 2))) AS charged FROM l
    WHERE event_type = 'SUCCESSFUL' AND transaction_id IN (SELECT tid FROM listed) GROUP BY 1
), refunded AS (
    SELECT original_transaction_id AS tid, sum(CAST(billed_amount AS DECIMAL(38, 2))) AS refunded FROM l
    WHERE event_type IN ('REFUNDED', 'CHARGEBACK') AND original_transaction_id IS NOT NULL
      AND transaction_id IN (SELECT tid FROM listed) GROUP BY 1
)
SELECT c.transaction_id, li.ref AS provider_reference, CAST(c.charged AS DOUBLE) AS charged_amount,
       CAST(coalesce(r.refunded, 0) AS DOUBLE) AS refunded_amount,
       CAST(-(c.charged + coalesce(r.refunded, 0)) AS DOUBLE) AS refund_amount
FROM charged c JOIN listed li ON li.tid = c.transaction_id LEFT JOIN refunded r ON r.tid = c.transaction_id

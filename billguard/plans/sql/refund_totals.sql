-- Refunded and charged-back total per original transaction, positive for refunds.
SELECT original_transaction_id,
       CAST(-sum(coalesce(billed_amount, 0)) AS DOUBLE) AS total_refunded,
       count(*) AS refund_count
FROM {{ledger}} l
WHERE event_type IN ('REFUNDED', 'CHARGEBACK') AND original_transaction_id IS NOT NULL
GROUP BY original_transaction_id

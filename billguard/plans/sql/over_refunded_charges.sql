WITH balances AS (
    SELECT transaction_id, min(user_id) AS user_id, min(currency) AS currency,
           coalesce(sum(CAST(billed_amount AS DECIMAL(18, 2))) FILTER (event_type = 'SUCCESSFUL'), 0) AS charged,
           coalesce(-sum(CAST(billed_amount AS DECIMAL(18, 2))) FILTER (event_type = 'REFUNDED' AND original_transaction_id = transaction_id), 0) AS refunded,
           coalesce(-sum(CAST(billed_amount AS DECIMAL(18, 2))) FILTER (event_type = 'CHARGEBACK' AND original_transaction_id = transaction_id), 0) AS charged_back,
           bool_or(event_type = 'CHARGEBACK REJECTED') AS chargeback_rejected
    FROM {{ledger}} WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT transaction_id, user_id, currency, CAST(charged AS DOUBLE) AS charged_amount, CAST(refunded AS DOUBLE) AS refunded_amount,
       CAST(charged_back AS DOUBLE) AS chargeback_amount, CAST(refunded + charged_back - charged AS DOUBLE) AS excess_amount, chargeback_rejected
FROM balances WHERE refunded + charged_back > charged

-- The list: every reference of a chargeback, and one that does not exist.
WITH ledger AS MATERIALIZED (SELECT * FROM {{ledger}}), listed AS (
    SELECT DISTINCT provider_reference AS ref FROM ledger WHERE event_type = 'CHARGEBACK' AND provider_reference IS NOT NULL
    UNION SELECT 'no-such-reference'
), found AS (
    SELECT DISTINCT ref, transaction_id AS tid FROM listed JOIN ledger ON provider_reference = ref WHERE transaction_id IS NOT NULL
)
SELECT ref AS listed_reference, coalesce(provider_reference = ref, FALSE) AS carries_reference, transaction_id, event_position, event_type,
       event_id, occurred_at, user_id, subscription_id, billed_amount, currency, reason
FROM listed LEFT JOIN found USING (ref) LEFT JOIN ledger ON transaction_id = tid

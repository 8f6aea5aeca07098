-- Monthly deduplicated successful, retrying and failed charge events of the first half of 2024, by card and plan.
WITH pm AS (
    SELECT DISTINCT record.transaction.id AS tid, record.transaction.paymentMethodId AS pmid
    FROM payment_transactions WHERE record IS NOT NULL
), base AS (
    SELECT DISTINCT l.event_id, l.event_type, CAST(timezone('UTC', l.created_at) AS DATE) AS created_day,
                    l.provider_reference, m.card_provider, l.funding_source, l.plan_id, l.billed_amount
    FROM {{ledger}} l
    LEFT JOIN pm ON pm.tid = l.transaction_id
    LEFT JOIN {{methods}} m ON m.payment_method_id = pm.pmid
    WHERE l.event_type IN ('SUCCESSFUL', 'RETRYING', 'FAILED')
      AND l.created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND l.created_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
)
SELECT strftime(created_day, '%Y-%m') AS month, card_provider, funding_source, plan_id, billed_amount,
       count(*) FILTER (WHERE event_type = 'SUCCESSFUL') AS successful,
       count(*) FILTER (WHERE event_type = 'RETRYING') AS retrying,
       count(*) FILTER (WHERE event_type = 'FAILED') AS failed
FROM base GROUP BY ALL

-- Each subscription's most recent non-zero charge attempt, with its period and card details.
WITH e AS (
    SELECT * FROM {{charge_events}} x
    WHERE subscription_id IS NOT NULL AND event_type IN ('SUCCESSFUL', 'PENDING', 'FAILED', 'RETRYING', 'CREATED')
      AND amount_minor IS NOT NULL AND amount_minor <> 0
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY created_at DESC NULLS LAST, occurred_at DESC NULLS LAST,
                               event_position DESC NULLS LAST, event_id DESC NULLS LAST, transaction_id DESC NULLS LAST) = 1
), pm AS (
    SELECT DISTINCT record.transaction.id AS tid, record.transaction.paymentMethodId AS pmid
    FROM payment_transactions WHERE record IS NOT NULL
)
SELECT e.subscription_id, e.transaction_id, e.event_type AS last_charge_result, e.created_at AS last_charge_date,
       e.reason AS last_charge_reason,
       CAST(e.amount_minor AS DOUBLE) / CASE WHEN e.currency IN ('CLP', 'PYG') THEN 1 ELSE 100 END AS last_charge_amount,
       e.currency,
       coalesce(e.item_start, e.created_at) AS period_start,
       coalesce(e.item_end, CASE s.payment_period
           WHEN 'MONTH' THEN timezone('UTC', CAST(CAST(timezone('UTC', e.created_at) AS DATE) + to_months(s.number_of_periods_between_payments) AS TIMESTAMP))
           WHEN 'YEAR' THEN timezone('UTC', CAST(CAST(timezone('UTC', e.created_at) AS DATE) + INTERVAL 12 MONTH AS TIMESTAMP))
           WHEN 'DAY' THEN timezone('UTC', CAST(CAST(timezone('UTC', e.created_at) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))
           WHEN 'WEEK' THEN timezone('UTC', CAST(CAST(timezone('UTC', e.created_at) AS DATE) + INTERVAL 7 DAY AS TIMESTAMP)) END) AS period_end,
       m.card_provider, m.funding_source, m.payment_method_type
FROM e
LEFT JOIN {{subscriptions}} s ON s.subscription_id = e.subscription_id
LEFT JOIN pm ON pm.tid = e.transaction_id
LEFT JOIN {{methods}} m ON m.payment_method_id = pm.pmid

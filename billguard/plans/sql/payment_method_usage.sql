-- Latest use and event count per payment method type and funding source.
SELECT upper(payment_method_type) AS method_type, funding_source,
       max(CAST(timezone('UTC', occurred_at) AS DATE)) AS last_date, count(*) AS event_count
FROM {{ledger}} l
WHERE event_type IN ('SUCCESSFUL', 'REFUNDED', 'RETRYING', 'FAILED')
GROUP BY ALL

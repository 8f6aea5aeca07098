-- Deduplicated charge events since 2024 behind the authorization rate.
SELECT DISTINCT event_id, event_type, CAST(timezone('UTC', created_at) AS DATE) AS created_day, provider_reference,
                payment_provider, payment_type
FROM {{ledger}} l
WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING') AND payment_provider IS NOT NULL
  AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'

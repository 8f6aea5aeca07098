-- Monthly authorization rate over deduplicated charge events (same-day retries count once).
WITH base AS (
    SELECT DISTINCT event_id, event_type, CAST(timezone('UTC', created_at) AS DATE) AS created_day, provider_reference,
                    payment_provider, payment_type
    FROM {{ledger}} l
    WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING') AND payment_provider IS NOT NULL
      AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
), counts AS (
    SELECT strftime(created_day, '%Y-%m') AS month, payment_provider, payment_type,
           count(*) FILTER (WHERE event_type = 'SUCCESSFUL') AS successful,
           count(*) FILTER (WHERE event_type = 'FAILED') AS failed,
           count(*) FILTER (WHERE event_type = 'RETRYING') AS retrying
    FROM base GROUP BY ALL
)
SELECT month, payment_provider, payment_type, successful, failed, retrying,
       CAST(round(CAST(100 * successful AS DECIMAL(38, 0)) / CAST(successful + failed + retrying AS DECIMAL(38, 0)), 2) AS DOUBLE) AS auth_rate
FROM counts

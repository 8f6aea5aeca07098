-- Hourly distinct automated renewal events by result since 2024-10-01 UTC.
SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_day,
       CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS created_hour,
       event_type, count(DISTINCT event_id) AS event_count
FROM {{ledger}} l
WHERE payment_type = 'AUTOMATED' AND event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING', 'CREATED')
  AND created_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
GROUP BY ALL

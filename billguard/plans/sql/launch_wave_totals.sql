-- Daily distinct successful and refunded EMEA wave-2 events since 2024-06-11 UTC.
SELECT CAST(timezone('UTC', occurred_at) AS DATE) AS day, plan_market, product_type, event_type,
       count(DISTINCT event_id) AS distinct_events
FROM {{ledger}} l
WHERE region = 'EMEA' AND launch_wave = 'WAVE 2' AND event_type IN ('SUCCESSFUL', 'REFUNDED')
  AND occurred_at >= TIMESTAMPTZ '2024-06-11 00:00:00+00'
GROUP BY ALL

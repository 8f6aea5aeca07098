-- Daily successful charges (by creation day) and refunds (by occurrence day).
WITH dated AS (
    SELECT CASE event_type WHEN 'SUCCESSFUL' THEN CAST(timezone('UTC', created_at) AS DATE) ELSE CAST(timezone('UTC', occurred_at) AS DATE) END AS day,
           event_type, event_id
    FROM {{ledger}} l
    WHERE event_type IN ('SUCCESSFUL', 'REFUNDED')
)
SELECT day, event_type, count(*) AS event_count, count(DISTINCT event_id) AS distinct_events
FROM dated
WHERE day IS NOT NULL AND day >= DATE '2024-01-01'
GROUP BY ALL

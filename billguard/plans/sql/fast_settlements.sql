-- Pending events followed by success less than one hour later, per provider reference.
WITH r AS (
    SELECT provider_reference, transaction_id, event_type, occurred_at,
           lead(event_type) OVER w AS next_type, lead(occurred_at) OVER w AS next_at
    FROM {{ledger}} l
    WHERE event_type IN ('PENDING', 'SUCCESSFUL') AND provider_reference IS NOT NULL AND occurred_at IS NOT NULL
    WINDOW w AS (PARTITION BY provider_reference ORDER BY occurred_at, event_position, transaction_id)
)
SELECT provider_reference, transaction_id, occurred_at AS pending_at, next_at AS successful_at,
       CAST(trunc(epoch_us(next_at) - epoch_us(occurred_at)) // 60000000 AS BIGINT) AS elapsed_minutes
FROM r
WHERE event_type = 'PENDING' AND next_type = 'SUCCESSFUL' AND epoch_us(next_at) - epoch_us(occurred_at) < 3600000000

-- Soft and hard failures with history, numbered per user and service-start day, from 2024-04-01 UTC.
WITH a AS (SELECT DISTINCT * FROM payment_attempts),
f AS (
    SELECT eventId AS event_id, userId AS user_id, updatedAt AS updated_at,
           unpackedValue.transaction.invoiceId AS invoice_id,
           unpackedValue.transaction.items[1].subscriptionDetails.servicePeriod.startDate AS service_period_start,
           unpackedValue.transaction.items[1].subscriptionDetails.servicePeriod.endDate AS service_period_end,
           unpackedValue.transaction.created AS attempt_timestamp,
           unpackedValue.failedRetryably.state.reason AS r1,
           unpackedValue.failedTerminally.state.reason AS r2,
           unpackedValue.exhaustedRetries.state.reason AS r3
    FROM a
    WHERE unpackedValue.transaction.currentState IS NOT NULL AND unpackedValue.transaction.stateTransitions IS NOT NULL
), t AS (
    SELECT *, CASE WHEN r1 IS NOT NULL THEN 'SOFT_FAILURE' WHEN r2 IS NOT NULL OR r3 IS NOT NULL THEN 'HARD_FAILURE' END AS event_type
    FROM f
), n AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id, CAST(timezone('UTC', service_period_start) AS DATE)
                                      ORDER BY attempt_timestamp NULLS FIRST, updated_at, event_id) AS INTEGER) AS attempt_number
    FROM t WHERE event_type IS NOT NULL
)
SELECT event_id, user_id, invoice_id, service_period_start, service_period_end, attempt_timestamp, attempt_number,
       event_type, coalesce(r1, r2, r3, '') AS failure_reason
FROM n
WHERE service_period_start >= TIMESTAMPTZ '2024-04-01 00:00:00+00'

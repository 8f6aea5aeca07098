-- Payment attempts numbered per user and invoice before filtering, then retrying or failed ones.
WITH a AS (SELECT DISTINCT * FROM payment_attempts),
f AS (
    SELECT
        eventId AS event_id,
        userId AS user_id,
        unpackedValue.transaction.invoiceId AS invoice_id,
        unpackedValue.transaction.id AS transaction_id,
        unpackedValue.transaction.items[1].subscriptionDetails.servicePeriod.startDate AS service_period_start,
        unpackedValue.transaction.items[1].subscriptionDetails.servicePeriod.endDate AS service_period_end,
        updatedAt AS attempt_timestamp,
        unpackedValue.failedRetryably.state.reason AS r1,
        unpackedValue.failedTerminally.state.reason AS r2,
        unpackedValue.exhaustedRetries.state.reason AS r3
    FROM a
), n AS (
    SELECT *,
        CAST(row_number() OVER (PARTITION BY user_id, invoice_id ORDER BY attempt_timestamp, event_id) AS INTEGER) AS attempt_number,
        CASE WHEN r1 IS NOT NULL THEN 'RETRYING' WHEN r2 IS NOT NULL OR r3 IS NOT NULL THEN 'FAILED' ELSE 'UNKNOWN' END AS event_type
    FROM f
)
SELECT event_id, user_id, invoice_id, transaction_id, service_period_start, service_period_end, attempt_timestamp,
       attempt_number, event_type, coalesce(r1, r2, r3, '') AS failure_reason
FROM n
WHERE event_type IN ('RETRYING', 'FAILED')

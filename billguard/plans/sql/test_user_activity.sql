-- Ledger rows of test accounts (e-mail marker ignoring case, or the test flag).
WITH testers AS (
    SELECT DISTINCT record.user.userId AS user_id FROM user_records
    WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
      AND (contains(lower(record.user.email), 'qa.tester') OR record.user.testUser)
)
SELECT transaction_id, event_position, event_type, user_id, subscription_id, billed_amount, currency, created_at
FROM {{ledger}} l
WHERE user_id IN (SELECT user_id FROM testers)

-- Marker e-mail accounts whose test flag is null.
WITH u AS (
    SELECT DISTINCT record.user.userId AS user_id, record.user.email AS email, record.user.testUser AS test_user,
                    sourceRegion AS region
    FROM user_records
    WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
)
SELECT DISTINCT user_id, email, region FROM u
WHERE test_user IS NULL AND email IN (SELECT email FROM u WHERE contains(lower(email), 'qa.tester'))

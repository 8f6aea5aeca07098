-- Distinct user records per regional feed; tombstones and null ids dropped.
SELECT DISTINCT
    record.user.userId AS user_id,
    record.user.email AS email,
    record.user.anonymous AS anonymous,
    record.user.testUser AS test_user,
    record.user.registeredTimestamp AS registered_at,
    record.user.lastLoginTimestamp AS last_login_at,
    sourceRegion AS region
FROM user_records
WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')

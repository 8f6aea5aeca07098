-- Test accounts: e-mail contains the marker ignoring case, or the test flag is set.
SELECT DISTINCT record.user.userId AS user_id, record.user.email AS email, record.user.testUser AS test_user
FROM user_records
WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
  AND (contains(lower(record.user.email), 'qa.tester') OR record.user.testUser)

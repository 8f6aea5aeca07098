-- Non-ignored user mappings counted by the UTC registration day of the mapped account.
WITH m AS (
    SELECT record.userLegacyMapping.userId AS user_id
    FROM (SELECT DISTINCT * FROM legacy_mappings WHERE record IS NOT NULL)
    WHERE record.userLegacyMapping IS NOT NULL AND record.userLegacyMapping.ignored = false
), u AS (
    SELECT DISTINCT record.user.userId AS user_id, record.user.registeredTimestamp AS registered_at, sourceRegion
    FROM user_records
    WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
)
SELECT CAST(timezone('UTC', u.registered_at) AS DATE) AS registered_day, count(DISTINCT u.user_id) AS user_count
FROM m LEFT JOIN u ON u.user_id = m.user_id
GROUP BY 1

-- Exported legacy accounts per migration gap, and how many of them still reached the target.
WITH ex AS (SELECT DISTINCT * FROM legacy_exports WHERE record IS NOT NULL),
accounts AS (
    SELECT DISTINCT record.exportObservation.legacyUserAccountId AS account FROM ex
    WHERE record.exportObservation.legacyUserAccountId IS NOT NULL
), maps AS (
    SELECT record.userLegacyMapping.legacyUserId AS legacy_user_id, record.userLegacyMapping.userId AS user_id
    FROM (SELECT DISTINCT * FROM legacy_mappings WHERE record IS NOT NULL) WHERE record.userLegacyMapping IS NOT NULL
), present AS (
    SELECT DISTINCT record.user.userId AS user_id FROM user_records WHERE record IS NOT NULL AND record.user.userId IS NOT NULL
), tombs AS (SELECT messageBrokerKey AS k FROM user_records WHERE record IS NULL),
imports AS (
    SELECT record.migrationState.migrationMetadata.legacyEntityId AS account,
           record.migrationState.importResult.status AS status
    FROM (SELECT DISTINCT * FROM import_states WHERE record IS NOT NULL)
    WHERE record.migrationState.entityType = 'ENTITY_TYPE_COMMERCE'
), current AS (
    SELECT DISTINCT record.subscription.globalSubscriptionId AS gid FROM subscription_records
    WHERE record IS NOT NULL AND record.subscription.globalSubscriptionId IS NOT NULL
      AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
), submaps AS (
    SELECT x.legacyId AS legacy_id, x.globalId AS global_id FROM (
        SELECT unnest(record.subscriptionLegacyMapping.subscriptionIds) AS x
        FROM (SELECT DISTINCT * FROM legacy_mappings WHERE record IS NOT NULL)
        WHERE record.subscriptionLegacyMapping IS NOT NULL)
), reached AS (
    SELECT DISTINCT e.account FROM (
        SELECT record.exportObservation.legacyUserAccountId AS account, unnest(record.exportObservation.subscriptions) AS sub FROM ex
    ) e JOIN submaps m ON m.legacy_id = e.sub.id JOIN current c ON c.gid = m.global_id
), f AS (
    SELECT a.account,
        EXISTS (SELECT 1 FROM maps m WHERE m.legacy_user_id = a.account) AS is_mapped,
        EXISTS (SELECT 1 FROM maps m JOIN present p ON p.user_id = m.user_id WHERE m.legacy_user_id = a.account) AS is_good,
        EXISTS (SELECT 1 FROM maps m JOIN tombs t ON t.k = m.user_id WHERE m.legacy_user_id = a.account) AS is_tombstoned,
        EXISTS (SELECT 1 FROM imports i WHERE i.account = a.account) AS is_imported,
        EXISTS (SELECT 1 FROM imports i WHERE i.account = a.account AND i.status IS NOT NULL AND i.status <> 'OK') AS is_failed,
        a.account IN (SELECT account FROM reached) AS in_target
    FROM accounts a
), g AS (
    SELECT 'unmapped_user' AS gap, NOT is_mapped AS hit, in_target FROM f
    UNION ALL SELECT 'unmapped_or_absent_user', NOT is_good, in_target FROM f
    UNION ALL SELECT 'tombstoned_user', is_tombstoned, in_target FROM f
    UNION ALL SELECT 'absent_from_import', is_mapped AND NOT is_imported, in_target FROM f
    UNION ALL SELECT 'failed_import', is_failed, in_target FROM f
)
SELECT gap, count(*) FILTER (WHERE hit) AS account_count, count(*) FILTER (WHERE hit AND in_target) AS in_target_count
FROM g GROUP BY gap

-- Exported legacy subscriptions split into migrated, account missing, and account present but not migrated.
WITH e AS (
    SELECT record.exportObservation.legacyUserAccountId AS account, unnest(record.exportObservation.subscriptions) AS sub
    FROM (SELECT DISTINCT * FROM legacy_exports WHERE record IS NOT NULL)
), maps AS (SELECT DISTINCT * FROM legacy_mappings WHERE record IS NOT NULL),
present AS (
    SELECT DISTINCT record.user.userId AS user_id FROM user_records WHERE record IS NOT NULL AND record.user.userId IS NOT NULL
), good AS (
    SELECT DISTINCT m.record.userLegacyMapping.legacyUserId AS account FROM maps m
    JOIN present p ON p.user_id = m.record.userLegacyMapping.userId
    WHERE m.record.userLegacyMapping IS NOT NULL
), target AS (
    SELECT record.subscription.globalSubscriptionId AS gid, record.subscription.direct AS direct,
           record.subscription.subscribedInSite AS site
    FROM subscription_records
    WHERE record IS NOT NULL AND record.subscription.globalSubscriptionId IS NOT NULL
      AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
    QUALIFY row_number() OVER (PARTITION BY record.subscription.globalSubscriptionId
                               ORDER BY record.subscription.updated DESC NULLS LAST) = 1
), mapped AS (
    SELECT DISTINCT x.legacyId AS legacy_id FROM (
        SELECT unnest(record.subscriptionLegacyMapping.subscriptionIds) AS x FROM maps
        WHERE record.subscriptionLegacyMapping IS NOT NULL
    ) JOIN target t ON t.gid = x.globalId
    WHERE t.direct IS NOT NULL AND t.site = 'LEGACY_SITE'
), ok AS (
    SELECT DISTINCT record.migrationState.migrationMetadata.legacyEntityId AS account
    FROM (SELECT DISTINCT * FROM import_states WHERE record IS NOT NULL)
    WHERE record.migrationState.entityType = 'ENTITY_TYPE_COMMERCE' AND record.migrationState.importResult.status = 'OK'
), f AS (
    SELECT e.account, e.sub.status AS status,
           e.account IN (SELECT account FROM good) AND e.account IS NOT NULL AS is_good,
           e.sub.id IN (SELECT legacy_id FROM mapped) AND e.sub.id IS NOT NULL AS is_mapped,
           e.account IN (SELECT account FROM ok) AND e.account IS NOT NULL AS is_ok
    FROM e
), b AS (
    SELECT 1 AS bucket, * FROM f
    UNION ALL SELECT 2, * FROM f WHERE coalesce(is_good AND is_mapped AND is_ok, false)
    UNION ALL SELECT 3, * FROM f WHERE NOT coalesce(is_good, false)
    UNION ALL SELECT 4, * FROM f WHERE coalesce(is_good, false) AND NOT coalesce(is_good AND is_mapped AND is_ok, false)
), names AS (
    SELECT * FROM (VALUES (1, 'exported'), (2, 'migrated'), (3, 'account_missing'), (4, 'account_ok_not_migrated')) v(bucket, bucket_name)
)
SELECT CAST(n.bucket AS INTEGER) AS bucket, n.bucket_name,
       count(b.bucket) AS total,
       count(b.bucket) FILTER (WHERE upper(b.status) IS DISTINCT FROM 'TERMINATED') AS non_terminated,
       count(b.bucket) FILTER (WHERE upper(b.status) = 'TERMINATED') AS terminated,
       count(DISTINCT b.account) AS distinct_users
FROM names n LEFT JOIN b ON b.bucket = n.bucket
GROUP BY n.bucket, n.bucket_name

-- Exported accounts NOT IN the mapped legacy ids, with SQL's null-aware semantics.
SELECT DISTINCT record.exportObservation.legacyUserAccountId AS legacy_user_account_id
FROM legacy_exports
WHERE record.exportObservation.legacyUserAccountId IS NOT NULL
  AND record.exportObservation.legacyUserAccountId NOT IN (
      SELECT record.userLegacyMapping.legacyUserId FROM legacy_mappings
      WHERE record.userLegacyMapping IS NOT NULL
  )

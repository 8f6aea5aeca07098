-- Original and replacement plans of the legacy realm, by internal-name prefix ignoring case.
SELECT DISTINCT
    record.priceplan.id AS plan_id,
    record.priceplan.internalName AS internal_name,
    record.priceplan.provider AS provider,
    record.priceplan.realm AS realm,
    CASE WHEN lower(record.priceplan.internalName) LIKE 'original %' THEN 'original' ELSE 'replacement' END AS plan_role
FROM price_plans
WHERE record IS NOT NULL
  AND record.priceplan.realm = 'realm_legacy'
  AND (lower(record.priceplan.internalName) LIKE 'original %' OR lower(record.priceplan.internalName) LIKE 'replacement %')

-- Ledger rows of every migrated account (the user ids of the user mappings).
SELECT transaction_id, event_position, event_type, event_id, user_id, provider_reference, billed_amount, currency, created_at
FROM {{ledger}} l
WHERE user_id IN (SELECT record.userLegacyMapping.userId FROM legacy_mappings WHERE record.userLegacyMapping.userId IS NOT NULL)

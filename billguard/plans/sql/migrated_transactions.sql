-- Ledger events of direct (web) checkouts on replacement plans of the legacy realm.
WITH rp AS (
    SELECT DISTINCT record.priceplan.id AS plan_id FROM price_plans
    WHERE record IS NOT NULL AND record.priceplan.realm = 'realm_legacy'
      AND lower(record.priceplan.internalName) LIKE 'replacement %'
)
SELECT transaction_id, event_position, event_type, user_id, subscription_id, plan_id, billed_amount, currency, created_at
FROM {{ledger}} l
WHERE channel = 'Direct' AND plan_id IN (SELECT plan_id FROM rp)

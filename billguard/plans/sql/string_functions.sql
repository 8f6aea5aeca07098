-- Prefix stripping, replacement and case changes on current subscriptions.
WITH s AS (
    SELECT record.subscription AS r FROM subscription_records
    WHERE record IS NOT NULL AND record.subscription.globalSubscriptionId IS NOT NULL
      AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
    QUALIFY row_number() OVER (PARTITION BY record.subscription.globalSubscriptionId
                               ORDER BY record.subscription.updated DESC NULLS LAST) = 1
), plans AS (
    SELECT DISTINCT record.priceplan.id AS plan_id, record.priceplan.period AS period FROM price_plans WHERE record IS NOT NULL
)
SELECT x.subscription_id, s.r.status AS raw_status, replace(s.r.status, 'STATUS_', '') AS status_clean,
       replace(x.plan_market, '_', ' ') AS market_label, upper(s.r.purchaseTerritory) AS territory_upper,
       lower(x.user_email) AS email_lower, replace(p.period, 'PERIOD_', '') AS period_clean
FROM {{subscriptions}} x
JOIN s ON s.r.globalSubscriptionId = x.subscription_id
LEFT JOIN plans p ON p.plan_id = x.plan_id

-- The upserted subscription table ends equal to the newest version of each subscription.
SELECT r.globalSubscriptionId AS subscription_id, r.userId AS user_id, replace(r.status, 'STATUS_', '') AS status,
       CASE WHEN r.direct.paymentProvider IS NOT NULL THEN 'Direct' WHEN r.iap.provider IS NOT NULL THEN 'IAP'
            WHEN r.partner.partnerId IS NOT NULL THEN 'Partner' END AS channel,
       r.pricePlanId AS plan_id, r.nextRenewalDate AS next_renewal_date, r.updated AS record_updated, region
FROM (
    SELECT sourceRegion AS region, record.subscription AS r FROM subscription_records
    WHERE record IS NOT NULL AND record.subscription.globalSubscriptionId IS NOT NULL
      AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
    QUALIFY row_number() OVER (PARTITION BY record.subscription.globalSubscriptionId
                               ORDER BY record.subscription.updated DESC NULLS LAST) = 1
)

-- Distinct flat projections of every live subscription version.
SELECT DISTINCT
    record.subscription.globalSubscriptionId AS subscription_id,
    record.subscription.userId AS user_id,
    record.subscription.status AS status,
    record.subscription.pricePlanId AS price_plan_id,
    record.subscription.startDate AS start_date,
    record.subscription.nextRenewalDate AS next_renewal_date,
    record.subscription.updated AS updated,
    sourceRegion AS region,
    record.subscription.direct.paymentProvider AS direct_payment_provider,
    record.subscription.direct.paymentMethodId AS direct_payment_method_id,
    record.subscription.direct.campaignCode AS direct_campaign_code,
    record.subscription.direct.minimumTermEndDate AS direct_minimum_term_end_date,
    record.subscription.iap.provider AS iap_provider,
    record.subscription.iap.iapSubscriptionId AS iap_subscription_id,
    record.subscription.iap.pauseCode AS iap_pause_code,
    record.subscription.partner.partnerId AS partner_partner_id,
    record.subscription.partner.sku AS partner_sku
FROM subscription_records
WHERE record IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')

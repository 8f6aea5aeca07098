-- The current version of each subscription with channel, cleaned enums, plan and user attributes.
WITH s AS (
    SELECT sourceRegion AS region, record.subscription AS r
    FROM subscription_records
    WHERE record IS NOT NULL AND record.subscription.globalSubscriptionId IS NOT NULL
      AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
    QUALIFY row_number() OVER (PARTITION BY record.subscription.globalSubscriptionId
                               ORDER BY record.subscription.updated DESC NULLS LAST) = 1
), pr AS (
    SELECT * FROM (SELECT unnest(record.product) FROM (SELECT DISTINCT * FROM products WHERE record IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, productType NULLS LAST, tierType NULLS LAST) = 1
), c AS (
    SELECT unnest(record.campaign) FROM (SELECT DISTINCT * FROM campaigns WHERE record IS NOT NULL)
), plan_rows AS (
    SELECT p.record.priceplan.id AS plan_id, p.record.priceplan.marketId AS market,
           CASE WHEN p.record.priceplan.marketId IN ('TG_MARKET_NETHERLANDS', 'TG_MARKET_POLAND', 'TG_MARKET_FRANCE',
                                                     'TG_MARKET_BELGIUM') THEN 'WAVE 2' END AS launch_wave,
           pr.name AS product_name, pr.productType AS product_type, p.record.priceplan.type AS plan_type,
           p.record.priceplan.period AS period, p.record.priceplan.numberOfPeriodsBetweenPayments AS n_periods,
           coalesce(p.record.priceplan.price, 0) AS price, coalesce(p.record.priceplan.currencyDecimalPoints, 0) AS decimals,
           p.record.priceplan.currency AS currency, p.record.priceplan.provider AS provider,
           c.name AS campaign_name, c.type AS campaign_type, c.campaignCodeSummary.code AS campaign_code
    FROM (SELECT DISTINCT * FROM price_plans WHERE record IS NOT NULL) p
    LEFT JOIN pr ON pr.id = p.record.priceplan.productId
    LEFT JOIN c ON c.pricePlanId = p.record.priceplan.id
), plans AS (
    SELECT * FROM plan_rows WHERE plan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY campaign_name NULLS LAST, campaign_type NULLS LAST,
                               campaign_code NULLS LAST, product_name NULLS LAST, market NULLS LAST, price NULLS LAST) = 1
), users AS (
    SELECT DISTINCT record.user.userId AS user_id, record.user.email AS email, record.user.testUser AS test_user,
                    sourceRegion AS region
    FROM user_records
    WHERE record IS NOT NULL AND record.user.userId IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
), user_one AS (
    SELECT * FROM users
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY email NULLS LAST, test_user NULLS LAST, region NULLS LAST) = 1
)
SELECT
    r.globalSubscriptionId AS subscription_id,
    r.userId AS user_id,
    r.baseSubscriptionId AS base_subscription_id,
    r.previousSubscriptionGlobalId AS previous_subscription_id,
    s.region,
    r.realm,
    replace(r.status, 'STATUS_', '') AS status,
    CASE WHEN r.direct.paymentProvider IS NOT NULL THEN 'Direct' WHEN r.iap.provider IS NOT NULL THEN 'IAP'
         WHEN r.partner.partnerId IS NOT NULL THEN 'Partner' END AS channel,
    CASE WHEN p.plan_id IS NULL THEN 'WEB' ELSE coalesce(p.provider, 'WEB') END AS provider_name,
    r.subscribedInSite AS subscribed_in_site,
    p.plan_id,
    replace(p.market, 'TG_MARKET_', '') AS plan_market,
    p.launch_wave,
    replace(p.product_type, 'PRODUCT_TYPE_', '') AS product_type,
    p.product_name,
    replace(p.plan_type, 'TYPE_', '') AS plan_type,
    replace(p.period, 'PERIOD_', '') AS payment_period,
    p.n_periods AS number_of_periods_between_payments,
    p.price / power(10, p.decimals) AS plan_price,
    p.currency AS plan_currency,
    p.campaign_name,
    coalesce(r.direct.campaignCode, r.iap.campaignCode) AS campaign_code,
    coalesce(r.direct.campaignId, r.iap.campaignId) AS campaign_id,
    coalesce(r.direct.verifiedHomeTerritory.code, r.iap.verifiedHomeTerritory.code) AS home_territory_code,
    r.startDate AS start_date,
    r.nextRenewalDate AS next_renewal_date,
    r.nextRetryDate AS next_retry_date,
    r.endDate AS end_date,
    r.cancellationDate AS cancellation_date,
    r.terminationDate AS termination_date,
    r.terminationCode AS termination_code,
    r.direct.paymentMethodId AS direct_payment_method_id,
    r.created AS record_created,
    r.updated AS record_updated,
    u.email AS user_email,
    u.test_user
FROM s
LEFT JOIN plans p ON p.plan_id = r.pricePlanId
LEFT JOIN user_one u ON u.user_id = r.userId

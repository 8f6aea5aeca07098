-- Each distinct live price plan with its product and each of its campaigns (fan-out kept).
WITH p AS (SELECT DISTINCT * FROM price_plans WHERE record IS NOT NULL),
pr AS (
    SELECT * FROM (SELECT unnest(record.product) FROM (SELECT DISTINCT * FROM products WHERE record IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, productType NULLS LAST, tierType NULLS LAST) = 1
),
c AS (SELECT unnest(record.campaign) FROM (SELECT DISTINCT * FROM campaigns WHERE record IS NOT NULL))
SELECT
    p.record.priceplan.id AS plan_id,
    p.record.priceplan.realm AS realm,
    p.record.priceplan.marketId AS market,
    CASE WHEN p.record.priceplan.marketId IN ('TG_MARKET_NETHERLANDS', 'TG_MARKET_POLAND', 'TG_MARKET_FRANCE',
                                              'TG_MARKET_BELGIUM') THEN 'WAVE 2' END AS launch_wave,
    p.record.priceplan.productId AS product_id,
    pr.name AS product_name,
    pr.productType AS product_type,
    pr.tierType AS tier_type,
    pr.addOnIds AS add_on_ids,
    p.record.priceplan.type AS plan_type,
    p.record.priceplan.period AS period,
    p.record.priceplan.numberOfPeriodsBetweenPayments AS number_of_periods_between_payments,
    coalesce(p.record.priceplan.price, 0) AS price,
    coalesce(p.record.priceplan.currencyDecimalPoints, 0) AS currency_decimal_points,
    coalesce(p.record.priceplan.price, 0) / power(10, coalesce(p.record.priceplan.currencyDecimalPoints, 0)) AS plan_price,
    p.record.priceplan.currency AS currency,
    p.record.priceplan.provider AS provider,
    p.record.priceplan.internalName AS internal_name,
    c.name AS campaign_name,
    c.type AS campaign_type,
    c.campaignCodeSummary.code AS campaign_code
FROM p
LEFT JOIN pr ON pr.id = p.record.priceplan.productId
LEFT JOIN c ON c.pricePlanId = p.record.priceplan.id

-- Commercial region of each plan row's market, with the first add-on, main and bundle member ids.
WITH p AS (SELECT DISTINCT * FROM price_plans WHERE record IS NOT NULL),
pr AS (
    SELECT * FROM (SELECT unnest(record.product) FROM (SELECT DISTINCT * FROM products WHERE record IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, productType NULLS LAST, tierType NULLS LAST) = 1
),
c AS (SELECT unnest(record.campaign) FROM (SELECT DISTINCT * FROM campaigns WHERE record IS NOT NULL))
SELECT
    p.record.priceplan.id AS plan_id,
    p.record.priceplan.marketId AS market,
    CASE WHEN p.record.priceplan.marketId = 'TG_MARKET_UNITED_STATES' THEN 'AMER'
         WHEN p.record.priceplan.marketId IN (
             'TG_MARKET_BOLIVIA', 'TG_MARKET_PARAGUAY', 'TG_MARKET_COSTA_RICA', 'TG_MARKET_CHILE', 'TG_MARKET_DOMINICA',
             'TG_MARKET_GUATEMALA', 'TG_MARKET_BARBADOS', 'TG_MARKET_ECUADOR', 'TG_MARKET_MEXICO',
             'TG_MARKET_TURKS_AND_CAICOS', 'TG_MARKET_DOMINICAN_REPUBLIC', 'TG_MARKET_COLOMBIA',
             'TG_MARKET_ST_KITTS_AND_NEVIS', 'TG_MARKET_BELIZE', 'TG_MARKET_EL_SALVADOR', 'TG_MARKET_HAITI',
             'TG_MARKET_GRENADA', 'TG_MARKET_PANAMA', 'TG_MARKET_BRITISH_VIRGIN_ISLANDS', 'TG_MARKET_JAMAICA',
             'TG_MARKET_NICARAGUA', 'TG_MARKET_BAHAMAS', 'TG_MARKET_ARGENTINA', 'TG_MARKET_BRAZIL',
             'TG_MARKET_TRINIDAD_AND_TOBAGO', 'TG_MARKET_ST_VINCENT_AND_GRENADINES', 'TG_MARKET_CURACAO',
             'TG_MARKET_PERU', 'TG_MARKET_URUGUAY', 'TG_MARKET_ST_LUCIA', 'TG_MARKET_ARUBA', 'TG_MARKET_VENEZUELA',
             'TG_MARKET_GUYANA', 'TG_MARKET_HONDURAS', 'TG_MARKET_ANTIGUA_AND_BARBUDA', 'TG_MARKET_CAYMAN_ISLANDS',
             'TG_MARKET_SURINAME', 'TG_MARKET_ANGUILLA', 'TG_MARKET_MONTSERRAT') THEN 'LATAM'
         ELSE 'EMEA' END AS region,
    pr.name AS product_name,
    pr.addOnIds[1] AS first_add_on_id,
    pr.mainProductIds[1] AS first_main_product_id,
    pr.bundlingMemberIds[1] AS first_bundle_member_id
FROM p
LEFT JOIN pr ON pr.id = p.record.priceplan.productId
LEFT JOIN c ON c.pricePlanId = p.record.priceplan.id

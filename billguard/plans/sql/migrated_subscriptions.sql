-- Live subscriptions on replacement plans of the legacy realm, with the raw plan price divided by 100.
WITH rp AS (
    SELECT record.priceplan.id AS plan_id, min(record.priceplan.internalName) AS internal_name,
           min(record.priceplan.price) AS raw_price
    FROM (SELECT DISTINCT * FROM price_plans WHERE record IS NOT NULL)
    WHERE record.priceplan.realm = 'realm_legacy' AND lower(record.priceplan.internalName) LIKE 'replacement %'
    GROUP BY 1
)
SELECT s.subscription_id, s.user_id, s.status, s.channel, s.plan_id, rp.internal_name,
       CAST(rp.raw_price AS DOUBLE) / 100 AS price_major, s.start_date
FROM {{subscriptions}} s JOIN rp ON rp.plan_id = s.plan_id
WHERE s.status IN ('ACTIVE', 'CANCELED')

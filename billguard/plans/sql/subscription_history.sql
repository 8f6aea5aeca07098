WITH versions AS (
    SELECT DISTINCT s.globalSubscriptionId AS subscription_id, replace(s.status, 'STATUS_', '') AS status,
           CASE WHEN s.direct.paymentProvider IS NOT NULL THEN 'Direct' WHEN s.iap.provider IS NOT NULL THEN 'IAP'
                WHEN s.partner.partnerId IS NOT NULL THEN 'Partner' END AS channel,
           s.pricePlanId AS plan_id, s.nextRenewalDate AS next_renewal_date, s.updated AS valid_from
    FROM (SELECT record.subscription AS s FROM subscription_records WHERE record IS NOT NULL) WHERE s.globalSubscriptionId IS NOT NULL
), marked AS (
    SELECT *, row(status, channel, plan_id, next_renewal_date) IS DISTINCT FROM lag(row(status, channel, plan_id, next_renewal_date)) OVER w AS changed
    FROM versions WINDOW w AS (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, plan_id NULLS FIRST, next_renewal_date NULLS FIRST)
)
SELECT subscription_id, CAST(row_number() OVER w AS INTEGER) AS version_number, status, channel, plan_id, next_renewal_date, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM marked WHERE changed
WINDOW w AS (PARTITION BY subscription_id ORDER BY valid_from NULLS FIRST, status NULLS FIRST, channel NULLS FIRST, plan_id NULLS FIRST, next_renewal_date NULLS FIRST)

-- Direct renewals of January 2025 whose payment method is missing, unusable or expires before them.
SELECT s.subscription_id, s.user_id, s.region, s.next_renewal_date, s.plan_price, s.plan_currency,
       s.direct_payment_method_id AS payment_method_id,
       CASE WHEN m.payment_method_id IS NULL THEN 'NO_METHOD'
            WHEN m.status NOT IN ('VALID', 'PENDING', 'CREATED') THEN 'UNUSABLE'
            ELSE 'CARD_EXPIRES' END AS reason
FROM {{subscriptions}} s LEFT JOIN {{methods}} m ON m.payment_method_id = s.direct_payment_method_id
WHERE s.channel = 'Direct' AND s.status = 'ACTIVE' AND s.plan_price > 0
  AND s.next_renewal_date >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND s.next_renewal_date < TIMESTAMPTZ '2025-01-31 00:00:00+00'
  AND (m.payment_method_id IS NULL OR m.status NOT IN ('VALID', 'PENDING', 'CREATED')
       OR m.card_expiry < strftime(s.next_renewal_date AT TIME ZONE 'UTC', '%Y-%m'))

-- Live paid direct subscriptions renewing before 18 days ahead of 2025-01-01 midnight UTC (strict).
SELECT subscription_id, user_id, region, status, product_name, plan_id, plan_price, plan_currency,
       next_renewal_date, next_retry_date, last_charge_result, last_charge_date, last_charge_reason
FROM {{active}} a
WHERE channel = 'Direct' AND plan_price > 0 AND next_renewal_date < TIMESTAMPTZ '2024-12-14 00:00:00+00'

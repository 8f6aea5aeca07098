-- Every current subscription with its last non-zero charge attempt, that charge's result, reason, amount and period.
WITH s AS (SELECT * FROM {{subscriptions}} x),
c AS (
    SELECT * FROM {{charge_events}} e
    WHERE subscription_id IS NOT NULL AND event_type IN ('SUCCESSFUL', 'PENDING', 'FAILED', 'RETRYING', 'CREATED')
      AND amount_minor IS NOT NULL AND amount_minor <> 0
    QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY created_at DESC NULLS LAST, occurred_at DESC NULLS LAST,
                               event_position DESC NULLS LAST, event_id DESC NULLS LAST, transaction_id DESC NULLS LAST) = 1
)
SELECT
    s.subscription_id, s.user_id, s.region, s.status, s.channel, s.product_type, s.product_name, s.plan_id,
    s.plan_price, s.plan_currency, s.payment_period, s.number_of_periods_between_payments, s.launch_wave,
    s.subscribed_in_site, s.base_subscription_id, s.previous_subscription_id, s.start_date, s.next_renewal_date,
    s.next_retry_date, s.termination_code,
    c.created_at AS last_charge_date,
    c.event_type AS last_charge_result,
    c.reason AS last_charge_reason,
    CAST(c.amount_minor AS DOUBLE) / CASE WHEN c.currency IN ('CLP', 'PYG') THEN 1 ELSE 100 END AS last_charge_amount,
    coalesce(c.item_start, c.created_at) AS period_start,
    coalesce(c.item_end, CASE s.payment_period
        WHEN 'MONTH' THEN timezone('UTC', CAST(CAST(timezone('UTC', c.created_at) AS DATE) + to_months(s.number_of_periods_between_payments) AS TIMESTAMP))
        WHEN 'YEAR' THEN timezone('UTC', CAST(CAST(timezone('UTC', c.created_at) AS DATE) + INTERVAL 12 MONTH AS TIMESTAMP))
        WHEN 'DAY' THEN timezone('UTC', CAST(CAST(timezone('UTC', c.created_at) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))
        WHEN 'WEEK' THEN timezone('UTC', CAST(CAST(timezone('UTC', c.created_at) AS DATE) + INTERVAL 7 DAY AS TIMESTAMP)) END) AS period_end
FROM s LEFT JOIN c ON c.subscription_id = s.subscription_id

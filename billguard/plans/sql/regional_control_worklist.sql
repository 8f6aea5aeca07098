-- Billing findings per region, each region under its own rules.
WITH live AS (SELECT * FROM {{active}} WHERE channel = 'Direct'),
ledger AS (SELECT * FROM {{ledger}}),
refunded AS (SELECT original_transaction_id FROM {{q:refund_totals}} WHERE total_refunded <> 0),
findings AS (
    SELECT region, 'unbilled_subscriptions' AS control, subscription_id AS subject_id, user_id FROM live
    WHERE plan_price > 0 AND CASE region
        WHEN 'AMER' THEN next_renewal_date < TIMESTAMPTZ '2024-12-14 00:00:00+00'
        WHEN 'LATAM' THEN next_renewal_date < TIMESTAMPTZ '2024-12-16 00:00:00+00' AND next_retry_date IS NULL
        WHEN 'EMEA' THEN next_renewal_date <= TIMESTAMPTZ '2024-12-16 00:00:00+00' AND launch_wave IS NOT NULL END
    UNION ALL
    SELECT l.region, 'renewal_date_check', subscription_id, l.user_id
    FROM live l JOIN {{q:renewal_date_check}} r USING (subscription_id)
    WHERE l.region IN ('AMER', 'LATAM') OR (l.region = 'EMEA' AND launch_wave IS NULL)
    UNION ALL
    SELECT region, 'overbilled_charges', transaction_id, user_id FROM ledger
    WHERE event_type IN ('SUCCESSFUL', 'FAILED', 'RETRYING') AND plan_matched
      AND (transaction_id IS NULL OR transaction_id NOT IN (SELECT original_transaction_id FROM refunded))
      AND CASE region
        WHEN 'AMER' THEN revenue_amount > plan_price AND created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
        WHEN 'LATAM' THEN billed_amount > plan_price AND occurred_at >= TIMESTAMPTZ '2024-03-21 00:00:00+00'
        WHEN 'EMEA' THEN billed_amount > plan_price AND created_at >=
            CASE WHEN launch_wave IS NULL THEN TIMESTAMPTZ '2024-05-20 23:00:00+00' ELSE TIMESTAMPTZ '2024-06-11 00:00:00+00' END END
)
SELECT region, control, subject_id, min(user_id) AS user_id FROM findings GROUP BY ALL

WITH rates AS (
    SELECT target, rate_date, rate FROM {{q:load_fx_rates}} WHERE base = 'USD' AND rate > 0
), sold AS (
    SELECT region, currency, plan_matched, revenue_amount, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM {{ledger}} WHERE event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK')
), rated AS (
    SELECT sold.*, CASE WHEN NOT plan_matched OR day IS NULL THEN NULL WHEN currency = 'USD' THEN 1 ELSE rate END AS rate
    FROM sold ASOF LEFT JOIN rates ON sold.currency = rates.target AND sold.day >= rates.rate_date
)
SELECT strftime(day, '%Y-%m') AS month, region, currency, round(coalesce(sum(revenue_amount / rate), 0), 6) AS converted_revenue,
       count(rate) AS converted_count, count(*) - count(rate) AS unconverted_count
FROM rated GROUP BY ALL

-- Every customer's recurring revenue at every month's end, compared with the month before.
WITH paid AS (
    SELECT coalesce('u' || user_id, 's' || subscription_id) AS customer, plan_currency, start_date, termination_date,
           plan_price / CASE payment_period WHEN 'MONTH' THEN coalesce(nullif(number_of_periods_between_payments, 0), 1)
                                            WHEN 'YEAR' THEN 12.0 WHEN 'WEEK' THEN 12.0 / 52 ELSE 12.0 / 365 END AS value
    FROM {{subscriptions}}
    WHERE start_date IS NOT NULL AND plan_price > 0 AND payment_period IN ('MONTH', 'YEAR', 'WEEK', 'DAY')
      AND plan_type IS DISTINCT FROM 'ONE_OFF'
), months AS (
    SELECT CAST(m AS DATE) AS month, (m + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS month_end
    FROM (SELECT unnest(generate_series(
        (SELECT date_trunc('month', min(start_date AT TIME ZONE 'UTC')) FROM paid), TIMESTAMP '2024-12-01', INTERVAL 1 MONTH)) AS m)
), totals AS (
    SELECT customer, plan_currency, month,
           coalesce(sum(value) FILTER (start_date < month_end AND (termination_date IS NULL OR termination_date >= month_end)), 0) AS total
    FROM paid CROSS JOIN months GROUP BY ALL
), compared AS (
    SELECT *, coalesce(lag(total) OVER w, 0) AS before,
           coalesce(max(total) OVER (PARTITION BY customer, plan_currency ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS peak
    FROM totals WINDOW w AS (PARTITION BY customer, plan_currency ORDER BY month)
)
SELECT strftime(month, '%Y-%m') AS month, plan_currency,
       CASE WHEN total = 0 THEN 'CHURN' WHEN before = 0 AND peak > 0 THEN 'RETURNING' WHEN before = 0 THEN 'NEW'
            WHEN total > before THEN 'EXPANSION' ELSE 'CONTRACTION' END AS movement,
       count(*) AS customer_count, round(sum(total - before), 6) AS mrr_change
FROM compared WHERE abs(total - before) >= 0.005 GROUP BY ALL

-- Every customer beside every month end up to January 2025: still subscribed, and revenue in US dollars so far.
WITH subs AS (
    SELECT user_id, start_date AT TIME ZONE 'UTC' AS start_at, termination_date AT TIME ZONE 'UTC' AS end_at
    FROM {{subscriptions}} WHERE user_id IS NOT NULL AND start_date IS NOT NULL
), customers AS (
    SELECT user_id, date_trunc('month', min(start_at)) AS cohort FROM subs GROUP BY user_id
), months AS (
    SELECT cohort, unnest(range(0, 1200)) AS month_number, count(*) AS customer_count FROM customers GROUP BY cohort
), ends AS (
    SELECT *, cohort + to_months(CAST(month_number + 1 AS INTEGER)) AS month_end FROM months
    WHERE cohort + to_months(CAST(month_number + 1 AS INTEGER)) <= TIMESTAMP '2025-01-01'
), active AS (
    SELECT e.cohort, e.month_number, count(DISTINCT s.user_id) AS n
    FROM ends e JOIN customers c USING (cohort) JOIN subs s ON s.user_id = c.user_id
    WHERE s.start_at < e.month_end AND (s.end_at IS NULL OR s.end_at >= e.month_end) GROUP BY ALL
), rates AS (
    SELECT target, rate_date, rate FROM {{q:load_fx_rates}} WHERE base = 'USD' AND rate > 0
), sold AS (
    SELECT c.cohort, l.currency, l.plan_matched, l.revenue_amount, l.occurred_at AT TIME ZONE 'UTC' AS sold_at,
           CAST(l.occurred_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM {{ledger}} l JOIN customers c USING (user_id)
    WHERE l.event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK') AND l.occurred_at IS NOT NULL
), rated AS (
    SELECT sold.*, CASE WHEN NOT plan_matched THEN NULL WHEN currency = 'USD' THEN 1 ELSE rate END AS rate
    FROM sold ASOF LEFT JOIN rates ON sold.currency = rates.target AND sold.day >= rates.rate_date
), revenue AS (
    SELECT e.cohort, e.month_number, sum(r.revenue_amount / r.rate) AS total, count(*) - count(r.rate) AS unconverted
    FROM ends e JOIN rated r ON r.cohort = e.cohort AND r.sold_at < e.month_end GROUP BY ALL
)
SELECT strftime(e.cohort, '%Y-%m') AS cohort_month, CAST(e.month_number AS INTEGER) AS month_number, e.customer_count,
       coalesce(a.n, 0) AS active_customers, round(coalesce(r.total, 0), 6) AS revenue_to_date,
       coalesce(r.unconverted, 0) AS unconverted_count
FROM ends e LEFT JOIN active a USING (cohort, month_number) LEFT JOIN revenue r USING (cohort, month_number)

-- Every paid invoice spread day by day over its service period, then added up by month.
WITH paid AS (
    SELECT row_number() OVER () AS n, plan_market, product_name, currency, revenue_amount AS revenue,
           CAST(invoice_start AT TIME ZONE 'UTC' AS DATE) AS s, CAST(invoice_end AT TIME ZONE 'UTC' AS DATE) AS e
    FROM {{ledger}} WHERE event_type = 'SUCCESSFUL'
), spans AS (
    SELECT * REPLACE (CASE WHEN e > s THEN e ELSE s + 1 END AS e) FROM paid
), days AS (
    SELECT *, unnest(CASE WHEN s IS NULL THEN [CAST(NULL AS DATE)]
                          ELSE list_transform(range(0, e - s), lambda i: s + CAST(i AS INTEGER)) END) AS d
    FROM spans
), parts AS (
    SELECT n, plan_market, product_name, currency, revenue, strftime(s, '%Y-%m') AS billed, strftime(d, '%Y-%m') AS month,
           count(*) AS earned, coalesce(any_value(e - s), 1) AS days
    FROM days GROUP BY ALL
), later AS (
    SELECT *, days - sum(earned) OVER (PARTITION BY n ORDER BY month) AS open FROM parts
)
SELECT month, plan_market, product_name, currency,
       round(sum(CASE WHEN month IS NOT DISTINCT FROM billed THEN revenue ELSE 0 END), 6) AS billed_revenue,
       round(sum(revenue * earned / days), 6) AS recognized_revenue,
       round(sum(revenue * open / days), 6) AS deferred_revenue
FROM later GROUP BY ALL

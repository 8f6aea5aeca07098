-- Totals of successful invoices starting on or after 2024-03-01 UTC.
SELECT region, plan_market, product_name, plan_price, currency, count(*) AS quantity,
       CAST(round(sum(CAST(billed_amount AS DECIMAL(38, 2))), 2) AS DOUBLE) AS charged_amount,
       CAST(round(sum(CAST(tax_amount AS DECIMAL(38, 2))), 2) AS DOUBLE) AS tax_amount,
       CAST(round(sum(CAST(revenue_amount AS DECIMAL(38, 2))), 2) AS DOUBLE) AS revenue_amount
FROM {{ledger}} l
WHERE event_type = 'SUCCESSFUL' AND invoice_start >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
GROUP BY ALL

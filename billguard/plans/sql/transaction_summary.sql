-- Monthly quantity and money totals of successful, refunded and charged-back events.
SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS month, region, plan_market, product_name, currency, event_type,
       count(*) AS quantity,
       CAST(round(sum(CAST(billed_amount AS DECIMAL(38, 2))), 2) AS DOUBLE) AS charged_amount,
       CAST(round(sum(CAST(tax_amount AS DECIMAL(38, 2))), 2) AS DOUBLE) AS tax_amount,
       CAST(round(sum(CAST(revenue_amount AS DECIMAL(38, 2))), 2) AS DOUBLE) AS revenue_amount
FROM {{ledger}} l
WHERE created_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK')
GROUP BY ALL

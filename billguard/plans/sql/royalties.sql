-- June 2024 royalty lines: charges, refunds and chargebacks of invoices starting that month (UTC).
SELECT CAST(timezone('UTC', invoice_start) AS DATE) AS invoice_start_date,
       CAST(timezone('UTC', invoice_end) AS DATE) AS invoice_end_date,
       plan_market, product_name, payment_provider, plan_price,
       CASE event_type WHEN 'SUCCESSFUL' THEN 'CHARGE' WHEN 'REFUNDED' THEN 'REFUND' ELSE 'CHARGEBACK' END AS line_type,
       count(*) AS quantity,
       CAST(round(sum(CAST(revenue_amount AS DECIMAL(38, 2))), 2) AS DOUBLE) AS revenue,
       CAST(round(sum(CAST(tax_amount AS DECIMAL(38, 2))), 2) AS DOUBLE) AS vat,
       CAST(round(sum(CAST(billed_amount AS DECIMAL(38, 2))), 2) AS DOUBLE) AS total
FROM {{ledger}} l
WHERE invoice_start >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AND invoice_start < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  AND event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK')
GROUP BY ALL

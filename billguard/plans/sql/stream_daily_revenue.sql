-- Revenue events of the whole feed per UTC day, region and currency.
SELECT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day, region, currency, count(*) AS event_count,
       CAST(coalesce(sum(amount_minor), 0) AS BIGINT) AS billed_minor, CAST(coalesce(sum(tax_minor), 0) AS BIGINT) AS tax_minor
FROM {{q:payment_events}} WHERE event_type IN ('SUCCESSFUL', 'REFUNDED', 'CHARGEBACK') GROUP BY ALL

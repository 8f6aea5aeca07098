-- Fallback chains and type conversions on the header fields of each distinct live transaction record.
SELECT
    t.id AS transaction_id,
    coalesce(t.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.simpleAmount.minorAmount, 0) AS amount_minor,
    coalesce(t.amountDetails.amountWithTax.taxMinorAmount, 0) AS tax_minor,
    coalesce(t.amountDetails.currencyCode, 'UNKNOWN') AS currency,
    CAST(timezone('UTC', t.created) AS DATE) AS created_date,
    CAST(t.amountDetails.amountWithTax.taxRateMinorUnits AS DOUBLE) / 10000 AS tax_rate,
    coalesce(t.installmentDetails.numberOfInstallments, 1) AS installments,
    t.legacyExportingSource IS NOT NULL AS is_legacy
FROM (SELECT DISTINCT record.transaction AS t FROM payment_transactions WHERE record IS NOT NULL)

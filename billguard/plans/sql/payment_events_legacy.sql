-- Payment events under the archived rules, deduplicated on the output row.
WITH txn AS (
    SELECT DISTINCT * FROM payment_transactions
    WHERE record IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
), ev AS (
    SELECT record.transaction AS t,
           CASE WHEN r.i IS NULL THEN NULL ELSE record.transaction.stateTransitions[r.i + 1] END AS st
    FROM txn
    LEFT JOIN LATERAL (
        SELECT range AS i FROM range(0, coalesce(len(txn.record.transaction.stateTransitions), 0))
    ) r ON TRUE
), typed AS (
    SELECT *, CASE
        WHEN st.pending.providerPaymentReference IS NOT NULL THEN 'PENDING'
        WHEN st.successful.providerPaymentReference IS NOT NULL THEN 'SUCCESSFUL'
        WHEN st.canceled.reason IS NOT NULL THEN 'CANCELLED'
        WHEN st.failed.providerPaymentReference IS NOT NULL OR st.failed.reason IS NOT NULL THEN 'FAILED'
        WHEN st.retrying.nextRetry IS NOT NULL OR st.retrying.reason IS NOT NULL THEN 'RETRYING'
        WHEN st.refunding.source IS NOT NULL THEN 'REFUNDING'
        WHEN st.refunded.providerRefundReference IS NOT NULL THEN 'REFUNDED'
        WHEN st.refundFailed.reason IS NOT NULL THEN 'REFUND FAILED'
        WHEN st.chargeback.providerChargebackReference IS NOT NULL THEN 'CHARGEBACK'
        WHEN st.timedOut.emptyObject IS NOT NULL THEN 'TIMED OUT'
        WHEN st.revoked.reason IS NOT NULL THEN 'REVOKED'
        WHEN st.chargebackRejected.providerChargebackReference IS NOT NULL THEN 'CHARGEBACK REJECTED'
        WHEN st.corrected.providerPaymentReference IS NOT NULL OR st.corrected.providerRefundReference IS NOT NULL THEN 'CORRECTED'
        ELSE 'UNKNOWN' END AS event_type
    FROM ev
)
SELECT DISTINCT
    t.id AS transaction_id,
    event_type,
    CASE WHEN st.refunded.providerRefundReference IS NOT NULL THEN st.refunded.refundReference
                    WHEN st.chargeback.providerChargebackReference IS NOT NULL THEN st.chargeback.providerChargebackReference ELSE t.id END AS event_id,
    t.userId AS user_id,
    CAST(timezone('UTC', st.occurred) AS DATE) AS occurred_date,
    CAST(timezone('UTC', t.created) AS DATE) AS created_date,
    CASE event_type
        WHEN 'REFUNDED' THEN -coalesce(st.refunded.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.amountWithTax.minorAmountInclTax)
        WHEN 'CHARGEBACK' THEN -coalesce(st.chargeback.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.amountWithTax.minorAmountInclTax)
        WHEN 'REFUNDING' THEN coalesce(st.refunding.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.amountWithTax.minorAmountInclTax)
        ELSE coalesce(t.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.simpleAmount.minorAmount)
    END AS charged_minor,
    CASE event_type
        WHEN 'REFUNDING' THEN coalesce(st.refunding.amountDetails.currencyCode, t.amountDetails.currencyCode)
        WHEN 'REFUNDED' THEN coalesce(st.refunded.amountDetails.currencyCode, t.amountDetails.currencyCode)
        WHEN 'CHARGEBACK' THEN coalesce(st.chargeback.amountDetails.currencyCode, t.amountDetails.currencyCode)
        ELSE t.amountDetails.currencyCode
    END AS currency,
    CASE event_type
        WHEN 'REFUNDING' THEN coalesce(st.refunding.amountDetails.amountWithTax.taxationCountryCode, t.amountDetails.amountWithTax.taxationCountryCode)
        WHEN 'REFUNDED' THEN coalesce(st.refunded.amountDetails.amountWithTax.taxationCountryCode, t.amountDetails.amountWithTax.taxationCountryCode)
        WHEN 'CHARGEBACK' THEN st.chargeback.amountDetails.amountWithTax.taxationCountryCode
        ELSE t.amountDetails.amountWithTax.taxationCountryCode
    END AS tax_country,
    CASE event_type
        WHEN 'REFUNDING' THEN coalesce(st.refunding.amountDetails.amountWithTax.taxRateMinorUnits / 100.0, t.amountDetails.amountWithTax.taxRateMinorUnits / 100.0)
        WHEN 'REFUNDED' THEN coalesce(st.refunded.amountDetails.amountWithTax.taxRateMinorUnits / 100.0, t.amountDetails.amountWithTax.taxRateMinorUnits / 100.0)
        WHEN 'CHARGEBACK' THEN coalesce(st.chargeback.amountDetails.amountWithTax.taxRateMinorUnits / 10000.0, t.amountDetails.amountWithTax.taxRateMinorUnits / 100.0)
        ELSE t.amountDetails.amountWithTax.taxRateMinorUnits / 100.0
    END AS tax_rate
FROM typed

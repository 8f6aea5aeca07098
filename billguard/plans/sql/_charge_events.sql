-- Building block: payment events with the fields the last-charge rule reads.
WITH txn AS (
    SELECT DISTINCT * FROM payment_transactions
    WHERE record IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
), ev AS (
    SELECT record.transaction AS t, r.i AS pos,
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
        ELSE 'CREATED' END AS event_type
    FROM ev
)
SELECT
    t.id AS transaction_id,
    pos AS event_position,
    event_type,
    CASE WHEN st.refunded.providerRefundReference IS NOT NULL THEN st.refunded.refundReference
                    WHEN st.chargeback.providerChargebackReference IS NOT NULL THEN st.chargeback.providerChargebackReference ELSE t.id END AS event_id,
    st.occurred AS occurred_at,
    t.created AS created_at,
    t.source.reference AS subscription_id,
    coalesce(t.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.simpleAmount.minorAmount) AS amount_minor,
    t.amountDetails.currencyCode AS currency,
    t.items[1].subscriptionDetails.servicePeriod.startDate AS item_start,
    t.items[1].subscriptionDetails.servicePeriod.endDate AS item_end,
    coalesce(st.canceled.reason, st.failed.reason, st.retrying.reason, st.refundFailed.reason, st.revoked.reason,
             st.chargebackRejected.reason,
             CASE WHEN st.timedOut.emptyObject THEN 'true' WHEN NOT st.timedOut.emptyObject THEN 'false' END) AS reason
FROM typed

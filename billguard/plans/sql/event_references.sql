-- Provider reference, state reason and refund source of each payment event.
WITH txn AS (
    SELECT DISTINCT * FROM payment_transactions
    WHERE record IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
), ev AS (
    SELECT record.transaction.id AS transaction_id, r.i AS pos,
           CASE WHEN r.i IS NULL THEN NULL ELSE record.transaction.stateTransitions[r.i + 1] END AS st
    FROM txn
    LEFT JOIN LATERAL (
        SELECT range AS i FROM range(0, coalesce(len(txn.record.transaction.stateTransitions), 0))
    ) r ON TRUE
)
SELECT
    transaction_id,
    CAST(pos AS INTEGER) AS event_position,
    coalesce(st.pending.providerPaymentReference, st.successful.providerPaymentReference,
             st.failed.providerPaymentReference, st.refunding.providerRefundReference,
             st.refunded.providerRefundReference, st.chargeback.providerChargebackReference,
             st.chargebackRejected.providerChargebackReference, st.corrected.providerPaymentReference,
             st.corrected.providerRefundReference) AS provider_reference,
    coalesce(st.canceled.reason, st.failed.reason, st.retrying.reason, st.refundFailed.reason, st.revoked.reason,
             st.chargebackRejected.reason,
             CASE WHEN st.timedOut.emptyObject THEN 'true' WHEN NOT st.timedOut.emptyObject THEN 'false' END) AS reason,
    CASE WHEN st.refunding.providerRefundReference IS NOT NULL THEN st.refunding.source
         WHEN st.refunded.providerRefundReference IS NOT NULL THEN st.refunded.source END AS refund_source
FROM ev

-- The payment-event ledger: each event with its current subscription (and plan) and payment method.
WITH txn AS (
    SELECT DISTINCT * FROM payment_transactions
    WHERE record IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
), ev AS (
    SELECT record.transaction AS t, sourceRegion AS region, r.i AS pos,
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
), events AS (
    SELECT
        t.id AS transaction_id,
        CAST(pos AS INTEGER) AS event_position,
        event_type,
        CASE WHEN st.refunded.providerRefundReference IS NOT NULL THEN st.refunded.refundReference
                        WHEN st.chargeback.providerChargebackReference IS NOT NULL THEN st.chargeback.providerChargebackReference ELSE t.id END AS event_id,
        CASE WHEN st.refunding.providerRefundReference IS NOT NULL
               OR st.refunded.providerRefundReference IS NOT NULL
               OR st.chargeback.providerChargebackReference IS NOT NULL THEN t.id END AS original_transaction_id,
        st.occurred AS occurred_at,
        t.created AS created_at,
        t.userId AS user_id,
        t.source.reference AS subscription_id,
        t.paymentMethodId AS payment_method_id,
        region,
        CASE
            WHEN st.refunding.source IS NOT NULL THEN -coalesce(st.refunding.amountDetails.amountWithTax.minorAmountInclTax,
                                            t.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.simpleAmount.minorAmount)
            WHEN st.refunded.providerRefundReference IS NOT NULL THEN -coalesce(st.refunded.amountDetails.amountWithTax.minorAmountInclTax,
                                           t.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.simpleAmount.minorAmount)
            WHEN st.chargeback.providerChargebackReference IS NOT NULL THEN -coalesce(st.chargeback.amountDetails.amountWithTax.minorAmountInclTax,
                                             t.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.simpleAmount.minorAmount)
            ELSE coalesce(t.amountDetails.amountWithTax.minorAmountInclTax, t.amountDetails.simpleAmount.minorAmount)
        END AS amount_minor,
        CASE
            WHEN st.refunding.source IS NOT NULL THEN -coalesce(st.refunding.amountDetails.amountWithTax.taxMinorAmount, t.amountDetails.amountWithTax.taxMinorAmount)
            WHEN st.refunded.providerRefundReference IS NOT NULL THEN -coalesce(st.refunded.amountDetails.amountWithTax.taxMinorAmount, t.amountDetails.amountWithTax.taxMinorAmount)
            WHEN st.chargeback.providerChargebackReference IS NOT NULL THEN -coalesce(st.chargeback.amountDetails.amountWithTax.taxMinorAmount, t.amountDetails.amountWithTax.taxMinorAmount)
            ELSE coalesce(t.amountDetails.amountWithTax.taxMinorAmount, 0)
        END AS tax_minor,
        t.amountDetails.currencyCode AS currency,
        t.items[1].subscriptionDetails.servicePeriod.startDate AS item_start,
        t.items[1].subscriptionDetails.servicePeriod.endDate AS item_end,
        replace(t.provider, 'PAYMENT_PROVIDER_', '') AS payment_provider,
        replace(t.type, 'PAYMENT_TRANSACTION_TYPE_', '') AS payment_type,
        coalesce(st.pending.providerPaymentReference, st.successful.providerPaymentReference,
                 st.failed.providerPaymentReference, st.refunding.providerRefundReference,
                 st.refunded.providerRefundReference, st.chargeback.providerChargebackReference,
                 st.chargebackRejected.providerChargebackReference, st.corrected.providerPaymentReference,
                 st.corrected.providerRefundReference) AS provider_reference,
        coalesce(st.canceled.reason, st.failed.reason, st.retrying.reason, st.refundFailed.reason, st.revoked.reason,
                 st.chargebackRejected.reason,
                 CASE WHEN st.timedOut.emptyObject THEN 'true' WHEN NOT st.timedOut.emptyObject THEN 'false' END) AS reason
    FROM typed
), pr AS (
    SELECT * FROM (SELECT unnest(record.product) FROM (SELECT DISTINCT * FROM products WHERE record IS NOT NULL))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, productType NULLS LAST, tierType NULLS LAST) = 1
), c AS (
    SELECT unnest(record.campaign) FROM (SELECT DISTINCT * FROM campaigns WHERE record IS NOT NULL)
), plan_rows AS (
    SELECT p.record.priceplan.id AS plan_id, p.record.priceplan.marketId AS market,
           CASE WHEN p.record.priceplan.marketId IN ('TG_MARKET_NETHERLANDS', 'TG_MARKET_POLAND', 'TG_MARKET_FRANCE',
                                                     'TG_MARKET_BELGIUM') THEN 'WAVE 2' END AS launch_wave,
           pr.name AS product_name, pr.productType AS product_type, p.record.priceplan.period AS period,
           p.record.priceplan.numberOfPeriodsBetweenPayments AS n_periods,
           coalesce(p.record.priceplan.price, 0) AS price,
           coalesce(p.record.priceplan.currencyDecimalPoints, 0) AS decimals,
           c.name AS campaign_name, c.type AS campaign_type, c.campaignCodeSummary.code AS campaign_code
    FROM (SELECT DISTINCT * FROM price_plans WHERE record IS NOT NULL) p
    LEFT JOIN pr ON pr.id = p.record.priceplan.productId
    LEFT JOIN c ON c.pricePlanId = p.record.priceplan.id
), plans AS (
    SELECT * FROM plan_rows WHERE plan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY campaign_name NULLS LAST, campaign_type NULLS LAST,
                               campaign_code NULLS LAST, product_name NULLS LAST, market NULLS LAST, price NULLS LAST) = 1
), subs AS (
    SELECT record.subscription.globalSubscriptionId AS subscription_id, record.subscription.pricePlanId AS price_plan_id,
           record.subscription.direct AS direct, record.subscription.iap AS iap, record.subscription.partner AS partner
    FROM subscription_records
    WHERE record IS NOT NULL AND record.subscription.globalSubscriptionId IS NOT NULL
      AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
    QUALIFY row_number() OVER (PARTITION BY record.subscription.globalSubscriptionId
                               ORDER BY record.subscription.updated DESC NULLS LAST) = 1
), sub_plans AS (
    SELECT s.subscription_id, p.plan_id, replace(p.market, 'TG_MARKET_', '') AS plan_market, p.launch_wave,
           p.product_name, replace(p.product_type, 'PRODUCT_TYPE_', '') AS product_type,
           CASE WHEN s.direct.paymentProvider IS NOT NULL THEN 'Direct' WHEN s.iap.provider IS NOT NULL THEN 'IAP'
                WHEN s.partner.partnerId IS NOT NULL THEN 'Partner' END AS channel,
           p.price / power(10, p.decimals) AS plan_price, replace(p.period, 'PERIOD_', '') AS payment_period,
           p.n_periods, p.decimals, p.plan_id IS NOT NULL AS plan_found
    FROM subs s LEFT JOIN plans p ON p.plan_id = s.price_plan_id
), methods AS (
    SELECT record.paymentMethod.id AS payment_method_id,
           upper(record.paymentMethod.cardDetails.fundingSource) AS funding_source,
           record.paymentMethod.type AS payment_method_type
    FROM payment_method_records
    WHERE record IS NOT NULL AND record.paymentMethod.id IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
    QUALIFY row_number() OVER (PARTITION BY record.paymentMethod.id
                               ORDER BY record.paymentMethod.currentState.occurred DESC NULLS LAST) = 1
)
SELECT
    e.transaction_id, e.event_position, e.event_type, e.event_id, e.original_transaction_id, e.occurred_at,
    e.created_at, e.user_id, e.subscription_id, e.region, s.plan_id, s.plan_market, s.launch_wave, s.product_name,
    s.product_type, s.channel, s.plan_price,
    coalesce(e.item_start, e.created_at) AS invoice_start,
    coalesce(e.item_end, CASE s.payment_period
        WHEN 'MONTH' THEN timezone('UTC', CAST(CAST(timezone('UTC', e.created_at) AS DATE) + to_months(s.n_periods) AS TIMESTAMP))
        WHEN 'YEAR' THEN timezone('UTC', CAST(CAST(timezone('UTC', e.created_at) AS DATE) + INTERVAL 12 MONTH AS TIMESTAMP))
        WHEN 'DAY' THEN timezone('UTC', CAST(CAST(timezone('UTC', e.created_at) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))
        WHEN 'WEEK' THEN timezone('UTC', CAST(CAST(timezone('UTC', e.created_at) AS DATE) + INTERVAL 7 DAY AS TIMESTAMP)) END) AS invoice_end,
    e.currency,
    CAST(round(CAST(coalesce(e.amount_minor, 0) AS DECIMAL(38, 0)) / CAST(power(10, coalesce(s.decimals, 0)) AS DECIMAL(38, 0)), 2) AS DOUBLE) AS billed_amount,
    CAST(round(CAST(coalesce(e.tax_minor, 0) AS DECIMAL(38, 0)) / CAST(power(10, coalesce(s.decimals, 0)) AS DECIMAL(38, 0)), 2) AS DOUBLE) AS tax_amount,
    CAST(round(CAST(coalesce(e.amount_minor, 0) - coalesce(e.tax_minor, 0) AS DECIMAL(38, 0)) / CAST(power(10, coalesce(s.decimals, 0)) AS DECIMAL(38, 0)), 2) AS DOUBLE) AS revenue_amount,
    coalesce(s.plan_found, false) AS plan_matched,
    CASE WHEN e.occurred_at >= CASE e.region
            WHEN 'AMER' THEN TIMESTAMPTZ '2023-05-23 00:00:00+00'
            WHEN 'LATAM' THEN TIMESTAMPTZ '2024-02-27 00:00:00+00'
            WHEN 'EMEA' THEN CASE WHEN s.launch_wave = 'WAVE 2' THEN TIMESTAMPTZ '2024-06-11 00:00:00+00'
                                  ELSE TIMESTAMPTZ '2024-05-20 23:00:00+00' END
            WHEN 'APAC' THEN TIMESTAMPTZ '2024-11-18 00:00:00+00' END
         THEN true END AS is_post_launch,
    e.payment_provider, e.payment_type, m.funding_source, m.payment_method_type, e.provider_reference, e.reason
FROM events e
LEFT JOIN sub_plans s ON s.subscription_id = e.subscription_id
LEFT JOIN methods m ON m.payment_method_id = e.payment_method_id

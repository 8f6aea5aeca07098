-- The newest version of each payment method, with normalized card and location fields and its status.
WITH m AS (
    SELECT sourceRegion AS region, record.paymentMethod AS p
    FROM payment_method_records
    WHERE record IS NOT NULL AND record.paymentMethod.id IS NOT NULL AND sourceRegion IN ('AMER', 'LATAM', 'EMEA', 'APAC')
    QUALIFY row_number() OVER (PARTITION BY record.paymentMethod.id
                               ORDER BY record.paymentMethod.currentState.occurred DESC NULLS LAST) = 1
)
SELECT
    p.id AS payment_method_id,
    region,
    p.realm AS realm,
    p.userId AS user_id,
    replace(p.provider, 'PAYMENT_PROVIDER_', '') AS payment_provider,
    p.type AS payment_method_type,
    upper(p.countryCode) AS country_code,
    upper(p.cardDetails.cardProvider) AS card_provider,
    upper(p.cardDetails.cardPaymentMethod) AS card_payment_method,
    upper(p.cardDetails.cardIssuingBank) AS card_issuing_bank,
    upper(p.cardDetails.fundingSource) AS funding_source,
    p.cardDetails.cardSummary AS card_summary,
    strftime(timezone('UTC', to_timestamp(p.cardDetails.cardExpiry)), '%Y-%m') AS card_expiry,
    upper(p.geoLocation.countryIso) AS geo_country_iso,
    upper(p.geoLocation.subdivisionIso) AS geo_subdivision_iso,
    upper(p.geoLocation.city) AS geo_city,
    p.geoLocation.postalCode AS postal_code,
    p.geoLocation.timeZone AS time_zone,
    p.geoLocation.isAnonymized AS is_anonymized,
    CASE WHEN p.currentState.pending IS NOT NULL THEN 'PENDING'
         WHEN p.currentState.valid IS NOT NULL THEN 'VALID'
         WHEN p.currentState.invalid IS NOT NULL THEN 'INVALID'
         WHEN p.currentState.expired IS NOT NULL THEN 'EXPIRED'
         WHEN p.currentState.canceled IS NOT NULL THEN 'CANCELED'
         WHEN p.currentState.deleted IS NOT NULL THEN 'DELETED'
         WHEN p.currentState.timedOut IS NOT NULL THEN 'TIMED_OUT'
         ELSE 'CREATED' END AS status,
    p.legacyPaymentMethodId AS legacy_payment_method_id,
    p.providerMerchantAccount AS provider_merchant_account,
    p.providerUserReference AS provider_user_reference,
    p.created AS record_created_date,
    p.currentState.occurred AS record_updated_date
FROM m

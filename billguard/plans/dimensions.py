"""Dimension models: plans, users, payment methods and subscriptions.

Catalog tables (plans, products, campaigns) are small and fixed-size, so their
joins are broadcast after a row-count check. Users, payment methods and
subscriptions grow with the business and are joined by shuffle; adaptive
execution may still turn a small runtime side into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billguard.functions.columns import (
    MARKET_PREFIX,
    PERIOD_PREFIX,
    PLAN_TYPE_PREFIX,
    PRODUCT_TYPE_PREFIX,
    PROVIDER_PREFIX,
    STATUS_PREFIX,
    first_of,
    strip,
)
from billguard.operators.joins import broadcast_within
from billguard.operators.latest import latest_per_key
from billguard.sources.feeds import RawTables, live, regional_union

# Markets of the second launch wave.
WAVE_2_MARKETS = ("TG_MARKET_NETHERLANDS", "TG_MARKET_POLAND", "TG_MARKET_FRANCE", "TG_MARKET_BELGIUM")
WAVE_2 = "WAVE 2"

# Largest stored catalog (plans, products and campaigns together) whose
# derived dimension is broadcast to every task; Parquet expands roughly ten
# times in memory, so this keeps a broadcast side within a few hundred MB.
CATALOG_BROADCAST_BYTES = 32 * 1024 * 1024
CATALOG_TABLES = ("price_plans", "products", "campaigns")


def catalog_entity(raw: RawTables, table: str, entity: str) -> DataFrame:
    """Distinct live rows of a catalog table, unwrapped."""
    return live(raw.read(table)).dropDuplicates().select(f"record.{entity}.*")


def build_plans(raw: RawTables) -> DataFrame:
    """Flat plan dimension: each price plan with its product and campaigns.

    A plan with two campaigns gives two rows, on purpose; joins that must not
    multiply use :func:`plan_per_id`.
    """
    plans = catalog_entity(raw, "price_plans", "priceplan")
    products = catalog_entity(raw, "products", "product")
    products = latest_per_key(products, ["id"], [F.col("name"), F.col("productType"), F.col("tierType")], descending=False)
    campaigns = catalog_entity(raw, "campaigns", "campaign")
    p = plans.alias("p")
    size = raw.stored_bytes(*CATALOG_TABLES)
    joined = p.join(
        broadcast_within(products.alias("pr"), size, CATALOG_BROADCAST_BYTES), F.col("p.productId") == F.col("pr.id"), "left"
    ).join(
        broadcast_within(campaigns.alias("c"), size, CATALOG_BROADCAST_BYTES), F.col("c.pricePlanId") == F.col("p.id"), "left"
    )
    price = F.coalesce(F.col("p.price"), F.lit(0).cast("long"))
    decimals = F.coalesce(F.col("p.currencyDecimalPoints"), F.lit(0))
    return joined.select(
        F.col("p.id").alias("plan_id"),
        F.col("p.realm").alias("realm"),
        F.col("p.marketId").alias("market"),
        F.when(F.col("p.marketId").isin(*WAVE_2_MARKETS), F.lit(WAVE_2)).alias("launch_wave"),
        F.col("p.productId").alias("product_id"),
        F.col("pr.name").alias("product_name"),
        F.col("pr.productType").alias("product_type"),
        F.col("pr.tierType").alias("tier_type"),
        F.col("pr.addOnIds").alias("add_on_ids"),
        F.col("p.type").alias("plan_type"),
        F.col("p.period").alias("period"),
        F.col("p.numberOfPeriodsBetweenPayments").alias("number_of_periods_between_payments"),
        price.alias("price"),
        decimals.alias("currency_decimal_points"),
        (price / F.pow(F.lit(10.0), decimals)).cast("double").alias("plan_price"),
        F.col("p.currency").alias("currency"),
        F.col("p.provider").alias("provider"),
        F.col("p.internalName").alias("internal_name"),
        F.col("c.name").alias("campaign_name"),
        F.col("c.type").alias("campaign_type"),
        F.col("c.campaignCodeSummary.code").alias("campaign_code"),
        # Kept for the market-region view; not part of the stored plan columns.
        F.col("pr.mainProductIds").alias("main_product_ids"),
        F.col("pr.bundlingMemberIds").alias("bundling_member_ids"),
    )


PLAN_COLUMNS = (
    "plan_id", "realm", "market", "launch_wave", "product_id", "product_name", "product_type", "tier_type",
    "add_on_ids", "plan_type", "period", "number_of_periods_between_payments", "price", "currency_decimal_points",
    "plan_price", "currency", "provider", "internal_name", "campaign_name", "campaign_type", "campaign_code",
)


def plan_per_id(plans: DataFrame) -> DataFrame:
    """One plan row per plan id, so joins on the plan never multiply rows.

    The campaign kept is the one with the smallest name; plan rows that differ
    for one id resolve the same way, deterministically.
    """
    order = [F.col(c) for c in ("campaign_name", "campaign_type", "campaign_code", "product_name", "market", "price")]
    return latest_per_key(plans.where(F.col("plan_id").isNotNull()), ["plan_id"], order, descending=False)


# Latin codes of the 39 markets sold from the LATAM region.
LATAM_MARKETS = (
    "BOLIVIA", "PARAGUAY", "COSTA_RICA", "CHILE", "DOMINICA", "GUATEMALA", "BARBADOS", "ECUADOR", "MEXICO",
    "TURKS_AND_CAICOS", "DOMINICAN_REPUBLIC", "COLOMBIA", "ST_KITTS_AND_NEVIS", "BELIZE", "EL_SALVADOR", "HAITI",
    "GRENADA", "PANAMA", "BRITISH_VIRGIN_ISLANDS", "JAMAICA", "NICARAGUA", "BAHAMAS", "ARGENTINA", "BRAZIL",
    "TRINIDAD_AND_TOBAGO", "ST_VINCENT_AND_GRENADINES", "CURACAO", "PERU", "URUGUAY", "ST_LUCIA", "ARUBA",
    "VENEZUELA", "GUYANA", "HONDURAS", "ANTIGUA_AND_BARBUDA", "CAYMAN_ISLANDS", "SURINAME", "ANGUILLA", "MONTSERRAT",
)


def market_region(plans: DataFrame) -> DataFrame:
    """Commercial region of each plan's market, with the first linked product ids."""
    market = F.col("market")
    region = (
        F.when(market == F.lit(MARKET_PREFIX + "UNITED_STATES"), F.lit("AMER"))
        .when(market.isin(*[MARKET_PREFIX + m for m in LATAM_MARKETS]), F.lit("LATAM"))
        .otherwise(F.lit("EMEA"))
    )
    return plans.select(
        "plan_id",
        "market",
        region.alias("region"),
        "product_name",
        first_of("add_on_ids").alias("first_add_on_id"),
        first_of("main_product_ids").alias("first_main_product_id"),
        first_of("bundling_member_ids").alias("first_bundle_member_id"),
    )


def build_users(raw: RawTables) -> DataFrame:
    """Union of the regional user feeds; one row per distinct user record and region."""

    def project(df: DataFrame) -> DataFrame:
        return live(df).select("region", "record.user.*")

    users = regional_union(raw, "user_records", project).where(F.col("userId").isNotNull())
    return users.select(
        F.col("userId").alias("user_id"),
        "email",
        "anonymous",
        F.col("testUser").alias("test_user"),
        F.col("registeredTimestamp").alias("registered_at"),
        F.col("lastLoginTimestamp").alias("last_login_at"),
        "region",
    ).distinct()


def user_per_id(users: DataFrame) -> DataFrame:
    """One user row per id (a user seen in two regional feeds resolves deterministically)."""
    order = [F.col(c) for c in ("email", "test_user", "region")]
    return latest_per_key(users.select("user_id", "email", "test_user", "region"), ["user_id"], order, descending=False)


def _method_status(state: str) -> Column:
    branches = (
        ("pending", "PENDING"), ("valid", "VALID"), ("invalid", "INVALID"), ("expired", "EXPIRED"),
        ("canceled", "CANCELED"), ("deleted", "DELETED"), ("timedOut", "TIMED_OUT"),
    )
    expr = None
    for branch, label in branches:
        cond = F.col(f"{state}.{branch}").isNotNull()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("CREATED"))


def build_payment_methods(raw: RawTables) -> DataFrame:
    """Current payment-method dimension: the newest version of each method."""

    def project(df: DataFrame) -> DataFrame:
        return live(df).select("region", "record.paymentMethod.*")

    methods = regional_union(raw, "payment_method_records", project).where(F.col("id").isNotNull())
    flat = methods.select(
        F.col("id").alias("payment_method_id"),
        "region",
        "realm",
        F.col("userId").alias("user_id"),
        strip("provider", PROVIDER_PREFIX).alias("payment_provider"),
        F.col("type").alias("payment_method_type"),
        F.upper("countryCode").alias("country_code"),
        F.upper("cardDetails.cardProvider").alias("card_provider"),
        F.upper("cardDetails.cardPaymentMethod").alias("card_payment_method"),
        F.upper("cardDetails.cardIssuingBank").alias("card_issuing_bank"),
        F.upper("cardDetails.fundingSource").alias("funding_source"),
        F.col("cardDetails.cardSummary").alias("card_summary"),
        F.date_format(
            F.date_from_unix_date(F.floor(F.col("cardDetails.cardExpiry") / F.lit(86_400)).cast("int")), "yyyy-MM"
        ).alias("card_expiry"),
        F.upper("geoLocation.countryIso").alias("geo_country_iso"),
        F.upper("geoLocation.subdivisionIso").alias("geo_subdivision_iso"),
        F.upper("geoLocation.city").alias("geo_city"),
        F.col("geoLocation.postalCode").alias("postal_code"),
        F.col("geoLocation.timeZone").alias("time_zone"),
        F.col("geoLocation.isAnonymized").alias("is_anonymized"),
        _method_status("currentState").alias("status"),
        F.col("legacyPaymentMethodId").alias("legacy_payment_method_id"),
        F.col("providerMerchantAccount").alias("provider_merchant_account"),
        F.col("providerUserReference").alias("provider_user_reference"),
        F.col("created").alias("record_created_date"),
        F.col("currentState.occurred").alias("record_updated_date"),
    )
    tiebreak = F.xxhash64(*[F.col(c) for c in flat.columns])
    return latest_per_key(flat, ["payment_method_id"], [F.col("record_updated_date"), tiebreak])


PAYMENT_METHOD_COLUMNS = (
    "payment_method_id", "region", "realm", "user_id", "payment_provider", "payment_method_type", "country_code",
    "card_provider", "card_payment_method", "card_issuing_bank", "funding_source", "card_summary", "card_expiry",
    "geo_country_iso", "geo_subdivision_iso", "geo_city", "postal_code", "time_zone", "is_anonymized", "status",
    "legacy_payment_method_id", "provider_merchant_account", "provider_user_reference", "record_created_date",
    "record_updated_date",
)


def channel_of(direct: str = "direct", iap: str = "iap", partner: str = "partner") -> Column:
    """Sales channel from whichever channel struct is populated."""
    return (
        F.when(F.col(f"{direct}.paymentProvider").isNotNull(), F.lit("Direct"))
        .when(F.col(f"{iap}.provider").isNotNull(), F.lit("IAP"))
        .when(F.col(f"{partner}.partnerId").isNotNull(), F.lit("Partner"))
    )


def subscription_versions(raw: RawTables) -> DataFrame:
    """Live subscription records of all regions with a non-null id (every version)."""

    def project(df: DataFrame) -> DataFrame:
        return live(df).select("region", "record.subscription.*")

    return regional_union(raw, "subscription_records", project).where(F.col("globalSubscriptionId").isNotNull())


def current_subscriptions(raw: RawTables) -> DataFrame:
    """The newest version of each subscription (greatest ``updated``, null oldest)."""
    versions = subscription_versions(raw)
    tiebreak = F.xxhash64(*[F.col(c) for c in versions.columns])
    return latest_per_key(versions, ["globalSubscriptionId"], [F.col("updated"), tiebreak])


def build_subscriptions(raw: RawTables, plans: DataFrame, users: DataFrame) -> DataFrame:
    """Current subscriptions with channel, cleaned enums, plan and user attributes.

    Also carries ``currency_decimal_points`` and ``plan_found`` for the ledger,
    which are not part of the stored subscription columns.
    """
    subs = current_subscriptions(raw).alias("s")
    plan = broadcast_within(plan_per_id(plans), raw.stored_bytes(*CATALOG_TABLES), CATALOG_BROADCAST_BYTES).alias("p")
    user = user_per_id(users).alias("u")
    joined = subs.join(plan, F.col("s.pricePlanId") == F.col("p.plan_id"), "left").join(
        user, F.col("s.userId") == F.col("u.user_id"), "left"
    )
    plan_found = F.col("p.plan_id").isNotNull()
    return joined.select(
        F.col("s.globalSubscriptionId").alias("subscription_id"),
        F.col("s.userId").alias("user_id"),
        F.col("s.baseSubscriptionId").alias("base_subscription_id"),
        F.col("s.previousSubscriptionGlobalId").alias("previous_subscription_id"),
        F.col("s.region").alias("region"),
        F.col("s.realm").alias("realm"),
        strip("s.status", STATUS_PREFIX).alias("status"),
        channel_of("s.direct", "s.iap", "s.partner").alias("channel"),
        F.when(plan_found, F.coalesce(F.col("p.provider"), F.lit("WEB"))).otherwise(F.lit("WEB")).alias("provider_name"),
        F.col("s.subscribedInSite").alias("subscribed_in_site"),
        F.col("p.plan_id").alias("plan_id"),
        strip("p.market", MARKET_PREFIX).alias("plan_market"),
        F.col("p.launch_wave").alias("launch_wave"),
        strip("p.product_type", PRODUCT_TYPE_PREFIX).alias("product_type"),
        F.col("p.product_name").alias("product_name"),
        strip("p.plan_type", PLAN_TYPE_PREFIX).alias("plan_type"),
        strip("p.period", PERIOD_PREFIX).alias("payment_period"),
        F.col("p.number_of_periods_between_payments").alias("number_of_periods_between_payments"),
        F.col("p.plan_price").alias("plan_price"),
        F.col("p.currency").alias("plan_currency"),
        F.col("p.campaign_name").alias("campaign_name"),
        F.coalesce(F.col("s.direct.campaignCode"), F.col("s.iap.campaignCode")).alias("campaign_code"),
        F.coalesce(F.col("s.direct.campaignId"), F.col("s.iap.campaignId")).alias("campaign_id"),
        F.coalesce(F.col("s.direct.verifiedHomeTerritory.code"), F.col("s.iap.verifiedHomeTerritory.code")).alias(
            "home_territory_code"
        ),
        F.col("s.startDate").alias("start_date"),
        F.col("s.nextRenewalDate").alias("next_renewal_date"),
        F.col("s.nextRetryDate").alias("next_retry_date"),
        F.col("s.endDate").alias("end_date"),
        F.col("s.cancellationDate").alias("cancellation_date"),
        F.col("s.terminationDate").alias("termination_date"),
        F.col("s.terminationCode").alias("termination_code"),
        F.col("s.direct.paymentMethodId").alias("direct_payment_method_id"),
        F.col("s.created").alias("record_created"),
        F.col("s.updated").alias("record_updated"),
        F.col("u.email").alias("user_email"),
        F.col("u.test_user").alias("test_user"),
        # Ledger-only attributes.
        F.col("p.currency_decimal_points").alias("currency_decimal_points"),
        plan_found.alias("plan_found"),
        F.col("s.purchaseTerritory").alias("purchase_territory"),
        F.col("s.status").alias("raw_status"),
        F.col("p.period").alias("raw_period"),
    )


SUBSCRIPTION_COLUMNS = (
    "subscription_id", "user_id", "base_subscription_id", "previous_subscription_id", "region", "realm", "status",
    "channel", "provider_name", "subscribed_in_site", "plan_id", "plan_market", "launch_wave", "product_type",
    "product_name", "plan_type", "payment_period", "number_of_periods_between_payments", "plan_price",
    "plan_currency", "campaign_name", "campaign_code", "campaign_id", "home_territory_code", "start_date",
    "next_renewal_date", "next_retry_date", "end_date", "cancellation_date", "termination_date", "termination_code",
    "direct_payment_method_id", "record_created", "record_updated", "user_email", "test_user",
)


def flat_subscriptions(raw: RawTables) -> DataFrame:
    """Flat projection of every live subscription version, with channel-prefixed columns."""

    def project(df: DataFrame) -> DataFrame:
        return live(df).select("region", "record.subscription.*")

    subs = regional_union(raw, "subscription_records", project)
    return subs.select(
        F.col("globalSubscriptionId").alias("subscription_id"),
        F.col("userId").alias("user_id"),
        "status",
        F.col("pricePlanId").alias("price_plan_id"),
        F.col("startDate").alias("start_date"),
        F.col("nextRenewalDate").alias("next_renewal_date"),
        "updated",
        "region",
        F.col("direct.paymentProvider").alias("direct_payment_provider"),
        F.col("direct.paymentMethodId").alias("direct_payment_method_id"),
        F.col("direct.campaignCode").alias("direct_campaign_code"),
        F.col("direct.minimumTermEndDate").alias("direct_minimum_term_end_date"),
        F.col("iap.provider").alias("iap_provider"),
        F.col("iap.iapSubscriptionId").alias("iap_subscription_id"),
        F.col("iap.pauseCode").alias("iap_pause_code"),
        F.col("partner.partnerId").alias("partner_partner_id"),
        F.col("partner.sku").alias("partner_sku"),
    ).distinct()


def test_users(users: DataFrame, marker: str = "qa.tester") -> DataFrame:
    """Test accounts: e-mail contains the marker (ignoring case) or the test flag is set."""
    hit = F.lower(F.col("email")).contains(marker.lower()) | (F.col("test_user") == F.lit(True))
    return users.where(F.coalesce(hit, F.lit(False))).select("user_id", "email", "test_user").distinct()


def marker_users(users: DataFrame, marker: str = "qa.tester") -> DataFrame:
    """Test accounts matched by the e-mail marker only (ignoring case)."""
    return users.where(F.lower(F.col("email")).contains(marker.lower())).select("user_id", "email", "test_user").distinct()


"""The scalar-function groups used across the models, each applied to real rows.

Each function returns a narrow frame exercising one family of scalar
expressions -- strings, dates, math, arrays, null handling and casts -- exactly
as the models use them. They double as readable references for analysts who
need the same conversions in ad-hoc queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.functions.columns import (
    MICROS_PER_HOUR,
    PERIOD_PREFIX,
    STATUS_PREFIX,
    months_between_utc,
    strip,
    ts_lit,
    utc_date,
    utc_hour_text,
    utc_month,
    whole_units_between,
)


def string_functions(subscriptions: DataFrame) -> DataFrame:
    """Prefix stripping, replacement and case changes on subscription codes and e-mails."""
    return subscriptions.select(
        "subscription_id",
        F.col("raw_status").alias("raw_status"),
        strip("raw_status", STATUS_PREFIX).alias("status_clean"),
        F.replace(F.col("plan_market"), F.lit("_"), F.lit(" ")).alias("market_label"),
        F.upper("purchase_territory").alias("territory_upper"),
        F.lower("user_email").alias("email_lower"),
        strip("raw_period", PERIOD_PREFIX).alias("period_clean"),
    )


def date_functions(subscriptions: DataFrame, as_of="2025-01-01T00:00:00", grace_days: int = 18) -> DataFrame:
    """Billing dates per subscription, all in UTC."""
    renew = F.col("next_renewal_date")
    start_day = utc_date("start_date")
    return subscriptions.select(
        "subscription_id",
        utc_month(renew).alias("renewal_month"),
        utc_hour_text(renew).alias("renewal_hour"),
        F.trunc(start_day, "month").alias("start_month"),
        F.date_sub(utc_date(renew), grace_days).alias("grace_date"),
        F.add_months(start_day, F.col("number_of_periods_between_payments")).alias("period_end"),
        months_between_utc(renew, ts_lit(as_of)).alias("months_to_renewal"),
        whole_units_between("record_created", "record_updated", MICROS_PER_HOUR).alias("hours_to_update"),
    )


def math_functions(plans: DataFrame, tax_rate: float = 0.21) -> DataFrame:
    """Minor to major units, half-up rounding in decimal arithmetic, and net and tax parts.

    ``plans`` holds the distinct price-plan records (id, price, currencyDecimalPoints).
    """
    price = F.coalesce(F.col("price"), F.lit(0).cast("long"))
    decimals = F.coalesce(F.col("currencyDecimalPoints"), F.lit(0))
    major_dec = price.cast("decimal(38,0)") / F.pow(F.lit(10), decimals).cast("decimal(38,0)")
    rounded = F.round(major_dec, 2)
    rate = F.lit(str(tax_rate)).cast("decimal(10,6)")
    net = F.round(major_dec / (F.lit(1).cast("decimal(10,6)") + rate), 2)
    return plans.select(
        F.col("id").alias("plan_id"),
        price.alias("price"),
        decimals.alias("decimals"),
        major_dec.cast("double").alias("price_major"),
        rounded.cast("double").alias("price_rounded"),
        net.cast("double").alias("net_major"),
        (rounded - net).cast("double").alias("tax_major"),
        (-major_dec).cast("double").alias("negated"),
    )


def array_functions(transactions: DataFrame) -> DataFrame:
    """Safe first elements and sizes of a transaction's nested arrays (``transactions`` unwrapped)."""
    items = F.col("items")
    components = F.col("amountDetails.amountWithTax.components")
    history = F.col("stateTransitions")

    def size_or_null(a):
        return F.when(a.isNotNull(), F.size(a))

    return transactions.select(
        F.col("id").alias("transaction_id"),
        F.get(items, 0)["subscriptionDetails"]["servicePeriod"]["startDate"].alias("first_item_start"),
        F.get(components, 0)["description"].alias("first_component"),
        F.get(history, 0)["occurred"].alias("first_transition_at"),
        size_or_null(items).alias("item_count"),
        size_or_null(components).alias("component_count"),
        size_or_null(history).alias("transition_count"),
    )


def null_cast_functions(transactions: DataFrame) -> DataFrame:
    """Fallback chains and type conversions on transaction header fields (``transactions`` unwrapped)."""
    return transactions.select(
        F.col("id").alias("transaction_id"),
        F.coalesce(
            F.col("amountDetails.amountWithTax.minorAmountInclTax"),
            F.col("amountDetails.simpleAmount.minorAmount"),
            F.lit(0).cast("long"),
        ).alias("amount_minor"),
        F.coalesce(F.col("amountDetails.amountWithTax.taxMinorAmount"), F.lit(0).cast("long")).alias("tax_minor"),
        F.coalesce(F.col("amountDetails.currencyCode"), F.lit("UNKNOWN")).alias("currency"),
        utc_date("created").alias("created_date"),
        (F.col("amountDetails.amountWithTax.taxRateMinorUnits").cast("double") / F.lit(10000.0)).alias("tax_rate"),
        F.coalesce(F.col("installmentDetails.numberOfInstallments"), F.lit(1)).alias("installments"),
        F.col("legacyExportingSource").isNotNull().alias("is_legacy"),
    )

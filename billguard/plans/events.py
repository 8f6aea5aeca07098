"""Payment events: one classified row per state transition of each transaction.

A transaction carries its history in ``stateTransitions``; each element is a
tagged union with one populated branch (pending, successful, failed, ...).
Exploding the history keeps a history-less transaction as one row with a null
position. All classification is a single ``CASE`` chain evaluated JVM-side in
the same stage as the explode.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billguard.functions.columns import (
    PROVIDER_PREFIX,
    TRANSACTION_TYPE_PREFIX,
    first_of,
    strip,
    utc_date,
)
from billguard.operators.joins import spread_null_key
from billguard.operators.numbering import number_rows_balanced
from billguard.sources.feeds import RawTables, live, regional_union

REVERSAL_TYPES = ("REFUNDING", "REFUNDED", "CHARGEBACK")

# Branches of a transition in classification order: (branch, tested fields, event type).
# The first branch with a non-null tested field decides the event type.
EVENT_TYPE_RULES = (
    ("pending", ("providerPaymentReference",), "PENDING"),
    ("successful", ("providerPaymentReference",), "SUCCESSFUL"),
    ("canceled", ("reason",), "CANCELLED"),
    ("failed", ("providerPaymentReference", "reason"), "FAILED"),
    ("retrying", ("nextRetry", "reason"), "RETRYING"),
    ("refunding", ("source",), "REFUNDING"),
    ("refunded", ("providerRefundReference",), "REFUNDED"),
    ("refundFailed", ("reason",), "REFUND FAILED"),
    ("chargeback", ("providerChargebackReference",), "CHARGEBACK"),
    ("timedOut", ("emptyObject",), "TIMED OUT"),
    ("revoked", ("reason",), "REVOKED"),
    ("chargebackRejected", ("providerChargebackReference",), "CHARGEBACK REJECTED"),
    ("corrected", ("providerPaymentReference", "providerRefundReference"), "CORRECTED"),
)

# Provider reference: first non-null of these transition fields, in order.
PROVIDER_REFERENCE_FIELDS = (
    "pending.providerPaymentReference",
    "successful.providerPaymentReference",
    "failed.providerPaymentReference",
    "refunding.providerRefundReference",
    "refunded.providerRefundReference",
    "chargeback.providerChargebackReference",
    "chargebackRejected.providerChargebackReference",
    "corrected.providerPaymentReference",
    "corrected.providerRefundReference",
)

# State reason: first non-null of these transition fields, then timedOut.emptyObject as text.
REASON_FIELDS = (
    "canceled.reason",
    "failed.reason",
    "retrying.reason",
    "refundFailed.reason",
    "revoked.reason",
    "chargebackRejected.reason",
)

TXN = "t"  # struct column holding the transaction
ST = "st"  # struct column holding one transition
SUBSCRIPTION_KEY = "_sub_key"  # subscription id to join by; rows without one have a value of their own
METHOD_KEY = "_method_key"  # payment method id to join by; a subscription's rows without one share a value


def _st(path: str) -> Column:
    return F.col(f"{ST}.{path}")


def _t(path: str) -> Column:
    return F.col(f"{TXN}.{path}")


def classify(default: str = "CREATED", rules=EVENT_TYPE_RULES) -> Column:
    """Event type of the transition in column ``st``: the first matching rule."""
    expr = None
    for branch, fields, label in rules:
        cond = None
        for f in fields:
            c = _st(f"{branch}.{f}").isNotNull()
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def transactions(raw: RawTables, distinct: bool = True) -> DataFrame:
    """Live transaction rows of all regions, as ``t`` (the entity) and ``region``.

    Identical raw rows count once: the distinct is taken over the full raw row,
    so partial aggregation removes copies before the shuffle. Callers whose
    result copies cannot change leave it out with ``distinct=False``.
    """
    feeds = regional_union(raw, "payment_transactions", live)
    rows = feeds.dropDuplicates() if distinct else feeds
    return rows.select(F.col("record.transaction").alias(TXN), "region")


def transactions_by_subscription(raw: RawTables) -> DataFrame:
    """Distinct live transactions like :func:`transactions`, held together by subscription.

    Copies of a row name the same subscription, so one shuffle of the raw rows serves
    both to drop copies and to join subscriptions by :data:`SUBSCRIPTION_KEY`.
    """
    feeds = regional_union(raw, "payment_transactions", live)
    key = spread_null_key(F.col("record.transaction.source.reference"), F.col("record"))
    rows = feeds.withColumn(SUBSCRIPTION_KEY, key).repartition(SUBSCRIPTION_KEY).dropDuplicates()
    return rows.select(F.col("record.transaction").alias(TXN), "region", SUBSCRIPTION_KEY)


def _payer_keys() -> tuple[Column, Column]:
    subscription = spread_null_key(F.col("record.transaction.source.reference"), F.col("messageBrokerKey"))
    return subscription, spread_null_key(F.col("record.transaction.paymentMethodId"), subscription)


def transactions_by_payer(raw: RawTables) -> DataFrame:
    """Distinct live transactions like :func:`transactions`, held together by subscription and payment method.

    With :func:`payers`, one shuffle of the raw rows serves to drop copies and to join both.
    """
    subscription, method = _payer_keys()
    feeds = regional_union(raw, "payment_transactions", live).withColumns({SUBSCRIPTION_KEY: subscription, METHOD_KEY: method})
    rows = feeds.repartition(SUBSCRIPTION_KEY, METHOD_KEY).dropDuplicates()
    return rows.select(F.col("record.transaction").alias(TXN), "region", SUBSCRIPTION_KEY, METHOD_KEY)


def payers(raw: RawTables) -> DataFrame:
    """The distinct pairs of subscription and payment method keys among the live transactions."""
    subscription, method = _payer_keys()
    feeds = regional_union(raw, "payment_transactions", live)
    return feeds.select(subscription.alias("payer_subscription"), method.alias("payer_method")).distinct()


def exploded(txns: DataFrame) -> DataFrame:
    """One row per transition (``pos``, ``st``); a null or empty history gives one null row."""
    return txns.select("*", F.posexplode_outer(_t("stateTransitions")).alias("pos", ST))


def holds(branch: str) -> Column:
    """Whether the current transition carries ``branch``, whatever its event type."""
    tested = next(fields for name, fields, _ in EVENT_TYPE_RULES if name == branch)
    return reduce(Column.__or__, [_st(f"{branch}.{f}").isNotNull() for f in tested])


def event_id() -> Column:
    """The refund's or chargeback's own reference where the transition holds one, else the transaction id."""
    return (
        F.when(holds("refunded"), _st("refunded.refundReference"))
        .when(holds("chargeback"), _st("chargeback.providerChargebackReference"))
        .otherwise(_t("id"))
    )


def event_amounts() -> tuple[Column, Column]:
    """Signed amount and tax in minor units for the current transition.

    A transition that carries a reversal is negative, even if another branch names its type.
    """
    header_tax = _t("amountDetails.amountWithTax.taxMinorAmount")
    charged = F.coalesce(_t("amountDetails.amountWithTax.minorAmountInclTax"), _t("amountDetails.simpleAmount.minorAmount"))

    def first_reversal(field: str, header: Column, otherwise: Column) -> Column:
        def given_back(branch: str) -> Column:
            return -F.coalesce(_st(f"{branch}.amountDetails.amountWithTax.{field}"), header)

        return (
            F.when(holds("refunding"), given_back("refunding"))
            .when(holds("refunded"), given_back("refunded"))
            .when(holds("chargeback"), given_back("chargeback"))
            .otherwise(otherwise)
        )

    amount = first_reversal("minorAmountInclTax", charged, charged)
    tax = first_reversal("taxMinorAmount", header_tax, F.coalesce(header_tax, F.lit(0).cast("long")))
    return amount.cast("long"), tax.cast("long")


def provider_reference() -> Column:
    return F.coalesce(*[_st(f) for f in PROVIDER_REFERENCE_FIELDS])


def state_reason() -> Column:
    return F.coalesce(*[_st(f) for f in REASON_FIELDS], _st("timedOut.emptyObject").cast("string"))


def refund_source() -> Column:
    return F.when(_st("refunding.providerRefundReference").isNotNull(), _st("refunding.source")).when(
        _st("refunded.providerRefundReference").isNotNull(), _st("refunded.source")
    )


def event_facts(txns: DataFrame) -> DataFrame:
    """The wide event frame every event-based model projects from, with the join keys that ``txns`` has."""
    x = exploded(txns).withColumn("event_type", classify())
    et = F.col("event_type")
    amount, tax = event_amounts()
    original = F.when(
        _st("refunding.providerRefundReference").isNotNull()
        | _st("refunded.providerRefundReference").isNotNull()
        | _st("chargeback.providerChargebackReference").isNotNull(),
        _t("id"),
    )
    first_item = first_of(_t("items"))
    return x.select(
        _t("id").alias("transaction_id"),
        F.col("pos").alias("event_position"),
        et,
        event_id().alias("event_id"),
        original.alias("original_transaction_id"),
        _st("occurred").alias("occurred_at"),
        _t("created").alias("created_at"),
        _t("userId").alias("user_id"),
        _t("source.reference").alias("subscription_id"),
        _t("paymentMethodId").alias("payment_method_id"),
        F.col("region"),
        amount.alias("amount_minor"),
        tax.alias("tax_minor"),
        _t("amountDetails.currencyCode").alias("currency"),
        provider_reference().alias("provider_reference"),
        state_reason().alias("reason"),
        refund_source().alias("refund_source"),
        strip(_t("provider"), PROVIDER_PREFIX).alias("payment_provider"),
        strip(_t("type"), TRANSACTION_TYPE_PREFIX).alias("payment_type"),
        first_item["subscriptionDetails"]["servicePeriod"]["startDate"].alias("item_start"),
        first_item["subscriptionDetails"]["servicePeriod"]["endDate"].alias("item_end"),
        _t("legacyExportingSource").alias("legacy_exporting_source"),
        F.upper(_t("amountDetails.amountWithTax.taxationCountryCode")).alias("tax_country"),
        _t("amountDetails.amountWithTax.taxRateMinorUnits").alias("tax_rate_minor"),
        *[c for c in txns.columns if c in (SUBSCRIPTION_KEY, METHOD_KEY)],
    )


EVENT_COLUMNS = (
    "transaction_id", "event_position", "event_type", "event_id", "original_transaction_id",
    "occurred_at", "created_at", "user_id", "subscription_id", "payment_method_id", "region",
    "amount_minor", "tax_minor", "currency",
)

REFERENCE_COLUMNS = ("transaction_id", "event_position", "provider_reference", "reason", "refund_source")


def payment_events(facts: DataFrame) -> DataFrame:
    """One classified row per transition with signed amount, tax, event id and original id."""
    return facts.select(*EVENT_COLUMNS)


def numbered_events(facts: DataFrame) -> DataFrame:
    """Each user's payment events numbered from 1 in time order; events without a user form one group.

    Ties go by creation, transaction, position and type. An account with a large
    share of all events is numbered by many tasks.
    """
    columns = ("transaction_id", "event_position", "event_type", "occurred_at", "created_at")
    order = [F.col(c) for c in ("occurred_at", "created_at", "transaction_id", "event_position", "event_type")]
    numbered = number_rows_balanced(facts.select("user_id", *columns), ["user_id"], order, "event_number")
    return numbered.select("user_id", "event_number", *columns)


def event_references(facts: DataFrame) -> DataFrame:
    """Provider reference, state reason and refund source of each event."""
    return facts.select(*REFERENCE_COLUMNS)


def payment_events_wide(txns: DataFrame) -> DataFrame:
    """Events with the unsigned header, refunding, refunded and chargeback amounts side by side."""
    x = exploded(txns).withColumn("event_type", classify())
    et = F.col("event_type")
    return x.select(
        _t("id").alias("transaction_id"),
        F.col("pos").alias("event_position"),
        et,
        event_id().alias("event_id"),
        F.coalesce(_t("amountDetails.amountWithTax.minorAmountInclTax"), _t("amountDetails.simpleAmount.minorAmount")).alias(
            "header_amount_minor"
        ),
        _t("amountDetails.amountWithTax.taxMinorAmount").alias("header_tax_minor"),
        _st("refunding.amountDetails.amountWithTax.minorAmountInclTax").alias("refunding_amount_minor"),
        _st("refunded.amountDetails.amountWithTax.minorAmountInclTax").alias("refunded_amount_minor"),
        _st("chargeback.amountDetails.amountWithTax.minorAmountInclTax").alias("chargeback_amount_minor"),
        _t("amountDetails.currencyCode").alias("currency"),
    )


def payment_events_legacy(txns: DataFrame) -> DataFrame:
    """Events under the archived rules.

    The fallback type is UNKNOWN; dates instead of timestamps; a refunding
    amount stays positive and no reversal falls back to the simple amount;
    reversal currency and tax country come from the event first (a chargeback's
    country only from the event); the tax rate is in hundredths, except a
    chargeback's own rate, which is in ten-thousandths; identical output rows
    count once.
    """
    x = exploded(txns).withColumn("event_type", classify(default="UNKNOWN"))
    et = F.col("event_type")
    header = "amountDetails"

    def ev(branch: str, path: str) -> Column:
        return _st(f"{branch}.amountDetails.{path}")

    header_incl = _t(f"{header}.amountWithTax.minorAmountInclTax")
    charged = (
        F.when(et == "REFUNDED", -F.coalesce(ev("refunded", "amountWithTax.minorAmountInclTax"), header_incl))
        .when(et == "CHARGEBACK", -F.coalesce(ev("chargeback", "amountWithTax.minorAmountInclTax"), header_incl))
        .when(et == "REFUNDING", F.coalesce(ev("refunding", "amountWithTax.minorAmountInclTax"), header_incl))
        .otherwise(F.coalesce(header_incl, _t(f"{header}.simpleAmount.minorAmount")))
    )
    currency = F.when(et.isin(*REVERSAL_TYPES), F.coalesce(
        F.when(et == "REFUNDING", ev("refunding", "currencyCode"))
        .when(et == "REFUNDED", ev("refunded", "currencyCode"))
        .otherwise(ev("chargeback", "currencyCode")),
        _t(f"{header}.currencyCode"),
    )).otherwise(_t(f"{header}.currencyCode"))
    header_country = _t(f"{header}.amountWithTax.taxationCountryCode")
    tax_country = (
        F.when(et == "REFUNDING", F.coalesce(ev("refunding", "amountWithTax.taxationCountryCode"), header_country))
        .when(et == "REFUNDED", F.coalesce(ev("refunded", "amountWithTax.taxationCountryCode"), header_country))
        .when(et == "CHARGEBACK", ev("chargeback", "amountWithTax.taxationCountryCode"))
        .otherwise(header_country)
    )
    header_rate = _t(f"{header}.amountWithTax.taxRateMinorUnits") / F.lit(100.0)
    tax_rate = (
        F.when(et == "REFUNDING", F.coalesce(ev("refunding", "amountWithTax.taxRateMinorUnits") / F.lit(100.0), header_rate))
        .when(et == "REFUNDED", F.coalesce(ev("refunded", "amountWithTax.taxRateMinorUnits") / F.lit(100.0), header_rate))
        .when(et == "CHARGEBACK", F.coalesce(ev("chargeback", "amountWithTax.taxRateMinorUnits") / F.lit(10000.0), header_rate))
        .otherwise(header_rate)
    )
    out = x.select(
        _t("id").alias("transaction_id"),
        et,
        event_id().alias("event_id"),
        _t("userId").alias("user_id"),
        utc_date(_st("occurred")).alias("occurred_date"),
        utc_date(_t("created")).alias("created_date"),
        charged.cast("long").alias("charged_minor"),
        currency.alias("currency"),
        tax_country.alias("tax_country"),
        tax_rate.cast("double").alias("tax_rate"),
    )
    return out.distinct()

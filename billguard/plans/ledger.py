"""The payment-event ledger, refund totals, and the subscription views with their last charge.

The ledger is the event table enriched with the subscription (and through it
the plan) and the payment method. Both dimensions hold one row per key, so the
ledger keeps exactly one row per event. Events whose subscription or method
key is null get a salted key, so those rows spread over all reducers instead
of piling onto one.

The subscription views do not need the ledger: each subscription's last
charge is picked from the events first (one row per subscription, reduced on
the map side), then joined to the subscription model once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billguard.functions.columns import minor_to_major, ts_lit, utc_date, utc_midnight, utc_month
from billguard.operators.joins import spread_null_key
from billguard.operators.store import PartitionedTable
from billguard.plans.dimensions import WAVE_2
from billguard.plans.events import METHOD_KEY, SUBSCRIPTION_KEY

# Launch instants (UTC) after which a region's events count as post-launch.
LAUNCHES = {
    "AMER": "2023-05-23T00:00:00",
    "LATAM": "2024-02-27T00:00:00",
    "EMEA": "2024-05-20T23:00:00",
    "EMEA/WAVE 2": "2024-06-11T00:00:00",
    "APAC": "2024-11-18T00:00:00",
}

# Currencies whose minor unit is the major unit in the charge-amount rule.
ZERO_DECIMAL_CHARGE_CURRENCIES = ("CLP", "PYG")


def invoice_end(start_created: Column, item_end: Column, period: Column, frequency: Column) -> Column:
    """Service end, else the UTC date of creation plus one billing period, at midnight."""
    day = utc_date(start_created)
    fallback = (
        F.when(period == "MONTH", utc_midnight(F.add_months(day, frequency)))
        .when(period == "YEAR", utc_midnight(F.add_months(day, 12)))
        .when(period == "DAY", utc_midnight(F.date_add(day, 1)))
        .when(period == "WEEK", utc_midnight(F.date_add(day, 7)))
    )
    return F.coalesce(item_end, fallback)


def post_launch(region: Column, occurred: Column, wave: Column) -> Column:
    """True when the event occurred at or after its region's launch, else null."""
    emea_cut = F.when(wave == F.lit(WAVE_2), ts_lit(LAUNCHES["EMEA/WAVE 2"])).otherwise(ts_lit(LAUNCHES["EMEA"]))
    cut = (
        F.when(region == "AMER", ts_lit(LAUNCHES["AMER"]))
        .when(region == "LATAM", ts_lit(LAUNCHES["LATAM"]))
        .when(region == "EMEA", emea_cut)
        .when(region == "APAC", ts_lit(LAUNCHES["APAC"]))
    )
    return F.when(occurred >= cut, F.lit(True))


def build_ledger(facts: DataFrame, subscriptions: DataFrame, methods: DataFrame, payers: DataFrame | None = None) -> DataFrame:
    """Each event with invoice period, launch flag, plan and method attributes and major-unit money.

    Returns the wide internal frame (it also carries ``amount_minor``,
    ``card_provider``, the tax country and rate and more for downstream views);
    :data:`LEDGER_COLUMNS` is the stored projection. With ``payers``, the pairs of
    subscription and method keys in ``facts``, the attributes are joined to the
    pairs first, so events already held together by pair are not shuffled again.
    """
    s = subscriptions.select(
        "subscription_id", "plan_id", "plan_market", "launch_wave", "product_name", "product_type", "channel",
        "plan_price", "payment_period", "number_of_periods_between_payments", "currency_decimal_points", "plan_found",
    ).alias("s")
    m = methods.select("payment_method_id", "funding_source", "payment_method_type", "card_provider").alias("m")
    if payers is None:
        event = (F.col("transaction_id"), F.col("event_position"))
        if SUBSCRIPTION_KEY not in facts.columns:
            facts = facts.withColumn(SUBSCRIPTION_KEY, spread_null_key(F.col("subscription_id"), *event))
        e = facts.withColumn("_pm_key", spread_null_key(F.col("payment_method_id"), *event)).alias("e")
        j = e.join(s, F.col(f"e.{SUBSCRIPTION_KEY}") == F.col("s.subscription_id"), "left").join(
            m, F.col("e._pm_key") == F.col("m.payment_method_id"), "left"
        )
    else:
        known = payers.join(s, F.col("payer_subscription") == F.col("s.subscription_id"), "left").join(
            m, F.col("payer_method") == F.col("m.payment_method_id"), "left"
        ).select("payer_subscription", "payer_method", F.struct("s.*").alias("s"), F.struct("m.*").alias("m"))
        same_payer = (F.col(f"e.{SUBSCRIPTION_KEY}") == F.col("payer_subscription")) & (F.col(f"e.{METHOD_KEY}") == F.col("payer_method"))
        j = facts.alias("e").join(known, same_payer, "left")
    invoice_start = F.coalesce(F.col("e.item_start"), F.col("e.created_at"))
    decimals = F.col("s.currency_decimal_points")
    return j.select(
        F.col("e.transaction_id").alias("transaction_id"),
        F.col("e.event_position").alias("event_position"),
        F.col("e.event_type").alias("event_type"),
        F.col("e.event_id").alias("event_id"),
        F.col("e.original_transaction_id").alias("original_transaction_id"),
        F.col("e.occurred_at").alias("occurred_at"),
        F.col("e.created_at").alias("created_at"),
        F.col("e.user_id").alias("user_id"),
        F.col("e.subscription_id").alias("subscription_id"),
        F.col("e.region").alias("region"),
        F.col("s.plan_id").alias("plan_id"),
        F.col("s.plan_market").alias("plan_market"),
        F.col("s.launch_wave").alias("launch_wave"),
        F.col("s.product_name").alias("product_name"),
        F.col("s.product_type").alias("product_type"),
        F.col("s.channel").alias("channel"),
        F.col("s.plan_price").alias("plan_price"),
        invoice_start.alias("invoice_start"),
        invoice_end(
            F.col("e.created_at"), F.col("e.item_end"), F.col("s.payment_period"),
            F.col("s.number_of_periods_between_payments"),
        ).alias("invoice_end"),
        F.col("e.currency").alias("currency"),
        minor_to_major(F.col("e.amount_minor"), decimals).alias("billed_amount"),
        minor_to_major(F.col("e.tax_minor"), decimals).alias("tax_amount"),
        minor_to_major(
            F.coalesce(F.col("e.amount_minor"), F.lit(0)) - F.coalesce(F.col("e.tax_minor"), F.lit(0)), decimals
        ).alias("revenue_amount"),
        F.coalesce(F.col("s.plan_found"), F.lit(False)).alias("plan_matched"),
        post_launch(F.col("e.region"), F.col("e.occurred_at"), F.col("s.launch_wave")).alias("is_post_launch"),
        F.col("e.payment_provider").alias("payment_provider"),
        F.col("e.payment_type").alias("payment_type"),
        F.col("m.funding_source").alias("funding_source"),
        F.col("m.payment_method_type").alias("payment_method_type"),
        F.col("e.provider_reference").alias("provider_reference"),
        F.col("e.reason").alias("reason"),
        # Internal columns for downstream views.
        F.col("e.amount_minor").alias("amount_minor"),
        F.col("m.card_provider").alias("card_provider"),
        F.col("e.legacy_exporting_source").alias("legacy_exporting_source"),
        F.col("e.payment_method_id").alias("payment_method_id"),
        F.col("e.tax_country").alias("tax_country"),
        F.col("e.tax_rate_minor").alias("tax_rate_minor"),
    )


LEDGER_COLUMNS = (
    "transaction_id", "event_position", "event_type", "event_id", "original_transaction_id", "occurred_at",
    "created_at", "user_id", "subscription_id", "region", "plan_id", "plan_market", "launch_wave", "product_name",
    "product_type", "channel", "plan_price", "invoice_start", "invoice_end", "currency", "billed_amount",
    "tax_amount", "revenue_amount", "plan_matched", "is_post_launch", "payment_provider", "payment_type",
    "funding_source", "payment_method_type", "provider_reference", "reason",
)


def ledger_by_month(spark: SparkSession, root: str) -> PartitionedTable:
    """The ledger stored under ``root``, split by the feed's region and the UTC month of creation."""
    return PartitionedTable(spark, root, {"region": F.col("region"), "month": utc_month("created_at")})


def update_ledger_partitions(ledger: DataFrame, table: PartitionedTable) -> DataFrame:
    """Bring the stored ledger up to date and list its parts: rows, billed amount, and whether this update changed them."""
    changed = table.update(ledger.select(*LEDGER_COLUMNS))
    stored = table.read().withColumn("month", utc_month("created_at")).withColumn("_changed", table.part().isin(changed))
    return stored.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.col("billed_amount").cast("decimal(28,2)")).cast("double").alias("billed_amount"),
        F.max("_changed").alias("changed"),
    )


def refund_totals(ledger: DataFrame) -> DataFrame:
    """Refunded and charged-back total per original transaction (positive for refunds)."""
    rows = ledger.where(F.col("event_type").isin("REFUNDED", "CHARGEBACK") & F.col("original_transaction_id").isNotNull())
    return rows.groupBy("original_transaction_id").agg(
        (-F.sum(F.coalesce(F.col("billed_amount"), F.lit(0.0)))).alias("total_refunded"),
        F.count(F.lit(1)).alias("refund_count"),
    )


#: What the subscription views read of a charge event.
CHARGE_COLUMNS = (
    "transaction_id", "event_position", "event_type", "event_id", "created_at", "occurred_at", "subscription_id",
    "payment_method_id", "amount_minor", "currency", "reason", "item_start", "item_end",
)

CHARGE_CANDIDATE_TYPES = ("SUCCESSFUL", "PENDING", "FAILED", "RETRYING", "CREATED")


def latest_charge_events(facts: DataFrame) -> DataFrame:
    """Each subscription's most recent non-zero charge attempt, as its raw event row.

    Latest by creation, then occurrence (null last), position and event id.
    The filter runs before the shuffle and the maximum is taken on the map side
    first, so this is cheap even when one subscription has many
    events; the subscription and method attributes are joined afterwards, on
    one row per subscription instead of on every event.
    """
    cands = facts.select(*CHARGE_COLUMNS).where(
        F.col("subscription_id").isNotNull()
        & F.col("event_type").isin(*CHARGE_CANDIDATE_TYPES)
        & F.col("amount_minor").isNotNull()
        & (F.col("amount_minor") != 0)
    )
    order = [F.col("created_at"), F.col("occurred_at"), F.col("event_position"), F.col("event_id"), F.col("transaction_id")]
    # A grouped maximum tells Spark that there is one row per subscription, so
    # reports that use no charge column drop the join and read no transactions.
    latest = F.max(F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)], F.struct(*cands.columns).alias("event")))
    rest = [F.col(f"latest.event.{c}").alias(c) for c in cands.columns if c != "subscription_id"]
    return cands.groupBy("subscription_id").agg(latest.alias("latest")).select("subscription_id", *rest)


def _charge_amount(e: str) -> Column:
    divisor = F.when(F.col(f"{e}.currency").isin(*ZERO_DECIMAL_CHARGE_CURRENCIES), F.lit(1.0)).otherwise(F.lit(100.0))
    return (F.col(f"{e}.amount_minor") / divisor).cast("double")


def _period(e: str, s: str) -> tuple[Column, Column]:
    start = F.coalesce(F.col(f"{e}.item_start"), F.col(f"{e}.created_at"))
    end = invoice_end(
        F.col(f"{e}.created_at"), F.col(f"{e}.item_end"), F.col(f"{s}.payment_period"),
        F.col(f"{s}.number_of_periods_between_payments"),
    )
    return start, end


def latest_charge(facts: DataFrame, subscriptions: DataFrame, methods: DataFrame) -> DataFrame:
    """Each subscription's most recent non-zero charge attempt, with its period and card details."""
    e = latest_charge_events(facts).alias("e")
    s = subscriptions.select("subscription_id", "payment_period", "number_of_periods_between_payments").alias("s")
    m = methods.select("payment_method_id", "card_provider", "funding_source", "payment_method_type").alias("m")
    j = e.join(s, F.col("e.subscription_id") == F.col("s.subscription_id"), "left").join(
        m, F.col("e.payment_method_id") == F.col("m.payment_method_id"), "left"
    )
    start, end = _period("e", "s")
    return j.select(
        F.col("e.subscription_id").alias("subscription_id"),
        F.col("e.transaction_id").alias("transaction_id"),
        F.col("e.event_type").alias("last_charge_result"),
        F.col("e.created_at").alias("last_charge_date"),
        F.col("e.reason").alias("last_charge_reason"),
        _charge_amount("e").alias("last_charge_amount"),
        F.col("e.currency").alias("currency"),
        start.alias("period_start"),
        end.alias("period_end"),
        F.col("m.card_provider").alias("card_provider"),
        F.col("m.funding_source").alias("funding_source"),
        F.col("m.payment_method_type").alias("payment_method_type"),
    )


ALL_SUBSCRIPTION_COLUMNS = (
    "subscription_id", "user_id", "region", "status", "channel", "product_type", "product_name", "plan_id",
    "plan_price", "plan_currency", "payment_period", "number_of_periods_between_payments", "launch_wave",
    "subscribed_in_site", "base_subscription_id", "previous_subscription_id", "start_date", "next_renewal_date",
    "next_retry_date", "termination_code", "last_charge_date", "last_charge_result", "last_charge_reason",
    "last_charge_amount", "period_start", "period_end",
)

# Extra subscription columns some reports read from the live-subscription view.
_EXTRA = ("plan_market", "plan_type", "user_email", "test_user")


def all_subscriptions(subscriptions: DataFrame, facts: DataFrame) -> DataFrame:
    """Every current subscription with its last charge (null when it has none).

    The subscription model is read once: its last-charge event is joined on
    the subscription id and the charge period is derived on the joined row.
    """
    s = subscriptions.alias("s")
    e = latest_charge_events(facts).alias("e")
    j = s.join(e, F.col("s.subscription_id") == F.col("e.subscription_id"), "left")
    start, end = _period("e", "s")
    cols = [F.col(f"s.{x}").alias(x) for x in ALL_SUBSCRIPTION_COLUMNS[:20]]
    cols += [
        F.col("e.created_at").alias("last_charge_date"),
        F.col("e.event_type").alias("last_charge_result"),
        F.col("e.reason").alias("last_charge_reason"),
        _charge_amount("e").alias("last_charge_amount"),
        start.alias("period_start"),
        end.alias("period_end"),
    ]
    cols += [F.col(f"s.{x}").alias(x) for x in _EXTRA]
    return j.select(*cols)


LIVE_STATUSES = ("ACTIVE", "CANCELED")


def active_subscriptions(all_subs: DataFrame, channels: Iterable[str] | None = None) -> DataFrame:
    """Live subscriptions (ACTIVE, or CANCELED running to its period end), optionally by channel."""
    out = all_subs.where(F.col("status").isin(*LIVE_STATUSES))
    if channels is not None:
        out = out.where(F.col("channel").isin(*list(channels)))
    return out

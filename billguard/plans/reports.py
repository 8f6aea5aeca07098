"""Finance and operations reports over the ledger and the subscription views.

Totals are summed as exact decimals (ledger money is rounded to cents) and
rounded half up, so a report does not drift with the order in which partial
sums arrive from the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billguard.functions.columns import ts_lit, utc_date, utc_month, utc_ts
from billguard.operators.numbering import number_rows_balanced
from billguard.plans.dimensions import test_users
from billguard.sources.feeds import RawTables, live

DEFAULT_SINCE = "2024-01-01T00:00:00"


def money_total(c: str) -> Column:
    return F.round(F.sum(F.col(c).cast("decimal(38,2)")), 2).cast("double")


SUMMARY_DIMENSIONS = (
    "region", "plan_market", "product_type", "product_name", "plan_id", "payment_period", "plan_price",
    "plan_currency", "status", "start_month", "last_charge_result",
)


def subscriber_summary(active: DataFrame, dimensions: Sequence[str] = SUMMARY_DIMENSIONS) -> DataFrame:
    """Live direct subscribers counted by plan, date and last-charge attributes."""
    rows = active.where(F.col("channel") == "Direct").withColumn("start_month", utc_month("start_date"))
    return rows.groupBy(*dimensions).agg(F.count(F.lit(1)).alias("subscription_count"))


def subscriber_detail(active: DataFrame) -> DataFrame:
    """The live direct subscriptions behind the subscriber summary."""
    return active.where(F.col("channel") == "Direct").select(
        "subscription_id", "user_id", "region", "plan_market", "product_name", "plan_id", "plan_price", "status",
        utc_month("start_date").alias("start_month"), "last_charge_result", "last_charge_date",
        F.col("last_charge_amount").alias("last_invoice_amount"),
    )


AMER_SUMMARY_TYPES = ("SUCCESSFUL", "REFUNDED", "CHARGEBACK")


def transaction_summary(ledger: DataFrame, since=DEFAULT_SINCE, types: Iterable[str] | None = AMER_SUMMARY_TYPES) -> DataFrame:
    """Monthly quantity and charged, tax and revenue totals by region, market, product, currency and type."""
    rows = ledger.where(F.col("created_at") >= ts_lit(since))
    if types is not None:
        rows = rows.where(F.col("event_type").isin(*list(types)))
    return rows.groupBy(
        utc_month("created_at").alias("month"), "region", "plan_market", "product_name", "currency", "event_type"
    ).agg(
        F.count(F.lit(1)).alias("quantity"),
        money_total("billed_amount").alias("charged_amount"),
        money_total("tax_amount").alias("tax_amount"),
        money_total("revenue_amount").alias("revenue_amount"),
    )


TRANSACTION_DETAIL_COLUMNS = (
    "transaction_id", "event_id", "event_type", "user_id", "subscription_id", "region", "plan_market", "launch_wave",
    "product_type", "created_at", "occurred_at", "billed_amount", "currency",
)


def transaction_detail(
    ledger: DataFrame,
    equals: dict[str, object] | None = None,
    created_from=None,
    created_to=None,
) -> DataFrame:
    """Distinct ledger rows matching exact-value filters and a half-open created_at range."""
    rows = ledger
    for column, value in (equals or {}).items():
        rows = rows.where(F.col(column).isNull() if value is None else (F.col(column) == F.lit(value)))
    if created_from is not None:
        rows = rows.where(F.col("created_at") >= ts_lit(created_from))
    if created_to is not None:
        rows = rows.where(F.col("created_at") < ts_lit(created_to))
    return rows.select(*TRANSACTION_DETAIL_COLUMNS).distinct()


ROYALTY_LINES = {"SUCCESSFUL": "CHARGE", "REFUNDED": "REFUND", "CHARGEBACK": "CHARGEBACK"}


def previous_month(as_of) -> tuple[datetime, datetime]:
    d = utc_ts(as_of)
    this_month = datetime(d.year, d.month, 1, tzinfo=d.tzinfo)
    prev = datetime(d.year - 1, 12, 1, tzinfo=d.tzinfo) if d.month == 1 else datetime(d.year, d.month - 1, 1, tzinfo=d.tzinfo)
    return prev, this_month


def royalties(ledger: DataFrame, as_of="2024-07-15T00:00:00") -> DataFrame:
    """Royalty statement for invoices starting in the calendar month before ``as_of``."""
    lo, hi = previous_month(as_of)
    line = None
    for et, label in ROYALTY_LINES.items():
        cond = F.col("event_type") == F.lit(et)
        line = F.when(cond, F.lit(label)) if line is None else line.when(cond, F.lit(label))
    rows = ledger.where(
        (F.col("invoice_start") >= ts_lit(lo))
        & (F.col("invoice_start") < ts_lit(hi))
        & F.col("event_type").isin(*ROYALTY_LINES)
    ).withColumn("line_type", line)
    return rows.groupBy(
        utc_date("invoice_start").alias("invoice_start_date"),
        utc_date("invoice_end").alias("invoice_end_date"),
        "plan_market", "product_name", "payment_provider", "plan_price", "line_type",
    ).agg(
        F.count(F.lit(1)).alias("quantity"),
        money_total("revenue_amount").alias("revenue"),
        money_total("tax_amount").alias("vat"),
        money_total("billed_amount").alias("total"),
    )


def _price_increase_rows(ledger: DataFrame, effective) -> DataFrame:
    return ledger.where((F.col("event_type") == "SUCCESSFUL") & (F.col("invoice_start") >= ts_lit(effective)))


def price_increase_summary(ledger: DataFrame, effective="2024-03-01T00:00:00") -> DataFrame:
    """Totals of successful invoices starting on or after a price change."""
    return _price_increase_rows(ledger, effective).groupBy(
        "region", "plan_market", "product_name", "plan_price", "currency"
    ).agg(
        F.count(F.lit(1)).alias("quantity"),
        money_total("billed_amount").alias("charged_amount"),
        money_total("tax_amount").alias("tax_amount"),
        money_total("revenue_amount").alias("revenue_amount"),
    )


def price_increase_detail(ledger: DataFrame, effective="2024-03-01T00:00:00") -> DataFrame:
    """The distinct successful ledger rows behind the price-increase summary."""
    return _price_increase_rows(ledger, effective).select(
        "transaction_id", "event_id", "user_id", "subscription_id", "region", "plan_market", "product_name",
        "plan_price", "invoice_start", "billed_amount", "currency",
    ).distinct()


AUTH_TYPES = ("SUCCESSFUL", "FAILED", "RETRYING")


def auth_rate_detail(ledger: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Charge events behind the authorization rate; same-day retries of one transaction count once."""
    rows = ledger.where(
        F.col("event_type").isin(*AUTH_TYPES)
        & F.col("payment_provider").isNotNull()
        & (F.col("created_at") >= ts_lit(since))
    )
    return rows.select(
        "event_id", "event_type", utc_date("created_at").alias("created_day"), "provider_reference",
        "payment_provider", "payment_type",
    ).distinct()


def _rate(part: Column, whole: Column) -> Column:
    # Rounded once, half up, in whole hundredths of a percent.
    doubled, by = part * 20_000 + whole, whole * 2
    return F.when(whole > 0, (doubled - doubled % by) / by / 100)


def auth_rate(ledger: DataFrame, since=DEFAULT_SINCE, grain: str = "month") -> DataFrame:
    """Share of successful among successful, failed and retrying charge events.

    ``grain`` is ``month`` ('yyyy-MM'), ``day`` (the UTC date) or ``overall``.
    """
    base = auth_rate_detail(ledger, since)
    keys: list[Column] = []
    if grain == "month":
        keys.append(F.date_format("created_day", "yyyy-MM").alias("month"))
    elif grain == "day":
        keys.append(F.col("created_day").alias("day"))
    elif grain != "overall":
        raise ValueError(f"unknown grain {grain!r}")
    et = F.col("event_type")
    out = base.groupBy(*keys, "payment_provider", "payment_type").agg(
        F.count_if(et == "SUCCESSFUL").alias("successful"),
        F.count_if(et == "FAILED").alias("failed"),
        F.count_if(et == "RETRYING").alias("retrying"),
    )
    total = F.col("successful") + F.col("failed") + F.col("retrying")
    return out.withColumn("auth_rate", _rate(F.col("successful"), total))


def funding_source_mix(ledger: DataFrame, lo="2024-01-01T00:00:00", hi="2024-07-01T00:00:00") -> DataFrame:
    """Monthly successful, retrying and failed charge events by card brand, funding source, plan and amount."""
    rows = ledger.where(
        F.col("event_type").isin("SUCCESSFUL", "RETRYING", "FAILED")
        & (F.col("created_at") >= ts_lit(lo))
        & (F.col("created_at") < ts_lit(hi))
    )
    base = rows.select(
        "event_id", "event_type", utc_date("created_at").alias("created_day"), "provider_reference", "card_provider",
        "funding_source", "plan_id", "billed_amount",
    ).distinct()
    et = F.col("event_type")
    return base.groupBy(
        F.date_format("created_day", "yyyy-MM").alias("month"), "card_provider", "funding_source", "plan_id",
        "billed_amount",
    ).agg(
        F.count_if(et == "SUCCESSFUL").alias("successful"),
        F.count_if(et == "RETRYING").alias("retrying"),
        F.count_if(et == "FAILED").alias("failed"),
    )


def payment_method_usage(ledger: DataFrame) -> DataFrame:
    """Latest use and event count per payment method type and funding source."""
    rows = ledger.where(F.col("event_type").isin("SUCCESSFUL", "REFUNDED", "RETRYING", "FAILED"))
    return rows.groupBy(F.upper("payment_method_type").alias("method_type"), "funding_source").agg(
        F.max(utc_date("occurred_at")).alias("last_date"), F.count(F.lit(1)).alias("event_count")
    )


def plan_switches(subscriptions: DataFrame) -> DataFrame:
    """Direct instalment subscriptions that replaced an earlier one, with the predecessor's plan (one hop)."""
    s = subscriptions.where(
        (F.col("channel") == "Direct")
        & (F.col("plan_type") == "INSTALMENTS")
        & F.col("previous_subscription_id").isNotNull()
    ).alias("s")
    p = subscriptions.select("subscription_id", "plan_type", "product_name", "status").alias("p")
    j = s.join(p, F.col("s.previous_subscription_id") == F.col("p.subscription_id"), "left")
    return j.select(
        F.col("s.subscription_id").alias("subscription_id"),
        F.col("s.user_id").alias("user_id"),
        F.col("s.plan_id").alias("plan_id"),
        F.col("s.plan_type").alias("plan_type"),
        F.col("s.start_date").alias("start_date"),
        F.col("s.previous_subscription_id").alias("previous_subscription_id"),
        F.col("p.plan_type").alias("previous_plan_type"),
        F.col("p.product_name").alias("previous_product_name"),
        F.col("p.status").alias("previous_status"),
    )


def market_cohort(all_subs: DataFrame, market: str = "BRAZIL", since=DEFAULT_SINCE) -> DataFrame:
    """Direct main subscriptions started in one market since a date, by plan and start day."""
    rows = all_subs.where(
        (F.col("channel") == "Direct")
        & (F.col("product_type") == "MAIN")
        & F.col("status").isin("ACTIVE", "CANCELED", "TERMINATED")
        & (F.col("start_date") >= ts_lit(since))
        & (F.col("plan_market") == F.lit(market))
    )
    return rows.groupBy("plan_id", "product_name", utc_date("start_date").alias("start_day")).agg(
        F.count_distinct("subscription_id").alias("subscription_count")
    )


def product_cohort(subscriptions: DataFrame, pattern: str = "sports", since=DEFAULT_SINCE) -> DataFrame:
    """Subscriptions to products whose name contains ``pattern`` (ignoring case), since a date."""
    rows = subscriptions.where(
        F.lower(F.col("product_name")).contains(pattern.lower()) & (F.col("start_date") >= ts_lit(since))
    )
    return rows.select("subscription_id", "user_id", "product_name", "status", "channel", "start_date", "user_email", "test_user")


def test_user_activity(ledger: DataFrame, users: DataFrame, marker: str = "qa.tester") -> DataFrame:
    """Ledger rows of test accounts (flag or e-mail marker); a user listed twice adds no rows."""
    testers = test_users(users, marker).select(F.col("user_id").alias("_tester")).distinct()
    return ledger.join(testers, F.col("user_id") == F.col("_tester"), "left_semi").select(
        "transaction_id", "event_position", "event_type", "user_id", "subscription_id", "billed_amount", "currency",
        "created_at",
    )


def lookup_by_ids(ledger: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Ledger rows of the supplied users; the list is a one-column DataFrame, matched by semi join."""
    ids = user_ids.select(F.col(user_ids.columns[0]).alias("_uid")).where(F.col("_uid").isNotNull()).distinct()
    return ledger.join(ids, F.col("user_id") == F.col("_uid"), "left_semi").select(
        "transaction_id", "event_position", "event_type", "event_id", "user_id", "provider_reference",
        "billed_amount", "currency", "created_at",
    )


def distinct_tiers(raw: RawTables) -> DataFrame:
    """Distinct tier values of the product catalog (null included)."""
    return live(raw.read("products")).select(F.col("record.product.tierType").alias("tier_type")).distinct()


def _attempt_fields(attempts: DataFrame) -> DataFrame:
    t = "unpackedValue.transaction"
    first_item = F.get(F.col(f"{t}.items"), 0)["subscriptionDetails"]["servicePeriod"]
    return attempts.distinct().select(
        F.col("eventId").alias("event_id"),
        F.col("userId").alias("user_id"),
        F.col(f"{t}.invoiceId").alias("invoice_id"),
        F.col(f"{t}.id").alias("transaction_id"),
        first_item["startDate"].alias("service_period_start"),
        first_item["endDate"].alias("service_period_end"),
        F.col("updatedAt").alias("updated_at"),
        F.col(f"{t}.created").alias("created_at"),
        F.col(f"{t}.currentState").isNotNull().alias("_has_state"),
        F.col(f"{t}.stateTransitions").isNotNull().alias("_has_history"),
        F.col("unpackedValue.failedRetryably.state.reason").alias("_retryable"),
        F.col("unpackedValue.failedTerminally.state.reason").alias("_terminal"),
        F.col("unpackedValue.exhaustedRetries.state.reason").alias("_exhausted"),
    )


def _failure_reason() -> Column:
    return F.coalesce(F.col("_retryable"), F.col("_terminal"), F.col("_exhausted"), F.lit(""))


def retry_attempts(attempts: DataFrame) -> DataFrame:
    """Payment attempts numbered per user and invoice, classified as retrying or failed."""
    rows = _attempt_fields(attempts)
    typed = rows.withColumn(
        "event_type",
        F.when(F.col("_retryable").isNotNull(), F.lit("RETRYING"))
        .when(F.col("_terminal").isNotNull() | F.col("_exhausted").isNotNull(), F.lit("FAILED"))
        .otherwise(F.lit("UNKNOWN")),
    )
    # Balanced numbering: one account may hold a large share of all attempts.
    order = [F.col("updated_at"), F.col("event_id"), F.xxhash64(*[F.col(c) for c in typed.columns])]
    numbered = number_rows_balanced(typed, ["user_id", "invoice_id"], order, "attempt_number")
    return numbered.where(F.col("event_type").isin("RETRYING", "FAILED")).select(
        "event_id", "user_id", "invoice_id", "transaction_id", "service_period_start", "service_period_end",
        F.col("updated_at").alias("attempt_timestamp"), F.col("attempt_number").cast("int").alias("attempt_number"), "event_type",
        _failure_reason().alias("failure_reason"),
    )


def failure_sequence(attempts: DataFrame, since="2024-04-01T00:00:00") -> DataFrame:
    """Soft and hard payment failures numbered per user and service-start day."""
    rows = _attempt_fields(attempts).where(F.col("_has_state") & F.col("_has_history"))
    typed = rows.withColumn(
        "event_type",
        F.when(F.col("_retryable").isNotNull(), F.lit("SOFT_FAILURE")).when(
            F.col("_terminal").isNotNull() | F.col("_exhausted").isNotNull(), F.lit("HARD_FAILURE")
        ),
    ).where(F.col("event_type").isNotNull())
    typed = typed.withColumn("_service_day", utc_date("service_period_start"))
    order = [F.col("created_at"), F.col("updated_at"), F.col("event_id"), F.xxhash64(*[F.col(c) for c in typed.columns])]
    numbered = number_rows_balanced(typed, ["user_id", "_service_day"], order, "attempt_number")
    return numbered.where(F.col("service_period_start") >= ts_lit(since)).select(
        "event_id", "user_id", "invoice_id", "service_period_start", "service_period_end",
        F.col("created_at").alias("attempt_timestamp"), F.col("attempt_number").cast("int").alias("attempt_number"), "event_type",
        _failure_reason().alias("failure_reason"),
    )

"""Revenue-assurance controls: exception queries over the ledger and live subscriptions.

Each control returns the rows an analyst must look at. Regional variants of the
same control (grace days, strict or inclusive comparisons, the amount basis,
which channels count) are parameters, not copies. Every control is a
declarative plan: group-bys aggregate map-side before the shuffle, and
membership tests are semi or anti joins rather than ``IN`` lists.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billguard.functions.columns import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    months_between_utc,
    ts_lit,
    utc_date,
    utc_hour,
    utc_midnight,
    utc_ts,
    whole_units_between,
)
from billguard.operators.joins import spread_null_key
from billguard.plans.dimensions import WAVE_2, marker_users, test_users

DEFAULT_SINCE = "2024-01-01T00:00:00"
DEFAULT_AS_OF = "2025-01-01T00:00:00"
DEFAULT_MARKER = "qa.tester"

DUPLICATE_CHARGE_KEYS = ("user_id", "created_day", "invoice_day", "product_name", "plan_price")


def _money_sum(c: str) -> Column:
    """Exact sum of a cents-rounded double column."""
    return F.sum(F.col(c).cast("decimal(38,2)")).cast("double")


def _with_reversals(ledger: DataFrame, charges: Column) -> DataFrame:
    """The rows that meet ``charges``, with number and total of their transaction's refunds and chargebacks.

    A reversal carries the id of the transaction it reverses, so both are found in
    one pass by transaction. Rows without an id have no reversals and spread out.
    """
    reversal = F.col("event_type").isin("REFUNDED", "CHARGEBACK") & F.col("original_transaction_id").isNotNull()
    key = spread_null_key(F.col("transaction_id"), F.col("event_id"), F.col("occurred_at"), F.col("subscription_id"))
    of_transaction = Window.partitionBy(key)
    return ledger.where(charges | reversal).withColumns({
        "_reversals": F.count_if(reversal).over(of_transaction),
        "_reversed": F.sum(F.when(reversal, F.coalesce(F.col("billed_amount"), F.lit(0.0)))).over(of_transaction),
    }).where(charges)


def _duplicate_candidates(ledger: DataFrame, since) -> DataFrame:
    charges = (F.col("event_type") == "SUCCESSFUL") & (F.col("created_at") >= ts_lit(since))
    return _with_reversals(ledger, charges).withColumns(
        {"created_day": utc_date("created_at"), "invoice_day": utc_date("invoice_start")}
    )


def duplicate_charges(ledger: DataFrame, since=DEFAULT_SINCE, keys=DUPLICATE_CHARGE_KEYS) -> DataFrame:
    """Groups of successful charges that look like one purchase billed twice, never refunded."""
    groups = _duplicate_candidates(ledger, since).groupBy(*keys).agg(
        F.count_distinct("event_id").alias("charge_count"),
        _money_sum("billed_amount").alias("charged_amount"),
        F.max(F.col("_reversals") > 0).alias("_any_refunded"),
    )
    return groups.where((F.col("charge_count") > 1) & ~F.col("_any_refunded")).select(
        *keys,
        "charge_count",
        "charged_amount",
        F.lit(0).cast("long").alias("refund_count"),
        F.lit(0.0).alias("refunded_amount"),
    )


def duplicate_charges_detail(
    ledger: DataFrame,
    users: DataFrame,
    since=DEFAULT_SINCE,
    marker: str = DEFAULT_MARKER,
) -> DataFrame:
    """Duplicate-charge groups by region and amount, test users excluded, with ids and details."""
    keys = ("region", *DUPLICATE_CHARGE_KEYS, "billed_amount")
    testers = test_users(users, marker).select(F.col("user_id").alias("_tester")).distinct()
    cands = _duplicate_candidates(ledger, since).join(testers, F.col("user_id") == F.col("_tester"), "left_anti")
    detail = F.struct(
        F.col("event_id").alias("event_id"),
        F.col("provider_reference").alias("provider_reference"),
        F.col("plan_market").alias("market"),
        F.col("billed_amount").alias("amount"),
    )
    groups = cands.groupBy(*keys).agg(
        F.count_distinct("event_id").alias("charge_count"),
        _money_sum("billed_amount").alias("charged_amount"),
        F.max(F.col("_reversals") > 0).alias("_any_refunded"),
        F.sort_array(F.collect_set("event_id")).alias("event_ids"),
        F.sort_array(F.collect_set("provider_reference")).alias("provider_references"),
        F.sort_array(F.collect_set(detail)).alias("details"),
    )
    return groups.where((F.col("charge_count") > 1) & ~F.col("_any_refunded")).select(
        *keys,
        "charge_count",
        "charged_amount",
        F.lit(0).cast("long").alias("refund_count"),
        F.lit(0.0).alias("refunded_amount"),
        "event_ids",
        "provider_references",
        "details",
    )


def duplicate_subscriptions(active: DataFrame) -> DataFrame:
    """Users holding more than one live direct main subscription."""
    rows = active.where((F.col("channel") == "Direct") & (F.col("product_type") == "MAIN"))
    by_id = F.struct("subscription_id", "product_name", "status", "start_date")
    groups = rows.groupBy("region", "user_id").agg(
        F.count_distinct("subscription_id").alias("subscription_count"),
        F.sort_array(F.collect_list(by_id)).alias("_details"),
    )
    details = F.transform(
        "_details",
        lambda d: F.struct(
            d["product_name"].alias("product_name"),
            d["status"].alias("status"),
            d["start_date"].alias("start_date"),
            d["subscription_id"].alias("subscription_id"),
        ),
    )
    return groups.where(F.col("subscription_count") > 1).select(
        "region", "user_id", "subscription_count", details.alias("details")
    )


def duplicate_subscriptions_detail(active: DataFrame) -> DataFrame:
    """All live subscriptions, of any channel or type, of users flagged by :func:`duplicate_subscriptions`."""
    flagged = duplicate_subscriptions(active).where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_flagged")
    ).distinct()
    return active.join(flagged, F.col("user_id") == F.col("_flagged"), "left_semi").select(
        "subscription_id", "user_id", "region", "status", "channel", "product_type", "product_name", "plan_price",
        "start_date", "next_renewal_date",
    )


def _midnight_before(as_of, days: int) -> datetime:
    d = utc_ts(as_of)
    return datetime(d.year, d.month, d.day, tzinfo=d.tzinfo) - timedelta(days=days)


def renewal_overdue(as_of=DEFAULT_AS_OF, grace_days: int = 18, inclusive: bool = False) -> Column:
    """Paid direct subscriptions whose renewal lies more than ``grace_days`` back (``inclusive``: or just as many)."""
    cutoff = ts_lit(_midnight_before(as_of, grace_days))
    renew = F.col("next_renewal_date")
    return (F.col("channel") == "Direct") & (F.col("plan_price") > 0) & ((renew <= cutoff) if inclusive else (renew < cutoff))


def unbilled_subscriptions(
    active: DataFrame,
    as_of=DEFAULT_AS_OF,
    grace_days: int = 18,
    inclusive: bool = False,
    require_no_retry: bool = False,
    waves: Iterable[str] | None = None,
    require_email: bool = False,
) -> DataFrame:
    """Live paid direct subscriptions whose renewal is overdue beyond the grace period.

    ``inclusive`` compares at-or-before the cutoff (EMEA rule) instead of
    strictly before (AMER); ``require_no_retry`` skips those with a scheduled
    retry (LATAM); ``waves`` and ``require_email`` limit to launch waves and to
    holders with an e-mail (EMEA).
    """
    cond = renewal_overdue(as_of, grace_days, inclusive)
    if require_no_retry:
        cond = cond & F.col("next_retry_date").isNull()
    if waves is not None:
        cond = cond & F.col("launch_wave").isin(*list(waves))
    if require_email:
        cond = cond & F.col("user_email").isNotNull()
    return active.where(cond).select(
        "subscription_id", "user_id", "region", "status", "product_name", "plan_id", "plan_price", "plan_currency",
        "next_renewal_date", "next_retry_date", "last_charge_result", "last_charge_date", "last_charge_reason",
    )


def _renewal_check(as_of) -> Column:
    return months_between_utc(F.col("next_renewal_date"), ts_lit(as_of))


def renewal_misdated(as_of=DEFAULT_AS_OF) -> Column:
    """Direct monthly or yearly subscriptions whose renewal is missing or further out than one billing frequency."""
    n = F.col("number_of_periods_between_payments")
    limit = F.when(F.col("payment_period") == "YEAR", n * 12).otherwise(n)
    return (
        (F.col("channel") == "Direct")
        & F.col("payment_period").isin("MONTH", "YEAR")
        & ((_renewal_check(as_of) > limit) | F.col("next_renewal_date").isNull() | n.isNull())
    )


def renewal_date_check(active: DataFrame, as_of=DEFAULT_AS_OF, unwaved_only: bool = False) -> DataFrame:
    """Live direct monthly or yearly subscriptions renewing further out than one billing frequency.

    ``unwaved_only`` keeps markets outside any launch wave (EMEA rule).
    """
    rows = active.where(renewal_misdated(as_of))
    if unwaved_only:
        rows = rows.where(F.col("launch_wave").isNull())
    return rows.withColumn("next_renewal_check", _renewal_check(as_of)).select(
        "subscription_id", "user_id", "region", "payment_period", "number_of_periods_between_payments", "start_date",
        "next_renewal_date", "next_renewal_check",
    )


def unrefunded_charges(ledger: DataFrame, rule: Column) -> DataFrame:
    """Ledger rows of charge attempts that meet ``rule``, have a plan and belong to a transaction without a refund."""
    charges = F.col("event_type").isin("SUCCESSFUL", "FAILED", "RETRYING") & F.col("plan_matched") & rule
    return _with_reversals(ledger, charges).where((F.col("_reversals") == 0) | (F.col("_reversed") == 0))


def above_plan(basis: str) -> Column:
    """The amount charged with tax (``charged``) or before tax (``revenue``) exceeds the plan price."""
    return F.col({"charged": "billed_amount", "revenue": "revenue_amount"}[basis]) > F.col("plan_price")


def overbilled_charges(ledger: DataFrame, since=DEFAULT_SINCE, basis: str = "charged") -> DataFrame:
    """Charge attempts above the plan price on transactions without a refund.

    ``basis='charged'`` compares the amount with tax; ``'revenue'`` the amount before tax.
    """
    return unrefunded_charges(ledger, (F.col("created_at") >= ts_lit(since)) & above_plan(basis)).select(
        "transaction_id", "event_position", "event_type", "event_id", "user_id", "subscription_id", "region",
        "plan_price", "billed_amount", "revenue_amount", "currency", "created_at",
        F.lit(None).cast("string").alias("refunded_transaction_id"),
        F.lit(0.0).alias("total_refunded"),
    )


def addons_without_base(active: DataFrame, channels: Iterable[str] | None = None) -> DataFrame:
    """Live add-ons that name no base subscription (a dangling base id is not caught here)."""
    rows = active.where((F.col("product_type") == "ADD_ON") & F.col("base_subscription_id").isNull())
    if channels is not None:
        rows = rows.where(F.col("channel").isin(*list(channels)))
    return rows.select("subscription_id", "user_id", "region", "status", "channel", "product_name", "plan_id", "start_date")


def addons_on_terminated_base(active: DataFrame, all_subs: DataFrame) -> DataFrame:
    """Live add-ons whose main base subscription is terminated."""
    a = active.where(F.col("product_type") == "ADD_ON").alias("a")
    b = all_subs.where((F.col("product_type") == "MAIN") & (F.col("status") == "TERMINATED")).alias("b")
    j = a.join(b, F.col("a.base_subscription_id") == F.col("b.subscription_id"), "inner")
    return j.select(
        F.col("a.region").alias("region"),
        F.col("a.user_id").alias("user_id"),
        F.col("a.subscription_id").alias("add_on_subscription_id"),
        F.col("a.channel").alias("add_on_channel"),
        F.col("a.product_type").alias("add_on_product_type"),
        F.col("a.status").alias("add_on_status"),
        F.col("b.subscription_id").alias("base_subscription_id"),
        F.col("b.channel").alias("base_channel"),
        F.col("b.product_type").alias("base_product_type"),
        F.col("b.status").alias("base_status"),
        F.col("b.termination_code").alias("base_termination_code"),
    )


def partner_addon_refunds(ledger: DataFrame, active: DataFrame, all_subs: DataFrame) -> DataFrame:
    """Partial refunds or chargebacks on add-ons whose base is a live partner main subscription."""
    bases = active.where((F.col("channel") == "Partner") & (F.col("product_type") == "MAIN")).select(
        F.col("subscription_id").alias("_base")
    )
    addons = all_subs.where(F.col("product_type") == "ADD_ON").join(
        bases, F.col("base_subscription_id") == F.col("_base"), "left_semi"
    ).select(F.col("subscription_id").alias("_addon")).distinct()
    rows = ledger.where(
        F.col("event_type").isin("REFUNDED", "CHARGEBACK") & ((F.col("plan_price") + F.col("billed_amount")) > 0)
    ).join(addons, F.col("subscription_id") == F.col("_addon"), "left_semi")
    return rows.select(
        "transaction_id", "event_type", "event_id", "user_id", "subscription_id", "region", "plan_price",
        "billed_amount", "currency", "occurred_at",
    ).distinct()


def live_addons(active: DataFrame) -> DataFrame:
    """Live direct add-on subscriptions."""
    return active.where((F.col("channel") == "Direct") & (F.col("product_type") == "ADD_ON")).select(
        "subscription_id", "user_id", "region", "status", "product_name", "base_subscription_id", "start_date",
        "next_renewal_date",
    )


def subscriptions_in_grace(
    active: DataFrame, as_of=DEFAULT_AS_OF, inclusive: bool = False, channels: Iterable[str] | None = None
) -> DataFrame:
    """Active subscriptions per past renewal date: those in their payment grace period."""
    cutoff = ts_lit(_midnight_before(as_of, 0))
    renew = F.col("next_renewal_date")
    rows = active.where((F.col("status") == "ACTIVE") & ((renew <= cutoff) if inclusive else (renew < cutoff)))
    if channels is not None:
        rows = rows.where(F.col("channel").isin(*list(channels)))
    return rows.groupBy(utc_date(renew).alias("renewal_date")).agg(F.count(F.lit(1)).alias("subscription_count"))


def daily_volume(ledger: DataFrame, since=DEFAULT_SINCE) -> DataFrame:
    """Daily successful charges (by creation) and refunds (by occurrence)."""
    et = F.col("event_type")
    day = F.when(et == "SUCCESSFUL", utc_date("created_at")).when(et == "REFUNDED", utc_date("occurred_at"))
    rows = ledger.where(et.isin("SUCCESSFUL", "REFUNDED")).withColumn("day", day).where(
        F.col("day").isNotNull() & (utc_midnight("day") >= ts_lit(since))
    )
    return rows.groupBy("day", "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.count_distinct("event_id").alias("distinct_events")
    )


def launch_wave_totals(ledger: DataFrame, wave: str | None = WAVE_2, since="2024-06-11T00:00:00") -> DataFrame:
    """Daily successful and refunded distinct events of one EMEA launch wave, by market and product type."""
    wave_cond = F.col("launch_wave").isNull() if wave is None else (F.col("launch_wave") == F.lit(wave))
    rows = ledger.where(
        (F.col("region") == "EMEA")
        & wave_cond
        & F.col("event_type").isin("SUCCESSFUL", "REFUNDED")
        & (F.col("occurred_at") >= ts_lit(since))
    )
    return rows.groupBy(
        utc_date("occurred_at").alias("day"), "plan_market", "product_type", "event_type"
    ).agg(F.count_distinct("event_id").alias("distinct_events"))


def recurring_job_volume(ledger: DataFrame, since="2024-10-01T00:00:00") -> DataFrame:
    """Hourly distinct automated renewal events by result."""
    rows = ledger.where(
        (F.col("payment_type") == "AUTOMATED")
        & F.col("event_type").isin("SUCCESSFUL", "FAILED", "RETRYING", "CREATED")
        & (F.col("created_at") >= ts_lit(since))
    )
    return rows.groupBy(
        utc_date("created_at").alias("created_day"), utc_hour("created_at").alias("created_hour"), "event_type"
    ).agg(F.count_distinct("event_id").alias("event_count"))


def fast_settlements(ledger: DataFrame, funding_source: str | None = None) -> DataFrame:
    """Pending events followed by success less than one hour later, per provider reference."""
    rows = ledger.where(
        F.col("event_type").isin("PENDING", "SUCCESSFUL")
        & F.col("provider_reference").isNotNull()
        & F.col("occurred_at").isNotNull()
    )
    if funding_source is not None:
        rows = rows.where(F.col("funding_source") == F.lit(funding_source))
    w = Window.partitionBy("provider_reference").orderBy("occurred_at", "event_position", "transaction_id")
    nxt = rows.select(
        "provider_reference", "transaction_id", "event_type", "occurred_at",
        F.lead("event_type").over(w).alias("_next_type"),
        F.lead("occurred_at").over(w).alias("_next_at"),
    )
    hit = nxt.where(
        (F.col("event_type") == "PENDING")
        & (F.col("_next_type") == "SUCCESSFUL")
        & (whole_units_between("occurred_at", "_next_at", MICROS_PER_HOUR) == 0)
    )
    return hit.select(
        "provider_reference",
        "transaction_id",
        F.col("occurred_at").alias("pending_at"),
        F.col("_next_at").alias("successful_at"),
        whole_units_between("occurred_at", "_next_at", MICROS_PER_MINUTE).alias("elapsed_minutes"),
    )


# Launch cutoffs per EMEA wave: subscriptions started at or before them are test traffic.
TEST_CUTOFFS = {None: "2024-05-20T23:00:00", WAVE_2: "2024-06-11T00:00:00"}


def test_subscriptions(active: DataFrame, users: DataFrame, marker: str = DEFAULT_MARKER, cutoffs=None) -> DataFrame:
    """Active EMEA direct subscriptions that are test traffic: marker accounts or pre-launch starts."""
    cutoffs = TEST_CUTOFFS if cutoffs is None else cutoffs
    base = active.where(
        (F.col("region") == "EMEA")
        & (F.col("status") == "ACTIVE")
        & (F.col("channel") == "Direct")
        & (F.col("subscribed_in_site").isNull() | (F.col("subscribed_in_site") != "LEGACY_SITE"))
    )
    markers = marker_users(users, marker).select(F.col("user_id").alias("_marker")).distinct()
    cutoff = None
    for wave, ts in cutoffs.items():
        cond = F.col("launch_wave").isNull() if wave is None else (F.col("launch_wave") == F.lit(wave))
        cutoff = F.when(cond, ts_lit(ts)) if cutoff is None else cutoff.when(cond, ts_lit(ts))
    flagged = base.join(markers, F.col("user_id") == F.col("_marker"), "left").where(
        F.col("_marker").isNotNull() | (F.col("start_date") <= cutoff)
    )
    return flagged.select("subscription_id", "user_id", "launch_wave", "start_date", "product_name").distinct()


def _balances(rows: DataFrame) -> DataFrame:
    """Per transaction: charged (successful rows) and refunded (reversals pointing at it)."""
    charge = F.col("event_type") == "SUCCESSFUL"
    reversal = F.col("event_type").isin("REFUNDED", "CHARGEBACK") & F.col("original_transaction_id").isNotNull()

    def total(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("billed_amount")).cast("decimal(38,2)")).cast("double"), F.lit(0.0))

    # A reversal carries the id of the transaction it reverses: one aggregation sees both sides.
    return rows.where(charge | reversal).groupBy("transaction_id").agg(
        F.first(F.when(charge, F.col("user_id")), ignorenulls=True).alias("user_id"),
        F.min(F.when(charge, F.col("provider_reference"))).alias("provider_reference"),
        total(charge).alias("charged_amount"),
        total(reversal).alias("refunded_amount"),
        F.count_if(charge).alias("_charges"),
    ).where("_charges > 0").drop("_charges")


def _refund_amount() -> Column:
    total = F.col("charged_amount").cast("decimal(38,2)") + F.col("refunded_amount").cast("decimal(38,2)")
    return (-total).cast("double")


def test_refunds_due(ledger: DataFrame, users: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Successful non-legacy charges of marker accounts that still hold a positive balance."""
    markers = marker_users(users, marker).select(F.col("user_id").alias("_uid"), "email").distinct()
    rows = ledger.where(F.col("legacy_exporting_source").isNull()).join(
        markers.select("_uid").distinct(), F.col("user_id") == F.col("_uid"), "left_semi"
    )
    bal = _balances(rows).where(
        (F.col("charged_amount").cast("decimal(38,2)") + F.col("refunded_amount").cast("decimal(38,2)")) > 0
    )
    return bal.join(markers, F.col("user_id") == F.col("_uid"), "inner").select(
        "transaction_id", "user_id", "email", "provider_reference", "charged_amount", "refunded_amount",
        _refund_amount().alias("refund_amount"),
    )


def refund_batch_check(ledger: DataFrame, references: DataFrame) -> DataFrame:
    """Balance of each transaction with a successful charge under one of the supplied references.

    ``references`` is a one-column DataFrame of provider references (any
    column name), so lists of thousands travel as data, not as literals.
    """
    refs = references.select(F.col(references.columns[0]).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    listed = ledger.where(F.col("event_type") == "SUCCESSFUL").join(
        refs, F.col("provider_reference") == F.col("_ref"), "inner"
    ).groupBy(F.col("transaction_id").alias("_tid")).agg(F.min("_ref").alias("_listed_ref"))
    rows = ledger.join(listed.select("_tid"), F.col("transaction_id") == F.col("_tid"), "left_semi")
    bal = _balances(rows)
    return bal.join(listed, F.col("transaction_id") == F.col("_tid"), "inner").select(
        "transaction_id",
        F.col("_listed_ref").alias("provider_reference"),
        "charged_amount",
        "refunded_amount",
        _refund_amount().alias("refund_amount"),
    )


def unflagged_test_users(users: DataFrame, emails: DataFrame) -> DataFrame:
    """Listed test accounts (exact e-mail match) whose test flag is null."""
    listed = emails.select(F.col(emails.columns[0]).alias("_email")).where(F.col("_email").isNotNull()).distinct()
    rows = users.where(F.col("test_user").isNull()).join(listed, F.col("email") == F.col("_email"), "left_semi")
    return rows.select("user_id", "email", "region").distinct()


"""Finance reports on the ledger: deferral, tax, consolidation, over-refunds, disputes, history and recurring revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billguard.functions.columns import STATUS_PREFIX, strip, utc_date, utc_month, utc_ts
from billguard.plans.controls import DEFAULT_AS_OF
from billguard.plans.dimensions import channel_of
from billguard.sources.feeds import RawTables, live

MONEY_EVENTS = ("SUCCESSFUL", "REFUNDED", "CHARGEBACK")


def cents(amount: str | Column) -> Column:
    return (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(38,2)")


def deferred_revenue(ledger: DataFrame) -> DataFrame:
    """Billed, recognized and still deferred revenue per month, market, product and currency.

    A paid invoice is earned evenly over the days of its service period; without
    a period, on its first day. Invoices with the same period are added up first
    and then split by month, so the rows grow by periods, not by days.
    """
    start, end = utc_date("invoice_start"), utc_date("invoice_end")
    keys = ("plan_market", "product_name", "currency")
    periods = ledger.where(F.col("event_type") == "SUCCESSFUL").groupBy(
        *keys, start.alias("_start"), F.when(end > start, end).otherwise(F.date_add(start, 1)).alias("_end")
    ).agg(F.sum(cents("revenue_amount")).cast("double").alias("_revenue"))
    months = F.sequence(F.trunc("_start", "MM"), F.trunc(F.date_sub("_end", 1), "MM"), F.expr("interval 1 month"))
    split = periods.withColumn("_month", F.explode_outer(months))
    next_month = F.add_months("_month", 1)
    daily = F.col("_revenue") / F.datediff("_end", "_start")
    earned = daily * F.datediff(F.least(F.col("_end"), next_month), F.greatest("_start", "_month"))
    later = daily * F.greatest(F.datediff("_end", next_month), F.lit(0))
    undated = F.col("_start").isNull()
    return split.groupBy(F.date_format("_month", "yyyy-MM").alias("month"), *keys).agg(
        F.round(F.sum(F.when(undated | (F.col("_start") >= F.col("_month")), F.col("_revenue")).otherwise(0.0)), 6).alias("billed_revenue"),
        F.round(F.sum(F.when(undated, F.col("_revenue")).otherwise(earned)), 6).alias("recognized_revenue"),
        F.round(F.sum(F.when(undated, 0.0).otherwise(later)), 6).alias("deferred_revenue"),
    )


def over_refunded_charges(ledger: DataFrame) -> DataFrame:
    """Transactions on which refunds and chargebacks give back more than was charged."""
    kind = F.col("event_type")

    def total(event_type: str) -> Column:
        of = kind == event_type
        if event_type != "SUCCESSFUL":
            of = of & F.col("original_transaction_id").isNotNull()
        return F.coalesce(F.sum(F.when(of, cents("billed_amount"))), F.lit(0).cast("decimal(38,2)"))

    balances = ledger.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("currency").alias("currency"),
        total("SUCCESSFUL").alias("charged_amount"),
        (-total("REFUNDED")).alias("refunded_amount"),
        (-total("CHARGEBACK")).alias("chargeback_amount"),
        (F.count_if(kind == "CHARGEBACK REJECTED") > 0).alias("chargeback_rejected"),
    )
    excess = F.col("refunded_amount") + F.col("chargeback_amount") - F.col("charged_amount")
    amounts = ("charged_amount", "refunded_amount", "chargeback_amount", "excess_amount")
    return balances.withColumn("excess_amount", excess).where("excess_amount > 0").select(
        "transaction_id", "user_id", "currency", *[F.col(a).cast("double").alias(a) for a in amounts], "chargeback_rejected"
    )


def provider_reference_trace(ledger: DataFrame, references: DataFrame) -> DataFrame:
    """The full history of every payment behind the listed provider references.

    ``references`` is a one-column DataFrame. A reference that leads nowhere gives one row of nulls.
    """
    listed = references.select(F.col(references.columns[0]).alias("listed_reference")).where("listed_reference is not null").distinct()
    carriers = ledger.where(F.col("transaction_id").isNotNull()).select("provider_reference", F.col("transaction_id").alias("_tid"))
    found = carriers.join(listed, F.col("provider_reference") == F.col("listed_reference")).select("listed_reference", "_tid").distinct()
    columns = (
        "transaction_id", "event_position", "event_type", "event_id", "occurred_at", "user_id", "subscription_id",
        "billed_amount", "currency", "reason",
    )
    history = ledger.join(found, F.col("transaction_id") == F.col("_tid")).select(
        F.col("listed_reference").alias("_ref"), F.col("provider_reference").eqNullSafe(F.col("listed_reference")).alias("_carries"), *columns
    )
    return listed.join(history, F.col("listed_reference") == F.col("_ref"), "left").select(
        "listed_reference", F.coalesce("_carries", F.lit(False)).alias("carries_reference"), *columns
    )


def tax_return(ledger: DataFrame) -> DataFrame:
    """Taxable revenue and tax per month, country and rate, beside the tax that the rate gives."""
    expected = F.round(F.col("revenue_amount").cast("decimal(18,2)") * F.col("tax_rate_minor").cast("decimal(10,0)") / F.lit(10_000), 2)
    return ledger.where(F.col("event_type").isin(*MONEY_EVENTS)).groupBy(
        utc_month("occurred_at").alias("month"), F.col("tax_country").alias("tax_country_code"),
        (F.col("tax_rate_minor") / F.lit(10_000.0)).alias("tax_rate"), "currency",
    ).agg(
        F.count(F.lit(1)).alias("quantity"),
        F.sum(cents("revenue_amount")).cast("double").alias("taxable_amount"),
        F.sum(cents("tax_amount")).cast("double").alias("tax_amount"),
        F.sum(cents(expected)).cast("double").alias("expected_tax"),
    )


def with_rate(days: DataFrame, rates: DataFrame, reporting: str) -> DataFrame:
    """``days`` with ``_rate``, what one unit of ``reporting`` costs in their currency; null if that is unknown.

    ``days`` has ``_day``, ``currency`` and ``plan_matched``. A day takes the latest rate at or before it.
    """
    by_date = Window.partitionBy("target").orderBy("rate_date")
    spans = rates.where((F.col("base") == reporting) & (F.col("rate") > 0)).select(
        "target", "rate", "rate_date", F.lead("rate_date").over(by_date).alias("_until")
    )
    valid = (F.col("_day") >= F.col("rate_date")) & (F.col("_until").isNull() | (F.col("_day") < F.col("_until")))
    return days.join(spans, (F.col("currency") == F.col("target")) & valid, "left").withColumn(
        "_rate", F.when(F.col("plan_matched") & F.col("_day").isNotNull(), F.when(F.col("currency") == reporting, 1.0).otherwise(F.col("rate")))
    )


def consolidated_revenue(ledger: DataFrame, rates: DataFrame, reporting: str = "USD") -> DataFrame:
    """Revenue of every currency in the ``reporting`` currency, and the number of rows that have no rate.

    The ledger is added up by day first, so only days meet the rates.
    """
    days = ledger.where(F.col("event_type").isin(*MONEY_EVENTS)).groupBy(
        utc_date("occurred_at").alias("_day"), "region", "currency", "plan_matched"
    ).agg(F.sum(cents("revenue_amount")).cast("double").alias("_revenue"), F.count(F.lit(1)).alias("_n"))
    rated = with_rate(days, rates, reporting)
    known = F.col("_rate").isNotNull()
    return rated.groupBy(F.date_format("_day", "yyyy-MM").alias("month"), "region", "currency").agg(
        F.round(F.coalesce(F.sum(F.col("_revenue") / F.col("_rate")), F.lit(0.0)), 6).alias("converted_revenue"),
        F.sum(F.when(known, F.col("_n")).otherwise(0)).alias("converted_count"),
        F.sum(F.when(known, 0).otherwise(F.col("_n"))).alias("unconverted_count"),
    )


def subscription_history(raw: RawTables) -> DataFrame:
    """Spans of time in which a subscription kept its status, channel, plan and renewal date."""
    s = "record.subscription"
    tracked = ("status", "channel", "plan_id", "next_renewal_date")
    versions = live(raw.read("subscription_records")).select(
        F.col(f"{s}.globalSubscriptionId").alias("subscription_id"), strip(f"{s}.status", STATUS_PREFIX).alias("status"),
        channel_of(f"{s}.direct", f"{s}.iap", f"{s}.partner").alias("channel"), F.col(f"{s}.pricePlanId").alias("plan_id"),
        F.col(f"{s}.nextRenewalDate").alias("next_renewal_date"), F.col(f"{s}.updated").alias("valid_from"),
    ).where("subscription_id is not null").distinct()
    in_time = Window.partitionBy("subscription_id").orderBy("valid_from", *tracked)
    before = F.lag(F.struct(*tracked)).over(in_time)
    states = versions.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*tracked)))
    return states.select(
        "subscription_id", F.row_number().over(in_time).alias("version_number"), *tracked, "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), F.lead(F.lit(True)).over(in_time).isNull().alias("is_current"),
    )


def recurring_revenue_bridge(subscriptions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What new, returning, growing, shrinking and lost customers changed in monthly recurring revenue.

    A subscription adds its monthly value in the month it starts and takes it
    away in the month it ends. Only these two changes are added up and ordered per
    customer, so a subscription costs two rows however many months it runs.
    Subscriptions without a user are customers of their own.
    """
    n = F.coalesce(F.nullif("number_of_periods_between_payments", F.lit(0)), F.lit(1))
    period = F.col("payment_period")
    months = F.when(period == "MONTH", n).when(period == "YEAR", 12.0).when(period == "WEEK", 12 / 52).when(period == "DAY", 12 / 365)
    # Decimals, so that what a subscription added and took away cancel exactly.
    value = (F.col("plan_price") / months).cast("decimal(30,12)")
    start, end = F.trunc(utc_date("start_date"), "MM"), F.trunc(utc_date("termination_date"), "MM")
    paid = subscriptions.where(
        F.col("start_date").isNotNull() & (F.col("plan_price") > 0) & months.isNotNull()
        & ~F.col("plan_type").eqNullSafe("ONE_OFF") & (end.isNull() | (end > start))
    )
    own = F.when(F.col("user_id").isNull(), F.col("subscription_id"))
    customer = ("user_id", "_own", "plan_currency")
    steps = F.array(F.struct(start.alias("month"), value.alias("change")), F.struct(end.alias("month"), (-value).alias("change")))
    changes = (
        paid.select("user_id", own.alias("_own"), "plan_currency", F.inline(steps))
        .where(F.add_months("month", 1) <= F.lit(utc_ts(as_of).date()))
        .groupBy(*customer, "month").agg(F.sum("change").alias("_change"))
    )
    so_far = Window.partitionBy(*customer).orderBy("month")
    totals = changes.withColumn("_total", F.sum("_change").over(so_far))
    totals = totals.withColumn("_peak_before", F.max("_total").over(so_far.rowsBetween(Window.unboundedPreceding, -1)))
    before, total = F.col("_total") - F.col("_change"), F.col("_total")
    movement = (
        F.when(total == 0, "CHURN")
        .when((before == 0) & (F.coalesce("_peak_before", F.lit(0)) > 0), "RETURNING")
        .when(before == 0, "NEW")
        .when(F.col("_change") > 0, "EXPANSION")
        .otherwise("CONTRACTION")
    )
    return totals.where(F.abs("_change") >= 0.005).groupBy(
        F.date_format("month", "yyyy-MM").alias("month"), "plan_currency", movement.alias("movement")
    ).agg(F.count(F.lit(1)).alias("customer_count"), F.round(F.sum("_change"), 6).cast("double").alias("mrr_change"))

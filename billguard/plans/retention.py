"""Keeping customers: renewals that are about to fail, and what each month's new customers bring in."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billguard.functions.columns import ts_lit, utc_date, utc_month, utc_ts
from billguard.plans.controls import DEFAULT_AS_OF
from billguard.plans.finance import MONEY_EVENTS, cents, with_rate

UNUSABLE_METHODS = ("INVALID", "EXPIRED", "CANCELED", "DELETED", "TIMED_OUT")


def renewals_at_risk(subscriptions: DataFrame, methods: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Direct renewals of the next ``days`` days whose payment method is missing, unusable or expires first.

    A card is good to the end of its expiry month; a method without an expiry doesn't expire.
    """
    day = utc_ts(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    renewal = F.col("next_renewal_date")
    due = subscriptions.where(
        (F.col("channel") == "Direct") & (F.col("status") == "ACTIVE") & (F.col("plan_price") > 0)
        & (renewal >= ts_lit(day)) & (renewal < ts_lit(day + timedelta(days=days)))
    )
    method = methods.select(F.col("payment_method_id").alias("_method"), F.col("status").alias("_state"), "card_expiry")
    reason = (
        F.when(F.col("_method").isNull(), "NO_METHOD")
        .when(F.col("_state").isin(*UNUSABLE_METHODS), "UNUSABLE")
        .when(F.col("card_expiry") < utc_month(renewal), "CARD_EXPIRES")
    )
    return due.join(method, F.col("direct_payment_method_id") == F.col("_method"), "left").withColumn("reason", reason).where(
        "reason is not null"
    ).select(
        "subscription_id", "user_id", "region", "next_renewal_date", "plan_price", "plan_currency",
        F.col("direct_payment_method_id").alias("payment_method_id"), "reason",
    )


def _customer_months(subscriptions: DataFrame) -> DataFrame:
    """Per customer the months in which they joined, became active or stopped being active.

    A subscription adds one in the month it starts and takes one away in the
    month it ends, so overlapping subscriptions cost two rows each, however long they run.
    """
    start, end = F.trunc(utc_date("start_date"), "MM"), F.trunc(utc_date("termination_date"), "MM")
    # One that ends in its first month, or before it, still makes its holder a customer.
    end = F.when(end.isNotNull(), F.greatest(start, end))
    steps = F.array(F.struct(start.alias("month"), F.lit(1).alias("step")), F.struct(end.alias("month"), F.lit(-1).alias("step")))
    changes = subscriptions.where("user_id is not null and start_date is not null").select("user_id", F.inline(steps)).where(
        "month is not null"
    ).groupBy("user_id", "month").agg(F.sum("step").alias("_step"))
    in_time = Window.partitionBy("user_id").orderBy("month")
    running = changes.select(
        "user_id", "month", F.min("month").over(in_time).alias("cohort"), (F.sum("_step").over(in_time) > 0).cast("int").alias("_active")
    )
    return running.withColumn("active", F.col("_active") - F.lag("_active", 1, 0).over(in_time))


def cohort_lifetime_value(
    subscriptions: DataFrame, ledger: DataFrame, rates: DataFrame, as_of=DEFAULT_AS_OF, reporting: str = "USD"
) -> DataFrame:
    """Customers still subscribed and revenue so far, per month of joining and month since.

    Only months that have ended by ``as_of`` are listed. Revenue is converted as in
    ``consolidated_revenue``; what a customer paid before joining counts from the first month on.
    """
    last = F.add_months(F.trunc(F.lit(utc_ts(as_of).date()), "MM"), -1)
    months = _customer_months(subscriptions)
    joined = F.col("month") == F.col("cohort")
    zero = F.lit(0)
    counts = months.groupBy("cohort", "month").agg(
        F.count_if(joined).alias("customers"), F.sum("active").alias("active")
    ).select("cohort", "month", "customers", "active", F.lit(0.0).alias("revenue"), zero.alias("unconverted"))

    # Added up per customer and day first, so an account with many charges joins with few rows.
    sold = ledger.where(F.col("event_type").isin(*MONEY_EVENTS) & F.col("occurred_at").isNotNull() & F.col("user_id").isNotNull())
    by_customer = sold.groupBy("user_id", utc_date("occurred_at").alias("_day"), "currency", "plan_matched").agg(
        F.sum(cents("revenue_amount")).alias("_revenue"), F.count(F.lit(1)).alias("_n")
    )
    by_day = by_customer.join(months.where(joined).select("user_id", "cohort"), "user_id").groupBy(
        "cohort", "_day", "currency", "plan_matched"
    ).agg(F.sum("_revenue").cast("double").alias("_revenue"), F.sum("_n").alias("_n"))
    revenue = with_rate(by_day, rates, reporting).groupBy("cohort", F.greatest("cohort", F.trunc("_day", "MM")).alias("month")).agg(
        F.coalesce(F.sum(F.col("_revenue") / F.col("_rate")), F.lit(0.0)).alias("revenue"),
        F.sum(F.when(F.col("_rate").isNull(), F.col("_n")).otherwise(0)).alias("unconverted"),
    ).select("cohort", "month", zero.alias("customers"), zero.alias("active"), "revenue", "unconverted")

    listed = months.where(joined & (F.col("cohort") <= last)).select("cohort").distinct().select(
        "cohort", F.explode(F.sequence("cohort", last, F.expr("interval 1 month"))).alias("month"),
        zero.alias("customers"), zero.alias("active"), F.lit(0.0).alias("revenue"), zero.alias("unconverted"),
    )
    sums = ("customers", "active", "revenue", "unconverted")
    monthly = counts.unionByName(revenue).unionByName(listed).groupBy("cohort", "month").agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.partitionBy("cohort").orderBy("month")
    number = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    return monthly.where(F.col("month") <= last).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), number.alias("month_number"),
        F.sum("customers").over(so_far).alias("customer_count"), F.sum("active").over(so_far).alias("active_customers"),
        F.round(F.sum("revenue").over(so_far), 6).alias("revenue_to_date"), F.sum("unconverted").over(so_far).alias("unconverted_count"),
    )

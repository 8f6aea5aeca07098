"""One work list of billing findings, each region checked under its own rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.functions.columns import ts_lit
from billguard.plans.controls import DEFAULT_AS_OF, above_plan, renewal_misdated, renewal_overdue, unrefunded_charges


def regional_control_worklist(active: DataFrame, ledger: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unbilled, misdated and overbilled subjects per region, each listed once.

    The regions' rules are conditions of one pass over the live subscriptions and
    one over the ledger, so a further region adds no scan. A region without rules
    has no findings.
    """
    region, waved = F.col("region"), F.col("launch_wave").isNotNull()
    unbilled = (
        ((region == "AMER") & renewal_overdue(as_of, 18))
        | ((region == "LATAM") & renewal_overdue(as_of, 16) & F.col("next_retry_date").isNull())
        | ((region == "EMEA") & renewal_overdue(as_of, 16, inclusive=True) & waved)
    )
    misdated = (region.isin("AMER", "LATAM") | ((region == "EMEA") & ~waved)) & renewal_misdated(as_of)
    found = F.array_compact(F.array(
        F.when(unbilled, F.lit("unbilled_subscriptions")), F.when(misdated, F.lit("renewal_date_check")),
    ))
    subscriptions = active.select("region", F.explode(found).alias("control"), F.col("subscription_id").alias("subject_id"), "user_id")

    emea_start = F.when(waved, ts_lit("2024-06-11T00:00:00")).otherwise(ts_lit("2024-05-20T23:00:00"))
    overbilled = (
        ((region == "AMER") & above_plan("revenue") & (F.col("created_at") >= ts_lit("2024-01-01T00:00:00")))
        | ((region == "LATAM") & above_plan("charged") & (F.col("occurred_at") >= ts_lit("2024-03-21T00:00:00")))
        | ((region == "EMEA") & above_plan("charged") & (F.col("created_at") >= emea_start))
    )
    charges = unrefunded_charges(ledger, overbilled).select(
        "region", F.lit("overbilled_charges").alias("control"), F.col("transaction_id").alias("subject_id"), "user_id"
    )
    return subscriptions.unionByName(charges).groupBy("region", "control", "subject_id").agg(F.min("user_id").alias("user_id"))

"""Dashboard analytics: subscription chains and sketch-based ledger statistics.

The sketches (HyperLogLog++ distinct counts, Greenwald-Khanna quantiles) are
mergeable partial aggregates, so they run map-side and shuffle one small
buffer per group rather than the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.functions.columns import utc_month
from billguard.operators.chains import resolve_chains


def subscription_chains(subscriptions: DataFrame) -> DataFrame:
    """Root, depth and cycle flag of each subscription's predecessor chain."""
    nodes = subscriptions.select(F.col("subscription_id").alias("id"), F.col("previous_subscription_id").alias("parent"))
    out = resolve_chains(nodes)
    return out.select(
        F.col("id").alias("subscription_id"),
        F.col("root").alias("root_subscription_id"),
        F.col("depth").alias("chain_depth"),
        "in_cycle",
    )


def approx_distinct_payers(ledger: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct paying users per region and UTC month (HyperLogLog++)."""
    rows = ledger.where((F.col("event_type") == "SUCCESSFUL") & F.col("user_id").isNotNull())
    return rows.groupBy("region", utc_month("created_at").alias("month")).agg(
        F.approx_count_distinct("user_id", rsd=relative_sd).cast("double").alias("approx_payers")
    )


QUANTILES = (0.5, 0.9, 0.99)


def charge_amount_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful charge amounts per currency.

    ``accuracy`` bounds the rank error to ``n / accuracy``.
    """
    rows = ledger.where(
        (F.col("event_type") == "SUCCESSFUL") & F.col("currency").isNotNull() & F.col("billed_amount").isNotNull()
    )
    q = F.percentile_approx("billed_amount", list(QUANTILES), accuracy)
    agg = rows.groupBy("currency").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "currency", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )

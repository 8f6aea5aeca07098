"""Sales that app stores and partners report against the subscriptions held through them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billguard.functions.columns import utc_date
from billguard.operators.store import ModelStore
from billguard.plans.dimensions import channel_of, current_subscriptions
from billguard.sources.feeds import RawTables
from billguard.streaming.ingest import parsed_rows

#: Per channel: report folder, format of the date column, and the columns for party, date, revenue and units.
SALES_REPORTS = {
    "IAP": ("store_earnings", "yyyy-MM", "Store", "Period", "Proceeds", "Units"),
    "Partner": ("partner_sales", "yyyy-MM-dd", "Partner_SKU", "Report_Date", "Net_Revenue__USD_", "Units_Sold"),
}


def _number(cell: Column) -> Column:
    """The cell as a number; anything else, infinity included, is zero."""
    value = cell.try_cast("double")
    return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)


def reported_sales(landed_files: DataFrame) -> DataFrame:
    """Distinct report lines of both channels. ``problem`` tells why a file or line can't be used."""
    both = None
    for channel, (folder, date_format, party, day, revenue, units) in SALES_REPORTS.items():
        files = landed_files.where(F.col("path").rlike(rf"^landing/reports/{folder}/{folder}_[^/]*\.csv$"))
        # Lines that are equal in all their columns count once, whichever files they are in.
        lines = parsed_rows(files.select("path", F.col("content").alias("value"))).groupBy("row_key", "cells", "rejected").agg(
            F.min("path").alias("path")
        ).withColumn("_c", F.from_json("cells", "map<string,string>"))
        month = F.trunc(F.to_date(F.try_to_timestamp(F.col("_c")[day], F.lit(date_format))), "MM")
        typed = lines.select(
            F.lit(channel).alias("channel"), F.col("_c")[party].alias("party"), month.alias("month"),
            _number(F.col("_c")[revenue]).alias("revenue"), _number(F.col("_c")[units]).alias("units"), "path",
            F.coalesce("rejected", F.when(month.isNull(), F.concat(F.lit(f"no valid month in {day}: "), "cells"))).alias("problem"),
        )
        both = typed if both is None else both.unionByName(typed)
    return both


def third_party_sales_check(raw: RawTables, store: ModelStore) -> DataFrame:
    """Reported sales and live subscriptions per channel, party and month, and which of the two is missing.

    The months run from a channel's first to its last report. All report lines are
    stored as ``third_party_sales``, unusable ones with their ``problem``.
    """
    lines = store.replace("third_party_sales", reported_sales(raw.read("landed_files"))).where("problem is null")
    reported = lines.groupBy("channel", "party", "month").agg(
        F.sum("units").cast("long").alias("units"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("lines"), F.lit(0).alias("live")
    )
    # One row per channel, of which there are two.
    span = F.broadcast(lines.groupBy("channel").agg(F.min("month").alias("_first"), F.max("month").alias("_last")))
    held = current_subscriptions(raw).select(
        channel_of().alias("channel"), F.col("iap.provider").alias("_store"), F.col("partner.sku").alias("_sku"),
        F.trunc(utc_date("startDate"), "MM").alias("_start"), F.trunc(utc_date("terminationDate"), "MM").alias("_end"),
    ).join(span, "channel")
    begin, end = F.greatest("_start", "_first"), F.least("_end", "_last")
    live = held.where(F.col("_start").isNotNull() & (begin <= end)).select(
        "channel", F.when(F.col("channel") == "IAP", F.col("_store")).otherwise(F.col("_sku")).alias("party"),
        F.explode(F.sequence(begin, end, F.expr("interval 1 month"))).alias("month"),
    ).groupBy("channel", "party", "month").agg(
        F.lit(0).alias("units"), F.lit(0.0).alias("revenue"), F.lit(0).alias("lines"), F.count(F.lit(1)).alias("live")
    )
    finding = F.when(F.sum("lines") == 0, "UNREPORTED").when(F.sum("live") == 0, "NO_SUBSCRIPTION").otherwise("BOTH")
    return reported.unionByName(live).groupBy("channel", "party", "month").agg(
        F.sum("units").alias("reported_units"), F.round(F.sum("revenue"), 6).alias("reported_revenue"),
        F.sum("live").alias("live_subscriptions"), finding.alias("finding"),
    ).withColumn("month", F.date_format("month", "yyyy-MM"))

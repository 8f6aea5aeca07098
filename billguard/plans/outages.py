"""Days on which a region's automated renewal charges stopped or fell far below their usual number."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billguard.functions.columns import TRANSACTION_TYPE_PREFIX, utc_date, utc_ts
from billguard.plans.controls import DEFAULT_AS_OF
from billguard.sources.feeds import RawTables, live


def renewal_job_outages(raw: RawTables, as_of=DEFAULT_AS_OF, weeks: int = 8, share: float = 0.5) -> DataFrame:
    """Days with fewer automated charges than ``share`` of the median of the same weekday in the ``weeks`` before.

    Days without any charge count as zero, so a region that stops is listed every
    day until its median is zero too.
    """
    t = "record.transaction"
    end = utc_ts(as_of).date()
    charges = live(raw.read("payment_transactions")).where(
        (F.col(f"{t}.type") == f"{TRANSACTION_TYPE_PREFIX}AUTOMATED") & F.col(f"{t}.id").isNotNull()
    ).select(F.col("sourceRegion").alias("region"), utc_date(f"{t}.created").alias("day"), F.col(f"{t}.id").alias("id"))
    counted = charges.where(F.col("day") < F.lit(end)).groupBy("region", "day").agg(F.count_distinct("id").alias("n"))
    # Every day from the first charge on is added with a count of zero, which needs no join.
    days = counted.groupBy("region").agg(F.min("day").alias("first")).select(
        "region", F.explode(F.sequence("first", F.lit(end - timedelta(days=1)))).alias("day"), F.lit(0).alias("n")
    )
    daily = counted.unionByName(days).groupBy("region", "day").agg(F.sum("n").alias("charge_count"))
    same_weekday = Window.partitionBy("region", F.dayofweek("day")).orderBy("day").rowsBetween(-weeks, -1)
    before = daily.withColumn("_before", F.array_sort(F.collect_list("charge_count").over(same_weekday)))
    middle = (F.get("_before", F.lit((weeks - 1) // 2)) + F.get("_before", F.lit(weeks // 2))) / 2
    return before.where(F.size("_before") == weeks).withColumn("expected_count", middle).where(
        F.col("charge_count") < F.lit(share) * F.col("expected_count")
    ).select("region", "day", "charge_count", "expected_count")

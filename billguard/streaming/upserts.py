"""Streaming upserts of entity change records into current-state tables.

The regional feeds are read as streams, tagged with their region and unioned.
Each micro-batch keeps the newest version per key and merges it into an
:class:`UpsertTable`; the order of versions, not their arrival, decides the
winner, so a late old version never replaces a newer one. Tombstones and null
keys are dropped before the merge, so they neither delete nor insert.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from billguard.functions.columns import PROVIDER_PREFIX, STATUS_PREFIX, strip
from billguard.plans.dimensions import _method_status, channel_of
from billguard.sources.feeds import live
from billguard.streaming.tables import UpsertTable, read_parquet_stream

PAYMENT_METHOD_STREAM_DDL = (
    "payment_method_id string, region string, user_id string, payment_provider string, country_code string, "
    "card_provider string, funding_source string, card_expiry string, status string, "
    "record_created_date timestamp, record_updated_date timestamp"
)

SUBSCRIPTION_STREAM_DDL = (
    "subscription_id string, user_id string, status string, channel string, plan_id bigint, "
    "next_renewal_date timestamp, record_updated timestamp, region string"
)


def regional_stream(spark: SparkSession, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The union of one raw table's regional feeds as a stream, each row tagged with its region.

    The feeds share the table (the feed is the row's ``sourceRegion``), so their
    union is one stream: each new file is read once per micro-batch, not once
    per region.
    """
    s = read_parquet_stream(spark, table_path, max_files_per_trigger)
    return s.withColumn("region", F.col("sourceRegion"))


def project_payment_methods(raw: DataFrame) -> DataFrame:
    """Payment-method change records projected as in the payment-method dimension."""
    pm = live(raw).select("region", "record.paymentMethod.*").where(F.col("id").isNotNull())
    return pm.select(
        F.col("id").alias("payment_method_id"),
        "region",
        F.col("userId").alias("user_id"),
        strip("provider", PROVIDER_PREFIX).alias("payment_provider"),
        F.upper("countryCode").alias("country_code"),
        F.upper("cardDetails.cardProvider").alias("card_provider"),
        F.upper("cardDetails.fundingSource").alias("funding_source"),
        F.date_format(
            F.date_from_unix_date(F.floor(F.col("cardDetails.cardExpiry") / F.lit(86_400)).cast("int")), "yyyy-MM"
        ).alias("card_expiry"),
        _method_status("currentState").alias("status"),
        F.col("created").alias("record_created_date"),
        F.col("currentState.occurred").alias("record_updated_date"),
    )


def project_subscriptions(raw: DataFrame) -> DataFrame:
    """Subscription change records projected to the current-state columns."""
    s = live(raw).select("region", "record.subscription.*").where(F.col("globalSubscriptionId").isNotNull())
    return s.select(
        F.col("globalSubscriptionId").alias("subscription_id"),
        F.col("userId").alias("user_id"),
        strip("status", STATUS_PREFIX).alias("status"),
        channel_of().alias("channel"),
        F.col("pricePlanId").alias("plan_id"),
        F.col("nextRenewalDate").alias("next_renewal_date"),
        F.col("updated").alias("record_updated"),
        "region",
    )


def run_upsert_stream(
    stream: DataFrame,
    target: UpsertTable,
    checkpoint: str,
    project: Callable[[DataFrame], DataFrame],
) -> None:
    """Drain the available input into ``target``, one checkpointed micro-batch at a time."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        target.merge(project(batch), batch_id)

    q = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def upsert_payment_methods_stream(
    spark: SparkSession, table_path: str, target_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert payment-method change records by id; returns the current table."""
    target = UpsertTable(
        spark, target_root, ["payment_method_id"], ["record_updated_date"], StructType.fromDDL(PAYMENT_METHOD_STREAM_DDL)
    )
    run_upsert_stream(regional_stream(spark, table_path, max_files_per_trigger), target, checkpoint, project_payment_methods)
    return target.read()


def upsert_subscriptions_stream(
    spark: SparkSession, table_path: str, target_root: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Upsert subscription change records by id; returns the current table."""
    target = UpsertTable(
        spark, target_root, ["subscription_id"], ["record_updated"], StructType.fromDDL(SUBSCRIPTION_STREAM_DDL)
    )
    run_upsert_stream(regional_stream(spark, table_path, max_files_per_trigger), target, checkpoint, project_subscriptions)
    return target.read()

"""Faults of the raw entity feeds, counted before models are rebuilt from them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.operators.store import ModelStore
from billguard.sources.feeds import RawTables, live
from billguard.streaming.tables import ROW_JSON_OPTIONS, row_key


@dataclass(frozen=True)
class Feed:
    """The id of a feed's entity and, where it has one, its reference to the id of another feed."""

    id: str
    reference: str | None = None
    target: str | None = None


FEEDS = {
    "payment_transactions": Feed("record.transaction.id", "record.transaction.source.reference", "subscription_records"),
    "subscription_records": Feed("record.subscription.globalSubscriptionId", "record.subscription.pricePlanId", "price_plans"),
    "payment_method_records": Feed("record.paymentMethod.id", "record.paymentMethod.userId", "user_records"),
    "user_records": Feed("record.user.userId"),
    "price_plans": Feed("record.priceplan.id", "record.priceplan.productId", "products"),
    "products": Feed("record.product.id"),
    "campaigns": Feed("record.campaign.pricePlanId", "record.campaign.pricePlanId", "price_plans"),
}


def faulty_rows(raw: RawTables, name: str) -> DataFrame:
    """Rows of a feed with a missing id or a broken reference, once per rule broken, as JSON."""
    feed = FEEDS[name]
    rows = live(raw.read(name))
    missing = F.when(F.col(feed.id).isNull(), F.lit("missing_id"))
    content = F.to_json(F.struct(*rows.columns), ROW_JSON_OPTIONS).alias("row")
    if feed.target is None:
        marked = rows.select(F.array(missing).alias("_rules"), "messageBrokerKey", content)
    else:
        ids = live(raw.read(feed.target)).select(F.col(FEEDS[feed.target].id).alias("_id")).where("_id is not null").distinct()
        broken = F.when(F.col(feed.reference).isNotNull() & F.col("_id").isNull(), F.lit("broken_reference"))
        marked = rows.join(ids, F.col(feed.reference) == F.col("_id"), "left").select(
            F.array(missing, broken).alias("_rules"), "messageBrokerKey", content
        )
    return marked.select(F.lit(name).alias("feed"), F.explode(F.array_compact("_rules")).alias("rule"), "messageBrokerKey", "row")


def _deletions_and_repeats(raw: RawTables, name: str) -> DataFrame:
    rows = raw.read(name)
    copies = rows.groupBy(row_key(rows.columns).alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("record").isNull()).alias("_deleted")
    )
    counts = copies.agg(F.coalesce(F.sum("_deleted"), F.lit(0)).alias("_deleted"), F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("_repeated"))
    return counts.select(F.lit(name).alias("feed"), F.expr("stack(2, 'tombstone', _deleted, 'repeated', _repeated) as (rule, row_count)"))


def feed_quality_audit(raw: RawTables, store: ModelStore) -> DataFrame:
    """Count deletions, repeats, missing ids and broken references of every feed.

    Rows with a missing id or a broken reference are copied to the stored table
    ``quarantine``, replaced by each audit, with the rule they break.
    """
    faults = store.replace("quarantine", reduce(DataFrame.unionByName, [faulty_rows(raw, name) for name in FEEDS]))
    rules = [(name, rule) for name, feed in FEEDS.items() for rule in ("missing_id", "broken_reference")[: 2 if feed.target else 1]]
    checked = raw.spark.createDataFrame(rules, "feed string, rule string")
    found = faults.groupBy("feed", "rule").agg(F.count(F.lit(1)).alias("row_count"))
    faulty = checked.join(found, ["feed", "rule"], "left").select("feed", "rule", F.coalesce("row_count", F.lit(0)).alias("row_count"))
    return reduce(DataFrame.unionByName, [_deletions_and_repeats(raw, name) for name in FEEDS], faulty)

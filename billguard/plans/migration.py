"""Legacy-site migration reconciliation.

Exported legacy accounts and their subscriptions are checked against the user
mapping, the subscription mapping, the import log and the target tables. Every
membership test is an equi-join against a distinct key set, computed once per
job, and the per-bucket figures come from one aggregation over flagged rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billguard.functions.columns import utc_date
from billguard.operators.joins import broadcast_within
from billguard.plans.dimensions import CATALOG_BROADCAST_BYTES, current_subscriptions
from billguard.sources.feeds import RawTables, live

COMMERCE = "ENTITY_TYPE_COMMERCE"
LEGACY_SITE = "LEGACY_SITE"


def _clean(df: DataFrame) -> DataFrame:
    """Identical raw rows count once; tombstones are ignored."""
    return live(df).dropDuplicates()


def exported_subscriptions(raw: RawTables) -> DataFrame:
    """One row per exported subscription element with its legacy account."""
    exports = _clean(raw.read("legacy_exports"))
    return exports.select(
        F.col("record.exportObservation.legacyUserAccountId").alias("account"),
        F.explode("record.exportObservation.subscriptions").alias("sub"),
    ).select("account", F.col("sub.id").alias("legacy_subscription_id"), F.col("sub.status").alias("status"))


def user_mappings(raw: RawTables) -> DataFrame:
    m = _clean(raw.read("legacy_mappings"))
    return m.where(F.col("record.userLegacyMapping").isNotNull()).select(
        F.col("record.userLegacyMapping.legacyUserId").alias("legacy_user_id"),
        F.col("record.userLegacyMapping.userId").alias("user_id"),
        F.col("record.userLegacyMapping.ignored").alias("ignored"),
    )


def subscription_mappings(raw: RawTables) -> DataFrame:
    m = _clean(raw.read("legacy_mappings"))
    return m.where(F.col("record.subscriptionLegacyMapping").isNotNull()).select(
        F.explode("record.subscriptionLegacyMapping.subscriptionIds").alias("ids")
    ).select(F.col("ids.legacyId").alias("legacy_id"), F.col("ids.globalId").alias("global_id"))


def present_users(raw: RawTables) -> DataFrame:
    """User ids of non-tombstone user records."""
    users = live(raw.read("user_records"))
    return users.select(F.col("record.user.userId").alias("present_user_id")).where(
        F.col("present_user_id").isNotNull()
    ).distinct()


def commerce_imports(raw: RawTables) -> DataFrame:
    s = _clean(raw.read("import_states"))
    return s.where(F.col("record.migrationState.entityType") == COMMERCE).select(
        F.col("record.migrationState.migrationMetadata.legacyEntityId").alias("legacy_entity_id"),
        F.col("record.migrationState.importResult.status").alias("import_status"),
    )


def good_accounts(raw: RawTables) -> DataFrame:
    """Legacy accounts mapped to a user that exists in the target."""
    m = user_mappings(raw)
    return m.join(present_users(raw), F.col("user_id") == F.col("present_user_id"), "inner").select(
        F.col("legacy_user_id").alias("good_account")
    ).distinct()


def _flag_join(df: DataFrame, keys: DataFrame, left_key: str, flag: str) -> DataFrame:
    """Add a boolean column telling whether ``left_key`` is in the one-column key set."""
    k = keys.select(F.col(keys.columns[0]).alias(f"_{flag}_key")).distinct().withColumn(f"_{flag}_hit", F.lit(True))
    joined = df.join(k, F.col(left_key) == F.col(f"_{flag}_key"), "left")
    return joined.withColumn(flag, F.coalesce(F.col(f"_{flag}_hit"), F.lit(False))).drop(f"_{flag}_key", f"_{flag}_hit")


BUCKETS = ((1, "exported"), (2, "migrated"), (3, "account_missing"), (4, "account_ok_not_migrated"))


def migration_funnel(raw: RawTables) -> DataFrame:
    """Exported subscriptions split into migrated, account missing, and account present but not migrated."""
    elems = exported_subscriptions(raw)
    target = current_subscriptions(raw).where(
        F.col("direct").isNotNull() & (F.col("subscribedInSite") == LEGACY_SITE)
    ).select(F.col("globalSubscriptionId").alias("_gid"))
    migrated_ids = subscription_mappings(raw).join(target, F.col("global_id") == F.col("_gid"), "inner").select("legacy_id")
    ok_imports = commerce_imports(raw).where(F.col("import_status") == "OK").select("legacy_entity_id")

    flagged = _flag_join(elems, good_accounts(raw), "account", "good")
    flagged = _flag_join(flagged, migrated_ids, "legacy_subscription_id", "mapped_to_target")
    flagged = _flag_join(flagged, ok_imports, "account", "imported")
    migrated = F.col("good") & F.col("mapped_to_target") & F.col("imported")
    buckets = F.array(
        F.lit(1),
        F.when(migrated, F.lit(2)),
        F.when(~F.col("good"), F.lit(3)),
        F.when(F.col("good") & ~migrated, F.lit(4)),
    )
    rows = flagged.select("account", "status", F.explode(F.array_compact(buckets)).alias("bucket"))
    terminated = F.upper(F.col("status")) == F.lit("TERMINATED")
    counts = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.coalesce(terminated, F.lit(False))).alias("non_terminated"),
        F.count_if(F.coalesce(terminated, F.lit(False))).alias("terminated"),
        F.count_distinct("account").alias("distinct_users"),
    )
    # Four fixed rows: broadcasting them is bounded by construction.
    names = raw.spark.createDataFrame(list(BUCKETS), "bucket int, bucket_name string")
    return F.broadcast(names).join(counts, "bucket", "left").select(
        "bucket",
        "bucket_name",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("total", "non_terminated", "terminated", "distinct_users")],
    )


GAPS = ("unmapped_user", "unmapped_or_absent_user", "tombstoned_user", "absent_from_import", "failed_import")


def migration_gaps(raw: RawTables) -> DataFrame:
    """Exported legacy accounts counted per migration gap, and how many still reached the target."""
    exports = _clean(raw.read("legacy_exports"))
    accounts = exports.select(F.col("record.exportObservation.legacyUserAccountId").alias("account")).where(
        F.col("account").isNotNull()
    ).distinct()
    maps = user_mappings(raw)
    mapped = maps.select("legacy_user_id").where(F.col("legacy_user_id").isNotNull())
    tomb_keys = raw.read("user_records").where(F.col("record").isNull()).select(F.col("messageBrokerKey").alias("_tk"))
    tombstoned = maps.join(tomb_keys, F.col("user_id") == F.col("_tk"), "inner").select("legacy_user_id")
    imports = commerce_imports(raw)
    imported = imports.select("legacy_entity_id")
    failed = imports.where(F.col("import_status").isNotNull() & (F.col("import_status") != "OK")).select("legacy_entity_id")
    current = current_subscriptions(raw).select(F.col("globalSubscriptionId").alias("_gid"))
    reached = exported_subscriptions(raw).join(
        subscription_mappings(raw), F.col("legacy_subscription_id") == F.col("legacy_id"), "inner"
    ).join(current, F.col("global_id") == F.col("_gid"), "inner").select("account")

    f = _flag_join(accounts, mapped, "account", "is_mapped")
    f = _flag_join(f, good_accounts(raw), "account", "is_good")
    f = _flag_join(f, tombstoned, "account", "is_tombstoned")
    f = _flag_join(f, imported, "account", "is_imported")
    f = _flag_join(f, failed, "account", "is_failed")
    f = _flag_join(f, reached, "account", "in_target")
    conditions: dict[str, Column] = {
        "unmapped_user": ~F.col("is_mapped"),
        "unmapped_or_absent_user": ~F.col("is_good"),
        "tombstoned_user": F.col("is_tombstoned"),
        "absent_from_import": F.col("is_mapped") & ~F.col("is_imported"),
        "failed_import": F.col("is_failed"),
    }
    aggs = []
    for gap in GAPS:
        aggs.append(F.count_if(conditions[gap]).alias(f"{gap}__n"))
        aggs.append(F.count_if(conditions[gap] & F.col("in_target")).alias(f"{gap}__t"))
    totals = f.agg(*aggs)
    stacked = ", ".join(f"'{g}', `{g}__n`, `{g}__t`" for g in GAPS)
    return totals.selectExpr(f"stack({len(GAPS)}, {stacked}) as (gap, account_count, in_target_count)")


def migration_plans(
    raw: RawTables,
    realm: str = "realm_legacy",
    provider: str | None = None,
    original_prefix: str = "Original ",
    replacement_prefix: str = "Replacement ",
) -> DataFrame:
    """Original and replacement plans of a migrated realm, matched by name prefix (ignoring case)."""
    plans = _clean(raw.read("price_plans")).select("record.priceplan.*")
    name = F.lower(F.col("internalName"))
    is_original = name.startswith(original_prefix.lower())
    is_replacement = name.startswith(replacement_prefix.lower())
    cond = (F.col("realm") == F.lit(realm)) & (is_original | is_replacement)
    if provider is not None:
        cond = cond & (F.col("provider") == F.lit(provider))
    return plans.where(cond).select(
        F.col("id").alias("plan_id"),
        F.col("internalName").alias("internal_name"),
        "provider",
        "realm",
        F.when(is_original, F.lit("original")).otherwise(F.lit("replacement")).alias("plan_role"),
    ).distinct()


def replacement_plans(raw: RawTables, **kwargs) -> DataFrame:
    """One row per replacement plan id with its internal name and raw price."""
    roles = migration_plans(raw, **kwargs).where(F.col("plan_role") == "replacement")
    names = roles.groupBy("plan_id").agg(F.min("internal_name").alias("internal_name"))
    prices = _clean(raw.read("price_plans")).groupBy(F.col("record.priceplan.id").alias("_pid")).agg(
        F.min("record.priceplan.price").alias("raw_price")
    )
    return names.join(prices, F.col("plan_id") == F.col("_pid"), "left").drop("_pid")


def migrated_users_by_day(mappings: DataFrame, users: DataFrame) -> DataFrame:
    """Migrated (non-ignored) users counted by the UTC day their new account was created.

    ``mappings`` are user mappings (legacy_user_id, user_id, ignored); unmatched
    mappings form a row with a null day.
    """
    m = mappings.where(F.col("ignored") == F.lit(False)).select(F.col("user_id").alias("_mapped_user"))
    u = users.select(F.col("user_id").alias("_uid"), F.col("registered_at"))
    j = m.join(u, F.col("_mapped_user") == F.col("_uid"), "left")
    return j.groupBy(utc_date("registered_at").alias("registered_day")).agg(F.count_distinct("_uid").alias("user_count"))


def migrated_subscriptions(subscriptions: DataFrame, replacements: DataFrame, catalog_bytes: int) -> DataFrame:
    """Live subscriptions on replacement plans, with the raw plan price divided by 100.

    ``catalog_bytes`` is the stored size of the price-plan table the
    replacements come from; it bounds the broadcast side.
    """
    s = subscriptions.where(F.col("status").isin("ACTIVE", "CANCELED"))
    r = replacements.select(F.col("plan_id").alias("_rp"), "internal_name", "raw_price")
    r = broadcast_within(r, catalog_bytes, CATALOG_BROADCAST_BYTES)
    return s.join(r, F.col("plan_id") == F.col("_rp"), "inner").select(
        "subscription_id", "user_id", "status", "channel", "plan_id", "internal_name",
        (F.col("raw_price") / F.lit(100.0)).alias("price_major"), "start_date",
    )


def migrated_transactions(ledger: DataFrame, replacements: DataFrame, catalog_bytes: int) -> DataFrame:
    """Ledger events billed on replacement plans through direct (web) checkout."""
    r = broadcast_within(replacements.select(F.col("plan_id").alias("_rp")), catalog_bytes, CATALOG_BROADCAST_BYTES)
    return ledger.where(F.col("channel") == "Direct").join(r, F.col("plan_id") == F.col("_rp"), "left_semi").select(
        "transaction_id", "event_position", "event_type", "user_id", "subscription_id", "plan_id", "billed_amount",
        "currency", "created_at",
    )


def unmapped_exports_not_in(raw: RawTables) -> DataFrame:
    """Exported accounts ``NOT IN`` the mapped legacy ids, with SQL's null-aware semantics.

    Every user mapping contributes its ``legacyUserId``; subscription mappings and
    tombstones are none and have no effect. One null id makes the predicate unknown
    for every account, so the result is empty, exactly as the ``NOT IN`` control
    behaves. The null test is a scalar subquery; the membership test is an anti join.
    """
    values = raw.read("legacy_mappings").where("record.userLegacyMapping is not null").select(F.col("record.userLegacyMapping.legacyUserId").alias("v"))
    any_null = values.select(F.coalesce(F.max(F.col("v").isNull()), F.lit(False))).scalar()
    exports = raw.read("legacy_exports").select(
        F.col("record.exportObservation.legacyUserAccountId").alias("legacy_user_account_id")
    ).where(F.col("legacy_user_account_id").isNotNull()).distinct()
    keys = values.where(F.col("v").isNotNull()).distinct()
    return exports.where(~any_null).join(keys, F.col("legacy_user_account_id") == F.col("v"), "left_anti")

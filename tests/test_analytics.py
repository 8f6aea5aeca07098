"""Chain walking against a brute-force walk; sketches against exact answers; migration buckets."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from billguard.operators.chains import resolve_chains
from billguard.plans import analytics, migration
from billguard.plans.models import BillingModels
from billguard.sources.feeds import RawTables


def brute_force(parents: dict[str, str | None]) -> dict[str, tuple]:
    out = {}
    for start in parents:
        seen, node, depth = {start}, start, 0
        while True:
            nxt = parents.get(node)
            if nxt is None or nxt not in parents:
                out[start] = (node, depth, False)
                break
            if nxt in seen:
                out[start] = (None, None, True)
                break
            seen.add(nxt)
            node, depth = nxt, depth + 1
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_resolve_chains_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    ids = [f"n{i}" for i in range(300)]
    parents: dict[str, str | None] = {}
    for i, n in enumerate(ids):
        r = rng.random()
        if r < 0.15:
            parents[n] = None
        elif r < 0.2:
            parents[n] = "missing"
        elif r < 0.22:
            parents[n] = n  # a self-reference
        else:
            parents[n] = ids[rng.randrange(len(ids))]
    # One long straight chain as well.
    for i in range(1, 120):
        parents[f"long{i}"] = f"long{i - 1}"
    parents["long0"] = None
    nodes = spark.createDataFrame(list(parents.items()), "id string, parent string")
    got = {r.id: (r.root, r.depth, r.in_cycle) for r in resolve_chains(nodes).collect()}
    assert got == brute_force(parents)


def test_approx_distinct_payers_within_error(spark, data_root):
    ledger = BillingModels(spark, os.path.join(data_root, "sf0.01")).ledger
    approx = {(r.region, r.month): r.approx_payers for r in analytics.approx_distinct_payers(ledger).collect()}
    exact = {
        (r.region, r.month): r.n
        for r in ledger.where((F.col("event_type") == "SUCCESSFUL") & F.col("user_id").isNotNull())
        .groupBy("region", F.date_format("created_at", "yyyy-MM").alias("month"))
        .agg(F.count_distinct("user_id").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    for k, e in exact.items():
        assert abs(approx[k] - e) <= (2 if e < 40 else 0.05 * e)


def test_quantiles_rank_error(spark, data_root):
    ledger = BillingModels(spark, os.path.join(data_root, "sf0.01")).ledger
    rows = ledger.where("event_type = 'SUCCESSFUL' and currency is not null and billed_amount is not null")
    values: dict[str, list[float]] = {}
    for r in rows.select("currency", "billed_amount").collect():
        values.setdefault(r.currency, []).append(r.billed_amount)
    for r in analytics.charge_amount_quantiles(ledger).collect():
        vals = sorted(values[r.currency])
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_migration_buckets_reconcile(spark, data_root):
    funnel = {r.bucket: r for r in migration.migration_funnel(RawTables(spark, os.path.join(data_root, "sf0.01"))).collect()}
    assert set(funnel) == {1, 2, 3, 4}
    assert funnel[1].total == funnel[2].total + funnel[3].total + funnel[4].total
    for r in funnel.values():
        assert r.total == r.terminated + r.non_terminated


def test_not_in_keeps_sql_null_semantics(spark, tables):
    tables.write("legacy_exports", [
        {"messageBrokerKey": "e1", "record": {"exportObservation": {"legacyUserAccountId": "A"}}},
        {"messageBrokerKey": "e2", "record": {"exportObservation": {"legacyUserAccountId": "B"}}},
        {"messageBrokerKey": "e3", "record": {"exportObservation": {"legacyUserAccountId": None}}},
    ])
    tables.write("legacy_mappings", [
        {"messageBrokerKey": "m1", "record": {"userLegacyMapping": {"legacyUserId": "A", "userId": "x"}}},
    ])
    raw = RawTables(spark, tables.root)
    assert [r.legacy_user_account_id for r in migration.unmapped_exports_not_in(raw).collect()] == ["B"]


def test_not_in_ignores_rows_that_map_no_user(spark, tables):
    tables.write("legacy_exports", [
        {"messageBrokerKey": f"e{a}", "record": {"exportObservation": {"legacyUserAccountId": a}}} for a in "AB"
    ])
    tables.write("legacy_mappings", [
        {"messageBrokerKey": "m1", "record": {"userLegacyMapping": {"legacyUserId": "A", "userId": "x"}}},
        {"messageBrokerKey": "m2", "record": None},
        {"messageBrokerKey": "m3", "record": {"subscriptionLegacyMapping": {"legacyUserId": "B"}}},
    ])
    found = migration.unmapped_exports_not_in(RawTables(spark, tables.root))
    assert [r.legacy_user_account_id for r in found.collect()] == ["B"]


def test_not_in_is_empty_when_a_mapping_is_null(spark, tables):
    tables.write("legacy_exports", [
        {"messageBrokerKey": "e1", "record": {"exportObservation": {"legacyUserAccountId": "B"}}},
    ])
    tables.write("legacy_mappings", [
        {"messageBrokerKey": "m1", "record": {"userLegacyMapping": {"legacyUserId": "A", "userId": "x"}}},
        {"messageBrokerKey": "m2", "record": {"userLegacyMapping": {"legacyUserId": None, "userId": "y"}}},
    ])
    assert migration.unmapped_exports_not_in(RawTables(spark, tables.root)).count() == 0


def test_balanced_numbering_matches_row_number(spark):
    from pyspark.sql import Window

    from billguard.operators.numbering import number_rows_balanced

    rng = random.Random(7)
    rows = []
    for i in range(3000):
        user = "hot" if rng.random() < 0.4 else (None if rng.random() < 0.05 else f"u{rng.randrange(50)}")
        rows.append((user, rng.choice(["a", "b", None]), rng.randrange(200), f"e{i}"))
    df = spark.createDataFrame(rows, "user string, inv string, t int, id string")
    got = number_rows_balanced(df, ["user", "inv"], [F.col("t"), F.col("id")], "n", partitions=7)
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("user", "inv").orderBy("t", "id")))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())

"""Stored tables kept current: ledger parts, findings over runs, erased users, feeds as of a date."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from billguard.operators.store import ModelStore, PartitionedTable
from billguard.plans import findings, privacy
from billguard.sources.feeds import RawTables, RawTablesBefore

UTC = timezone.utc


def ts(*a):
    return datetime(*a, tzinfo=UTC)


def test_only_changed_parts_are_written(spark, scratch):
    table = PartitionedTable(spark, f"{scratch}/t", {"region": F.col("region"), "month": F.col("month")})

    def frame(rows):
        return spark.createDataFrame(rows, "region string, month string, a string, b string")

    first = [("A/1", "2024-01", "x", None), ("A/1", "2024-02", "x", "y"), (None, None, "n", "n"), ("old", "2024-01", "o", "o")]
    assert len(table.update(frame(first))) == 4
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(first, key=str)
    files = set(table.read().inputFiles())
    assert table.update(frame(first[::-1])) == [] and set(table.read().inputFiles()) == files
    # A value moves to the next column, a row is repeated, and a part disappears.
    second = [("A/1", "2024-01", None, "x"), ("A/1", "2024-02", "x", "y"), (None, None, "n", "n"), (None, None, "n", "n")]
    assert len(table.update(frame(second))) == 2
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(second, key=str)
    assert len(files & set(table.read().inputFiles())) == 1


def test_a_failed_update_leaves_the_table_readable(spark, scratch):
    table = PartitionedTable(spark, f"{scratch}/t", {"k": F.col("k")})
    table.update(spark.createDataFrame([("a", 1)], "k string, v int"))
    with pytest.raises(Exception, match="made to fail"):
        table.update(spark.createDataFrame([("a", 2)], "k string, v int").withColumn("v", F.raise_error(F.lit("made to fail")).cast("int")))
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]


def test_findings_form_series_whatever_the_order_of_runs(spark, scratch):
    runs = ModelStore(spark, f"{scratch}/runs")

    def record(day, *subjects):
        rows = [("EMEA", "c", s) for s in subjects]
        findings.record_findings(runs, day, spark.createDataFrame(rows, "region string, control string, subject_id string"))

    oct1, nov1, dec1, jan1 = date(2024, 10, 1), date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1)
    record(dec1, "always")
    record(oct1, "wrong", "first try")
    record(jan1, "always", "back", None)
    record(oct1, "always", "back", "back")
    record(nov1, "always", "back")
    got = sorted((tuple(r)[2:] for r in findings.finding_history(runs).collect()), key=str)
    assert got == sorted([
        ("always", oct1, jan1, 4, "OPEN", False), ("back", oct1, nov1, 2, "RESOLVED", False),
        ("back", jan1, jan1, 1, "OPEN", True), (None, jan1, jan1, 1, "OPEN", False),
    ], key=str)


def test_erased_users_keep_their_totals_under_a_pseudonym(spark, tables, scratch):
    spark.createDataFrame(
        [("gone", None), ("back", None), ("back", {"user": {"userId": "back"}}), (None, None), ("kept", {"user": {"userId": "kept"}})],
        "messageBrokerKey string, record struct<user: struct<userId: string>>",
    ).write.parquet(f"{tables.root}/user_records.parquet")
    models = ModelStore(spark, f"{scratch}/models")
    people = [("gone", "g@example.test", 1), ("back", "b@example.test", 2), (None, "n@example.test", 3), ("gone", None, 4)]
    for name in ("users", "payment_methods", "subscriptions"):
        models.replace(name, spark.createDataFrame(people, "user_id string, user_email string, amount int"))
    models.replace("ledger", spark.createDataFrame([("gone", 5), ("kept", 6)], "user_id string, amount int"))

    def run():
        deleted = privacy.deleted_users(RawTables(spark, tables.root))
        return {tuple(r) for r in privacy.erase_deleted_users(models, deleted, "made up for the test").collect()}

    assert run() == {("build_users", 2, 0), ("build_payment_methods", 2, 0), ("build_subscriptions", 0, 2), ("build_ledger", 0, 1)}
    name = "erased-" + hmac.new(b"made up for the test", b"gone", hashlib.sha256).hexdigest()
    assert {tuple(r) for r in models.read("subscriptions").collect()} == {
        (name, None, 1), ("back", "b@example.test", 2), (None, "n@example.test", 3), (name, None, 4)
    }
    assert {tuple(r) for r in models.read("ledger").collect()} == {(name, 5), ("kept", 6)}
    before = [models.current_path(t) for _, t, _ in privacy.PERSONAL_MODELS]
    assert run() == {(q, 0, 0) for q, _, _ in privacy.PERSONAL_MODELS}
    assert [models.current_path(t) for _, t, _ in privacy.PERSONAL_MODELS] == before
    with pytest.raises(ValueError):
        privacy.pseudonym("user_id", "")


def test_few_deleted_users_are_found_without_shuffling_the_models(spark, monkeypatch):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, gone = (spark.createDataFrame([("a",), ("b",), ("b",)], "user_id string") for _ in range(2))

        def plan():
            ids = privacy.listed_ids(gone)
            assert sorted(r[0] for r in ids.collect()) == ["a", "b"]
            return rows.join(ids, F.col("user_id") == F.col("_deleted"), "left")._jdf.queryExecution().executedPlan().toString()

        assert "BroadcastHashJoin" in plan()
        monkeypatch.setattr(privacy, "BROADCAST_USERS", 1)
        assert "SortMergeJoin" in plan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_feeds_as_of_a_date_hide_what_came_later(spark, tables):
    early, late = ts(2024, 1, 1), ts(2024, 2, 1)
    moves = [{"occurred": early}, {"occurred": late}, {"occurred": None}]
    tables.entities("payment_transactions", [
        {"id": "old", "created": early, "stateTransitions": moves}, {"id": "new", "created": late}, {"id": "undated", "created": None}, None,
    ])
    tables.entities("subscription_records", [{"globalSubscriptionId": "s", "updated": late}, {"globalSubscriptionId": "t", "updated": None}])
    raw = RawTablesBefore(spark, tables.root, before=late, trim_history=True)
    rows = {r.id: r.n for r in raw.read("payment_transactions").select("record.transaction.id", F.size("record.transaction.stateTransitions").alias("n")).collect()}
    assert rows == {"old": 2, "undated": None, None: None}
    assert raw.read("payment_transactions").where("record is null").count() == 1
    assert [r[0] for r in raw.read("subscription_records").select("record.subscription.globalSubscriptionId").collect()] == ["t"]
    whole = RawTablesBefore(spark, tables.root, before=late)
    assert whole.read("payment_transactions").agg(F.max(F.size("record.transaction.stateTransitions"))).first()[0] == 3

"""Recurring revenue, daily revenue streams, renewal forecasts, feed audits and published reports on hand-built rows."""

from __future__ import annotations

import os
import shutil
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from billguard import jobs
from billguard.operators.store import ModelStore
from billguard.plans import audit, finance
from billguard.sources.feeds import RawTables
from billguard.streaming.events import stream_daily_revenue

UTC = timezone.utc


def ts(*a):
    return datetime(*a, tzinfo=UTC)


def test_bridge_names_each_movement(spark):
    schema = (
        "subscription_id string, user_id string, plan_currency string, plan_price double, plan_type string, payment_period string, "
        "number_of_periods_between_payments int, start_date timestamp, termination_date timestamp"
    )
    subs = spark.createDataFrame([
        ("s1", "u", "EUR", 10.0, "RECURRING", "MONTH", None, ts(2024, 1, 5), ts(2024, 4, 1)),
        ("s2", "u", "EUR", 24.0, "RECURRING", "YEAR", 1, ts(2024, 2, 1), ts(2024, 3, 31)),
        ("s3", "u", "EUR", 30.0, "RECURRING", "MONTH", 3, ts(2024, 6, 30, 23, 59), None),
        ("s4", None, "EUR", 10.0, "RECURRING", "MONTH", 1, ts(2024, 1, 1), None),
        ("s5", None, "EUR", 10.0, "RECURRING", "MONTH", 1, ts(2024, 1, 1), None),
        ("brief", "v", "EUR", 10.0, "RECURRING", "MONTH", 1, ts(2024, 1, 1), ts(2024, 1, 20)),
        ("once", "w", "EUR", 10.0, "ONE_OFF", "MONTH", 1, ts(2024, 1, 1), None),
        ("late", "x", "EUR", 10.0, "RECURRING", "MONTH", 1, ts(2024, 7, 1), None),
    ], schema)
    got = {(r.month, r.movement): (r.customer_count, r.mrr_change) for r in finance.recurring_revenue_bridge(subs, "2024-07-01").collect()}
    assert got == {
        ("2024-01", "NEW"): (3, 30.0),
        ("2024-02", "EXPANSION"): (1, 2.0),
        ("2024-03", "CONTRACTION"): (1, -2.0),
        ("2024-04", "CHURN"): (1, -10.0),
        ("2024-06", "RETURNING"): (1, 10.0),
    }


def _payment(tid: str, when: datetime, amount: int) -> dict:
    return {
        "id": tid, "created": when, "amountDetails": {"currencyCode": "EUR", "simpleAmount": {"minorAmount": amount}},
        "stateTransitions": [{"occurred": when, "successful": {"providerPaymentReference": tid}}],
    }


def test_daily_revenue_survives_repeats_late_events_and_new_checkpoints(spark, tables, raw_schemas, scratch):
    tables.entities("payment_transactions", [_payment("a", ts(2024, 5, 2), 100), _payment("a", ts(2024, 5, 2), 100)])
    folder = f"{tables.root}/payment_transactions.parquet"
    target, checkpoint = f"{scratch}/daily", f"{scratch}/ckpt"

    def run(ckpt=checkpoint):
        return {r.day: (r.event_count, r.billed_minor, r.tax_minor) for r in stream_daily_revenue(spark, folder, target, ckpt).collect()}

    # Equal rows have equal envelopes too; the builder numbers keys by id, so both copies are identical.
    assert run() == {date(2024, 5, 2): (1, 100, 0)}
    more = type(tables)(spark, raw_schemas, f"{scratch}/later")
    more.entities("payment_transactions", [_payment("a", ts(2024, 5, 2), 100), _payment("b", ts(2024, 5, 1), 30), _payment("c", ts(2024, 5, 2), 7)])
    for name in os.listdir(f"{more.root}/payment_transactions.parquet"):
        if name.endswith(".parquet"):
            shutil.copy(f"{more.root}/payment_transactions.parquet/{name}", folder)
    both = {date(2024, 5, 1): (1, 30, 0), date(2024, 5, 2): (2, 107, 0)}
    assert run() == both
    assert run() == both
    assert run(f"{scratch}/new-ckpt") == both


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "transaction_id string, subscription_id string, event_type string, occurred_at timestamp")


def test_audit_copies_faulty_rows_aside(spark, tables, scratch):
    tables.entities("price_plans", [{"id": 1, "productId": "p"}, {"id": None, "productId": "gone"}, None])
    tables.entities("products", [{"id": "p"}, {"id": "p"}])
    tables.entities("subscription_records", [{"globalSubscriptionId": "s", "pricePlanId": 7}])
    tables.empty("payment_transactions", "payment_method_records", "user_records", "campaigns")
    store = ModelStore(spark, scratch + "/audit")
    got = {(r.feed, r.rule): r.row_count for r in audit.feed_quality_audit(RawTables(spark, tables.root), store).collect()}
    assert len(got) == 26
    assert {k: n for k, n in got.items() if n} == {
        ("price_plans", "tombstone"): 1, ("price_plans", "missing_id"): 1, ("price_plans", "broken_reference"): 1,
        ("products", "repeated"): 1, ("subscription_records", "broken_reference"): 1,
    }
    aside = store.read("quarantine").where("feed = 'price_plans'")
    assert {r.rule for r in aside.collect()} == {"missing_id", "broken_reference"}
    assert aside.where(F.col("row").contains('"productId":"gone"')).count() == 2


def test_snapshot_keeps_the_models_it_was_taken_of(spark, scratch):
    store = ModelStore(spark, scratch)
    store.replace("ledger", spark.range(3))
    frozen = store.snapshot("ledger")
    store.replace("ledger", spark.range(5))
    assert frozen.read("ledger").count() == 3 and store.read("ledger").count() == 5
    assert not frozen.exists("users")


def test_published_reports_equal_the_reports_from_raw_feeds(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    counts = {r.report: r.row_count for r in jobs.publish_finance_reports(spark, folder).collect()}
    assert list(counts) == list(jobs.FINANCE_REPORTS)
    for name in ("subscriber_detail", "transaction_summary", "royalties"):
        assert counts[name] == jobs.FINANCE_REPORTS[name](spark, folder).count()

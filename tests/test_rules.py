"""Small cases that single rules of reports, reconciliations and the recovery model must get right."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from billguard import jobs
from billguard.operators.store import ResultTables
from billguard.plans.entities import strip_enum_prefixes
from billguard.plans.reconciliation import settlement_reconciliation
from billguard.plans.reports import _rate
from billguard.plans.results import result_schema
from billguard.session import work_root


def at(hour):
    return datetime(2024, 5, 1, hour, tzinfo=timezone.utc)


def test_rates_are_rounded_once(spark):
    rows = spark.createDataFrame([(5001, 10001), (1, 8), (1, 3), (2, 3), (0, 0)], "part long, whole long")
    assert [r[0] for r in rows.select(_rate(F.col("part"), F.col("whole"))).collect()] == [50.0, 12.5, 33.33, 66.67, None]


def test_settlement_without_an_amount_is_not_matched(spark):
    lines = spark.createDataFrame(
        [("r1", None), ("r1", 5.0), ("r1", 6.0), ("r2", 5.0)], "provider_reference string, gross_amount double"
    ).selectExpr("date'2024-01-01' settlement_date", "*", "0D fee_amount", "0D net_amount", "'USD' currency", "'p' payout_id", "cast(null as string) problem")
    ledger = spark.createDataFrame(
        [("SUCCESSFUL", "r1", 5.0, "USD", "t1")],
        "event_type string, provider_reference string, billed_amount double, currency string, transaction_id string",
    )
    found = sorted((r.provider_reference, r.gross_amount or 0, r.status) for r in settlement_reconciliation(lines, ledger).collect())
    assert found == [("r1", 0, "amount_missing"), ("r1", 5.0, "matched"), ("r1", 6.0, "amount_mismatch"), ("r2", 5.0, "unmatched")]


def test_enum_prefixes_leave_other_text_alone(spark):
    df = spark.createDataFrame([("STATUS_ACTIVE", "STATUS_ACTIVE@example.test")], "record_subscription_status string, record_email string")
    assert tuple(strip_enum_prefixes(df).first()) == ("ACTIVE", "STATUS_ACTIVE@example.test")


def test_controls_append_each_run_and_return_its_rows(spark, data_root):
    folder, name = os.path.join(data_root, "sf0.001"), "addons_without_base"
    results = ResultTables(spark, f"{work_root(spark)}/control_results")
    before = results.read(name, result_schema(name)).count()
    first, second = jobs.addons_without_base(spark, folder), jobs.addons_without_base(spark, folder)
    assert sorted(first.collect()) == sorted(second.collect()) and "run_timestamp" not in first.columns
    assert results.read(name, result_schema(name)).count() == before + 2 * first.count() > before

"""Plan shape: no Python evaluation or Cartesian products in the models and controls,
pushed filters and pruned nested columns at the scan, bounded broadcasts."""

from __future__ import annotations

import os

import pytest

from billguard import jobs

JOBS = ["payment_events", "build_ledger_plan", "duplicate_charges", "unbilled_subscriptions", "auth_rate",
        "transaction_summary", "migration_funnel", "fast_settlements", "test_refunds_due"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    if name == "build_ledger_plan":
        from billguard.plans.models import BillingModels

        df = BillingModels(spark, folder).ledger
    else:
        df = getattr(jobs, name)(spark, folder)
    plan = plan_of(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_nested_columns_pruned_and_filters_pushed(spark, data_root):
    df = jobs.distinct_tiers(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    assert "tierType" in plan and "capabilitiesProvided" not in plan
    users = jobs.build_users(spark, os.path.join(data_root, "sf0.001"))
    assert users.count() > 0
    from billguard.plans import dimensions as dims
    from billguard.sources.feeds import RawTables

    p = plan_of(dims.build_users(RawTables(spark, os.path.join(data_root, "sf0.001"))))
    assert "PushedFilters: [IsNotNull(record), IsNotNull(record.user.userId)]" in p


def test_catalog_is_broadcast_but_users_are_not_forced(spark, data_root):
    from billguard.plans.models import BillingModels

    m = BillingModels(spark, os.path.join(data_root, "sf0.001"))
    logical = m.subscriptions._jdf.queryExecution().optimizedPlan().toString()
    # Hinted: the product and campaign joins inside the plan dimension and the
    # subscription-to-plan join. The user join is left to the planner.
    assert logical.count("strategy=broadcast") == 3


@pytest.mark.parametrize("name", ["auth_rate", "daily_volume", "date_functions", "royalties", "recurring_job_volume"])
def test_results_do_not_depend_on_the_session_zone(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.01")
    def rows():
        return sorted(getattr(jobs, name)(spark, folder).collect(), key=lambda r: tuple(map(repr, r)))

    utc = rows()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_reports_without_charges_read_no_transactions(spark, data_root):
    for job in (jobs.live_addons, jobs.subscriptions_in_grace):
        assert not [f for f in job(spark, os.path.join(data_root, "sf0.001")).inputFiles() if "payment_transactions" in f]


def test_distinct_event_reports_group_no_raw_records(spark, data_root):
    for job in (jobs.auth_rate, jobs.all_subscriptions):
        plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate [messageBrokerKey" not in plan


def test_ledger_shuffles_raw_records_once_for_copies_and_subscriptions(spark, data_root):
    from billguard.plans.models import BillingModels

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(BillingModels(spark, os.path.join(data_root, "sf0.001")).ledger)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(messageBrokerKey" not in plan
    assert plan.count("Exchange hashpartitioning(_sub_key") == 1


def test_refund_checks_scan_transactions_once(spark, data_root):
    plan = plan_of(jobs.duplicate_charges(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("payment_transactions.parquet") == 1


def test_stored_ledger_never_shuffles_its_events(spark, data_root, monkeypatch):
    from billguard.operators.store import ModelStore

    plans = []
    monkeypatch.setattr(ModelStore, "replace", lambda self, name, df: plans.append(plan_of(df)) or df)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.build_ledger(spark, os.path.join(data_root, "sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # An operator's inputs are printed below it and further right, so these are the steps that follow the explode.
    lines = plans[0].split("Generate posexplode")[0].splitlines()
    depth = len(lines.pop())
    assert not [line for line in lines if "Exchange" in line and line.index("Exchange") < depth]

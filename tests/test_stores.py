"""Stored tables, result tables, entity builds, flattening, source validation and the recovery model."""

from __future__ import annotations

import os
import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from billguard import jobs
from billguard.functions.nested import flatten_dataframe
from billguard.operators.store import ModelStore, ResultTables
from billguard.plans.entities import DEFAULT_ENTITIES, build_entity
from billguard.plans.results import result_schema
from billguard.sources.feeds import RawTables, combine_regional_sources, region_of_source

UTC = timezone.utc


def test_model_store_keeps_previous_version_when_a_write_fails(spark, scratch):
    store = ModelStore(spark, scratch)
    store.replace("t", spark.range(3))
    with pytest.raises(Exception):
        store.replace("t", spark.range(3).select(F.raise_error(F.lit("write fails half-way")).alias("id")))
    assert store.read("t").count() == 3
    store.replace("t", spark.range(5))
    assert store.read("t").count() == 5


def test_result_tables_append_typed_rows_and_reject_unknown_columns(spark, scratch):
    tables = ResultTables(spark, scratch)
    schema = result_schema("addons_without_base")
    rows = spark.createDataFrame(
        [("s1", "u1", "EMEA", "ACTIVE", "Direct", "Addon", 7, datetime(2024, 1, 1, tzinfo=UTC))],
        "subscription_id string, user_id string, region string, status string, channel string, "
        "product_name string, plan_id int, start_date timestamp",
    )
    t1, t2 = datetime(2025, 1, 1, tzinfo=UTC), datetime(2025, 1, 2, tzinfo=UTC)
    assert tables.append("addons_without_base", rows, schema, t1) == 1
    assert tables.append("addons_without_base", rows, schema, t2) == 1
    stored = tables.read("addons_without_base", schema)
    assert stored.count() == 2 and stored.select("run_timestamp").distinct().count() == 2
    assert dict(stored.dtypes)["plan_id"] == "bigint"
    with pytest.raises(ValueError):
        tables.append("addons_without_base", rows.withColumn("extra", F.lit(1)), schema, t1)


def test_record_control_results_stamps_one_run(spark, data_root):
    out = {r.control: r.rows_appended for r in jobs.record_control_results(spark, os.path.join(data_root, "sf0.001")).collect()}
    assert set(out) == set(jobs.STORED_CONTROLS)
    assert out["addons_without_base"] == jobs.addons_without_base(spark, os.path.join(data_root, "sf0.001")).count()


def test_refresh_models_counts_match_the_models(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    counts = {r.model: r.row_count for r in jobs.refresh_models(spark, folder).collect()}
    assert [m for m, _ in jobs.MODEL_ORDER] == list(counts)
    assert counts["build_ledger"] == jobs.payment_events(spark, folder).count()
    assert counts["build_subscriptions"] == jobs.build_subscriptions(spark, folder).count()


def test_flatten_expands_structs_and_explodes_arrays(spark):
    df = spark.createDataFrame(
        [(1, {"a": 1, "b": {"c": "x"}}, [1, 2], [{"d": "p"}]), (2, None, [], None)],
        "id int, s struct<a:int,b:struct<c:string>>, xs array<int>, ys array<struct<d:string>>",
    )
    flat = flatten_dataframe(df)
    assert sorted(flat.columns) == ["id", "s_a", "s_b_c", "xs", "ys_d"]
    rows = sorted(tuple(r) for r in flat.select("id", "s_a", "s_b_c", "xs", "ys_d").collect())
    assert rows == [(1, 1, "x", 1, "p"), (1, 1, "x", 2, "p"), (2, None, None, None, None)]


def test_source_names_must_name_one_region(spark, data_root):
    assert region_of_source("emea_user_records") == "EMEA"
    with pytest.raises(ValueError):
        region_of_source("user_records")
    with pytest.raises(ValueError):
        region_of_source("amer_emea_users")
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    with pytest.raises(ValueError):
        combine_regional_sources("user", [], raw.feed_reader("user_records"))
    one = combine_regional_sources("user", ["apac_user_records"], raw.feed_reader("user_records"))
    assert {r.region for r in one.select("region").distinct().collect()} <= {"APAC"}


def test_entity_build_is_partitioned_by_region_and_platform(spark, data_root, scratch):
    raw = RawTables(spark, os.path.join(data_root, "sf0.001"))
    stored = build_entity(raw, ModelStore(spark, scratch), "user_records")
    path = ModelStore(spark, scratch).current_path("entity_user_records")
    assert any(d.startswith("region=") for d in os.listdir(path.replace("file:", "")))
    assert {"region", "platform", "userId", "email"} <= set(stored.columns)
    assert stored.count() == combine_regional_sources(
        "user", raw.feed_names("user_records"), raw.feed_reader("user_records")).count()
    assert DEFAULT_ENTITIES["user_records"].platform == "identity"


def test_models_read_back_from_the_store_after_refresh(spark, data_root):
    from billguard.plans.models import BillingModels

    folder = os.path.join(data_root, "sf0.001")
    jobs.refresh_models(spark, folder)
    stored = BillingModels(spark, folder, store=jobs.model_store(spark))
    fresh = BillingModels(spark, folder)
    assert stored.ledger.count() == fresh.ledger.count()
    cols = ["subscription_id", "last_charge_date", "last_charge_result", "last_charge_amount", "period_start", "period_end"]
    a, b = stored.all_subscriptions.select(*cols), fresh.all_subscriptions.select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert "payment_transactions" not in stored.all_subscriptions._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in stored.ledger._jdf.queryExecution().executedPlan().toString()
    for job in (jobs.duplicate_charges, jobs.auth_rate, jobs.subscriber_summary, jobs.deferred_revenue):
        raw, served = job(spark, folder), job(spark, folder, store=jobs.model_store(spark))
        assert raw.exceptAll(served).isEmpty() and served.exceptAll(raw).isEmpty()

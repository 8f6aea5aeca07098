"""Streaming jobs: out-of-order versions, replays, restarts, cross-batch duplicates, new files only."""

from __future__ import annotations

import json
import os
import time
from datetime import datetime, timezone

from billguard.plans import events as ev
from billguard.plans.models import BillingModels
from billguard.streaming.events import stream_payment_events
from billguard.streaming.ingest import ingest_report_files, parse_report, stage_report_csv_as_parquet
from billguard.streaming.upserts import upsert_payment_methods_stream

UTC = timezone.utc


def ts(*a):
    return datetime(*a, tzinfo=UTC)


def append_rows(spark, schema, path, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    time.sleep(1.1)  # distinct file times keep the micro-batch order


def method(mid, country, occurred, region="EMEA"):
    return {"messageBrokerKey": mid, "tenant": "t", "sourceRegion": region,
            "record": {"paymentMethod": {"id": mid, "countryCode": country, "currentState": {"occurred": occurred}}}}


def test_upsert_newest_version_wins_whatever_arrival(spark, raw_schemas, scratch):
    schema = raw_schemas["payment_method_records"]
    src = os.path.join(scratch, "payment_method_records")
    target, ckpt = os.path.join(scratch, "target"), os.path.join(scratch, "ckpt")
    append_rows(spark, schema, src, [method("m1", "fr", ts(2024, 3, 1)), method("m2", "de", None)])
    append_rows(spark, schema, src, [method("m1", "es", ts(2024, 1, 1)), method("m2", "it", ts(2024, 1, 1)),
                                     {"messageBrokerKey": "m1", "tenant": "t", "sourceRegion": "EMEA", "record": None}])
    out = upsert_payment_methods_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    assert {r.payment_method_id: r.country_code for r in out.collect()} == {"m1": "FR", "m2": "IT"}
    # A rerun on the same checkpoint reads nothing new and changes nothing.
    again = upsert_payment_methods_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    assert sorted(again.collect()) == sorted(out.collect())
    # After a restart, only the new file is applied.
    append_rows(spark, schema, src, [method("m3", "pt", ts(2024, 5, 1)), method("m1", "nl", ts(2024, 4, 1))])
    later = upsert_payment_methods_stream(spark, src, target, ckpt, max_files_per_trigger=1)
    assert {r.payment_method_id: r.country_code for r in later.collect()} == {"m1": "NL", "m2": "IT", "m3": "PT"}


def test_stream_events_equal_batch_events(spark, raw_schemas, scratch):
    schema = raw_schemas["payment_transactions"]
    src = os.path.join(scratch, "payment_transactions.parquet")

    def txn(tid):
        return {"messageBrokerKey": tid, "tenant": "t", "sourceRegion": "AMER",
                "record": {"transaction": {"id": tid, "created": ts(2024, 1, 1), "stateTransitions": [
                    {"occurred": ts(2024, 1, 1), "pending": {"providerPaymentReference": "p"}},
                    {"occurred": ts(2024, 1, 2), "successful": {"providerPaymentReference": "p"}}]}}}

    append_rows(spark, schema, src, [txn("a"), txn("b")])
    append_rows(spark, schema, src, [txn("a"), txn("c")])  # "a" again, in a later micro-batch
    target, ckpt = os.path.join(scratch, "events"), os.path.join(scratch, "ckpt")
    stream_payment_events(spark, src, target, ckpt, max_files_per_trigger=1)
    append_rows(spark, schema, src, [txn("b"), txn("d")])  # after a restart
    got = stream_payment_events(spark, src, target, ckpt, max_files_per_trigger=1)
    batch = ev.payment_events(BillingModels(spark, scratch).event_facts).drop("payment_method_id", "region")
    assert sorted(got.collect()) == sorted(batch.select(*got.columns).collect())
    assert got.count() == 8
    # A new checkpoint reads the whole feed again and adds only what is new.
    append_rows(spark, schema, src, [txn("e"), txn("a")])
    assert stream_payment_events(spark, src, target, os.path.join(scratch, "other"), max_files_per_trigger=1).count() == 10


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    time.sleep(1.1)


def test_scan_csv_reads_only_matching_files(spark, scratch):
    from billguard.sources.feeds import scan_csv

    folder = os.path.join(scratch, "reports")
    write(os.path.join(folder, "sales_1.csv"), "a,b\n1,x\n2,y\n")
    write(os.path.join(folder, "other.csv"), "a,b\n9,z\n")
    df = scan_csv(spark, folder, "sales_*.csv")
    assert sorted((r.a, r.b) for r in df.collect()) == [(1, "x"), (2, "y")]


def test_report_lines_are_kept_or_rejected_but_never_cut():
    rows = parse_report("p.csv", "a,b\n1,2\n,\n\n1,2,3\n")
    assert [(r[2], r[3] is not None) for r in rows] == [('{"a": "1", "b": "2"}', False), ("{}", False), (None, True)]


def test_withdrawn_rows_do_not_return_under_a_new_checkpoint(spark, scratch):
    folder, staging = f"{scratch}/in", f"{scratch}/staging"
    write(f"{folder}/r_1.csv", "Settlement_Date,Gross_Amount\n2024-01-01,5\n2024-01-02,x\n")
    first = stage_report_csv_as_parquet(spark, folder, "r_*.csv", staging, f"{scratch}/t1", f"{scratch}/c1")
    assert sorted((str(r.Settlement_Date), r.Gross_Amount) for r in first.collect()) == [("2024-01-01", 5.0), ("2024-01-02", None)]
    write(f"{folder}/r_1.csv", "Settlement_Date,Gross_Amount\n2024-01-01,5\n")
    again = stage_report_csv_as_parquet(spark, folder, "r_*.csv", staging, f"{scratch}/t2", f"{scratch}/c2")
    assert [r.Gross_Amount for r in again.collect()] == [5.0]
    same = stage_report_csv_as_parquet(spark, folder, "r_*.csv", staging, f"{scratch}/t1", f"{scratch}/c1")
    assert same.count() == 2
    write(f"{folder}/r_2.csv", "Settlement_Date,Gross_Amount\n2024-01-01,5\n2024-01-03,6\n")
    more = stage_report_csv_as_parquet(spark, folder, "r_*.csv", staging, f"{scratch}/t1", f"{scratch}/c3")
    assert sorted(r.Gross_Amount or 0 for r in more.collect()) == [0, 5.0, 6.0]

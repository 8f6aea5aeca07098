"""Controls and reports on small frames: each flags a row and spares its near miss."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from billguard.functions.columns import months_between_utc, ts_lit
from billguard.plans import controls, finance, reports

UTC = timezone.utc


def ts(*a):
    return datetime(*a, tzinfo=UTC)


LEDGER_DDL = (
    "transaction_id string, event_position int, event_type string, event_id string, original_transaction_id string, "
    "occurred_at timestamp, created_at timestamp, user_id string, subscription_id string, region string, "
    "plan_id bigint, plan_market string, launch_wave string, product_name string, product_type string, "
    "channel string, plan_price double, invoice_start timestamp, invoice_end timestamp, currency string, "
    "billed_amount double, tax_amount double, revenue_amount double, plan_matched boolean, "
    "is_post_launch boolean, payment_provider string, payment_type string, funding_source string, "
    "payment_method_type string, provider_reference string, reason string, amount_minor bigint, "
    "card_provider string, legacy_exporting_source string, payment_method_id string, tax_country string, tax_rate_minor bigint"
)


def ledger(spark, rows):
    cols = [c.split()[0] for c in LEDGER_DDL.split(", ")]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, LEDGER_DDL)


def charge(tid, user, created, amount, **kw):
    row = {"transaction_id": tid, "event_position": 1, "event_type": "SUCCESSFUL", "event_id": tid,
           "created_at": created, "occurred_at": created, "invoice_start": created, "user_id": user,
           "product_name": "Basic", "plan_price": 9.99, "billed_amount": amount, "tax_amount": 0.0,
           "revenue_amount": amount, "plan_matched": True, "region": "AMER", "currency": "USD"}
    row.update(kw)
    return row


def test_duplicate_charges_flags_twins_and_spares_refunded(spark):
    day = ts(2024, 3, 1, 10)
    rows = [
        charge("a1", "u1", day, 9.99), charge("a2", "u1", ts(2024, 3, 1, 10, 5), 9.99),
        charge("b1", "u2", day, 9.99), charge("b2", "u2", day, 9.99),
        {"transaction_id": "b2", "event_position": 2, "event_type": "REFUNDED", "event_id": "r", "user_id": "u2",
         "original_transaction_id": "b2", "billed_amount": -9.99, "created_at": day},
        charge("c1", "u3", day, 9.99), charge("c1", "u3", day, 9.99, event_position=2),
        charge("d1", "u4", ts(2023, 12, 31), 9.99), charge("d2", "u4", ts(2023, 12, 31), 9.99),
    ]
    led = ledger(spark, rows)
    out = controls.duplicate_charges(led).collect()
    assert [(r.user_id, r.charge_count, r.charged_amount) for r in out] == [("u1", 2, 19.98)]


SUBSCRIPTION_DDL = (
    "subscription_id string, base_subscription_id string, user_id string, region string, status string, channel string, "
    "product_type string, product_name string, launch_wave string, subscribed_in_site string, start_date timestamp, termination_code string"
)


def subscriptions(spark, *rows):
    cols = [c.split()[0] for c in SUBSCRIPTION_DDL.split(", ")]
    base = {"region": "EMEA", "status": "ACTIVE", "channel": "Direct", "product_type": "MAIN", "start_date": ts(2024, 12, 1)}
    return spark.createDataFrame([tuple((base | r).get(c) for c in cols) for r in rows], SUBSCRIPTION_DDL)


def test_addons_on_terminated_base_spares_live_and_addon_bases(spark):
    subs = subscriptions(
        spark,
        {"subscription_id": "m1", "status": "TERMINATED", "termination_code": "fraud"}, {"subscription_id": "m2"},
        {"subscription_id": "x1", "status": "TERMINATED", "product_type": "ADD_ON"},
        *[{"subscription_id": f"a{b}", "base_subscription_id": b, "product_type": "ADD_ON"} for b in ("m1", "m2", "x1", None)],
    )
    out = controls.addons_on_terminated_base(subs.where("status != 'TERMINATED'"), subs).collect()
    assert [(r.add_on_subscription_id, r.base_subscription_id, r.base_termination_code) for r in out] == [("am1", "m1", "fraud")]


def test_partner_addon_refunds_are_partial_and_below_a_live_partner_base(spark):
    subs = subscriptions(
        spark, {"subscription_id": "p", "channel": "Partner"}, {"subscription_id": "d"},
        {"subscription_id": "ap", "base_subscription_id": "p", "product_type": "ADD_ON"},
        {"subscription_id": "ad", "base_subscription_id": "d", "product_type": "ADD_ON"},
    )
    day = ts(2024, 3, 1)
    led = ledger(spark, [
        charge("t1", "u", day, -4.0, event_type="REFUNDED", subscription_id="ap"),
        charge("t2", "u", day, -9.99, event_type="REFUNDED", subscription_id="ap"),  # the whole price
        charge("t3", "u", day, -4.0, event_type="REFUNDED", subscription_id="ad"),
        charge("t4", "u", day, 4.0, subscription_id="ap"),
    ])
    assert [r.transaction_id for r in controls.partner_addon_refunds(led, subs, subs).collect()] == ["t1"]


def marked_users(spark):
    # Made-up accounts for the test.
    rows = [("tester", "qa.tester+1@example.test", None), ("buyer", "buyer@example.test", None)]
    return spark.createDataFrame(rows, "user_id string, email string, test_user boolean")


def test_test_subscriptions_by_account_or_early_start(spark):
    subs = subscriptions(
        spark, {"subscription_id": "s1", "user_id": "tester"}, {"subscription_id": "s2", "user_id": "buyer"},
        {"subscription_id": "s3", "user_id": "buyer", "start_date": ts(2024, 5, 20, 23)},
        {"subscription_id": "s4", "user_id": "buyer", "start_date": ts(2024, 5, 20, 23, 0, 1)},
        {"subscription_id": "s5", "user_id": "tester", "region": "AMER"},
        {"subscription_id": "s6", "user_id": "tester", "subscribed_in_site": "LEGACY_SITE"},
    )
    out = controls.test_subscriptions(subs, marked_users(spark), "qa.tester").collect()
    assert sorted(r.subscription_id for r in out) == ["s1", "s3"]


def test_test_refunds_due_only_where_money_is_left(spark):
    day = ts(2024, 3, 1)
    back = {"event_type": "REFUNDED", "event_position": 2}
    led = ledger(spark, [
        charge("t1", "tester", day, 10.0), charge("t1", "tester", day, -4.0, original_transaction_id="t1", **back),
        charge("t2", "tester", day, 10.0), charge("t2", "tester", day, -10.0, original_transaction_id="t2", **back),
        charge("t3", "buyer", day, 10.0), charge("t4", "tester", day, 10.0, legacy_exporting_source="old"),
    ])
    out = controls.test_refunds_due(led, marked_users(spark), "qa.tester").collect()
    assert [(r.transaction_id, r.charged_amount, r.refunded_amount, r.refund_amount) for r in out] == [("t1", 10.0, -4.0, -6.0)]


def test_over_refunded_charges_need_more_back_than_charged(spark):
    day = ts(2024, 3, 1)
    led = ledger(spark, [
        charge("t1", "u", day, 10.0), charge("t1", "u", day, -10.0, event_type="REFUNDED", original_transaction_id="t1"),
        charge("t1", "u", day, -0.01, event_type="CHARGEBACK", original_transaction_id="t1"),
        charge("t2", "u", day, 10.0), charge("t2", "u", day, -10.0, event_type="REFUNDED", original_transaction_id="t2"),
    ])
    assert [(r.transaction_id, r.excess_amount) for r in finance.over_refunded_charges(led).collect()] == [("t1", 0.01)]


def test_unbilled_strict_cutoff(spark):
    active = spark.createDataFrame(
        [("s1", "Direct", 9.99, ts(2024, 12, 13, 23, 59)), ("s2", "Direct", 9.99, ts(2024, 12, 14)),
         ("s3", "Direct", 0.0, ts(2024, 1, 1)), ("s4", "IAP", 9.99, ts(2024, 1, 1)), ("s5", "Direct", None, ts(2024, 1, 1)),
         ("s6", "Direct", 9.99, None)],
        "subscription_id string, channel string, plan_price double, next_renewal_date timestamp",
    )
    for c in ("user_id", "region", "status", "product_name", "plan_currency", "last_charge_result", "last_charge_reason"):
        active = active.withColumn(c, F.lit(None).cast("string"))
    for c in ("next_retry_date", "last_charge_date"):
        active = active.withColumn(c, F.lit(None).cast("timestamp"))
    active = active.withColumn("plan_id", F.lit(None).cast("bigint"))
    out = controls.unbilled_subscriptions(active, "2025-01-01", 18).collect()
    assert [r.subscription_id for r in out] == ["s1"]
    inclusive = controls.unbilled_subscriptions(active, "2025-01-01", 18, inclusive=True).collect()
    assert sorted(r.subscription_id for r in inclusive) == ["s1", "s2"]


@pytest.mark.parametrize(
    "end,start",
    [
        (ts(2025, 3, 31, 10), ts(2025, 1, 1)),
        (ts(2025, 2, 28), ts(2025, 1, 31)),
        (ts(2025, 1, 15, 6, 30), ts(2025, 1, 1)),
        (ts(2024, 11, 3, 23), ts(2025, 1, 1)),
        (ts(2027, 6, 1), ts(2025, 1, 1)),
    ],
)
def test_months_between_matches_spark(spark, end, start):
    df = spark.range(1).select(
        months_between_utc(ts_lit(end), ts_lit(start)).alias("ours"),
        F.months_between(ts_lit(end), ts_lit(start), True).alias("spark"),
    ).first()
    assert df.ours == pytest.approx(df.spark, abs=1e-8)


def test_fast_settlements_excludes_exactly_one_hour(spark):
    base = ts(2024, 5, 1, 10)
    rows = [
        {"transaction_id": "t1", "event_position": 0, "event_type": "PENDING", "provider_reference": "p1", "occurred_at": base},
        {"transaction_id": "t1", "event_position": 1, "event_type": "SUCCESSFUL", "provider_reference": "p1",
         "occurred_at": ts(2024, 5, 1, 10, 59, 59)},
        {"transaction_id": "t2", "event_position": 0, "event_type": "PENDING", "provider_reference": "p2", "occurred_at": base},
        {"transaction_id": "t2", "event_position": 1, "event_type": "SUCCESSFUL", "provider_reference": "p2",
         "occurred_at": ts(2024, 5, 1, 11)},
    ]
    out = controls.fast_settlements(ledger(spark, rows)).collect()
    assert [(r.provider_reference, r.elapsed_minutes) for r in out] == [("p1", 59)]


def test_auth_rate_counts_same_day_retries_once(spark):
    d = ts(2024, 2, 1, 9)
    rows = [
        charge("t1", "u", d, 1.0, event_type="FAILED", provider_reference="x", payment_provider="ACME", payment_type="AUTOMATED"),
        charge("t1", "u", d, 1.0, event_type="FAILED", provider_reference="x", payment_provider="ACME",
               payment_type="AUTOMATED", event_position=2),
        charge("t2", "u", d, 1.0, provider_reference="y", payment_provider="ACME", payment_type="AUTOMATED"),
        charge("t3", "u", d, 1.0, provider_reference="z", payment_provider="ACME", payment_type="AUTOMATED"),
        charge("t4", "u", d, 1.0, provider_reference="w", payment_provider=None, payment_type="AUTOMATED"),
    ]
    out = reports.auth_rate(ledger(spark, rows)).collect()
    assert [(r.month, r.successful, r.failed, r.retrying, r.auth_rate) for r in out] == [("2024-02", 2, 1, 0, 66.67)]


def test_royalties_previous_month_lines(spark):
    rows = [
        charge("a", "u", ts(2024, 6, 30, 23, 59), 10.0, invoice_start=ts(2024, 6, 30, 23, 59), payment_provider="P"),
        charge("b", "u", ts(2024, 6, 10), -4.0, event_type="REFUNDED", invoice_start=ts(2024, 6, 10), payment_provider="P"),
        charge("c", "u", ts(2024, 7, 1), 10.0, invoice_start=ts(2024, 7, 1), payment_provider="P"),
        charge("d", "u", ts(2024, 5, 31, 23, 59), 10.0, invoice_start=ts(2024, 5, 31, 23, 59), payment_provider="P"),
    ]
    out = reports.royalties(ledger(spark, rows), "2024-07-15").collect()
    assert sorted((r.line_type, r.quantity, r.total) for r in out) == [("CHARGE", 1, 10.0), ("REFUND", 1, -4.0)]


def test_refund_batch_balance(spark):
    d = ts(2024, 2, 1)
    rows = [
        charge("t1", "u", d, 10.0, provider_reference="r1"),
        {"transaction_id": "t1", "event_position": 3, "event_type": "REFUNDED", "event_id": "rf",
         "original_transaction_id": "t1", "billed_amount": -4.0, "provider_reference": "rf1"},
        charge("t2", "u", d, 5.0, provider_reference="r2"),
    ]
    refs = spark.createDataFrame([("r1",), ("r1",), (None,)], "ref string")
    out = controls.refund_batch_check(ledger(spark, rows), refs).collect()
    assert [(r.transaction_id, r.charged_amount, r.refunded_amount, r.refund_amount) for r in out] == [("t1", 10.0, -4.0, -6.0)]


def test_duplicate_subscriptions_details_sorted(spark):
    active = spark.createDataFrame(
        [("s2", "u1", "EMEA", "Direct", "MAIN", "B", "ACTIVE", ts(2024, 1, 2)),
         ("s1", "u1", "EMEA", "Direct", "MAIN", "A", "CANCELED", ts(2024, 1, 1)),
         ("s3", "u2", "EMEA", "Direct", "MAIN", "A", "ACTIVE", ts(2024, 1, 1)),
         ("s4", "u2", "EMEA", "IAP", "MAIN", "A", "ACTIVE", ts(2024, 1, 1))],
        "subscription_id string, user_id string, region string, channel string, product_type string, "
        "product_name string, status string, start_date timestamp",
    )
    out = controls.duplicate_subscriptions(active).collect()
    assert len(out) == 1 and out[0].subscription_count == 2
    assert [d.subscription_id for d in out[0].details] == ["s1", "s2"]


def test_settlement_reconciliation_statuses(spark):
    from billguard.plans.reconciliation import settlement_lines, settlement_reconciliation

    header = "Settlement Date,Provider Reference,Gross Amount,Fee Amount,Net Amount,Currency,Payout Id\n"
    files = spark.createDataFrame(
        [
            ("landing/reports/finance_settlement/finance_settlement_1.csv",
             header + "2024-02-02,p1,10.00,0.30,9.70,USD,po1\n2024-02-02,p2,5.00,0.1,4.9,USD,po1\n"
             "2024-02-02,p3,7.00,0.2,6.8,EUR,po1\n2024-02-02,p4,1.00,0,1,USD,po1\n"),
            # The same line landed twice counts once; files outside the pattern are ignored.
            ("landing/reports/finance_settlement/finance_settlement_2.csv", header + "2024-02-02,p1,10.00,0.30,9.70,USD,po1\n"),
            ("landing/reports/finance_settlement/finance_settlement_3.csv", header + "2024-02-02,p5,1,0,1,USD,po1,one too many\n"),
            ("landing/reports/finance_settlement/notes.txt", header + "2024-02-02,p9,1,0,1,USD,x\n"),
        ],
        "path string, content string",
    )
    d = ts(2024, 2, 1)
    led = ledger(spark, [
        charge("t1", "u", d, 10.0, provider_reference="p1"),
        charge("t2", "u", d, 4.99, provider_reference="p2"),
        charge("t3", "u", d, 7.0, provider_reference="p3"),
        charge("t4", "u", d, 1.0, provider_reference="p4", event_type="PENDING"),
    ])
    rows = settlement_reconciliation(settlement_lines(files), led).collect()
    assert {r.provider_reference: r.status for r in rows} == {
        "p1": "matched", "p2": "amount_mismatch", "p3": "currency_mismatch", "p4": "unmatched", None: "unreadable"
    }
    assert [r.problem for r in rows if r.problem] == [
        "landing/reports/finance_settlement/finance_settlement_3.csv: line 2 has 8 cells under 7 names"
    ]


def test_unbilled_emea_variant_limits_waves_and_email(spark):
    active = spark.createDataFrame(
        [("s1", "Direct", 9.99, ts(2024, 1, 1), "WAVE 2", "a@x.test"), ("s2", "Direct", 9.99, ts(2024, 1, 1), None, "b@x.test"),
         ("s3", "Direct", 9.99, ts(2024, 1, 1), "WAVE 2", None)],
        "subscription_id string, channel string, plan_price double, next_renewal_date timestamp, launch_wave string, "
        "user_email string",
    )
    for c in ("user_id", "region", "status", "product_name", "plan_currency", "last_charge_result", "last_charge_reason"):
        active = active.withColumn(c, F.lit(None).cast("string"))
    for c in ("next_retry_date", "last_charge_date"):
        active = active.withColumn(c, F.lit(None).cast("timestamp"))
    active = active.withColumn("plan_id", F.lit(None).cast("bigint"))
    out = controls.unbilled_subscriptions(active, "2025-01-01", 16, inclusive=True, waves=["WAVE 2"], require_email=True)
    assert [r.subscription_id for r in out.collect()] == ["s1"]


def test_overbilled_spares_refunded_charges_and_rows_without_id(spark):
    day = ts(2024, 3, 1)
    refund = dict(event_position=2, event_type="REFUNDED")
    rows = [
        charge("a", "u1", day, 12.0), charge("b", "u2", day, 9.99), charge("c", "u3", day, 12.0),
        charge("c", "u3", day, -5.0, original_transaction_id="c", **refund), charge(None, "u4", day, 12.0),
        charge("d", "u5", day, 12.0), charge("d", "u5", day, 0.0, original_transaction_id="d", **refund),
    ]
    out = controls.overbilled_charges(ledger(spark, rows)).collect()
    assert sorted(r.user_id for r in out) == ["u1", "u4", "u5"]


def test_tax_return_groups_by_month_of_the_event_and_rounds_each_row(spark):
    rows = [
        charge("a", "u1", ts(2024, 3, 31, 23), 1.21, revenue_amount=1.0, tax_amount=0.21, tax_country="ES", tax_rate_minor=2150),
        charge("b", "u1", ts(2024, 3, 1), 1.21, revenue_amount=1.0, tax_amount=0.21, tax_country="ES", tax_rate_minor=2150),
        charge("a", "u1", ts(2024, 4, 1), -1.21, event_type="REFUNDED", revenue_amount=-1.0, tax_amount=-0.21, tax_country="ES", tax_rate_minor=2150),
        charge("c", "u1", ts(2024, 4, 1), 5.0), charge("d", "u1", ts(2024, 4, 1), 5.0, event_type="FAILED"),
    ]
    out = {tuple(r) for r in finance.tax_return(ledger(spark, rows)).collect()}
    assert out == {
        ("2024-03", "ES", 0.215, "USD", 2, 2.0, 0.42, 0.44), ("2024-04", "ES", 0.215, "USD", 1, -1.0, -0.21, -0.22),
        ("2024-04", None, None, "USD", 1, 5.0, 0.0, None),
    }

"""Renewals at risk, churn, cohorts, charge outages and partner sales on hand-built rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from billguard.operators.store import ModelStore
from billguard.plans import outages, partner_sales, retention
from billguard.sources.feeds import RawTables

UTC = timezone.utc


def ts(*a):
    return datetime(*a, tzinfo=UTC)


def test_each_payment_method_fault_and_its_near_miss(spark):
    due = ts(2025, 1, 31, 23, 59)
    columns = (
        "subscription_id string, direct_payment_method_id string, next_renewal_date timestamp, channel string, status string, "
        "plan_price double, user_id string, region string, plan_currency string"
    )
    subs = spark.createDataFrame([
        (name, method, when, channel, status, price, "u", "EMEA", "EUR") for name, method, when, channel, status, price in [
            ("no-id", None, due, "Direct", "ACTIVE", 1.0), ("unknown", "gone", due, "Direct", "ACTIVE", 1.0),
            ("unusable", "deleted", due, "Direct", "ACTIVE", 1.0), ("expires", "december", due, "Direct", "ACTIVE", 1.0),
            ("last-month", "january", due, "Direct", "ACTIVE", 1.0), ("no-expiry", "open", due, "Direct", "ACTIVE", 1.0),
            ("free", None, due, "Direct", "ACTIVE", 0.0), ("store", None, due, "IAP", "ACTIVE", 1.0),
            ("ending", None, due, "Direct", "CANCELED", 1.0), ("past", None, ts(2024, 12, 31, 23, 59), "Direct", "ACTIVE", 1.0),
            ("far", None, ts(2025, 2, 1), "Direct", "ACTIVE", 1.0),
        ]
    ], columns)
    methods = spark.createDataFrame(
        [("deleted", "DELETED", "2024-01"), ("december", "VALID", "2024-12"), ("january", "VALID", "2025-01"), ("open", "PENDING", None)],
        "payment_method_id string, status string, card_expiry string",
    )
    got = {r.subscription_id: r.reason for r in retention.renewals_at_risk(subs, methods, "2025-01-01", days=31).collect()}
    assert got == {"no-id": "NO_METHOD", "unknown": "NO_METHOD", "unusable": "UNUSABLE", "expires": "CARD_EXPIRES"}


def test_cohorts_count_overlaps_once_and_keep_customers_who_left_at_once(spark):
    subs = spark.createDataFrame([
        ("a", ts(2024, 1, 10), ts(2024, 3, 1)), ("a", ts(2024, 2, 1), ts(2024, 2, 20)), ("a", ts(2024, 5, 1), None),
        ("b", ts(2024, 1, 31, 23, 59), ts(2024, 1, 31, 23, 59)), ("c", ts(2024, 5, 31), None), (None, ts(2024, 1, 1), None),
        ("late", ts(2024, 6, 1), None), ("undated", None, None),
    ], "user_id string, start_date timestamp, termination_date timestamp")
    ledger = spark.createDataFrame([
        ("a", "SUCCESSFUL", ts(2023, 12, 1), "USD", True, 5.0), ("a", "SUCCESSFUL", ts(2024, 3, 31, 23), "EUR", True, 10.0),
        ("a", "REFUNDED", ts(2024, 4, 1), "USD", True, -2.0), ("b", "SUCCESSFUL", ts(2024, 2, 1), "XXX", True, 7.0),
        ("a", "FAILED", ts(2024, 2, 1), "USD", True, 99.0), ("a", "SUCCESSFUL", None, "USD", True, 99.0),
        ("a", "SUCCESSFUL", ts(2024, 6, 1), "USD", True, 99.0),
    ], "user_id string, event_type string, occurred_at timestamp, currency string, plan_matched boolean, revenue_amount double")
    rates = spark.createDataFrame([("USD", "EUR", date(2024, 1, 1), 0.5)], "base string, target string, rate_date date, rate double")
    got = sorted(tuple(r) for r in retention.cohort_lifetime_value(subs, ledger, rates, "2024-06-01").collect())
    assert got == [
        # The first subscription ends with February; the next one begins in May.
        ("2024-01", 0, 2, 1, 5.0, 0), ("2024-01", 1, 2, 1, 5.0, 1), ("2024-01", 2, 2, 0, 25.0, 1),
        ("2024-01", 3, 2, 0, 23.0, 1), ("2024-01", 4, 2, 1, 23.0, 1), ("2024-05", 0, 1, 1, 0.0, 0),
    ]


def _subscribers(spark, later_leaves):
    start = ts(2023, 1, 1)
    rows = []
    for i in range(400):
        # Every tenth leaves after a number of months; those on a weekly plan leave sooner.
        left = start + timedelta(days=200 + i) if i % 10 == 0 else later_leaves
        rows.append((f"s{i}", start + timedelta(days=i % 90), left, None, 5.0, "EMEA", "Direct", "MAIN", "WEEK" if i % 10 == 0 else "MONTH"))
    rows.append(("new", ts(2023, 12, 31), None, None, None, None, None, None, None))
    rows.append(("not-yet", ts(2024, 1, 1), None, None, None, None, None, None, None))
    return spark.createDataFrame(rows, (
        "subscription_id string, start_date timestamp, termination_date timestamp, cancellation_date timestamp, plan_price double, "
        "region string, channel string, product_type string, payment_period string"
    ))


def test_outages_compare_with_the_same_weekday(spark, tables):
    first = ts(2024, 1, 1, 12)

    def charge(name, created, kind="AUTOMATED"):
        return {"id": name, "created": created, "type": f"PAYMENT_TRANSACTION_TYPE_{kind}"}

    rows = []
    for day in range(70):
        # Mondays have four charges, other days two; day 63, a Monday, has one, repeated, beside an interactive one.
        n = 1 if day == 63 else 4 if day % 7 == 0 else 2
        rows += [charge(f"{day}-{i}", first + timedelta(days=day)) for i in range(n)]
    rows += [charge("63-0", first + timedelta(days=63)), charge("x", first + timedelta(days=63), "INTERACTIVE"), charge("y", None), None]
    tables.entities("payment_transactions", rows)
    got = outages.renewal_job_outages(RawTables(spark, tables.root), as_of="2024-03-13").collect()
    assert sorted(tuple(r) for r in got) == [
        ("AMER", date(2024, 3, 4), 1, 4.0), ("AMER", date(2024, 3, 11), 0, 4.0), ("AMER", date(2024, 3, 12), 0, 2.0),
    ]


def test_partner_reports_meet_subscriptions_by_party_and_month(spark, tables, scratch):
    landed = [
        ("landing/reports/store_earnings/store_earnings_1.csv", "Period,Store,Proceeds,Units\n2024-01,S,1.5,2\n2024-01,S,1.5,2\n2024-03,S,n/a,NaN\nsoon,S,9,9\n"),
        ("landing/reports/store_earnings/store_earnings_2.csv", "Period,Store,Proceeds,Units\n2024-01,S,1.5,2\n2024-01,,4,1\n"),
        ("landing/reports/store_earnings/other.csv", "Period,Store,Proceeds,Units\n2024-01,S,100,100\n"),
        ("landing/reports/partner_sales/partner_sales_1.csv", "Report Date,Partner SKU,Net Revenue (USD),Units Sold\n2024-02-29,K,3,1\n"),
        ("landing/reports/partner_sales/partner_sales_2.csv", "Report Date,Units Sold,Units_Sold\n2024-02-29,1,1\n"),
    ]
    spark.createDataFrame(landed, "path string, content string").write.parquet(f"{tables.root}/landed_files.parquet")
    tables.entities("subscription_records", [
        {"globalSubscriptionId": "a", "startDate": ts(2023, 5, 1), "terminationDate": ts(2024, 2, 1), "iap": {"provider": "S"}},
        {"globalSubscriptionId": "b", "startDate": ts(2024, 2, 29, 23), "iap": {"provider": "T"}},
        {"globalSubscriptionId": "c", "startDate": ts(2024, 3, 1), "partner": {"partnerId": "p", "sku": "K"}},
        {"globalSubscriptionId": "d", "startDate": None, "iap": {"provider": "S"}},
    ])
    store = ModelStore(spark, f"{scratch}/sales")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in partner_sales.third_party_sales_check(RawTables(spark, tables.root), store).collect()}
    assert got == {
        ("IAP", "S", "2024-01"): (2, 1.5, 1, "BOTH"), ("IAP", None, "2024-01"): (1, 4.0, 0, "NO_SUBSCRIPTION"),
        ("IAP", "S", "2024-02"): (0, 0.0, 1, "UNREPORTED"), ("IAP", "T", "2024-02"): (0, 0.0, 1, "UNREPORTED"),
        ("IAP", "S", "2024-03"): (0, 0.0, 0, "NO_SUBSCRIPTION"), ("IAP", "T", "2024-03"): (0, 0.0, 1, "UNREPORTED"),
        ("Partner", "K", "2024-02"): (1, 3.0, 0, "NO_SUBSCRIPTION"),
    }
    problems = {r.problem.split(":")[0] for r in store.read("third_party_sales").where("problem is not null").collect()}
    assert problems == {"no valid month in Period", "column names collide after cleaning"}

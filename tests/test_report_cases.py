"""Finance, control and retry reports on hand-built rows: one row that counts and its near miss."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import functions as F
from test_controls import charge, ledger

from billguard.plans import finance, reports, worklist
from billguard.sources.feeds import RawTables

UTC = timezone.utc


def ts(*a):
    return datetime(*a, tzinfo=UTC)


def test_consolidated_revenue_takes_the_latest_earlier_rate(spark):
    led = ledger(spark, [
        charge("a", "u", ts(2024, 1, 9), 10.0, currency="EUR"), charge("b", "u", ts(2024, 1, 10), 10.0, currency="EUR"),
        charge("c", "u", ts(2024, 1, 1), 7.0, currency="EUR"), charge("d", "u", ts(2024, 1, 9), 3.0),
        charge("e", "u", ts(2024, 1, 9), 5.0, plan_matched=False), charge("f", "u", ts(2024, 1, 9), 9.0, event_type="FAILED"),
    ])
    rates = spark.createDataFrame(
        [("USD", "EUR", date(2024, 1, 5), 0.5), ("USD", "EUR", date(2024, 1, 10), 0.8), ("EUR", "USD", date(2024, 1, 1), 9.0)],
        "base string, target string, rate_date date, rate double",
    )
    got = {r.currency: tuple(r)[3:] for r in finance.consolidated_revenue(led, rates).collect()}
    assert got == {"EUR": (32.5, 2, 1), "USD": (3.0, 1, 1)}


def test_deferred_revenue_is_earned_by_the_day(spark):
    paid = ts(2024, 1, 22)
    led = ledger(spark, [
        charge("a", "u", paid, 20.0, plan_market="SPAIN", invoice_end=ts(2024, 2, 11)),
        charge("b", "u", paid, 4.0, plan_market="ITALY", invoice_end=paid),
        charge("c", "u", paid, 99.0, plan_market="SPAIN", invoice_end=ts(2024, 2, 11), event_type="REFUNDED"),
    ])
    got = {(r.month, r.plan_market): tuple(r)[-3:] for r in finance.deferred_revenue(led).collect()}
    assert got == {
        ("2024-01", "SPAIN"): (20.0, 10.0, 10.0), ("2024-02", "SPAIN"): (0.0, 10.0, 0.0), ("2024-01", "ITALY"): (4.0, 4.0, 0.0),
    }


def test_trace_lists_the_whole_payment_behind_a_reference(spark):
    led = ledger(spark, [
        charge("a", "u", ts(2024, 1, 1), 5.0, provider_reference="listed"),
        charge("a", "u", ts(2024, 1, 2), -5.0, provider_reference="refund", event_position=2, event_type="REFUNDED"),
        charge("b", "u", ts(2024, 1, 1), 5.0, provider_reference="other"),
    ])
    listed = spark.createDataFrame([("listed",), ("listed",), ("nowhere",), (None,)], "r string")
    got = {(r.listed_reference, r.carries_reference, r.transaction_id, r.event_position) for r in finance.provider_reference_trace(led, listed).collect()}
    assert got == {("listed", True, "a", 1), ("listed", False, "a", 2), ("nowhere", False, None, None)}


def test_history_joins_versions_that_change_nothing_tracked(spark, tables):
    def version(updated, status, plan=1):
        return {"globalSubscriptionId": "s", "updated": updated, "status": f"STATUS_{status}", "pricePlanId": plan, "origin": str(updated)}

    tables.entities("subscription_records", [
        version(ts(2024, 3, 1), "CANCELED"), version(ts(2024, 1, 1), "ACTIVE"), version(ts(2024, 2, 1), "ACTIVE"),
        version(ts(2024, 4, 1), "ACTIVE"), {"globalSubscriptionId": None}, None,
    ])
    rows = finance.subscription_history(RawTables(spark, tables.root)).select(
        "version_number", "status", F.month("valid_from"), F.month("valid_to"), "is_current"
    ).collect()
    assert sorted(map(tuple, rows)) == [(1, "ACTIVE", 1, 3, False), (2, "CANCELED", 3, 4, False), (3, "ACTIVE", 4, None, True)]


def test_funding_mix_counts_an_event_once_and_ends_before_july(spark):
    first = charge("a", "u", ts(2024, 6, 30, 23, 59), 5.0, card_provider="CARD", funding_source="DEBIT")
    led = ledger(spark, [
        first, first, first | {"event_id": "a2", "event_type": "FAILED"}, first | {"event_id": "a3", "event_type": "PENDING"},
        first | {"event_id": "a4", "created_at": ts(2024, 7, 1)},
    ])
    assert [tuple(r)[-3:] for r in reports.funding_source_mix(led).collect()] == [(1, 0, 1)]


def test_plan_switches_keep_those_with_an_unknown_predecessor(spark):
    rows = [
        ("new", "Direct", "INSTALMENTS", "old"), ("lost", "Direct", "INSTALMENTS", "unknown"), ("first", "Direct", "INSTALMENTS", None),
        ("store", "IAP", "INSTALMENTS", "old"), ("monthly", "Direct", "RECURRING", "old"), ("old", "Direct", "RECURRING", None),
    ]
    subs = spark.createDataFrame(rows, "subscription_id string, channel string, plan_type string, previous_subscription_id string").selectExpr(
        "*", "'u' user_id", "1L plan_id", "'Basic' product_name", "'ACTIVE' status", "timestamp '2024-01-01' start_date"
    )
    got = {(r.subscription_id, r.previous_plan_type) for r in reports.plan_switches(subs).collect()}
    assert got == {("new", "RECURRING"), ("lost", None)}


def test_each_region_is_checked_under_its_own_rules(spark):
    on_16, on_17 = ts(2024, 12, 16), ts(2024, 12, 15)
    rows = [
        ("amer-17-days", "AMER", None, on_17, None), ("amer-19-days", "AMER", None, ts(2024, 12, 13), None),
        ("latam-17-days", "LATAM", None, on_17, None), ("latam-retried", "LATAM", None, on_17, ts(2025, 1, 2)),
        ("latam-16-days", "LATAM", None, on_16, None), ("emea-16-days", "EMEA", "WAVE 1", on_16, None),
        ("emea-no-wave", "EMEA", None, on_16, None), ("emea-undated", "EMEA", None, None, None),
        ("emea-wave-undated", "EMEA", "WAVE 1", None, None), ("apac", "APAC", None, ts(2024, 1, 1), None),
    ]
    active = spark.createDataFrame(
        rows, "subscription_id string, region string, launch_wave string, next_renewal_date timestamp, next_retry_date timestamp"
    ).selectExpr("*", "'u' user_id", "'Direct' channel", "9.99D plan_price", "'MONTH' payment_period", "1 number_of_periods_between_payments")
    day = ts(2024, 6, 1)
    led = ledger(spark, [
        # 10.00 before tax and 12.00 with it, at a price of 11.00: too much only where tax counts.
        charge(region, "u", day, 12.0, revenue_amount=10.0, plan_price=11.0, region=region) for region in ("AMER", "LATAM", "EMEA", "APAC")
    ] + [charge("early", "u", ts(2024, 3, 20), 12.0, plan_price=11.0, region="LATAM")])
    got = {(r.control, r.subject_id) for r in worklist.regional_control_worklist(active, led, "2025-01-01").collect()}
    assert got == {
        ("unbilled_subscriptions", "amer-19-days"), ("unbilled_subscriptions", "latam-17-days"), ("unbilled_subscriptions", "emea-16-days"),
        ("renewal_date_check", "emea-undated"), ("overbilled_charges", "LATAM"), ("overbilled_charges", "EMEA"),
    }


def _attempt(event, updated, retryable=None, terminal=None, state="S", start=ts(2024, 4, 1)):
    def reason(r):
        return None if r is None else {"state": {"reason": r}}

    return {
        "eventId": event, "userId": "u", "updatedAt": updated, "unpackedValue": {
            "transaction": {
                "id": event, "invoiceId": "i", "created": updated, "currentState": state and {"state": state}, "stateTransitions": [],
                "items": [{"subscriptionDetails": {"servicePeriod": {"startDate": start}}}],
            },
            "failedRetryably": reason(retryable), "failedTerminally": reason(terminal),
        },
    }


def test_attempts_are_numbered_before_unknown_ones_are_left_out(spark, tables):
    soft = _attempt("soft", ts(2024, 4, 2), retryable="funds")
    tables.write("payment_attempts", [
        _attempt("hard", ts(2024, 4, 4), terminal="stolen"), soft, soft, _attempt("unknown", ts(2024, 4, 3)),
        _attempt("stateless", ts(2024, 4, 5), retryable="funds", state=None),
    ])
    attempts = RawTables(spark, tables.root).read("payment_attempts").checkpoint()
    retries = {(r.event_id, r.attempt_number, r.event_type, r.failure_reason) for r in reports.retry_attempts(attempts).collect()}
    assert retries == {("soft", 1, "RETRYING", "funds"), ("hard", 3, "FAILED", "stolen"), ("stateless", 4, "RETRYING", "funds")}
    failures = {(r.event_id, r.attempt_number, r.event_type) for r in reports.failure_sequence(attempts).collect()}
    assert failures == {("soft", 1, "SOFT_FAILURE"), ("hard", 2, "HARD_FAILURE")}
    assert reports.failure_sequence(attempts, since="2024-04-02").count() == 0

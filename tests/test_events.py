"""Payment-event classification, amounts, ids and deduplication on hand-built transactions."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from billguard.plans import events as ev
from billguard.plans.models import BillingModels

T0 = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)


def amount(incl=None, tax=None, simple=None, currency="USD", rate=None):
    return {
        "currencyCode": currency,
        "simpleAmount": {"minorAmount": simple},
        "amountWithTax": {"minorAmountInclTax": incl, "taxMinorAmount": tax, "taxRateMinorUnits": rate},
    }


def txn(tid, transitions, **kw):
    base = {
        "id": tid, "userId": "u1", "created": T0, "source": {"type": "SUBSCRIPTION", "reference": "s1"},
        "paymentMethodId": "pm1", "amountDetails": amount(1000, 200, 900), "stateTransitions": transitions,
        "provider": "PAYMENT_PROVIDER_ACME", "type": "PAYMENT_TRANSACTION_TYPE_AUTOMATED",
    }
    base.update(kw)
    return base


def events_of(spark, tables, txns):
    tables.entities("payment_transactions", txns)
    m = BillingModels(spark, tables.root)
    rows = ev.event_facts(m.transactions).collect()
    return sorted(rows, key=lambda r: (r.transaction_id, -1 if r.event_position is None else r.event_position))


def test_each_branch_classifies(spark, tables):
    st = [
        {"occurred": T0, "pending": {"providerPaymentReference": "p"}},
        {"occurred": T0, "successful": {"providerPaymentReference": "p"}},
        {"occurred": T0, "canceled": {"reason": "user"}},
        {"occurred": T0, "failed": {"reason": "declined"}},
        {"occurred": T0, "retrying": {"nextRetry": T0}},
        {"occurred": T0, "refunding": {"source": "agent"}},
        {"occurred": T0, "refunded": {"providerRefundReference": "r", "refundReference": "rr"}},
        {"occurred": T0, "refundFailed": {"reason": "x"}},
        {"occurred": T0, "chargeback": {"providerChargebackReference": "cb"}},
        {"occurred": T0, "timedOut": {"emptyObject": True}},
        {"occurred": T0, "revoked": {"reason": "fraud"}},
        {"occurred": T0, "chargebackRejected": {"providerChargebackReference": "cbr"}},
        {"occurred": T0, "corrected": {"providerRefundReference": "c"}},
        {"occurred": T0},
    ]
    rows = events_of(spark, tables, [txn("t1", st)])
    assert [r.event_type for r in rows] == [
        "PENDING", "SUCCESSFUL", "CANCELLED", "FAILED", "RETRYING", "REFUNDING", "REFUNDED", "REFUND FAILED",
        "CHARGEBACK", "TIMED OUT", "REVOKED", "CHARGEBACK REJECTED", "CORRECTED", "CREATED",
    ]
    assert [r.event_position for r in rows] == list(range(14))
    assert rows[6].event_id == "rr" and rows[8].event_id == "cb" and rows[0].event_id == "t1"
    assert rows[9].reason == "true"
    assert rows[12].provider_reference == "c"


def test_first_branch_wins_and_null_tested_field_does_not_match(spark, tables):
    st = [
        # Two branches: pending is tested before refunded.
        {"occurred": T0, "pending": {"providerPaymentReference": "p"}, "refunded": {"providerRefundReference": "r"}},
        # A populated branch whose tested field is null does not match.
        {"occurred": T0, "successful": {"providerPaymentReference": None}, "failed": {"reason": "declined"}},
    ]
    rows = events_of(spark, tables, [txn("t1", st)])
    assert rows[0].event_type == "PENDING"
    # Original id follows the refunded branch's reference, whatever the type.
    assert rows[0].original_transaction_id == "t1"
    # So does the amount: money given back is negative.
    assert rows[0].amount_minor == -1000
    assert rows[1].event_type == "FAILED" and rows[1].reason == "declined"


def test_history_less_transactions_give_one_created_row(spark, tables):
    rows = events_of(spark, tables, [txn("t1", None), txn("t2", [])])
    assert [(r.transaction_id, r.event_position, r.event_type, r.occurred_at) for r in rows] == [
        ("t1", None, "CREATED", None), ("t2", None, "CREATED", None)
    ]


def test_reversal_amounts_fall_back_and_are_negative(spark, tables):
    st = [
        {"occurred": T0, "refunded": {"providerRefundReference": "r", "amountDetails": amount(300, 50)}},
        {"occurred": T0, "refunded": {"providerRefundReference": "r2"}},
        {"occurred": T0, "chargeback": {"providerChargebackReference": "cb"}},
        {"occurred": T0, "successful": {"providerPaymentReference": "p"}},
    ]
    rows = events_of(spark, tables, [txn("t1", st), txn("t2", st[1:2], amountDetails=amount(None, None, 700))])
    t1 = [r for r in rows if r.transaction_id == "t1"]
    assert [(r.amount_minor, r.tax_minor) for r in t1] == [(-300, -50), (-1000, -200), (-1000, -200), (1000, 200)]
    t2 = [r for r in rows if r.transaction_id == "t2"]
    # Only the simple amount: reversal falls back to it; tax stays null for a reversal.
    assert (t2[0].amount_minor, t2[0].tax_minor) == (-700, None)


def test_non_reversal_tax_defaults_to_zero(spark, tables):
    rows = events_of(spark, tables, [txn("t1", [{"occurred": T0, "pending": {"providerPaymentReference": "p"}}],
                                          amountDetails=amount(None, None, 500))])
    assert (rows[0].amount_minor, rows[0].tax_minor) == (500, 0)


def test_identical_raw_rows_count_once_and_tombstones_drop(spark, tables):
    t = txn("t1", [{"occurred": T0, "pending": {"providerPaymentReference": "p"}}])
    tables.entities("payment_transactions", [t, dict(t), None])
    rows = ev.event_facts(BillingModels(spark, tables.root).transactions).collect()
    assert len(rows) == 1


@pytest.mark.parametrize("default", ["UNKNOWN"])
def test_legacy_rules(spark, tables, default):
    st = [
        {"occurred": T0, "refunding": {"source": "a", "amountDetails": amount(300, 30, currency="EUR", rate=2100)}},
        {"occurred": T0, "chargeback": {"providerChargebackReference": "cb", "amountDetails": amount(None, None, rate=2000)}},
        {"occurred": T0},
    ]
    tables.entities("payment_transactions", [txn("t1", st, amountDetails=amount(1000, 200, 900, rate=1900))])
    rows = ev.payment_events_legacy(BillingModels(spark, tables.root).transactions).collect()
    by = {r.event_type: r for r in rows}
    assert set(by) == {"REFUNDING", "CHARGEBACK", default}
    assert by["REFUNDING"].charged_minor == 300 and by["REFUNDING"].currency == "EUR"
    assert by["REFUNDING"].tax_rate == pytest.approx(21.0)
    assert by["CHARGEBACK"].charged_minor == -1000 and by["CHARGEBACK"].tax_rate == pytest.approx(0.2)
    assert by[default].tax_rate == pytest.approx(19.0)


def test_a_refund_beside_another_branch_is_still_a_refund(spark, tables):
    pending = {"providerPaymentReference": "p"}
    tables.entities("payment_transactions", [txn("t1", [
        {"occurred": T0, "pending": pending, "refunded": {"providerRefundReference": "r", "refundReference": "rr", "amountDetails": amount(300, 60)}},
        {"occurred": T0, "pending": pending, "chargeback": {"providerChargebackReference": "cb"}},
        {"occurred": T0, "pending": pending, "refunding": {"source": "agent"}},
        {"occurred": T0, "pending": pending, "refunded": {"refundReference": "no provider reference"}},
    ])])
    txns = BillingModels(spark, tables.root).transactions
    rows = ev.event_facts(txns).orderBy("event_position").collect()
    assert {r.event_type for r in rows} == {"PENDING"}
    assert [(r.event_id, r.amount_minor, r.tax_minor) for r in rows] == [("rr", -300, -60), ("cb", -1000, -200), ("t1", -1000, -200), ("t1", 1000, 200)]
    ids = ["rr", "cb", "t1", "t1"]
    assert [r.event_id for r in ev.payment_events_wide(txns).orderBy("event_position").collect()] == ids
    assert sorted(r.event_id for r in ev.payment_events_legacy(txns).collect()) == ["cb", "rr", "t1"]

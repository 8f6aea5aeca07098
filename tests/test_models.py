"""Dimension and ledger rules on hand-built rows: versions, fan-out, money, periods, launch flags."""

from __future__ import annotations

from datetime import datetime, timezone

from billguard.plans import dimensions as dims
from billguard.plans import ledger as led
from billguard.plans.models import BillingModels

UTC = timezone.utc


def ts(*a):
    return datetime(*a, tzinfo=UTC)


def utc(value):
    """Collected timestamps are naive wall times in the (UTC) session zone."""
    return None if value is None else value.replace(tzinfo=UTC)


def catalog(tables, plans, products=(), campaigns=()):
    tables.entities("price_plans", list(plans))
    tables.entities("products", list(products))
    tables.entities("campaigns", list(campaigns), key="name")


def test_plans_keep_campaign_fan_out_and_scale_price(spark, tables):
    catalog(
        tables,
        [
            {"id": 1, "productId": "p1", "marketId": "TG_MARKET_FRANCE", "price": 1005, "currencyDecimalPoints": 2},
            {"id": 2, "productId": "missing", "marketId": "TG_MARKET_CHILE", "price": None, "currencyDecimalPoints": None},
            None,
        ],
        [{"id": "p1", "name": "Premium", "productType": "PRODUCT_TYPE_MAIN"}],
        [{"pricePlanId": 1, "name": "A"}, {"pricePlanId": 1, "name": "B"}],
    )
    plans_df = dims.build_plans(BillingModels(spark, tables.root).raw)
    plans = plans_df.collect()
    by_id = {}
    for r in plans:
        by_id.setdefault(r.plan_id, []).append(r)
    assert sorted(r.campaign_name for r in by_id[1]) == ["A", "B"]
    assert by_id[1][0].plan_price == 10.05 and by_id[1][0].launch_wave == "WAVE 2"
    assert by_id[1][0].product_name == "Premium"
    p2 = by_id[2][0]
    assert (p2.price, p2.currency_decimal_points, p2.plan_price, p2.product_name, p2.launch_wave) == (0, 0, 0.0, None, None)
    one = dims.plan_per_id(plans_df).where("plan_id = 1").collect()
    assert len(one) == 1 and one[0].campaign_name == "A"


def test_market_region_rules(spark, tables):
    catalog(tables, [
        {"id": 1, "marketId": "TG_MARKET_UNITED_STATES"}, {"id": 2, "marketId": "TG_MARKET_BRAZIL"},
        {"id": 3, "marketId": None}, {"id": 4, "marketId": "tg_market_brazil"},
    ])
    out = {r.plan_id: r.region for r in dims.market_region(dims.build_plans(BillingModels(spark, tables.root).raw)).collect()}
    assert out == {1: "AMER", 2: "LATAM", 3: "EMEA", 4: "EMEA"}


def test_payment_method_newest_version_wins_and_status(spark, tables):
    versions = [
        {"id": "m1", "countryCode": "fr", "cardDetails": {"cardProvider": "visa", "cardExpiry": 1735689600},
         "currentState": {"occurred": ts(2024, 1, 2), "valid": {"note": None}}},
        {"id": "m1", "countryCode": "de", "currentState": {"occurred": ts(2024, 1, 1), "pending": {"note": None}}},
        {"id": "m1", "countryCode": "es", "currentState": None},
        {"id": "m2", "currentState": None, "provider": "PAYMENT_PROVIDER_ZED"},
        {"id": None},
        None,
    ]
    tables.entities("payment_method_records", versions)
    rows = {r.payment_method_id: r for r in dims.build_payment_methods(BillingModels(spark, tables.root).raw).collect()}
    assert set(rows) == {"m1", "m2"}
    assert (rows["m1"].country_code, rows["m1"].status, rows["m1"].card_provider, rows["m1"].card_expiry) == (
        "FR", "VALID", "VISA", "2025-01")
    assert (rows["m2"].status, rows["m2"].payment_provider) == ("CREATED", "ZED")


def _subscription_world(tables, subs, users=()):
    catalog(
        tables,
        [{"id": 10, "productId": "p1", "marketId": "TG_MARKET_UNITED_STATES", "price": 999, "currencyDecimalPoints": 2,
          "period": "PERIOD_MONTH", "numberOfPeriodsBetweenPayments": 1, "type": "TYPE_RECURRING",
          "provider": None, "currency": "USD"}],
        [{"id": "p1", "name": "Basic", "productType": "PRODUCT_TYPE_MAIN"}],
    )
    tables.entities("subscription_records", list(subs), key="globalSubscriptionId")
    tables.entities("user_records", list(users), key="userId")


def test_subscription_current_version_channel_and_plan(spark, tables):
    _subscription_world(
        tables,
        [
            {"globalSubscriptionId": "s1", "userId": "u1", "status": "STATUS_ACTIVE", "pricePlanId": 10,
             "updated": ts(2024, 5, 1), "direct": {"paymentProvider": "ADYEN", "campaignCode": "D"},
             "iap": {"provider": "APPLE", "campaignCode": "I"}},
            {"globalSubscriptionId": "s1", "userId": "u1", "status": "STATUS_CANCELED", "pricePlanId": 10,
             "updated": ts(2024, 4, 1)},
            {"globalSubscriptionId": "s2", "userId": "u2", "status": "STATUS_TERMINATED", "pricePlanId": 99,
             "updated": None, "partner": {"partnerId": "P"}},
            {"globalSubscriptionId": None, "status": "STATUS_ACTIVE"},
        ],
        [{"userId": "u1", "email": "A@x.test", "testUser": None}],
    )
    m = BillingModels(spark, tables.root)
    rows = {r.subscription_id: r for r in m.subscriptions.collect()}
    assert set(rows) == {"s1", "s2"}
    s1 = rows["s1"]
    assert (s1.status, s1.channel, s1.campaign_code, s1.provider_name, s1.plan_price, s1.payment_period) == (
        "ACTIVE", "Direct", "D", "WEB", 9.99, "MONTH")
    assert (s1.plan_market, s1.product_type, s1.plan_type, s1.user_email) == ("UNITED_STATES", "MAIN", "RECURRING", "A@x.test")
    s2 = rows["s2"]
    assert (s2.channel, s2.plan_id, s2.provider_name, s2.plan_found) == ("Partner", None, "WEB", False)


def test_ledger_periods_money_and_launch(spark, tables):
    _subscription_world(
        tables,
        [{"globalSubscriptionId": "s1", "userId": "u1", "status": "STATUS_ACTIVE", "pricePlanId": 10,
          "updated": ts(2024, 5, 1), "direct": {"paymentProvider": "ADYEN"}}],
    )
    created = ts(2024, 1, 31, 22, 30)

    def t(tid, items, incl, tax, occurred, ref="s1"):
        return {"id": tid, "userId": "u1", "created": created, "source": {"reference": ref}, "items": items,
                "amountDetails": {"currencyCode": "USD", "amountWithTax": {"minorAmountInclTax": incl, "taxMinorAmount": tax}},
                "stateTransitions": [{"occurred": occurred, "successful": {"providerPaymentReference": "p"}}]}

    tables.entities("payment_transactions", [
        t("a", None, 1005, 5, ts(2023, 5, 22)),
        t("b", [{"subscriptionDetails": {"servicePeriod": {"startDate": ts(2024, 2, 1), "endDate": None}}}], 2000, 0,
          ts(2023, 5, 23)),
        t("c", None, 100, 0, ts(2024, 1, 1), ref="nope"),
    ])
    tables.empty("payment_method_records")
    m = BillingModels(spark, tables.root)
    rows = {r.transaction_id: r for r in m.ledger.collect()}
    a, b, c = rows["a"], rows["b"], rows["c"]
    assert (a.billed_amount, a.tax_amount, a.revenue_amount) == (10.05, 0.05, 10.0)
    assert utc(a.invoice_start) == created
    # Fallback end: UTC date of creation plus one month at midnight, clamped to the month end.
    assert utc(a.invoice_end) == ts(2024, 2, 29)
    assert utc(b.invoice_start) == ts(2024, 2, 1) and utc(b.invoice_end) == ts(2024, 2, 29)
    assert (a.is_post_launch, b.is_post_launch) == (None, True)
    assert (a.plan_matched, c.plan_matched, c.billed_amount, c.invoice_end) == (True, False, 100.0, None)
    assert m.ledger.count() == m.event_facts.count()


def test_ledger_drops_copies_with_and_without_a_subscription(spark, tables):
    _subscription_world(tables, [{"globalSubscriptionId": "s1", "pricePlanId": 10, "updated": ts(2024, 1, 1)}])
    tables.empty("payment_method_records")
    charges = [("a", "s1"), ("a", "s1"), ("b", None), ("b", None), (None, None), (None, None), ("b", "s2")]
    tables.write("payment_transactions", [
        {"messageBrokerKey": "k", "tenant": None, "market": None, "kafkaHeaders": None, "sourceRegion": "AMER",
         "record": {"transaction": {"id": i, "source": {"reference": s}}}} for i, s in charges
    ])
    rows = BillingModels(spark, tables.root).ledger.collect()
    got = sorted(((r.transaction_id, r.subscription_id, r.plan_matched) for r in rows), key=str)
    assert got == sorted([("a", "s1", True), ("b", None, False), (None, None, False), ("b", "s2", False)], key=str)


def test_latest_charge_tie_breaks(spark, tables):
    _subscription_world(tables, [{"globalSubscriptionId": "s1", "pricePlanId": 10, "updated": ts(2024, 1, 1),
                                  "direct": {"paymentProvider": "X"}}])
    created = ts(2024, 3, 1)
    tables.entities("payment_transactions", [
        {"id": "a", "created": created, "source": {"reference": "s1"},
         "amountDetails": {"currencyCode": "CLP", "amountWithTax": {"minorAmountInclTax": 5000}},
         "stateTransitions": [
             {"occurred": ts(2024, 3, 1, 1), "pending": {"providerPaymentReference": "p"}},
             {"occurred": ts(2024, 3, 1, 2), "failed": {"reason": "declined"}},
             {"occurred": None, "successful": {"providerPaymentReference": "p"}},
         ]},
        {"id": "b", "created": ts(2024, 2, 1), "source": {"reference": "s1"},
         "amountDetails": {"currencyCode": "CLP", "amountWithTax": {"minorAmountInclTax": 0}},
         "stateTransitions": [{"occurred": ts(2024, 4, 1), "successful": {"providerPaymentReference": "p"}}]},
    ])
    tables.empty("payment_method_records")
    out = BillingModels(spark, tables.root).latest_charge.collect()
    assert len(out) == 1
    r = out[0]
    assert (r.transaction_id, r.last_charge_result, r.last_charge_reason, r.last_charge_amount) == (
        "a", "FAILED", "declined", 5000.0)


def test_active_subscriptions_filter(spark, tables):
    _subscription_world(tables, [
        {"globalSubscriptionId": "s1", "status": "STATUS_ACTIVE", "updated": ts(2024, 1, 1)},
        {"globalSubscriptionId": "s2", "status": "STATUS_CANCELED", "updated": ts(2024, 1, 1), "iap": {"provider": "A"}},
        {"globalSubscriptionId": "s3", "status": "STATUS_TERMINATED", "updated": ts(2024, 1, 1)},
        {"globalSubscriptionId": "s4", "status": None, "updated": ts(2024, 1, 1)},
    ])
    tables.empty("payment_transactions", "payment_method_records")
    m = BillingModels(spark, tables.root)
    assert sorted(r.subscription_id for r in m.active_subscriptions().collect()) == ["s1", "s2"]
    assert [r.subscription_id for r in led.active_subscriptions(m.all_subscriptions, ["IAP"]).collect()] == ["s2"]


def test_models_as_sql_views(spark, data_root):
    import os

    m = BillingModels(spark, os.path.join(data_root, "sf0.001"))
    names = m.register_views("t_")
    assert "t_ledger" in names
    n = spark.sql("SELECT count(*) AS n FROM t_ledger WHERE event_type = 'SUCCESSFUL'").first().n
    assert n == m.ledger.where("event_type = 'SUCCESSFUL'").count()


def test_latam_market_list_is_complete_and_unique():
    assert len(dims.LATAM_MARKETS) == 39 == len(set(dims.LATAM_MARKETS))
    assert "UNITED_STATES" not in dims.LATAM_MARKETS

"""One job per report, control and model, each a function of ``(spark, data_dir)``.

``data_dir`` is the landing folder holding one Parquet table per raw feed.
Keyword parameters default to the standard reporting parameters (cutoff dates,
grace days, markers); pass others to run a regional variant. Stored jobs write
under the work root named by the session's ``spark.checkpoint.dir``. Reports and
controls take a ``store`` (see :func:`model_store`): the models stored there are
read instead of being built from the raw feeds.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billguard.functions import groups
from billguard.functions.columns import utc_ts
from billguard.operators.store import ModelStore, ResultTables
from billguard.plans import (
    analytics, audit, controls, entities, finance, findings, migration, outages, partner_sales, privacy, reconciliation, reports,
    retention, worklist,
)
from billguard.plans import dimensions as dims
from billguard.plans import events as ev
from billguard.plans import ledger as led
from billguard.plans.models import BillingModels
from billguard.plans.results import result_schema
from billguard.session import work_root
from billguard.sources.feeds import RawTables, RawTablesBefore, combine_regional_sources, live
from billguard.streaming import events as stream_events
from billguard.streaming import fx, upserts


def _models(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> BillingModels:
    return BillingModels(spark, data_dir, store)


def model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, f"{work_root(spark)}/models")


# ---------------------------------------------------------------- events


def payment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One classified event per transaction state transition."""
    return ev.payment_events(_models(spark, data_dir).event_facts)


def event_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider reference, state reason and refund source per event."""
    return ev.event_references(_models(spark, data_dir).event_facts)


def payment_events_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment events under the archived classification and amount rules."""
    return ev.payment_events_legacy(_models(spark, data_dir).repeated_transactions)


def payment_events_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment events with header and reversal amounts side by side."""
    return ev.payment_events_wide(_models(spark, data_dir).transactions)


def ledger_hot_group_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's payment events numbered in time order."""
    work_root(spark)
    return ev.numbered_events(_models(spark, data_dir).event_facts)


# ---------------------------------------------------------------- stored models


def feed_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deletions, repeats, missing ids and broken references per feed; faulty rows go to the table ``quarantine``."""
    return audit.feed_quality_audit(RawTables(spark, data_dir), ModelStore(spark, f"{work_root(spark)}/audit"))


def _store_and_project(spark: SparkSession, name: str, df: DataFrame, columns) -> DataFrame:
    stored = model_store(spark).replace(name, df)
    return stored.select(*columns)


def build_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the plan dimension, replaced whole."""
    return _store_and_project(spark, "plans", _models(spark, data_dir).plans, dims.PLAN_COLUMNS)


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the user dimension, replaced whole."""
    return model_store(spark).replace("users", _models(spark, data_dir).users)


def build_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current payment-method dimension, replaced whole."""
    return _store_and_project(
        spark, "payment_methods", _models(spark, data_dir).payment_methods, dims.PAYMENT_METHOD_COLUMNS
    )


def build_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the current subscription model, replaced whole."""
    return _store_and_project(
        spark, "subscriptions", _models(spark, data_dir).subscriptions, dims.SUBSCRIPTION_COLUMNS
    )


def build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payment-event ledger, replaced whole."""
    m = _models(spark, data_dir)
    return _store_and_project(spark, "ledger", m.whole_ledger(m.subscriptions, m.payment_methods), led.LEDGER_COLUMNS)


MODEL_ORDER = (
    ("build_plans", "plans"),
    ("build_users", "users"),
    ("build_payment_methods", "payment_methods"),
    ("build_subscriptions", "subscriptions"),
    ("build_ledger", "ledger"),
)


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every stored model in dependency order and report row counts.

    Each model is written as a new version and read back before the next model
    is built from it, so subscriptions read the stored plans and users, and the
    ledger reads the stored subscriptions and methods. A failure leaves the
    previous versions current.
    """
    store = model_store(spark)
    fresh = BillingModels(spark, data_dir)
    counts = []
    for query_name, table in MODEL_ORDER:
        if table == "plans":
            df = fresh.plans
        elif table == "users":
            df = fresh.users
        elif table == "payment_methods":
            df = fresh.payment_methods
        elif table == "subscriptions":
            df = dims.build_subscriptions(fresh.raw, store.read("plans"), store.read("users"))
        else:
            df = fresh.whole_ledger(store.read("subscriptions"), store.read("payment_methods"))
        stored = store.replace(table, df)
        counts.append((query_name, stored.count()))
    return spark.createDataFrame(counts, "model string, row_count bigint")


def update_ledger_partitions(spark: SparkSession, data_dir: str, before=None, target: str | None = None) -> DataFrame:
    """Update the ledger stored by region and month, rewrite only changed parts, and list all parts.

    ``before`` leaves out transactions created and subscription records updated from that instant on.
    """
    raw = RawTablesBefore(spark, data_dir, before=None if before is None else utc_ts(before))
    table = led.ledger_by_month(spark, target or f"{work_root(spark)}/ledger_by_month")
    m = BillingModels(spark, data_dir, raw=raw)
    return led.update_ledger_partitions(m.whole_ledger(m.subscriptions, m.payment_methods), table)


def erase_deleted_users(spark: SparkSession, data_dir: str, secret: str, store: ModelStore | None = None) -> DataFrame:
    """Remove users deleted at the source from the stored models; ``secret`` keys the pseudonyms of what must stay."""
    work_root(spark)
    return privacy.erase_deleted_users(store or model_store(spark), privacy.deleted_users(RawTables(spark, data_dir)), secret)


# ---------------------------------------------------------------- dimension views


def combine_user_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional user feeds combined, unwrapped and tagged with their region."""
    raw = RawTables(spark, data_dir)
    return combine_regional_sources("user", raw.feed_names("user_records"), raw.feed_reader("user_records"))


def market_region(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Commercial region of each plan's market."""
    return dims.market_region(_models(spark, data_dir, store).plans)


def flat_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat projection of every subscription version, without joins."""
    return dims.flat_subscriptions(RawTables(spark, data_dir))


def test_users(spark: SparkSession, data_dir: str, marker: str = controls.DEFAULT_MARKER, store: ModelStore | None = None) -> DataFrame:
    """Test accounts by e-mail marker or flag."""
    return dims.test_users(_models(spark, data_dir, store).users, marker)


def refund_totals(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Refunded and charged-back total per original transaction."""
    return _models(spark, data_dir, store).refund_totals


def latest_charge(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Each subscription's most recent non-zero charge attempt."""
    return _models(spark, data_dir, store).latest_charge


def all_subscriptions(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Every current subscription with its plan and last charge."""
    return _models(spark, data_dir, store).all_subscriptions.select(*led.ALL_SUBSCRIPTION_COLUMNS)


def active_subscriptions(spark: SparkSession, data_dir: str, channels=None, store: ModelStore | None = None) -> DataFrame:
    """Live subscriptions (ACTIVE or CANCELED), optionally limited to channels."""
    return _models(spark, data_dir, store).active_subscriptions(channels).select(*led.ALL_SUBSCRIPTION_COLUMNS)


# ---------------------------------------------------------------- controls


def _recorded(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append a control's rows to its result table under one run timestamp, and return them from there."""
    tables = ResultTables(spark, f"{work_root(spark)}/control_results")
    return tables.record(name, rows, result_schema(name), datetime.now(timezone.utc)).select(*rows.columns)


def duplicate_charges(spark: SparkSession, data_dir: str, since=controls.DEFAULT_SINCE, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return controls.duplicate_charges(m.ledger, since)


def duplicate_charges_detail(spark: SparkSession, data_dir: str, since=controls.DEFAULT_SINCE, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return _recorded(spark, "duplicate_charges_detail", controls.duplicate_charges_detail(m.ledger, m.users, since))


def duplicate_subscriptions(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return _recorded(spark, "duplicate_subscriptions", controls.duplicate_subscriptions(_models(spark, data_dir, store).active_subscriptions()))


def duplicate_subscriptions_detail(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return controls.duplicate_subscriptions_detail(_models(spark, data_dir, store).active_subscriptions())


def unbilled_subscriptions(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, grace_days: int = 18, store: ModelStore | None = None) -> DataFrame:
    return _recorded(spark, "unbilled_subscriptions", controls.unbilled_subscriptions(_models(spark, data_dir, store).active_subscriptions(), as_of, grace_days))


def renewal_date_check(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, store: ModelStore | None = None) -> DataFrame:
    return _recorded(spark, "renewal_date_check", controls.renewal_date_check(_models(spark, data_dir, store).active_subscriptions(), as_of))


def overbilled_charges(spark: SparkSession, data_dir: str, since=controls.DEFAULT_SINCE, basis: str = "charged", store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return _recorded(spark, "overbilled_charges", controls.overbilled_charges(m.ledger, since, basis))


def addons_without_base(spark: SparkSession, data_dir: str, channels=None, store: ModelStore | None = None) -> DataFrame:
    return _recorded(spark, "addons_without_base", controls.addons_without_base(_models(spark, data_dir, store).active_subscriptions(), channels))


def addons_on_terminated_base(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return _recorded(spark, "addons_on_terminated_base", controls.addons_on_terminated_base(m.active_subscriptions(), m.all_subscriptions))


def partner_addon_refunds(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return _recorded(spark, "partner_addon_refunds", controls.partner_addon_refunds(m.repeated_ledger, m.active_subscriptions(), m.all_subscriptions))


def live_addons(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return controls.live_addons(_models(spark, data_dir, store).active_subscriptions())


def subscriptions_in_grace(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, store: ModelStore | None = None) -> DataFrame:
    return controls.subscriptions_in_grace(_models(spark, data_dir, store).active_subscriptions(), as_of)


def daily_volume(spark: SparkSession, data_dir: str, since=controls.DEFAULT_SINCE, store: ModelStore | None = None) -> DataFrame:
    return controls.daily_volume(_models(spark, data_dir, store).ledger, since)


def launch_wave_totals(spark: SparkSession, data_dir: str, wave=dims.WAVE_2, since="2024-06-11T00:00:00", store: ModelStore | None = None) -> DataFrame:
    return controls.launch_wave_totals(_models(spark, data_dir, store).repeated_ledger, wave, since)


def recurring_job_volume(spark: SparkSession, data_dir: str, since="2024-10-01T00:00:00", store: ModelStore | None = None) -> DataFrame:
    return controls.recurring_job_volume(_models(spark, data_dir, store).repeated_ledger, since)


def fast_settlements(spark: SparkSession, data_dir: str, funding_source=None, store: ModelStore | None = None) -> DataFrame:
    return controls.fast_settlements(_models(spark, data_dir, store).ledger, funding_source)


def test_subscriptions(spark: SparkSession, data_dir: str, marker: str = controls.DEFAULT_MARKER, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return controls.test_subscriptions(m.active_subscriptions(), m.users, marker)


def test_refunds_due(spark: SparkSession, data_dir: str, marker: str = controls.DEFAULT_MARKER, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return controls.test_refunds_due(m.ledger, m.users, marker)


def refund_batch_check(spark: SparkSession, data_dir: str, references: DataFrame, store: ModelStore | None = None) -> DataFrame:
    """Balance check of the supplied provider references (a one-column DataFrame)."""
    return controls.refund_batch_check(_models(spark, data_dir, store).ledger, references)


def unflagged_test_users(spark: SparkSession, data_dir: str, emails: DataFrame, store: ModelStore | None = None) -> DataFrame:
    """Listed test accounts (a one-column DataFrame of e-mails) whose flag is unset."""
    return controls.unflagged_test_users(_models(spark, data_dir, store).users, emails)


def regional_control_worklist(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, store: ModelStore | None = None) -> DataFrame:
    """Findings of the billing controls under each region's own rules."""
    m = _models(spark, data_dir, store)
    return worklist.regional_control_worklist(m.active_subscriptions(), m.ledger, as_of)


def renewal_job_outages(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, weeks: int = 8, share: float = 0.5) -> DataFrame:
    """Days on which a region's automated renewal charges stopped or fell far below their usual number."""
    return outages.renewal_job_outages(RawTables(spark, data_dir), as_of, weeks, share)


def third_party_sales_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales reported by stores and partners beside the subscriptions held through them."""
    return partner_sales.third_party_sales_check(RawTables(spark, data_dir), ModelStore(spark, f"{work_root(spark)}/partner_sales"))


FINDING_RUNS = ("2024-10-01", "2024-11-01", "2024-12-01", "2025-01-01")


def track_control_findings(spark: SparkSession, data_dir: str, run_dates=FINDING_RUNS, runs: ModelStore | None = None) -> DataFrame:
    """Run the regional controls as of each date, store their findings, and follow every finding over all stored runs."""
    runs = runs or ModelStore(spark, f"{work_root(spark)}/control_findings")
    for run_date in run_dates:
        day = utc_ts(run_date).replace(hour=0, minute=0, second=0, microsecond=0)
        m = BillingModels(spark, data_dir, raw=RawTablesBefore(spark, data_dir, before=day, trim_history=True))
        findings.record_findings(runs, day.date(), worklist.regional_control_worklist(m.active_subscriptions(), m.ledger, day))
    return findings.finding_history(runs)


STORED_CONTROLS = (
    "duplicate_charges_detail",
    "duplicate_subscriptions",
    "unbilled_subscriptions",
    "overbilled_charges",
    "addons_on_terminated_base",
    "addons_without_base",
    "renewal_date_check",
    "partner_addon_refunds",
)


def record_control_results(spark: SparkSession, data_dir: str, run_ts: datetime | None = None, store: ModelStore | None = None) -> DataFrame:
    """Run the stored controls and append their rows under one run timestamp."""
    run_ts = run_ts or datetime.now(timezone.utc).replace(microsecond=0)
    work_root(spark)
    m = _models(spark, data_dir, store)
    # Eight controls read the same three models: build each once and cut its
    # lineage (reliable checkpoints), instead of recomputing them per control.
    ledger = m.ledger.checkpoint()
    users = m.users.checkpoint()
    all_subs = m.all_subscriptions.checkpoint()
    active = led.active_subscriptions(all_subs)
    results = {
        "duplicate_charges_detail": controls.duplicate_charges_detail(ledger, users),
        "duplicate_subscriptions": controls.duplicate_subscriptions(active),
        "unbilled_subscriptions": controls.unbilled_subscriptions(active),
        "overbilled_charges": controls.overbilled_charges(ledger),
        "addons_on_terminated_base": controls.addons_on_terminated_base(active, all_subs),
        "addons_without_base": controls.addons_without_base(active),
        "renewal_date_check": controls.renewal_date_check(active),
        "partner_addon_refunds": controls.partner_addon_refunds(ledger, active, all_subs),
    }
    tables = ResultTables(spark, f"{work_root(spark)}/control_results")
    counts = [(name, tables.append(name, results[name], result_schema(name), run_ts)) for name in STORED_CONTROLS]
    return spark.createDataFrame(counts, "control string, rows_appended bigint")


# ---------------------------------------------------------------- reports


def subscriber_summary(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return reports.subscriber_summary(_models(spark, data_dir, store).active_subscriptions())


def subscriber_detail(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return reports.subscriber_detail(_models(spark, data_dir, store).active_subscriptions())


def transaction_summary(spark: SparkSession, data_dir: str, since=reports.DEFAULT_SINCE, types=reports.AMER_SUMMARY_TYPES, store: ModelStore | None = None) -> DataFrame:
    return reports.transaction_summary(_models(spark, data_dir, store).ledger, since, types)


def transaction_detail(
    spark: SparkSession,
    data_dir: str,
    equals=None,
    created_from="2024-06-01T00:00:00",
    created_to="2024-07-01T00:00:00",
    store: ModelStore | None = None,
) -> DataFrame:
    equals = {"region": "EMEA", "event_type": "REFUNDED"} if equals is None else equals
    return reports.transaction_detail(_models(spark, data_dir, store).repeated_ledger, equals, created_from, created_to)


def royalties(spark: SparkSession, data_dir: str, as_of="2024-07-15T00:00:00", store: ModelStore | None = None) -> DataFrame:
    return reports.royalties(_models(spark, data_dir, store).ledger, as_of)


def price_increase_summary(spark: SparkSession, data_dir: str, effective="2024-03-01T00:00:00", store: ModelStore | None = None) -> DataFrame:
    return reports.price_increase_summary(_models(spark, data_dir, store).ledger, effective)


def price_increase_detail(spark: SparkSession, data_dir: str, effective="2024-03-01T00:00:00", store: ModelStore | None = None) -> DataFrame:
    return reports.price_increase_detail(_models(spark, data_dir, store).repeated_ledger, effective)


def auth_rate(spark: SparkSession, data_dir: str, since=reports.DEFAULT_SINCE, grain: str = "month", store: ModelStore | None = None) -> DataFrame:
    return reports.auth_rate(_models(spark, data_dir, store).repeated_ledger, since, grain)


def auth_rate_detail(spark: SparkSession, data_dir: str, since=reports.DEFAULT_SINCE, store: ModelStore | None = None) -> DataFrame:
    return reports.auth_rate_detail(_models(spark, data_dir, store).repeated_ledger, since)


def funding_source_mix(spark: SparkSession, data_dir: str, lo="2024-01-01T00:00:00", hi="2024-07-01T00:00:00", store: ModelStore | None = None) -> DataFrame:
    return reports.funding_source_mix(_models(spark, data_dir, store).repeated_ledger, lo, hi)


def payment_method_usage(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return reports.payment_method_usage(_models(spark, data_dir, store).ledger)


def plan_switches(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return reports.plan_switches(_models(spark, data_dir, store).subscriptions)


def market_cohort(spark: SparkSession, data_dir: str, market: str = "BRAZIL", since=reports.DEFAULT_SINCE, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return reports.market_cohort(m.all_subscriptions, market, since)


def product_cohort(spark: SparkSession, data_dir: str, pattern: str = "sports", since=reports.DEFAULT_SINCE, store: ModelStore | None = None) -> DataFrame:
    return reports.product_cohort(_models(spark, data_dir, store).subscriptions, pattern, since)


def test_user_activity(spark: SparkSession, data_dir: str, marker: str = controls.DEFAULT_MARKER, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return reports.test_user_activity(m.ledger, m.users, marker)


def lookup_by_ids(spark: SparkSession, data_dir: str, user_ids: DataFrame, store: ModelStore | None = None) -> DataFrame:
    """Ledger rows of the supplied user ids (a one-column DataFrame)."""
    return reports.lookup_by_ids(_models(spark, data_dir, store).ledger, user_ids)


def distinct_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distinct_tiers(RawTables(spark, data_dir))


def retry_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)
    return reports.retry_attempts(RawTables(spark, data_dir).read("payment_attempts"))


def failure_sequence(spark: SparkSession, data_dir: str, since="2024-04-01T00:00:00") -> DataFrame:
    work_root(spark)
    return reports.failure_sequence(RawTables(spark, data_dir).read("payment_attempts"), since)


FINANCE_REPORTS = {
    "subscriber_summary": subscriber_summary,
    "subscriber_detail": subscriber_detail,
    "transaction_summary": transaction_summary,
    "transaction_detail": transaction_detail,
    "royalties": royalties,
    "price_increase_summary": price_increase_summary,
    "price_increase_detail": price_increase_detail,
    "auth_rate": auth_rate,
    "funding_source_mix": funding_source_mix,
}


def publish_finance_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the models once, store every finance report made from them, and return the row counts.

    The reports read one snapshot of the stored models, so rows that arrive and
    models that are rebuilt meanwhile show in none of them.
    """
    refresh_models(spark, data_dir)
    models = model_store(spark).snapshot(*[table for _, table in MODEL_ORDER])
    published = ModelStore(spark, f"{work_root(spark)}/finance_reports")
    counts = [
        (name, published.replace(name, report(spark, data_dir, store=models)).count()) for name, report in FINANCE_REPORTS.items()
    ]
    return spark.createDataFrame(counts, "report string, row_count bigint")


# ---------------------------------------------------------------- finance


def recurring_revenue_bridge(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, store: ModelStore | None = None) -> DataFrame:
    """Monthly change in recurring revenue by new, returning, growing, shrinking and lost customers."""
    return finance.recurring_revenue_bridge(_models(spark, data_dir, store).subscriptions, as_of)


def renewal_forecast(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, store: ModelStore | None = None) -> DataFrame:
    """Scheduled and expected renewals per day and currency."""
    # MLlib is imported only by the jobs that train a model.
    from billguard.plans.forecast import renewal_forecast as run

    quality = ModelStore(spark, f"{work_root(spark)}/model_quality")
    m = _models(spark, data_dir, store)
    return run(m.active_subscriptions(), m.ledger, quality, as_of)


def renewals_at_risk(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, days: int = 30, store: ModelStore | None = None) -> DataFrame:
    """Coming renewals whose payment method is missing, unusable or about to expire."""
    m = _models(spark, data_dir, store)
    return retention.renewals_at_risk(m.subscriptions, m.payment_methods, as_of, days)


def cohort_lifetime_value(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, reporting: str = "USD", store: ModelStore | None = None) -> DataFrame:
    """Customers kept and revenue earned per month of joining, month after month."""
    m = _models(spark, data_dir, store)
    return retention.cohort_lifetime_value(m.subscriptions, m.ledger, load_fx_rates(spark, data_dir), as_of, reporting)


def churn_risk(spark: SparkSession, data_dir: str, as_of="2024-12-01T00:00:00", horizon_days: int = 30, store: ModelStore | None = None) -> DataFrame:
    """The chance that each live subscription is canceled or terminated within the horizon."""
    # MLlib is imported only by the jobs that train a model.
    from billguard.plans.churn import churn_risk as run

    quality = ModelStore(spark, f"{work_root(spark)}/model_quality")
    m = _models(spark, data_dir, store)
    return run(m.subscriptions, m.charge_events, quality, as_of, horizon_days)


def deferred_revenue(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Billed, recognized and deferred revenue per month, market, product and currency."""
    return finance.deferred_revenue(_models(spark, data_dir, store).ledger)


def over_refunded_charges(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Payments on which more was given back than charged."""
    return finance.over_refunded_charges(_models(spark, data_dir, store).ledger)


def provider_reference_trace(spark: SparkSession, data_dir: str, references: DataFrame, store: ModelStore | None = None) -> DataFrame:
    """History of the payments behind the supplied provider references (a one-column DataFrame)."""
    return finance.provider_reference_trace(_models(spark, data_dir, store).ledger, references)


def tax_return(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Taxable revenue, tax and expected tax per month, country and rate."""
    return finance.tax_return(_models(spark, data_dir, store).ledger)


def consolidated_revenue(spark: SparkSession, data_dir: str, reporting: str = "USD", store: ModelStore | None = None) -> DataFrame:
    """Revenue of all currencies in one, at the landed exchange rates."""
    return finance.consolidated_revenue(_models(spark, data_dir, store).ledger, load_fx_rates(spark, data_dir), reporting)


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status, channel, plan and renewal date of every subscription over time."""
    return finance.subscription_history(RawTables(spark, data_dir))


# ---------------------------------------------------------------- scalar function groups


def string_functions(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return groups.string_functions(_models(spark, data_dir, store).subscriptions)


def date_functions(spark: SparkSession, data_dir: str, as_of=controls.DEFAULT_AS_OF, store: ModelStore | None = None) -> DataFrame:
    return groups.date_functions(_models(spark, data_dir, store).subscriptions, as_of)


def math_functions(spark: SparkSession, data_dir: str, tax_rate: float = 0.21) -> DataFrame:
    raw = RawTables(spark, data_dir)
    plans = live(raw.read("price_plans")).select("record.priceplan").distinct().select("priceplan.*")
    return groups.math_functions(plans, tax_rate)


def _distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return live(raw.read("payment_transactions")).select("record.transaction").distinct().select("transaction.*")


def array_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    return groups.array_functions(_distinct_transactions(spark, data_dir))


def null_cast_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    return groups.null_cast_functions(_distinct_transactions(spark, data_dir))


# ---------------------------------------------------------------- analytics


def subscription_chains(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    work_root(spark)
    return analytics.subscription_chains(_models(spark, data_dir, store).subscriptions)


def approx_distinct_payers(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return analytics.approx_distinct_payers(_models(spark, data_dir, store).ledger)


def charge_amount_quantiles(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return analytics.charge_amount_quantiles(_models(spark, data_dir, store).ledger)


# ---------------------------------------------------------------- migration


def migration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.migration_funnel(RawTables(spark, data_dir))


def migration_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.migration_gaps(RawTables(spark, data_dir))


def migration_plans(spark: SparkSession, data_dir: str, realm: str = "realm_legacy", provider=None) -> DataFrame:
    return migration.migration_plans(RawTables(spark, data_dir), realm=realm, provider=provider)


def migrated_users_by_day(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return migration.migrated_users_by_day(migration.user_mappings(m.raw), m.users)


def migrated_subscriptions(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return migration.migrated_subscriptions(
        m.subscriptions, migration.replacement_plans(m.raw), m.raw.stored_bytes("price_plans")
    )


def migrated_transactions(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    m = _models(spark, data_dir, store)
    return migration.migrated_transactions(m.ledger, migration.replacement_plans(m.raw), m.raw.stored_bytes("price_plans"))


def unmapped_exports_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return migration.unmapped_exports_not_in(RawTables(spark, data_dir))



# ---------------------------------------------------------------- streaming


# Pass ``target`` and ``checkpoint`` to keep a table: the next call with the same
# folders goes on where the last one stopped. Without them a call starts a new table.


def _stream_dirs(spark: SparkSession, name: str, target: str | None = None, checkpoint: str | None = None) -> tuple[str, str]:
    """The given folders of a streaming job, or new ones under the work root."""
    run = f"{work_root(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"
    return target or f"{run}/table", checkpoint or f"{run}/checkpoint"


def stream_payment_events(spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Build the payment-event table incrementally from the transaction feed read as a stream."""
    target, checkpoint = _stream_dirs(spark, "payment_events", target, checkpoint)
    return stream_events.stream_payment_events(spark, RawTables(spark, data_dir).path("payment_transactions"), target, checkpoint)


def stream_daily_revenue(spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep daily revenue per region and currency current from the transaction feed."""
    target, checkpoint = _stream_dirs(spark, "daily_revenue", target, checkpoint)
    return stream_events.stream_daily_revenue(spark, RawTables(spark, data_dir).path("payment_transactions"), target, checkpoint)


def upsert_payment_methods_stream(spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Upsert the regional payment-method streams into the current payment-method table."""
    target, checkpoint = _stream_dirs(spark, "payment_methods", target, checkpoint)
    return upserts.upsert_payment_methods_stream(spark, RawTables(spark, data_dir).path("payment_method_records"), target, checkpoint)


def upsert_subscriptions_stream(spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Upsert the regional subscription streams into the current subscription table."""
    target, checkpoint = _stream_dirs(spark, "subscriptions", target, checkpoint)
    return upserts.upsert_subscriptions_stream(spark, RawTables(spark, data_dir).path("subscription_records"), target, checkpoint)


def load_fx_rates(spark: SparkSession, data_dir: str, target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Load landed exchange-rate documents into the rate table."""
    target, checkpoint = _stream_dirs(spark, "fx_rates", target, checkpoint)
    return fx.load_fx_rates(spark, RawTables(spark, data_dir).path("landed_files"), target, checkpoint)


def export_fx_rates_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rates, then publish them as dated CSV extracts and read them back."""
    rates = load_fx_rates(spark, data_dir)
    out, _ = _stream_dirs(spark, "fx_export")
    return fx.export_fx_rates_csv(spark, rates, out)


# ---------------------------------------------------------------- models and entity builds


def retry_recovery_model(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Score failed and retrying charges with their probability of later success."""
    # MLlib is imported only by the jobs that train a model.
    from billguard.plans.recovery import retry_recovery_model as run

    work_root(spark)
    m = _models(spark, data_dir, store)
    return run(m.ledger, m.raw.read("payment_attempts"))


def build_entity_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every configured entity table and report rows per entity, region and platform."""
    raw = RawTables(spark, data_dir)
    store = ModelStore(spark, f"{work_root(spark)}/entities")
    parts = []
    for name in entities.DEFAULT_ENTITIES:
        stored = entities.build_entity(raw, store, name)
        parts.append(stored.groupBy("region", "platform").agg(F.count(F.lit(1)).alias("row_count"))
                     .withColumn("entity", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("entity", "region", "platform", "row_count")


def flat_payment_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional transaction feeds unioned and flattened into path-named columns."""
    return entities.union_and_flatten(RawTables(spark, data_dir), entities.DEFAULT_ENTITIES["payment_transactions"])


def settlement_reconciliation(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Match every landed settlement line to the successful charges with its provider reference."""
    m = _models(spark, data_dir, store)
    return reconciliation.settlement_reconciliation(reconciliation.settlement_lines(m.raw.read("landed_files")), m.ledger)

"""The shared model graph: raw feeds -> dimensions -> events -> ledger -> subscription views.

``BillingModels`` builds each model lazily, once per instance, so a job that
reads the ledger twice (a control and its refund check) shares one plan; Spark
reuses the identical exchanges. When a :class:`ModelStore` with stored models
is given, the stored tables are read instead of being rebuilt from raw feeds.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billguard.operators.store import ModelStore
from billguard.plans import dimensions as dims
from billguard.plans import events as ev
from billguard.plans import ledger as led
from billguard.sources.feeds import RawTables


class BillingModels:
    def __init__(self, spark: SparkSession, data_dir: str, store: ModelStore | None = None, raw: RawTables | None = None):
        self.spark = spark
        self.raw = raw or RawTables(spark, data_dir)
        self.store = store

    def _stored(self, name: str) -> DataFrame | None:
        if self.store is not None and self.store.exists(name):
            return self.store.read(name)
        return None

    @cached_property
    def plans(self) -> DataFrame:
        """Plan dimension (campaign fan-out kept) with product link arrays."""
        stored = self._stored("plans")
        return stored if stored is not None else dims.build_plans(self.raw)

    @cached_property
    def users(self) -> DataFrame:
        stored = self._stored("users")
        return stored if stored is not None else dims.build_users(self.raw)

    @cached_property
    def payment_methods(self) -> DataFrame:
        stored = self._stored("payment_methods")
        return stored if stored is not None else dims.build_payment_methods(self.raw)

    @cached_property
    def subscriptions(self) -> DataFrame:
        """Current subscriptions, with the ledger-only plan attributes."""
        stored = self._stored("subscriptions")
        return stored if stored is not None else dims.build_subscriptions(self.raw, self.plans, self.users)

    @cached_property
    def transactions(self) -> DataFrame:
        return ev.transactions(self.raw)

    @cached_property
    def repeated_transactions(self) -> DataFrame:
        """Live transaction rows with their copies still in."""
        return ev.transactions(self.raw, distinct=False)

    @cached_property
    def event_facts(self) -> DataFrame:
        return ev.event_facts(self.transactions)

    @cached_property
    def ledger_facts(self) -> DataFrame:
        """The event facts, held together by subscription for the ledger's join."""
        return ev.event_facts(ev.transactions_by_subscription(self.raw))

    @cached_property
    def ledger(self) -> DataFrame:
        """Wide ledger: stored ledger columns plus internal amount and card columns."""
        stored = self._stored("ledger")
        return stored if stored is not None else led.build_ledger(self.ledger_facts, self.subscriptions, self.payment_methods)

    def whole_ledger(self, subscriptions: DataFrame, methods: DataFrame) -> DataFrame:
        """The ledger built from raw transactions to be stored with all its columns.

        It reads the transactions twice, the first time only their subscription and
        method ids, and shuffles them once however large the other models are.
        """
        facts = ev.event_facts(ev.transactions_by_payer(self.raw))
        # Listed after the facts, so that files landing in between leave no event without its pair.
        payers = ev.payers(self.raw)
        return led.build_ledger(facts, subscriptions, methods, payers)

    @cached_property
    def repeated_ledger(self) -> DataFrame:
        """The ledger with copies of raw rows still in, for reports on distinct events or maxima.

        Such reports ignore copies anyway, and without the distinct over whole raw
        rows they read and shuffle only the columns they use.
        """
        stored = self._stored("ledger")
        if stored is not None:
            return stored
        return led.build_ledger(ev.event_facts(self.repeated_transactions), self.subscriptions, self.payment_methods)

    @cached_property
    def charge_events(self) -> DataFrame:
        """Event rows the subscription views pick last charges from; copies of a row may repeat.

        With a stored ledger these come from it (its invoice period stands in
        for the service period, which yields the same charge period), so the
        views read no raw transactions.
        """
        stored = self._stored("ledger")
        if stored is None:
            return ev.event_facts(self.repeated_transactions)
        return stored.withColumns({"item_start": F.col("invoice_start"), "item_end": F.col("invoice_end")}).select(*led.CHARGE_COLUMNS)

    @cached_property
    def refund_totals(self) -> DataFrame:
        return led.refund_totals(self.ledger)

    @cached_property
    def latest_charge(self) -> DataFrame:
        return led.latest_charge(self.charge_events, self.subscriptions, self.payment_methods)

    @cached_property
    def all_subscriptions(self) -> DataFrame:
        return led.all_subscriptions(self.subscriptions, self.charge_events)

    def active_subscriptions(self, channels: Iterable[str] | None = None) -> DataFrame:
        return led.active_subscriptions(self.all_subscriptions, channels)

    def register_views(self, prefix: str = "") -> list[str]:
        """Expose the models as temporary SQL views (``<prefix>ledger``, ...) for ad-hoc SQL."""
        views = {
            "plans": self.plans,
            "users": self.users,
            "payment_methods": self.payment_methods,
            "subscriptions": self.subscriptions,
            "payment_events": self.event_facts,
            "ledger": self.ledger,
            "refund_totals": self.refund_totals,
            "latest_charge": self.latest_charge,
            "all_subscriptions": self.all_subscriptions,
            "active_subscriptions": self.active_subscriptions(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(prefix + name)
        return [prefix + n for n in views]

"""billguard: subscription-billing models, financial controls and reports on Spark.

The library turns raw, nested, multi-region entity feeds (payment transactions,
subscriptions, payment methods, users and the plan catalog) into flat models,
then runs revenue-assurance controls, finance reports and migration
reconciliations over them. Everything is expressed with the DataFrame API so
Catalyst plans the joins, shuffles and pushdowns.

Entry points:

* :mod:`billguard.jobs` -- one function per job, taking ``(spark, data_dir)``.
* :class:`billguard.plans.models.BillingModels` -- the shared model graph.
* :mod:`billguard.streaming` -- incremental ingest and upserts.
"""

__all__ = ["jobs"]

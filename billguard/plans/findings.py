"""Control findings from run to run: since when each is open, which were resolved and which came back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billguard.operators.store import ModelStore

FINDING = ("region", "control", "subject_id")


def record_findings(runs: ModelStore, run_date: date, worklist: DataFrame) -> None:
    """Store the findings of one run under its date; a run made again takes the place of the first."""
    runs.replace(run_date.isoformat(), worklist.select(*FINDING).distinct())


def finding_history(runs: ModelStore) -> DataFrame:
    """One row per unbroken series of runs that have the same finding, over all stored runs.

    Runs without findings count too: they end every series.
    """
    dates = runs.names()
    if not dates:
        raise ValueError("no run has been recorded")
    found = None
    for number, run in enumerate(dates):
        rows = runs.read(run).select(*FINDING, F.lit(number).alias("_run"), F.lit(date.fromisoformat(run)).alias("_date"))
        found = rows if found is None else found.unionByName(rows)
    of_finding = Window.partitionBy(*FINDING)
    # Within a series the number of the run and the number of the row grow alike.
    series = found.withColumn("_series", F.col("_run") - F.row_number().over(of_finding.orderBy("_run")))
    spans = series.groupBy(*FINDING, "_series").agg(
        F.min("_date").alias("first_seen"), F.max("_date").alias("last_seen"), F.count(F.lit(1)).cast("int").alias("run_count"),
        F.max("_run").alias("_last"),
    )
    return spans.select(
        *FINDING, "first_seen", "last_seen", "run_count",
        F.when(F.col("_last") == len(dates) - 1, "OPEN").otherwise("RESOLVED").alias("status"),
        (F.row_number().over(of_finding.orderBy("first_seen")) > 1).alias("reopened"),
    )

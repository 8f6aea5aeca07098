"""Settlement reconciliation: payment-provider settlement reports against the ledger.

Finance-settlement reports land as CSV files; each line is one settled payment
with its provider reference, gross, fee and net amounts. Every distinct
settlement line is matched to the successful ledger charges carrying the same
provider reference and classified:

* ``unreadable`` - the line or its whole file could not be read; ``problem`` says why;
* ``unmatched`` - no successful charge has the reference (money received for
  nothing billed, or a reference the ledger lost);
* ``currency_mismatch`` - the charge was billed in another currency;
* ``amount_mismatch`` - the gross settled differs from the billed amount by a
  cent or more;
* ``matched`` - otherwise.

The report files are parsed from the landed table's ``content`` column, one
file per call of the CSV helper, so the work is spread over the tasks; the
ledger side is reduced to one row per provider reference before the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.streaming.ingest import parsed_rows

SETTLEMENT_PATTERN = r"^landing/reports/finance_settlement/finance_settlement_[^/]*\.csv$"


def settlement_lines(landed_files: DataFrame, pattern: str = SETTLEMENT_PATTERN) -> DataFrame:
    """Distinct typed settlement lines of the landed settlement reports.

    Files and lines that cannot be read are lines without values, with their ``problem``.
    """
    files = landed_files.where(F.col("path").rlike(pattern)).select("path", F.col("content").alias("value"))
    problem = F.concat_ws(": ", "path", "rejected")
    cells = parsed_rows(files).select(
        F.from_json("cells", "map<string,string>").alias("c"), F.when(F.col("rejected").isNotNull(), problem).alias("problem")
    )

    def amount(name: str):
        return F.col("c")[name].try_cast("double")

    return cells.select(
        F.to_date(F.try_to_timestamp(F.col("c")["Settlement_Date"], F.lit("yyyy-MM-dd"))).alias("settlement_date"),
        F.col("c")["Provider_Reference"].alias("provider_reference"),
        amount("Gross_Amount").alias("gross_amount"),
        amount("Fee_Amount").alias("fee_amount"),
        amount("Net_Amount").alias("net_amount"),
        F.col("c")["Currency"].alias("currency"),
        F.col("c")["Payout_Id"].alias("payout_id"),
        "problem",
    ).distinct()


def settlement_reconciliation(settlements: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per settlement line with its matched charge total and a status."""
    charges = ledger.where((F.col("event_type") == "SUCCESSFUL") & F.col("provider_reference").isNotNull())
    by_ref = charges.groupBy(F.col("provider_reference").alias("_ref")).agg(
        F.sum(F.col("billed_amount").cast("decimal(38,2)")).cast("double").alias("ledger_amount"),
        F.min("currency").alias("ledger_currency"),
        F.count_distinct("transaction_id").alias("ledger_transactions"),
        F.min("transaction_id").alias("transaction_id"),
    )
    j = settlements.join(by_ref, F.col("provider_reference") == F.col("_ref"), "left")
    diff = (F.col("gross_amount").cast("decimal(38,2)") - F.col("ledger_amount").cast("decimal(38,2)")).cast("double")
    status = (
        F.when(F.col("problem").isNotNull(), F.lit("unreadable"))
        .when(F.col("_ref").isNull(), F.lit("unmatched"))
        .when(~F.col("currency").eqNullSafe(F.col("ledger_currency")), F.lit("currency_mismatch"))
        .when(F.col("gross_amount").isNull(), F.lit("amount_missing"))
        .when(F.abs(diff) >= 0.01, F.lit("amount_mismatch"))
        .otherwise(F.lit("matched"))
    )
    return j.select(
        "settlement_date", "provider_reference", "payout_id", "currency", "gross_amount", "fee_amount", "net_amount",
        "transaction_id", F.coalesce(F.col("ledger_transactions"), F.lit(0)).alias("ledger_transactions"),
        "ledger_currency", "ledger_amount", diff.alias("amount_difference"), status.alias("status"), "problem",
    )

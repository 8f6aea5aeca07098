"""The payment-event table maintained incrementally from the transaction feed.

Raw rows are told apart by a SHA-256 key of the whole row. The keys of all rows
loaded so far lie beside the target table, so a copy arriving in a later
micro-batch, after a restart or under a new checkpoint is dropped, and the stream
itself needs no state. New rows are exploded and classified with the same
expressions as the batch model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billguard.functions.columns import utc_date
from billguard.plans.events import TXN, event_facts
from billguard.sources.feeds import live
from billguard.streaming.tables import BatchTable, read_parquet_stream, row_key

STREAM_EVENT_COLUMNS = (
    "transaction_id", "event_position", "event_type", "event_id", "original_transaction_id", "occurred_at",
    "created_at", "user_id", "subscription_id", "amount_minor", "tax_minor", "currency",
)


def _keyed_rows(spark: SparkSession, table_path: str, max_files_per_trigger: int | None) -> DataFrame:
    rows = live(read_parquet_stream(spark, table_path, max_files_per_trigger))
    return rows.withColumn("_row_key", row_key(rows.columns))


def _events(rows: DataFrame) -> DataFrame:
    return event_facts(rows.select(F.col("record.transaction").alias(TXN), F.col("sourceRegion").alias("region")))


def _append(rows: DataFrame, table: BatchTable, checkpoint: str, result) -> None:
    """Drain the stream ``rows`` into ``table``, each new row once."""
    q = (
        rows.writeStream.foreachBatch(lambda batch, batch_id: table.write_new(batch, checkpoint, batch_id, result))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_payment_events(
    spark: SparkSession, table_path: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append new payment events to ``target``; returns the event table."""
    table = BatchTable(spark, target)
    rows = _keyed_rows(spark, table_path, max_files_per_trigger)
    _append(rows, table, checkpoint, lambda new: _events(new).select(*STREAM_EVENT_COLUMNS))
    stored = table.read()
    return _events(spark.createDataFrame([], spark.read.parquet(table_path).schema)).select(*STREAM_EVENT_COLUMNS) if stored is None else stored


def _daily_totals(rows: DataFrame, *sums) -> DataFrame:
    return rows.groupBy("day", "region", "currency").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums])


def stream_daily_revenue(
    spark: SparkSession, table_path: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Add new transactions to the daily revenue kept in ``target``; returns all days.

    Every micro-batch stores its own daily totals, which reading adds up, so a late
    event costs no rewrite of its day. Copies of a raw row count once, also under a
    new checkpoint.
    """
    def totals(new: DataFrame) -> DataFrame:
        money = _events(new).where(F.col("event_type").isin("SUCCESSFUL", "REFUNDED", "CHARGEBACK"))
        return _daily_totals(
            money.withColumn("day", utc_date("occurred_at")),
            ("event_count", F.lit(1)), ("billed_minor", F.col("amount_minor")), ("tax_minor", F.col("tax_minor")),
        )

    table = BatchTable(spark, target)
    _append(_keyed_rows(spark, table_path, max_files_per_trigger), table, checkpoint, totals)
    stored = table.read()
    if stored is None:
        return spark.createDataFrame([], "day date, region string, currency string, event_count long, billed_minor long, tax_minor long")
    return _daily_totals(stored, *[(c, F.col(c)) for c in ("event_count", "billed_minor", "tax_minor")])

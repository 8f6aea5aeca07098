"""Incremental ingest of header CSV report files from a landing folder.

Report files of one kind share a glob but not a layout: later files add
columns, and some headers clean to colliding names. Each file therefore is
read whole by the streaming file source (which tracks the files already seen
in its checkpoint) and parsed with its own header by a small per-file helper
running in the tasks. Rows travel as a JSON object of their non-empty cells,
so files with different columns share one stream; the columns are laid out
only when a micro-batch is written, and the target is read with schema
merging, so a new column simply appears and older rows read it as null.
"""

from __future__ import annotations

import csv
import io
import json
import re
import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billguard.session import ship_package
from billguard.streaming.tables import BatchTable, row_key

PARSED_SCHEMA = "path string, row_key string, cells string, rejected string"
_NOT_NAME = re.compile(r"[^A-Za-z0-9_]")


def clean_column_name(name: str) -> str:
    """Every character outside A-Z, a-z, 0-9 and _ becomes _; case is kept."""
    return _NOT_NAME.sub("_", name)


def clean_column_names(df: DataFrame) -> DataFrame:
    """Clean all column names in one projection; colliding results are an error."""
    cleaned = [clean_column_name(c) for c in df.columns]
    dupes = sorted({c for c in cleaned if cleaned.count(c) > 1})
    if dupes:
        raise ValueError(f"column names collide after cleaning: {dupes}")
    return df.toDF(*cleaned)


def parse_report(path: str, content: str) -> list[tuple[str, str | None, str | None, str | None]]:
    """Rows of one CSV report: (path, row_key, cells_json, rejected_reason)."""
    reader = csv.reader(io.StringIO(content))
    header = next(reader, None)
    if header is None:
        return []
    names = [clean_column_name(h) for h in header]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        return [(path, f"rejected:{path}", None, f"column names collide after cleaning: {', '.join(dupes)}")]
    out = []
    for values in reader:
        if not values:
            continue
        if len(values) > len(names):
            line = f"line {reader.line_num} has {len(values)} cells under {len(names)} names"
            out.append((path, f"rejected:{path}:{reader.line_num}", None, line))
            continue
        cells = {n: v for n, v in zip(names, values) if v != ""}
        text = json.dumps(cells, sort_keys=True, ensure_ascii=False)
        out.append((path, text, text, None))
    return out


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["value"]):
            rows.extend(parse_report(path, content))
        yield pd.DataFrame(rows, columns=["path", "row_key", "cells", "rejected"])


def report_files_stream(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """One row per report file matching ``glob`` directly under ``folder``, read whole."""
    return (
        spark.readStream.format("text")
        .option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )


def parsed_rows(files: DataFrame) -> DataFrame:
    """Parse whole report files (path, value) into rows, one file per helper call in the tasks."""
    ship_package(files.sparkSession)
    return files.mapInPandas(_parse_batches, PARSED_SCHEMA)


def _write_batch(target: BatchTable, rejects: BatchTable, checkpoint: str):
    def columns(new: DataFrame) -> DataFrame:
        cells = new.withColumn("_cells", F.from_json("cells", "map<string,string>"))
        names = sorted(r[0] for r in cells.select(F.explode(F.map_keys("_cells"))).distinct().collect())
        return cells.select(*[F.col("_cells")[n].alias(n) for n in names], F.current_timestamp().alias("load_timestamp"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad = batch.where("rejected is not null").select("path", "rejected", F.current_timestamp().alias("load_timestamp"))
        rejects.write(bad, checkpoint, batch_id)
        good = batch.where("rejected is null").select(F.sha2("row_key", 256).alias("_row_key"), "cells")
        target.write_new(good, checkpoint, batch_id, columns)
        batch.unpersist()

    return write


def ingest_report_files(
    spark: SparkSession,
    folder: str,
    glob: str,
    target: str,
    checkpoint: str,
    rejects: str | None = None,
    expected_columns: list[str] | None = None,
) -> DataFrame:
    """Load new report files into an append-only table and return the table.

    Rows equal on all data columns are kept once across files, runs and checkpoints
    (their keys are stored beside the table); ``load_timestamp`` is stamped after
    deduplication. Files whose cleaned header names collide are not
    loaded and are recorded in ``rejects`` (default: ``target`` + ``_rejected``).
    ``expected_columns`` fixes the returned layout: listed columns no loaded
    file has yet read as null, and columns outside the list are kept after them.
    """
    rejects = rejects or target.rstrip("/") + "_rejected"
    rows = parsed_rows(report_files_stream(spark, folder, glob))
    q = (
        rows.writeStream.foreachBatch(_write_batch(BatchTable(spark, target), BatchTable(spark, rejects), checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return read_report_table(spark, target, expected_columns)


def read_report_table(spark: SparkSession, target: str, expected_columns: list[str] | None = None) -> DataFrame:
    """The report table with all columns ever loaded; ``load_timestamp`` last."""
    df = BatchTable(spark, target).read()
    if df is None:
        df = spark.createDataFrame([], "load_timestamp timestamp")
    loaded = [c for c in df.columns if c != "load_timestamp"]
    expected = [c for c in (expected_columns or []) if c != "load_timestamp"]
    cols = [F.col(c) if c in loaded else F.lit(None).cast("string").alias(c) for c in expected]
    cols += [F.col(c) for c in loaded if c not in expected]
    return df.select(*cols, "load_timestamp")


# Column types of staged settlement reports; other columns stay text.
SETTLEMENT_TYPES = {
    "Settlement_Date": "date",
    "Gross_Amount": "double",
    "Fee_Amount": "double",
    "Net_Amount": "double",
}


def stage_report_csv_as_parquet(
    spark: SparkSession,
    folder: str,
    glob: str,
    staging: str,
    target: str,
    checkpoint: str,
    types: dict[str, str] | None = None,
) -> DataFrame:
    """Rewrite matching CSV reports as typed Parquet, then stream the staged rows into a table.

    Each run stages into a new version folder under ``staging`` and streams that
    version alone, so rows withdrawn since an earlier version do not return; rows that
    earlier runs loaded are dropped, whatever checkpoint they used. Files
    and lines that cannot be read are recorded in ``target`` + ``_rejected``.
    """
    types = SETTLEMENT_TYPES if types is None else types
    files = (
        spark.read.format("text").option("wholetext", "true").option("pathGlobFilter", glob).load(folder)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    parsed = parsed_rows(files)
    bad = parsed.where(F.col("rejected").isNotNull()).select("path", "rejected").withColumn("load_timestamp", F.current_timestamp())
    bad.write.mode("append").parquet(target.rstrip("/") + "_rejected")
    cells = parsed.where(F.col("rejected").isNull()).withColumn("_cells", F.from_json("cells", "map<string,string>"))
    names = sorted(r[0] for r in cells.select(F.explode(F.map_keys("_cells"))).distinct().collect())

    def typed(n: str):
        # A malformed value becomes null instead of failing the whole load.
        c = F.col("_cells")[n]
        t = types.get(n, "string")
        if t == "date":
            return F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd"))).alias(n)
        return c.try_cast(t).alias(n)

    version = f"{staging.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    cells.select(*[typed(n) for n in names]).write.parquet(version)
    schema = spark.read.parquet(version).schema
    staged = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(staging)
    stream = staged.where(F.col("_metadata.file_path").contains(version.rsplit("/", 1)[-1]))
    keyed = stream.withColumn("_row_key", row_key(schema.fieldNames()))
    table = BatchTable(spark, target)

    def add(batch: DataFrame, batch_id: int) -> None:
        table.write_new(batch, checkpoint, batch_id, lambda new: new.drop("_row_key").withColumn("load_timestamp", F.current_timestamp()))

    q = (
        keyed.writeStream.foreachBatch(add)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    loaded = table.read()
    return spark.createDataFrame([], schema).withColumn("load_timestamp", F.current_timestamp()) if loaded is None else loaded

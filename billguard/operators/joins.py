"""Join helpers that keep broadcasts bounded and null keys spread out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def path_bytes(spark: SparkSession, path: str) -> int:
    """Bytes on storage under a path (a file or a folder), from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def broadcast_within(df: DataFrame, source_bytes: int, max_bytes: int) -> DataFrame:
    """Mark ``df`` for broadcast when the tables it is derived from are small enough.

    ``source_bytes`` is the stored size of every input of ``df``; a projection,
    filter, deduplication or per-key reduction of those inputs cannot be larger
    than them (up to the columnar compression factor the bound allows for), so
    the check needs no Spark job. Above the bound the side is joined by shuffle.
    """
    return F.broadcast(df) if source_bytes <= max_bytes else df


def spread_null_key(key: Column, *salt: Column) -> Column:
    """A join key whose nulls become distinct values that match nothing.

    A left join shuffles every null key to one reducer; replacing nulls by a
    deterministic salted marker spreads them while keeping them unmatched
    (real keys never start with the NUL character).
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), F.xxhash64(*salt).cast("string")))

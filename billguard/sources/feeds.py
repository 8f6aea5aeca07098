"""Raw entity feeds: reading, unwrapping the broker envelope, and combining regions.

Every entity row arrives in an envelope: ``messageBrokerKey``, ``tenant``,
``market``, ``kafkaHeaders`` and ``record.<entity>``. A null ``record`` is a
tombstone. Regional entities (transactions, subscriptions, payment methods and
users) come from one feed per region; the catalog (plans, products, campaigns)
is global.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billguard.functions.columns import ts_lit
from billguard.operators.joins import path_bytes

REGIONS = ("AMER", "LATAM", "EMEA", "APAC")

@dataclass(frozen=True)
class RawTables:
    """Locates the raw tables of one landing folder (one Parquet table per name).

    A table's schema is read once (schema discovery is a Spark job) and passed
    explicitly to every later read of the same table.
    """

    spark: SparkSession
    root: str
    _schemas: dict = field(default_factory=dict, compare=False, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        path = self.path(name)
        schema = self._schemas.get(path)
        if schema is None:
            df = self.spark.read.parquet(path)
            self._schemas[path] = df.schema
            return df
        return self.spark.read.schema(schema).parquet(path)

    def stored_bytes(self, *names: str) -> int:
        """Total stored size of some tables, from file-system metadata."""
        return sum(path_bytes(self.spark, self.path(n)) for n in names)

    def regional(self, table: str, region: str) -> DataFrame:
        """One region's feed of a regional table: a pushed-down filter on the region column."""
        return self.read(table).where(F.col("sourceRegion") == F.lit(region))

    def feed_reader(self, table: str) -> Callable[[str], DataFrame]:
        """Reader for source names such as ``emea_user_records``."""

        def read(source: str) -> DataFrame:
            return self.regional(table, region_of_source(source))

        return read

    def feed_names(self, table: str) -> list[str]:
        return [f"{r.lower()}_{table}" for r in REGIONS]


@dataclass(frozen=True)
class RawTablesBefore(RawTables):
    """The raw tables as they were before an instant, for jobs run as of an earlier date.

    Left out are transactions created, subscription records updated and, with
    ``trim_history``, state transitions that occurred at or after ``before``. Rows
    without a time, tombstones and the other tables are seen whole.
    """

    before: datetime | None = None
    trim_history: bool = False

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        times = {"payment_transactions": "record.transaction.created", "subscription_records": "record.subscription.updated"}
        if self.before is None or name not in times:
            return df
        cut = ts_lit(self.before)
        df = df.where(F.coalesce(F.col(times[name]) < cut, F.lit(True)))
        if self.trim_history and name == "payment_transactions":
            seen = F.filter("record.transaction.stateTransitions", lambda t: F.coalesce(t["occurred"] < cut, F.lit(True)))
            df = df.withColumn("record", F.col("record").withField("transaction.stateTransitions", seen))
        return df


def region_of_source(source: str) -> str:
    """The one region a source name names, as a separate word (case-insensitive)."""
    words = {w.upper() for w in re.split(r"[^A-Za-z0-9]+", source) if w}
    found = [r for r in REGIONS if r in words]
    if len(found) != 1:
        raise ValueError(f"source name {source!r} must name exactly one region of {REGIONS}")
    return found[0]


def live(df: DataFrame) -> DataFrame:
    """Drop tombstones (rows whose record is null)."""
    return df.where(F.col("record").isNotNull())


def combine_regional_sources(
    entity: str,
    sources: Sequence[str],
    reader: Callable[[str], DataFrame],
) -> DataFrame:
    """Bag union of the regional feeds of one entity.

    Each source is read with ``reader``, tombstones are dropped, and the named
    entity is unwrapped whatever the table. ``tenant`` falls back to the header
    tenant, ``market`` to the header home market, and ``region`` is the region
    the source name names. Columns are matched by name; a column missing from
    one feed is null there.
    """
    if not sources:
        raise ValueError("combine_regional_sources needs at least one source")
    parts = []
    for source in sources:
        region = region_of_source(source)
        raw = live(reader(source))
        parts.append(
            raw.select(
                F.coalesce(F.col("tenant"), F.col("kafkaHeaders.tenant")).alias("tenant"),
                F.coalesce(F.col("market"), F.col("kafkaHeaders.homeMarket")).alias("market"),
                F.lit(region).alias("region"),
                f"record.{entity}.*",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def regional_union(raw: RawTables, table: str, columns: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Union of a regional table's feeds, each tagged with its region.

    The regional feeds of one raw table share storage, with the feed recorded
    in ``sourceRegion``; the union of the per-region feeds is then exactly one
    scan tagged with the row's own region, which reads each file once and takes
    in a new region's feed as soon as it lands.
    ``columns`` projects the feed (tombstones included, so callers decide what
    a tombstone means).
    """
    return columns(raw.read(table).withColumn("region", F.col("sourceRegion")))


def scan_csv(spark: SparkSession, folder: str, glob: str, infer_types: bool = True) -> DataFrame:
    """Header CSV files under ``folder`` whose names match ``glob``, types inferred."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", str(infer_types).lower())
        .option("pathGlobFilter", glob)
        .csv(folder)
    )

"""Stored tables on plain Parquet: whole-table replacement and typed append.

``ModelStore`` replaces a table whole without a window in which readers see a
half-written or missing table: each write goes to a new version folder and a
small pointer file is switched only after the write succeeded. A failed write
leaves the previous version current. Old versions are left for an operator's
retention job; this code never deletes data it did not write in the same run.

``ResultTables`` are append-only control-result tables with a fixed schema.
``PartitionedTable`` rewrites only the parts of a table whose rows changed.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.storagelevel import StorageLevel

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    _, p, fs = _fs(spark, path)
    return fs.exists(p)


def publish_text(spark: SparkSession, folder: str, prefix: str, text: str) -> None:
    """Publish a small metadata file ``folder/prefix.<sequence>`` atomically.

    The file is written under a temporary name and renamed to a new, unused
    name, so readers see either the previous or the new content, and nothing is
    ever overwritten or deleted. The newest sequence wins (:func:`latest_text`).
    """
    seq = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    jvm, final, fs = _fs(spark, f"{folder}/{prefix}.{seq}")
    tmp = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{prefix}.{seq}.tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not publish {final}")


def latest_text(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """Content of the newest metadata file published under ``prefix``, if any."""
    jvm, p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    names = sorted(n for n in names if n.startswith(prefix + "."))
    if not names:
        return None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{folder}/{names[-1]}"))
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


class ModelStore:
    """Whole-table replacement of stored models under one root folder."""

    def __init__(self, spark: SparkSession, root: str, versions: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = versions

    def snapshot(self, *names: str) -> ModelStore:
        """The named tables as they are now, whatever replaces them later."""
        return ModelStore(self.spark, self.root, {name: latest_text(self.spark, self.table_dir(name), POINTER) for name in names})

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_path(self, name: str) -> str | None:
        if self._versions is None:
            version = latest_text(self.spark, self.table_dir(name), POINTER)
        else:
            version = self._versions.get(name)
        return f"{self.table_dir(name)}/{version}" if version else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def names(self) -> list[str]:
        """The tables that have a current version, in order."""
        _, root, fs = _fs(self.spark, self.root)
        found = [st.getPath().getName() for st in fs.listStatus(root)] if fs.exists(root) else []
        return sorted(name for name in found if self.exists(name))

    def replace(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """Write ``df`` as the new version of ``name`` and return the stored table."""
        version = f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.table_dir(name)}/{version}"
        # Most of a model's bytes are random ids, which zstd packs much tighter than Spark's default codec.
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        publish_text(self.spark, self.table_dir(name), POINTER, version)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"stored table {name!r} has no current version under {self.root}")
        return self.spark.read.parquet(path)


class ResultTables:
    """Append-only result tables with a fixed schema per table; every run has a folder of its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def append(self, name: str, df: DataFrame, schema: StructType, run_ts) -> int:
        """Append the rows of one run, as :meth:`record` does, and return how many there are."""
        return self._write(name, df, schema, run_ts)[1]

    def record(self, name: str, df: DataFrame, schema: StructType, run_ts) -> DataFrame:
        """Append the rows of one run and return them as stored, without reading earlier runs."""
        return self.spark.read.schema(schema).parquet(self._write(name, df, schema, run_ts)[0])

    def _write(self, name: str, df: DataFrame, schema: StructType, run_ts) -> tuple[str, int]:
        """Cast ``df`` to the table schema, stamp ``run_timestamp`` and store it; returns the folder and row count.

        Columns that the schema does not know are rejected; columns the frame
        lacks are an error too, so a control cannot silently drift.
        """
        known = {f.name for f in schema.fields}
        unknown = [c for c in df.columns if c not in known]
        if unknown:
            raise ValueError(f"result table {name!r} has no columns {unknown}")
        missing = [f.name for f in schema.fields if f.name != "run_timestamp" and f.name not in df.columns]
        if missing:
            raise ValueError(f"rows for {name!r} lack columns {missing}")
        stamped = df.withColumn("run_timestamp", F.lit(run_ts))
        typed = stamped.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        written = Observation()
        folder = f"{self.path(name)}/run-{uuid.uuid4().hex}"
        typed.observe(written, F.count(F.lit(1)).alias("n")).write.parquet(folder)
        return folder, written.get["n"]

    def read(self, name: str, schema: StructType) -> DataFrame:
        _, p, fs = _fs(self.spark, self.path(name))
        if not fs.exists(p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(self.path(name))


class PartitionedTable:
    """A table split by some columns, of which an update rewrites only the parts whose rows changed.

    ``parts`` gives the columns that split the table, by name. A small manifest
    lists every part with its folder and a checksum of its rows. It is switched
    after all changed parts are written, so a failed update leaves the earlier
    table readable.
    """

    MANIFEST = "_PARTS"

    def __init__(self, spark: SparkSession, root: str, parts: dict[str, Column]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parts = parts

    def part(self) -> Column:
        """The name of a row's part: readable, safe in a path, and different for different values."""
        values = F.struct(*[c.alias(name) for name, c in self.parts.items()])
        readable = [F.regexp_replace(c.cast("string"), "[^A-Za-z0-9-]", "-") for c in self.parts.values()]
        return F.concat_ws("_", *readable, F.substring(F.sha2(F.to_json(values), 256), 1, 12))

    def _manifest(self) -> dict:
        text = latest_text(self.spark, self.root, self.MANIFEST)
        return json.loads(text) if text else {"schema": None, "parts": {}}

    def update(self, rows: DataFrame) -> list[str]:
        """Make the table hold exactly ``rows``; returns the names of the parts written."""
        # Without the null flags, a value that moves to a neighbouring null column would leave the hash as it was.
        row = [*[F.col(c) for c in rows.columns], *[F.col(c).isNull() for c in rows.columns]]
        sums = [F.sum(F.xxhash64(F.lit(seed), *row).cast("decimal(28,0)")).cast("string") for seed in (1, 2)]
        parted = rows.withColumn("_part", self.part()).persist(StorageLevel.DISK_ONLY)
        now = parted.groupBy("_part").agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), *sums).alias("checksum"))
        checksums = {r["_part"]: r["checksum"] for r in now.collect()}
        before = self._manifest()
        same_columns = before["schema"] == rows.schema.json()
        kept = {p: e for p, e in before["parts"].items() if same_columns and checksums.get(p) == e["checksum"]}
        changed = sorted(checksums.keys() - kept.keys())
        if changed:
            version = f"v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
            # Rebalancing splits a large part over many tasks and files and puts small ones together.
            parted.where(F.col("_part").isin(changed)).hint("rebalance", "_part").write.partitionBy("_part").parquet(f"{self.root}/{version}")
            kept |= {p: {"folder": f"{version}/_part={p}", "checksum": checksums[p]} for p in changed}
        if kept != before["parts"] or not same_columns:
            publish_text(self.spark, self.root, self.MANIFEST, json.dumps({"schema": rows.schema.json(), "parts": kept}, sort_keys=True))
        parted.unpersist()
        return changed

    def read(self) -> DataFrame:
        state = self._manifest()
        if state["schema"] is None:
            raise FileNotFoundError(f"no table has been stored under {self.root}")
        schema = StructType.fromJson(json.loads(state["schema"]))
        folders = [f"{self.root}/{e['folder']}" for e in state["parts"].values()]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from billguard.operators.joins import broadcast_within, path_bytes
from billguard.session import work_root

#: Largest stored size of a table that is sent to every executor.
BROADCAST_BYTES = 8 << 20


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back.

    This cuts the lineage: executors lost later cost only the tasks that reread
    the table. Spark also knows the size of a stored table, so its planner
    broadcasts it in joins when it is small and shuffles it when it is not.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_for_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Like :func:`stored`, marked for broadcast if its files are within ``max_bytes``."""
    table = stored(df)
    size = sum(path_bytes(df.sparkSession, f) for f in table.inputFiles())
    return broadcast_within(table, size, max_bytes)

"""Row numbers within groups that stay balanced when one group is huge.

``row_number()`` over a key window sends every row of a group to one task. When
one account holds a large share of the rows, that task sorts the whole group.
Here the rows are range-partitioned on (group keys, order keys) instead, so a
large group is cut into consecutive slices on several tasks. Each task numbers
its slice locally; a small table of slice sizes per group and partition gives,
through a running sum, the offset of each slice, which is added back.

Costs: one range shuffle of the rows, written once to the checkpoint folder,
one aggregation to (group, partition) counts, one join of the rows with those
offsets. Null group keys form their own group (the offset join is null-safe).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows_balanced(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group of ``keys``, following ``order``.

    ``order`` must be a total order within a group (end it with a unique
    column) so numbers are stable across task retries.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_names = [f"_o{i}" for i in range(len(order))]
    with_order = df.withColumns({o: c for o, c in zip(order_names, order)})
    sort_cols = [F.col(k).asc_nulls_first() for k in keys] + [F.col(o).asc_nulls_first() for o in order_names]
    ranged = with_order.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    # Positions depend on the range bounds, which are sampled per execution:
    # materialize them once (a reliable checkpoint) so both uses below, and any
    # task retried after a lost executor, see the same slices.
    positioned = (
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()).checkpoint()
    )
    slices = positioned.groupBy(*keys, "_pid").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    o = offsets.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_pid").alias("_k_pid"), "_first", "_offset")
    cond = F.col("_pid") == F.col("_k_pid")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = positioned.join(o, cond, "inner")
    numbered = joined.withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast("long"))
    return numbered.drop(*order_names, "_pid", "_pos", "_first", "_offset", "_k_pid", *[f"_k_{k}" for k in keys])

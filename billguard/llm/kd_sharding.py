"""Shards of near-equal bytes whose documents resemble each other in metadata.

A k-d tree over document metadata: every node is split at the weighted median of
its widest dimension until each leaf holds its share of the bytes. Medians are
found with distributed histograms that narrow down on the exact cut, for all
nodes of a level together, so no task sees more than counts of its rows' bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billguard.llm.storage import stored
from billguard.operators.numbering import number_rows_balanced

#: Bits of a sort key: coordinate, text checksum, row hash; and bits settled per histogram pass.
_COORD, _CHECK, _ROW, _STEP = 14, 25, 13, 13


def _coordinate(df: DataFrame, name: str) -> Column:
    """Numbers on a log scale; strings by their first bytes, in code order."""
    if dict(df.dtypes)[name] == "string":
        return F.coalesce(F.conv(F.hex(F.rpad(F.substring(F.col(name), 1, 3), 3, " ")), 16, 10).cast("double"), F.lit(0.0))
    return F.log1p(F.abs(F.coalesce(F.col(name).cast("double"), F.lit(0.0))))


def _cuts(rows: DataFrame) -> DataFrame:
    """For each node of more than one leaf, the key up to which rows go left."""
    w = Window.partitionBy("_node").orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    total_bits = _COORD + _CHECK + _ROW
    found = None
    for shift in range(total_bits - _STEP, -1, -_STEP):
        part = rows
        if found is not None:
            part = rows.join(found, "_node").where(F.shiftright("_key", shift + _STEP) == F.col("_prefix"))
        else:
            part = rows.withColumn("_before", F.lit(0).cast("long")).withColumn("_goal", F.lit(None).cast("double"))
        bins = part.groupBy("_node", F.shiftright("_key", shift).alias("_bin")).agg(
            F.sum("_size").alias("_w"), F.max("_before").alias("_before"), F.max("_goal").alias("_goal"),
            F.max("_leaves").alias("_leaves"),
        )
        if found is None:
            share = F.floor(F.col("_leaves") / 2) / F.col("_leaves")
            bins = bins.withColumn("_goal", F.sum("_w").over(Window.partitionBy("_node")) * share)
        upto = bins.withColumn("_upto", F.col("_before") + F.sum("_w").over(w))
        # The first bin that reaches the goal holds the cut.
        found = stored(
            upto.where(F.col("_upto") >= F.col("_goal")).groupBy("_node").agg(
                F.min(F.struct("_bin", (F.col("_upto") - F.col("_w")).alias("before"), "_goal")).alias("_c")
            ).select("_node", F.col("_c._bin").alias("_prefix"), F.col("_c.before").alias("_before"), F.col("_c._goal").alias("_goal"))
        )
    return found.select("_node", F.col("_prefix").alias("_cut"), "_goal")


def _keep_groups(rows: DataFrame, cuts: DataFrame, slack: float) -> DataFrame:
    """Move each cut to an edge of the group of equal texts it falls in, if that costs at most ``slack`` of a leaf."""
    group = lambda c: F.shiftright(c, _ROW)
    near = rows.join(cuts, "_node").groupBy("_node").agg(
        F.sum(F.when(group("_key") < group("_cut"), F.col("_size")).otherwise(0)).alias("_low"),
        F.sum(F.when(group("_key") <= group("_cut"), F.col("_size")).otherwise(0)).alias("_high"),
        F.max("_cut").alias("_cut"), F.max("_goal").alias("_goal"),
        (F.sum("_size") / F.max("_leaves") * slack).alias("_slack"),
    )
    first, last = F.shiftleft(group("_cut"), _ROW) - 1, F.shiftleft(group("_cut") + 1, _ROW) - 1
    below, above = F.col("_goal") - F.col("_low"), F.col("_high") - F.col("_goal")
    return near.select(
        "_node",
        F.when((above <= F.col("_slack")) & (above <= below), last).when(below <= F.col("_slack"), first).otherwise(F.col("_cut")).alias("_cut"),
    )


def shard_by_metadata(
    docs: DataFrame, dimensions: Sequence[str] = ("lang",), text: str = "text", shards: int | None = None,
    target_bytes: int | None = None, slack: float = 0.002, keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Assign every row to a shard; shards are near equal in bytes.

    Give the number of ``shards`` or the ``target_bytes`` of one. The length of
    the text is always a dimension besides ``dimensions``. Equal texts share a
    shard unless their group lies across a cut and is too heavy for one side.
    Returns the columns ``keep`` and ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``shard`` and ``slot``, which numbers the rows of a shard
    from 0 without gaps. Null texts are empty, null metadata sorts first,
    repeated rows count each on their own.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    points = docs.select(
        *[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)],
        (F.octet_length(body) + 1).cast("long").alias("_size"), F.crc32(body.cast("binary")).alias("_crc"),
        F.log1p(F.octet_length(body)).alias("_d0"),
        *[_coordinate(docs, c).alias(f"_d{i + 1}") for i, c in enumerate(dimensions)],
        F.monotonically_increasing_id().alias("_row"),
    )
    dims = [f"_d{i}" for i in range(len(dimensions) + 1)]
    rows = stored(points)
    span = rows.agg(F.sum("_size").alias("total"), *[F.min(d).alias(f"{d}a") for d in dims], *[F.max(d).alias(f"{d}b") for d in dims]).first()
    leaves = shards or max(1, ceil((span["total"] or 0) / target_bytes))
    # Coordinates run from 0 to 1 over the corpus, so that widths compare.
    scaled = {d: (F.col(d) - F.lit(span[f"{d}a"] or 0.0)) / F.lit((span[f"{d}b"] or 0.0) - (span[f"{d}a"] or 0.0) or 1.0) for d in dims}
    rows = rows.withColumns(scaled).withColumn("_node", F.lit(0).cast("long")).withColumn("_leaves", F.lit(leaves).cast("long"))
    # A node is named by its first shard.
    for _ in range(ceil(log2(leaves)) if leaves > 1 else 0):
        widest = stored(
            rows.groupBy("_node").agg(*[(F.max(d) - F.min(d)).alias(d) for d in dims])
            .select("_node", F.expr(f"array_position(array({','.join(dims)}), greatest({','.join(dims)}))").alias("_dim"))
        )
        keyed = stored(
            rows.join(widest, "_node").withColumn(
                "_key",
                F.shiftleft((F.element_at(F.array(*dims), F.col("_dim").cast("int")) * ((1 << _COORD) - 1)).cast("long"), _CHECK + _ROW)
                .bitwiseOR(F.shiftleft(F.shiftright("_crc", 32 - _CHECK), _ROW))
                .bitwiseOR(F.pmod(F.xxhash64("_row"), F.lit(1 << _ROW))),
            ).drop("_dim")
        )
        open_ = keyed.where(F.col("_leaves") > 1)
        cuts = stored(_keep_groups(open_, _cuts(open_), slack))
        half = F.floor(F.col("_leaves") / 2)
        right = F.coalesce(F.col("_key") > F.col("_cut"), F.lit(False))
        rows = keyed.join(cuts, "_node", "left").withColumns({
            "_node": F.when(right, F.col("_node") + half).otherwise(F.col("_node")),
            "_leaves": F.when(F.col("_leaves") <= 1, F.col("_leaves")).when(right, F.col("_leaves") - half).otherwise(half),
        }).drop("_key", "_cut")
    out = rows.select(
        *[c for c in rows.columns if c.startswith("_keep")], F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"),
        F.col("_node").cast("int").alias("shard"), "_row",
    )
    numbered = number_rows_balanced(out, ["shard"], [F.col("_row")], "_slot")
    return numbered.select(
        *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], "size", "text_crc32", "shard", (F.col("_slot") - 1).cast("long").alias("slot"),
    )

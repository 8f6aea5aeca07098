"""Near duplicates by SimHash with covering locality-sensitive hashing.

Two fingerprints within radius ``r`` differ in at most ``r`` bits. Every bit gets
a nonzero vector of ``r + 1`` binary digits, and every nonzero vector ``v`` gives a
table whose mask keeps the bits whose vector has an odd dot product with ``v``.
For any ``r`` differing bits some ``v`` is orthogonal to all of them, so the pair
agrees on that table's mask: no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.llm.components import component_labels
from billguard.llm.storage import stored, stored_for_broadcast
from billguard.session import ship_package


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text: a bit is set if over half of the shingles' 64-bit hashes set it.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    A text of fewer words than a shingle is hashed whole; one without words gives 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    ones, half = np.zeros(64, dtype=np.int64), 8192
    for at in range(0, n, half):  # bits are counted in blocks, so long texts need little memory
        hashes = np.fromiter(
            (digest(b" ".join(found[i : i + shingle]), 42) for i in range(at, min(n, at + half))), dtype=">u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int("".join("1" if 2 * c > n else "0" for c in ones), 2)


def covering_masks(radius: int) -> list[int]:
    """One 64-bit mask per nonzero vector of ``radius + 1`` digits."""
    vectors = (1 << (radius + 1)) - 1
    of_bit = [i % vectors + 1 for i in range(64)]
    return [sum(1 << i for i in range(64) if (of_bit[i] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what pairs within ``radius`` connect: fewer than there are members."""
    left, links = members.copy(), []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count(np.bitwise_xor(left, node)) <= radius
            reached = left[near]
            links += [(int(node), int(x)) for x in reached]
            queue += list(reached)
            left = left[~near]
    return links


def _linked(radius: int):
    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [x for m in batch["members"] for x in near_links(np.asarray(m, dtype=np.int64), radius)]
            yield pd.DataFrame(found, columns=["x", "y"], dtype="int64")

    return link


def shared_buckets(prints: DataFrame, radius: int) -> DataFrame:
    """Each ``print`` with the buckets (``table``, ``bucket``) that hold ``n`` prints, at least two.

    A print has a row for each of many tables, which Spark's size estimate leaves
    out. The join is therefore told to sort and merge, or Spark may send all these
    rows through the driver as a broadcast.
    """
    masks = F.array(*[F.lit(_signed(m)).cast("long") for m in covering_masks(radius)])
    placed = prints.select("print", F.posexplode(masks).alias("table", "mask")).select(
        "print", "table", F.col("print").bitwiseAND(F.col("mask")).alias("bucket")
    )
    shared = placed.groupBy("table", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return placed.join(shared.hint("merge"), ["table", "bucket"])


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4, block: int = 4096
) -> DataFrame:
    """Fingerprint and group of every row; groups are connected by links of at most ``radius`` bits.

    Returns ``key``, ``fingerprint`` (long holding the 64 bits), ``component_id``,
    the smallest key reachable, ``group``, the smallest fingerprint reachable, and
    ``row_hash``, a hash of key and text. Fingerprints are the nodes of the graph, so
    null and repeated keys connect nothing. Buckets of more than ``block`` fingerprints are
    cut into blocks, and every pair of blocks is searched by a task of its own.
    Null texts have no words. A null key is never a group's name: a group of
    nothing else has a null component.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = np.array([_signed(fingerprint(t, shingle)) for t in b["text"]], dtype=np.int64)
            yield pd.DataFrame({"key": b["key"], "twin": b["twin"], "print": found})

    signed = stored(
        docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(key, text).alias("twin"), F.col(text).alias("text"))
        .mapInPandas(prints, "key long, twin long, print long")
    )
    nodes = stored(signed.groupBy("print").agg(F.min("key").alias("node")))
    parts = F.ceil(F.col("n") / block).cast("int")
    crowded = shared_buckets(nodes, radius).withColumn("parts", parts).withColumn(
        "part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    )
    paired = crowded.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = paired.groupBy("table", "bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")).agg(
        F.collect_list("print").alias("members")
    )
    links = groups.select("members").mapInPandas(_linked(radius), "x long, y long").distinct()
    labels = component_labels(links.select(F.col("x").alias("a"), F.col("y").alias("b"))).withColumnRenamed("node", "_n")
    linked = stored(nodes.join(labels, F.col("print") == F.col("_n"), "left").select("print", "node", "component"))
    least = stored_for_broadcast(
        linked.where("component is not null").groupBy(F.col("component").alias("_c")).agg(F.min("node").alias("least"))
    )
    named = linked.join(least, F.col("component") == F.col("_c"), "left").select(
        F.col("print").alias("_p"), F.coalesce("component", "print").alias("group"),
        F.when(F.col("component").isNull(), F.col("node")).otherwise(F.col("least")).alias("component_id"),
    )
    return signed.join(named, F.col("print") == F.col("_p")).select(
        F.col("key").alias(key), F.col("print").alias("fingerprint"), "component_id", "group", F.col("twin").alias("row_hash")
    )


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", **how) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest key; columns unchanged.

    Of repeated rows one stays. If nothing in a group has a key, any one of its rows stays.
    """
    groups = near_duplicates(docs, key, text, **how)
    stay = stored_for_broadcast(
        groups.where(F.col(key).eqNullSafe(F.col("component_id")))
        .groupBy("group", "row_hash").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("group").agg(F.min(F.struct("row_hash", "n")).alias("first"))
        .select(F.col("first.row_hash").alias("_stay_row"), F.col("first.n").alias("_stay_times"))
    )

    def kept(times: str) -> DataFrame:
        few = stay.where(times)
        return docs.join(few, F.xxhash64(docs[key], docs[text]) == few["_stay_row"], "left_semi")

    return kept("_stay_times = 1").union(kept("_stay_times > 1").dropDuplicates([key, text]))

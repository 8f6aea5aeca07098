"""Benchmark items inside training documents.

A short test item inside a long document has a tiny Jaccard similarity to it, so
the search is for containment: the share of the item's five-word shingles that
the document holds. Items are partitioned by size. An item of ``q`` shingles that
is contained to 80% misses fewer than ``q - ceil(0.8 q) + 1`` of them, so that
many of its smallest hash values must meet the document at least once. These
minimum hashes are the index; every meeting is then verified on all shingles.
No item is missed and no pair of documents is ever compared. DataFrame functions
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.llm.storage import stored_for_broadcast
from billguard.llm.words import let, plain_words, shingle_hashes


def _held_items(
    docs: DataFrame, items: DataFrame, doc_key: str, item_key: str, text: str, shingle: int, least: float
) -> DataFrame:
    """Each row's items: hash of key and text, both keys and the share of the item that the row holds."""
    hashes = F.array_distinct(shingle_hashes(plain_words(F.col(text)), shingle))
    index = (
        items.select(F.monotonically_increasing_id().alias("_item"), F.col(item_key).alias("_item_key"), hashes.alias("_all"))
        .where(F.size("_all") > 0)
        .withColumn("_size", F.size("_all"))
        .withColumn("_sketch", F.expr(f"slice(sort_array(_all), 1, _size - cast(ceil({least} * _size - 1e-9) as int) + 1)"))
    )
    index = stored_for_broadcast(index)
    sketches = stored_for_broadcast(index.select("_item", F.explode("_sketch").alias("_hash")))
    # No document shingle above the largest indexed value can meet the index.
    top = sketches.agg(F.max("_hash")).first()[0]
    met = (
        docs.select(
            F.xxhash64(doc_key, text).alias("_doc"),
            F.explode(F.filter(shingle_hashes(plain_words(F.col(text)), shingle), lambda h: h <= F.lit(top).cast("long"))).alias("_h"),
        )
        .join(sketches, F.col("_h") == F.col("_hash"))
        .select("_doc", "_item")
        .distinct()
    )
    candidates = stored_for_broadcast(met.groupBy("_doc").agg(F.collect_set("_item").alias("_items")))
    return (
        docs.select(F.xxhash64(doc_key, text).alias("_row"), F.col(doc_key).alias("_key"), F.col(text).alias("_text"))
        .join(candidates, F.col("_row") == F.col("_doc"))
        .select("_row", "_key", "_items", shingle_hashes(plain_words(F.col("_text")), shingle).alias("_has"))
        .select("_row", "_key", F.explode("_items").alias("_i"), "_has")
        .join(index, F.col("_i") == F.col("_item"))
        .select("_row", "_key", "_item_key", (F.size(F.array_intersect("_all", "_has")) / F.col("_size")).alias("_share"))
        .where(F.col("_share") >= least - 1e-9)
    )


def contained_items(
    docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text",
    shingle: int = 5, least: float = 0.8,
) -> DataFrame:
    """Pairs of a document and a test item of which it holds at least the share ``least``.

    Returns ``doc_key``, ``item_key`` and ``containment``, one row per pair of
    keys (the highest share if keys repeat). Words are compared in lower case and
    without punctuation. Texts of fewer than ``shingle`` words have no shingles:
    such items are contained in nothing and such documents contain nothing. Null
    texts are empty; a null key is a key like any other.
    """
    pairs = _held_items(docs, items, doc_key, item_key, text, shingle, least)
    return pairs.groupBy(F.col("_key").alias(doc_key), F.col("_item_key").alias(item_key)).agg(F.max("_share").alias("containment"))


def without_items(
    docs: DataFrame, items: DataFrame, doc_key: str = "doc_id", item_key: str = "item_id", text: str = "text",
    shingle: int = 5, least: float = 0.8,
) -> DataFrame:
    """The rows of ``docs`` whose text holds none of the items, columns unchanged.

    Each row is judged by its own text, also where keys are null or repeated.
    """
    held = _held_items(docs, items, doc_key, item_key, text, shingle, least)
    leaked = stored_for_broadcast(held.select(F.col("_row").alias("_leaked")).distinct())
    return docs.join(leaked, F.xxhash64(docs[doc_key], docs[text]) == leaked["_leaked"], "left_anti")

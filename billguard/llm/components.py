"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.llm.storage import stored


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a``, ``b``, both long).

    Returns ``node`` and ``component``. Alternates large-star and small-star
    steps: nodes are tied to the smallest neighbour until only stars are left,
    which takes a logarithmic number of rounds. Minima are taken before the
    shuffle, so a node with very many neighbours costs no task more than others.
    """
    def tie(pairs, smaller):
        """Tie neighbours to the least node of each node's neighbourhood."""
        least = pairs.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        tied = pairs.join(least, "a")
        if smaller:
            return tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        return tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))

    def state(pairs):
        return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    current = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = state(current)
    while before[0]:
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = tie(both, smaller=False).where("a > b").distinct()
        current = stored(tie(large, smaller=True).where("a > b").distinct())
        after = state(current)
        if after == before:
            break
        before = after
    roots = current.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)

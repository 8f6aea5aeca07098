"""Walking parent links to the root of each chain, with cycle detection, by pointer jumping.

Each node starts pointing at its parent. In every round an unresolved node
looks up the node it points at: if that node is resolved (its root is known),
the node resolves too; otherwise the node jumps to that node's pointer, so the
distance it covers doubles. A chain of depth d therefore resolves in about
log2(d) rounds of one equi-join each, whatever its length.

If a round resolves no new node, every node still unresolved walks forever:
the unresolved node with the smallest finite depth would point at a node of
smaller depth, which is resolved, so it would have resolved in that round.
Those nodes reach a cycle (a self-reference included).

Every round's state is checkpointed to the session's checkpoint folder, which
cuts the growing lineage and lets a lost executor resume from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Root, depth and cycle flag of every node.

    ``nodes`` has columns ``id`` (unique) and ``parent`` (null, or an id that
    may be missing from ``nodes``, which then ends the chain).
    Returns ``id, root, depth, in_cycle``.
    """
    ids = nodes.select(F.col("id").alias("_pid"))
    linked = nodes.join(ids, F.col("parent") == F.col("_pid"), "left").select(
        "id", F.when(F.col("_pid").isNotNull(), F.col("parent")).alias("ptr")
    )
    # state: id, ptr (next node to look up), dist (hops to ptr), root, depth (known once resolved)
    state = linked.select(
        "id",
        "ptr",
        F.when(F.col("ptr").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist"),
        F.when(F.col("ptr").isNull(), F.col("id")).alias("root"),
        F.when(F.col("ptr").isNull(), F.lit(0)).alias("depth"),
    ).checkpoint()
    resolved = state.where(F.col("root").isNotNull()).count()
    while True:
        target = state.select(
            F.col("id").alias("_tid"), F.col("ptr").alias("_tptr"), F.col("dist").alias("_tdist"),
            F.col("root").alias("_troot"), F.col("depth").alias("_tdepth"),
        )
        open_ = state.where(F.col("root").isNull()).join(target, F.col("ptr") == F.col("_tid"), "left")
        hit = F.col("_troot").isNotNull()
        stepped = open_.select(
            "id",
            F.when(hit, F.lit(None)).otherwise(F.col("_tptr")).alias("ptr"),
            F.when(hit, F.col("dist")).otherwise(F.col("dist") + F.col("_tdist")).alias("dist"),
            F.when(hit, F.col("_troot")).alias("root"),
            F.when(hit, F.col("dist") + F.col("_tdepth")).alias("depth"),
        )
        state = state.where(F.col("root").isNotNull()).unionByName(stepped).checkpoint()
        now = state.where(F.col("root").isNotNull()).count()
        if now == resolved:
            break
        resolved = now
    return state.select(
        "id",
        "root",
        F.col("depth").cast("int").alias("depth"),
        F.col("root").isNull().alias("in_cycle"),
    )

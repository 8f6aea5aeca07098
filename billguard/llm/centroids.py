"""Centroid clustering with the dimensions of the vectors spread over tasks.

Vectors are packed in batches and every batch is cut into column blocks, which
different tasks hold. In each round a block's task computes exact partial distances
to its slice of every centroid; adding up the blocks of a batch gives the distances,
whose least one is the vector's cluster. The assignments return to the blocks, and
every block moves its own slice of the centroids to the mean of their vectors.

All arithmetic is on integers, so results depend neither on how rows are split nor
on the order of additions. The driver sees the centroids alone, whose number and
width the caller sets. Assignments, a small part of the vectors' size, are broadcast
to the blocks while they are within a bound, and joined by shuffle beyond it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billguard.llm.storage import stored, stored_for_broadcast
from billguard.session import ship_package

BLOCK = 32
#: Larger components could exceed 64 bits in a squared distance.
LARGEST = 1 << 26


def fixed_point(vector: Column, width: int, scale: int) -> Column:
    """Components times ``scale``, rounded down; null unless there are ``width`` of them, all finite."""
    parts = F.transform(vector, lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when((F.size(vector) == width) & sound, F.transform(parts, lambda x: F.floor(x * scale)))


def first_by_hash(vectors: DataFrame, key: str, column: str, count: int, seed: int) -> np.ndarray:
    """Start centroids: the vectors whose key has the smallest seeded SHA-256."""
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = vectors.select(column).orderBy(lot, column).limit(count).collect()
    return np.array([r[0] for r in rows], dtype=np.int64)


def _distances(block: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of rows to centroids; a column per centroid."""
    return np.stack([np.square(block - c).sum(axis=1) for c in centroids], axis=1)


def cluster(
    vectors: DataFrame, start: np.ndarray, rounds: int, key: str = "vec_id", column: str = "vector", block: int = BLOCK
) -> tuple[DataFrame, np.ndarray]:
    """Nearest centroid of every vector after ``rounds`` rounds, and the centroids.

    ``column`` holds arrays of integers, all as wide as the rows of ``start`` and with
    components below 2^26 in size. Returns one row per input row: ``key``, ``cluster``
    and ``distance`` (squared). Ties go to the smaller number, means are rounded down,
    and a centroid without vectors stays where it is. Null keys and repeated rows count
    like any other; without vectors there are no rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    kind = vectors.schema[key].dataType.simpleString()
    if not start.size:
        return spark.createDataFrame([], f"`{key}` {kind}, cluster int, distance long"), start
    count, width = start.shape
    cuts = [slice(a, min(a + block, width)) for a in range(0, width, block)]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                data = np.stack(b["_vector"]).astype(np.int64)
                if np.abs(data).max() >= LARGEST:
                    raise ValueError(f"components must be below {LARGEST} in size")
                data = data.astype(np.int32)
                yield pd.DataFrame({"keys": [b["_key"].tolist()], "blocks": [[data[:, c].tobytes() for c in cuts]]})

    packed = stored(
        vectors.select(F.col(key).alias("_key"), F.col(column).alias("_vector"))
        .mapInPandas(pack, f"keys array<{kind}>, blocks array<binary>")
        .withColumn("batch", F.monotonically_increasing_id())
    )
    blocks = stored(packed.select("batch", F.posexplode("blocks").alias("number", "data")).repartition("number", "batch"))

    def opened(b: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        for number, data in zip(b["number"], b["data"]):
            cut = cuts[number]
            yield number, np.frombuffer(data, dtype=np.int32).reshape(-1, cut.stop - cut.start).astype(np.int64)

    def nearest(centroids: np.ndarray) -> DataFrame:
        """Per batch the number of the nearest centroid and the distance to it."""
        def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for b in batches:
                yield pd.DataFrame({
                    "batch": b["batch"], "part": [_distances(x, centroids[:, cuts[n]]).tobytes() for n, x in opened(b)]
                })

        def total(parts: pd.DataFrame) -> pd.DataFrame:
            distance = sum(np.frombuffer(x, dtype=np.int64) for x in parts["part"]).reshape(-1, count)
            return pd.DataFrame({"batch": parts["batch"][:1], "cluster": [distance.argmin(axis=1)], "distance": [distance.min(axis=1)]})

        return blocks.mapInPandas(partial, "batch long, part binary").groupBy("batch").applyInPandas(
            total, "batch long, cluster array<int>, distance array<long>"
        )

    def slice_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums of a task's components by cluster and dimension, with how many there are."""
        sums, members = np.zeros((count, width), dtype=np.int64), np.zeros((count, width), dtype=np.int64)
        for b in batches:
            for (number, data), labels in zip(opened(b), b["cluster"]):
                part = np.zeros((count, data.shape[1]), dtype=np.int64)
                np.add.at(part, labels, data)
                sums[:, cuts[number]] += part
                members[:, cuts[number]] += np.bincount(labels, minlength=count)[:, None]
        cluster_, dimension = np.nonzero(members)
        yield pd.DataFrame({
            "cluster": cluster_, "dimension": dimension, "total": sums[cluster_, dimension], "members": members[cluster_, dimension]
        })

    centroids = start
    for _ in range(rounds):
        labels = stored_for_broadcast(nearest(centroids).select("batch", "cluster"))
        means = (
            blocks.join(labels, "batch").select("number", "data", "cluster")
            .mapInPandas(slice_sums, "cluster int, dimension int, total long, members long")
            .groupBy("cluster", "dimension").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        )
        centroids = centroids.copy()
        for r in means.collect():  # as many rows as the centroids have components
            centroids[r.cluster, r.dimension] = r.total // r.members

    placed = packed.select("batch", "keys").join(nearest(centroids), "batch")
    return placed.select(F.inline(F.arrays_zip("keys", "cluster", "distance"))).withColumnRenamed("keys", key), centroids


def cluster_digest(placed: DataFrame, centroids: np.ndarray, key: str = "vec_id") -> DataFrame:
    """Each vector's cluster with the distances summed over it and over all, and a checksum of its centroid."""
    spark = placed.sparkSession
    placed = stored(placed)
    names = spark.createDataFrame(
        [(number, ",".join(map(str, c))) for number, c in enumerate(centroids.tolist())], "cluster int, _text string"
    )
    totals = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = placed.select(F.sum("distance")).scalar()
    # One row a cluster, hence as bounded as the list of centroids.
    per_cluster = totals.join(names, "cluster").select(
        "cluster", "cluster_inertia", inertia.alias("inertia"), F.sha2("_text", 256).alias("centroid_sha256")
    )
    return placed.join(F.broadcast(per_cluster), "cluster").select(
        key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

"""Clusters and centroids against a plain loop over exact integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from billguard.llm.centroids import cluster, cluster_digest, first_by_hash, fixed_point


def plain_lloyd(rows, count, rounds, seed):
    """``rows`` are (key, integer components); returns labels in order and the centroids."""
    lot = sorted(rows, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in lot[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        labels = [nearest(v)[1] for _, v in rows]
        for j in range(len(centroids)):
            members = [v for (_, v), label in zip(rows, labels) if label == j]
            if members:
                centroids[j] = [math.floor(sum(x) / len(members)) if abs(sum(x)) < 2**50 else sum(x) // len(members) for x in zip(*members)]
    return [nearest(v) for _, v in rows], centroids


@pytest.mark.parametrize("width, block", [(5, 2), (8, 32)])
def test_rounds_match_a_plain_loop(spark, width, block):
    rng = random.Random(width)
    rows = [(i, [rng.randrange(-40, 40) + 100 * (i % 3) for _ in range(width)]) for i in range(200)]
    rows += [(None, rows[0][1]), (7, rows[7][1]), *[(1000 + i, [5] * width) for i in range(100)]]
    vectors = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, vector array<long>, cluster int").repartition(5)
    placed, centroids = cluster(vectors, first_by_hash(vectors, "vec_id", "vector", 6, 3), rounds=4, block=block)
    want, want_centroids = plain_lloyd(rows, 6, 4, 3)
    assert centroids.tolist() == want_centroids
    got = sorted(((r.vec_id is None, r.vec_id or 0, r.distance, r.cluster) for r in placed.collect()))
    assert got == sorted((k is None, k or 0, d, j) for (k, _), (d, j) in zip(rows, want))


def test_digest_sums_distances(spark):
    vectors = spark.createDataFrame([(1, [0, 0]), (2, [3, 4]), (3, [100, 0])], "vec_id long, vector array<long>")
    placed, centroids = cluster(vectors, np.array([[0, 0], [100, 0], [9999, 9999]]), rounds=0)
    rows = {r.vec_id: r for r in cluster_digest(placed, centroids).collect()}
    assert [(rows[i].cluster, rows[i].distance, rows[i].cluster_inertia, rows[i].inertia) for i in (1, 2, 3)] == [
        (0, 0, 25, 25), (0, 25, 25, 25), (1, 0, 0, 25)
    ]
    assert rows[3].centroid_sha256 == hashlib.sha256(b"100,0").hexdigest()


def test_only_sound_vectors_have_fixed_points(spark):
    nan, inf = float("nan"), float("inf")
    rows = [([0.5, -0.3],), ([1.0],), ([1.0, None],), ([nan, 1.0],), ([inf, 1.0],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"), 2, 1024).alias("p"))
    assert [r.p for r in got.collect()] == [[512, -308]] + [None] * 6


def test_no_vectors_and_fewer_than_centroids(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<long>")
    placed, centroids = cluster(none, first_by_hash(none, "vec_id", "vector", 8, 3), rounds=2)
    assert placed.count() == 0 and cluster_digest(placed, centroids).count() == 0
    two = spark.createDataFrame([(1, [1]), (2, [5])], "vec_id long, vector array<long>")
    placed, centroids = cluster(two, first_by_hash(two, "vec_id", "vector", 8, 3), rounds=2)
    assert placed.count() == 2 and len(centroids) == 2

"""The quality classifier: held-out accuracy, calibration and odd input."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from billguard.llm.jobs import classify_quality
from billguard.llm.quality_model import isotonic, score_quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = classify_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    right = np.mean([r.predicted == r.quality for r in rows])
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    order = np.mean((good[:, None] > bad) + 0.5 * (good[:, None] == bad))
    assert right > 0.95 and order > 0.95


def test_isotonic_pools_violators():
    fit = isotonic(np.arange(5), np.array([0.0, 0.6, 0.2, 0.9, 0.8]), np.array([1, 1, 3, 1, 1]))
    assert fit == pytest.approx([0, 0.3, 0.3, 0.85, 0.85])


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(3, 0), (4, 1), (4, 1), (5, None), (99, 1), (None, 1)], "doc_id long, quality int")
    never = lambda k: F.lit(False)
    rows = score_quality(odd_docs, labels, never).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score_quality(odd_docs, labels.limit(0), never).collect()} == {0.5}
    assert score_quality(no_docs, labels, never).count() == 0

"""A quality classifier on document statistics: kernel ridge regression at corpus scale.

Random Fourier features turn the statistics of a text into coordinates in which a
linear model behaves like one with a Gaussian kernel. Every partition adds up its
part of the normal equations, so fitting needs one small matrix per fold however
many rows are labelled. Sums per fold also give each fold's error under the model
fitted without it, which picks the ridge and calibrates the scores (isotonic
regression on out-of-fold scores).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billguard.llm.storage import stored
from billguard.session import ship_package

_SYMBOLS, _DIGITS, _UPPER, _STOPS = b"#*$%&|<>{}[]\\^~=", b"0123456789", bytes(range(65, 91)), b"!?"


def statistics(text: str | None) -> list[float]:
    """What the classifier sees of a text: its size and how repetitive, noisy and loud it is."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    found = raw.split()
    n, size = len(found) or 1, len(raw) or 1
    lines = [x for x in raw.split(b"\n") if x.strip()]

    def count(chars):
        return len(raw) - len(raw.translate(None, chars))

    return [
        np.log1p(len(found)),
        np.log1p((size - count(b" \t\r\n\x0b\x0c")) / n),
        np.log1p(10 * count(_SYMBOLS) / n),
        np.log1p(10 * count(_STOPS) / n),
        np.log1p(10 * count(_DIGITS) / n),
        count(_UPPER) / size,
        len(set(found)) / n,
        len(set(zip(found, found[1:]))) / n,
        len(set(lines)) / (len(lines) or 1),
        np.log1p(n / (len(lines) or 1)),
        len(zlib.compress(raw, 1)) / size if len(raw) > 64 else 1.0,
    ]


@dataclass(frozen=True)
class QualityModel:
    """Feature scaling, random projection, weights, and the calibration's knots."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.spread, -6, 6)
        waves = np.cos(x @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([np.ones((len(x), 1)), waves])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Calibrated probability that a text is good."""
        return np.clip(np.interp(self.features(stats) @ self.weights, self.knots, self.levels), 0, 1)


def isotonic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Non-decreasing fit to means ``y`` of ``n`` rows each, at increasing ``x`` (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for mean, weight in zip(y, n):
        blocks.append([mean, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            m, w, k = blocks.pop()
            a = blocks[-1]
            blocks[-1] = [(a[0] * a[1] + m * w) / (a[1] + w), a[1] + w, a[2] + k]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def _solve(total: np.ndarray, ridge: float) -> np.ndarray:
    gram, cross = total[:-1, :-1], total[:-1, -1]
    penalty = np.eye(len(gram)) * ridge
    penalty[0, 0] = 1e-9
    return np.linalg.solve(gram + penalty, cross)


def fit_quality(
    labelled: DataFrame, waves: int = 160, width: float = 3.0, folds: int = 4, bins: int = 500, seed: int = 11
) -> QualityModel | None:
    """Fit on rows of ``stats`` (array), ``label`` (0 or 1) and ``fold`` (0 to ``folds`` - 1); None without rows.

    The driver sees one matrix of ``waves + 2`` columns per fold and ``bins``
    calibration counts, whatever the number of rows.
    """
    ship_package(labelled.sparkSession)
    dims = len(statistics(""))
    moments = labelled.agg(
        F.count(F.lit(1)), *[f(F.col("stats")[i]) for i in range(dims) for f in (F.avg, F.stddev_pop)]
    ).first()
    if not moments[0]:
        return None
    rng = np.random.default_rng(seed)
    model = QualityModel(
        np.array(moments[1::2]), np.maximum(np.array(moments[2::2]), 1e-3), rng.normal(size=(dims, waves)) / width,
        rng.uniform(0, 2 * np.pi, waves), np.zeros(waves + 1), np.zeros(1), np.zeros(1),
    )

    def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((folds, waves + 2, waves + 2))
        for b in batches:
            z = np.hstack([model.features(np.vstack(b["stats"])), b[["label"]].to_numpy(float)])
            for k in range(folds):
                part = z[b["fold"].to_numpy() == k]
                sums[k] += part.T @ part
        if sums.any():
            yield pd.DataFrame({
                "fold": np.repeat(np.arange(folds), waves + 2), "line": np.tile(np.arange(waves + 2), folds),
                "cells": list(sums.reshape(-1, waves + 2)),
            })

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.iloc[:1].assign(cells=[np.sum(np.vstack(rows["cells"]), axis=0)])

    shape = "fold int, line int, cells array<double>"
    lines = labelled.mapInPandas(equations, shape).groupBy("fold", "line").applyInPandas(added, shape).collect()
    sums = np.zeros((folds, waves + 2, waves + 2))
    for r in lines:
        sums[r["fold"], r["line"]] = r["cells"]
    total = sums.sum(axis=0)

    def error(ridge):
        out = 0.0
        for s in sums:
            w = np.append(_solve(total - s, ridge), -1.0)
            out += w @ s @ w
        return out

    ridge = min((0.01, 0.1, 1.0, 10.0), key=error)
    without = np.array([_solve(total - s, ridge) for s in sums])

    def out_of_fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            raw = (model.features(np.vstack(b["stats"])) * without[b["fold"].to_numpy()]).sum(axis=1)
            place = np.clip((raw + 0.5) / 2 * bins, 0, bins - 1).astype(int)
            yield pd.DataFrame({"bin": place, "raw": raw, "label": b["label"].to_numpy(float)})

    curve = sorted(
        labelled.mapInPandas(out_of_fold, "bin int, raw double, label double")
        .groupBy("bin").agg(F.avg("raw"), F.avg("label"), F.count(F.lit(1))).collect()
    )
    x, y, n = (np.array([r[i] for r in curve], dtype=float) for i in (1, 2, 3))
    return replace(model, weights=_solve(total, ridge), knots=x, levels=isotonic(x, y, n))


def score_quality(
    docs: DataFrame, labels: DataFrame, held_out: Callable[[Column], Column], key: str = "doc_id", text: str = "text", label: str = "quality"
) -> DataFrame:
    """Learn ``label`` from the rows that are not ``held_out`` and score every row.

    ``held_out`` makes a condition of the key column; a null counts as not held out. Scores depend on the text alone.
    Returns ``key``, ``held_out``, ``score`` and ``predicted``. Null texts are
    empty; labels that are null, repeated or without a document change nothing;
    without any label every score is 0.5.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()

    def outside(k: Column) -> Column:
        return F.coalesce(held_out(k), F.lit(False))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"key": b["key"], "stats": [statistics(t) for t in b["text"]]})

    measured_docs = stored(
        docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(measured, f"key {kind}, stats array<double>")
    )
    known = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isin(0, 1) & ~outside(F.col("key")))
        .groupBy("key").agg(F.max("label").alias("label"))
    )
    labelled = stored(
        measured_docs.join(known, "key").select("stats", "label", F.pmod(F.xxhash64("key"), F.lit(4)).cast("int").alias("fold"))
    )
    model = fit_quality(labelled)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            values = model.score(np.vstack(b["stats"])) if model and len(b) else np.full(len(b), 0.5)
            yield pd.DataFrame({"key": b["key"], "score": values})

    return measured_docs.mapInPandas(scored, f"key {kind}, score double").select(
        F.col("key").alias(key), outside(F.col("key")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )

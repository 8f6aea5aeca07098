"""Mixing sources to target weights by balanced sampling (the cube method).

Each source gets a share of all words by its weight, but never more than a fixed
multiple of what it has. A document is taken ``whole`` times for certain and once
more with the remaining fraction as probability. Which documents get the extra
copy is decided by the flight phase of the cube method: probabilities move along
directions that change neither the expected number of words nor the expected
number of documents, until all but two per block are 0 or 1. What blocks leave
over is gathered and moved on in the same way, until one block per source is
left; there, what is undecided and a few documents of all sizes are rounded so that
the totals come nearest.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.llm.storage import stored, stored_for_broadcast
from billguard.llm.words import words
from billguard.operators.numbering import number_rows_balanced
from billguard.session import ship_package


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Split ``sum(sizes)`` by weight, no part above ``most`` times its size.

    The excess of a capped part goes to the others by weight, again and again.
    """
    targets = [0.0] * len(sizes)
    free = [i for i, s in enumerate(sizes) if s > 0]
    left = float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        capped = [i for i in free if unit * weights[i] > most * sizes[i]]
        for i in capped or free:
            targets[i] = most * sizes[i] if capped else unit * weights[i]
        if not capped:
            break
        left -= sum(targets[i] for i in capped)
        free = [i for i in free if i not in capped]
    return targets


def balanced_flight(size: np.ndarray, chance: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their sum weighted by size.

    Three undecided units always allow a move: (s2-s3, s3-s1, s1-s2) is orthogonal
    to both totals. At most two units stay undecided.
    """
    p, s = chance.tolist(), size.tolist()
    active: list[int] = []
    for i in range(len(p)):
        active.append(i)
        while len(active) == 3 or len(active) == 2 and s[active[0]] == s[active[1]]:
            if len(active) == 2:
                step = [1.0, -1.0]
            else:
                a, b, c = (s[j] for j in active)
                step = [b - c, c - a, a - b] if not a == b == c else [1.0, -1.0, 0.0]
            up = min((1 - p[j]) / u if u > 0 else p[j] / -u for j, u in zip(active, step) if u)
            down = min(p[j] / u if u > 0 else (1 - p[j]) / -u for j, u in zip(active, step) if u)
            move = up if draw[i] * (up + down) < down else -down
            for j, u in zip(active, step):
                p[j] += move * u
                if p[j] < 1e-9:
                    p[j] = 0.0
                elif p[j] > 1 - 1e-9:
                    p[j] = 1.0
            active = [j for j in active if 0 < p[j] < 1]
    return np.array(p)


def land(size: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Round the few undecided units so that both totals come nearest to their expectation."""
    open_ = np.flatnonzero((chance > 0) & (chance < 1))
    picks = (np.arange(1 << len(open_))[:, None] >> np.arange(len(open_))) & 1
    off = picks - chance[open_]
    out = chance.copy()
    out[open_] = picks[np.argmin(np.abs(off @ size[open_]) + np.abs(off.sum(axis=1)))]
    return out


#: Documents of a source's last block that are decided together with what the flight leaves.
_LANDING = 12


def _fly(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["_size", "_row"], ascending=[False, True], kind="stable")
    last = rows["_last"].iloc[0]
    size, chance = rows["_size"].to_numpy(dtype=float), rows["_chance"].to_numpy(dtype=float, copy=True)
    draw = np.random.default_rng([int(rows["_block"].iloc[0]), len(rows)]).random(len(rows))
    flying = np.ones(len(rows), dtype=bool)
    if last:  # documents of all sizes stay behind, so that some choice of them comes close to any total
        flying[np.linspace(0, len(rows) - 1, _LANDING).astype(int)] = False
    chance[flying] = balanced_flight(size[flying], chance[flying], draw)
    return rows.assign(_chance=land(size, chance) if last else chance)


def mix_sources(
    docs: DataFrame, weights: Iterable[float], source: str = "source", text: str = "text", most: float = 3.0,
    block: int = 4096, keep: Sequence[str] = ("doc_id",), identity: Sequence[str] | None = None,
) -> DataFrame:
    """How often to take each document so that sources come near their target sizes.

    ``weights`` repeat over the sources in code-point order, null last; the mix
    is as large as the corpus in words. Returns the columns ``keep`` and
    ``size`` (words), ``source_size``, ``target``, ``copies`` and ``taken`` (words).
    One row per input row, repeated rows included. Draws depend on the values of the
    columns ``identity`` (by default ``keep`` and the text) and on nothing else, so reruns
    agree however the input is split; equal rows may change places. Null texts have no words. The driver handles one row per source, like
    the weights that configure them.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kept = [F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)]
    sized = stored(
        docs.select(
            *kept, F.col(source).alias("_source"), F.size(words(F.col(text))).cast("long").alias("_size"),
            F.xxhash64(*(identity or [*keep, text])).alias("_same"),
        )
    )
    # Equal rows are told apart by a running number, so that no block gets all of them.
    numbered = number_rows_balanced(sized, ["_same"], [F.monotonically_increasing_id()], "_copy")
    sized = stored(numbered.withColumn("_row", F.xxhash64("_same", "_copy")).drop("_same", "_copy"))
    totals = sized.groupBy("_source").agg(F.sum("_size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda r: (r["_source"] is None, r["_source"] or ""))
    given = list(weights)
    targets = share_targets([r["size"] for r in totals], [given[i % len(given)] for i in range(len(totals))], most)
    plan = []
    for r, target in zip(totals, targets):
        ratio = target / r["size"] if r["size"] else 0.0
        whole = int(ratio + 1e-12)
        plan.append((r["_source"], r["size"], target, whole, max(0.0, ratio - whole), r["n"]))
    rates = spark.createDataFrame(
        plan, "_s string, source_size long, target double, _whole int, _chance double, _n long"
    )
    frame = sized.join(F.broadcast(rates), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")

    settled, open_, most_left = [], frame, max((r["n"] for r in totals), default=0)
    schema = None
    while True:
        last = most_left <= block
        blocks = F.greatest(F.ceil(F.col("_n") / F.lit(block)), F.lit(1)).cast("int")
        split = open_.withColumn("_last", F.col("_n") <= block).withColumn("_block", F.pmod(F.xxhash64("_row"), blocks).cast("int"))
        schema = schema or split.schema
        flown = stored(split.select(*schema.names).groupBy("_source", "_block").applyInPandas(_fly, schema))
        undecided = (F.col("_chance") > 0) & (F.col("_chance") < 1)
        settled.append(flown.where(~undecided))
        if last:
            break
        rest = flown.where(undecided).drop("_last", "_block", "_n")
        left = rest.groupBy(F.col("_source").alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
        most_left = left.agg(F.max("_n")).first()[0] or 0
        open_ = rest.join(F.broadcast(left), F.col("_source").eqNullSafe(F.col("_s"))).drop("_s")
    copies = (F.col("_whole") + F.col("_chance").cast("int")).cast("int")
    return reduce(DataFrame.unionByName, settled).select(
        *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], F.col("_size").alias("size"), "source_size", "target",
        copies.alias("copies"), (copies * F.col("_size")).alias("taken"),
    )


def mixed_rows(docs: DataFrame, weights: Iterable[float], **how) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, columns unchanged.

    Rows are stored with a number of their own first, so no key is needed to tell them apart.
    """
    rows = stored(docs.withColumn("_mix_row", F.monotonically_increasing_id()))
    times = mix_sources(rows, weights, keep=("_mix_row",), identity=docs.columns, **how).where("copies > 0")
    taken = stored_for_broadcast(times.select(F.col("_mix_row").alias("_mix_taken"), F.col("copies").alias("_mix_times")))
    return rows.join(taken, rows["_mix_row"] == taken["_mix_taken"]).withColumn(
        "_mix_times", F.explode(F.sequence(F.lit(1), F.col("_mix_times")))
    ).select(*[rows[c] for c in docs.columns])

"""Balanced mixing: targets, totals, limits and repeatability."""

from __future__ import annotations

import random

import numpy as np
import pytest

from billguard.llm.mixing import balanced_flight, mix_sources, mixed_rows, share_targets


def test_targets_reshare_the_excess():
    assert share_targets([100, 100, 100], [5, 2, 1], 3) == pytest.approx([187.5, 75, 37.5])
    assert share_targets([10, 100, 0], [5, 2, 1], 3) == pytest.approx([30, 80, 0])
    assert share_targets([], [], 3) == [] and share_targets([0], [1], 3) == [0]


def test_flight_keeps_both_totals():
    rng = np.random.default_rng(4)
    for n in (0, 1, 2, 3, 50, 1000):
        size, chance = rng.integers(1, 30, n).astype(float), np.full(n, 0.37)
        out = balanced_flight(size, chance, rng.random(n))
        assert ((out > 0) & (out < 1)).sum() <= 2
        assert out.sum() == pytest.approx(chance.sum()) and (out * size).sum() == pytest.approx((chance * size).sum())


@pytest.mark.parametrize("block, off", [(16, 100), (4096, 2)])  # small blocks leave fewer documents to choose from at the end
def test_sources_meet_their_targets(spark, block, off):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(1, 200), rng.choice("aaaabcd")) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, (5, 2, 1), block=block)
    first = {r.doc_id: r for r in mixed.collect()}
    assert len(first) == 900
    assert {k: r.taken for k, r in first.items()} == {r.doc_id: r.taken for r in mix_sources(docs, (5, 2, 1), block=block).collect()}
    source = {i: s for i, _, s in rows}
    for s in "abcd":
        own = [r for k, r in first.items() if source[k] == s]
        assert abs(sum(r.taken for r in own) - own[0].target) <= off
        assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in own)
    assert sum({source[k]: r.target for k, r in first.items()}.values()) == pytest.approx(sum(r.size for r in first.values()))


@pytest.mark.parametrize("block", [64, 4096])  # sources above and below a block
def test_mix_does_not_depend_on_how_files_are_split(spark, block):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 90), rng.choice("aaab")) for i in range(600)] + [(7, "same row", "b")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")

    def taken(parts):
        split = docs.repartition(parts)
        mix = mix_sources(split, (5, 2, 1), block=block).collect()
        return sorted((r.doc_id, r.taken) for r in mix), sorted(mixed_rows(split, (5, 2, 1), block=block).collect())

    assert taken(4) == taken(20)


@pytest.mark.parametrize("key", [None, 7])
def test_rows_of_one_key_are_taken_one_by_one(spark, key):
    rows = [(key, f"{s}{i} " + "w " * (i % 50), s) for s, n in (("a", 50), ("b", 400)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    wanted = {r.source: r.target for r in mix_sources(docs, (1, 1), keep=("source",)).collect()}
    mix = mixed_rows(docs, (1, 1))
    assert mix.columns == docs.columns
    taken = dict.fromkeys(wanted, 0)
    for r in mix.collect():
        taken[r.source] += len(r.text.split())
    assert taken == pytest.approx(wanted, abs=2)


def test_odd_rows(odd_docs, no_docs):
    rows = mix_sources(odd_docs, (5, 2, 1)).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.taken <= 3 * r.size for r in rows)
    assert mix_sources(no_docs, (5, 2, 1)).count() == 0

"""Shards of near-equal bytes that keep similar documents together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from billguard.llm.kd_sharding import shard_by_metadata


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    rows = [(i, "x" * int(rng.expovariate(1 / 300)) + str(i), rng.choice(["en", "de", "fr", None])) for i in range(3000)]
    rows += [(3000 + i, "copied text " * 9, "en") for i in range(600)] + [(4000 + i, f"pair {i // 2}" * 20, "de") for i in range(200)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").cache()


@pytest.mark.parametrize("shards", [1, 5, 8])
def test_shards_are_even_and_numbered(docs, shards):
    rows = shard_by_metadata(docs, shards=shards).collect()
    assert len(rows) == docs.count()
    size, slots = defaultdict(int), defaultdict(list)
    for r in rows:
        size[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert set(size) == set(range(shards))
    assert max(size.values()) - min(size.values()) <= 0.03 * sum(size.values()) / shards
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_stay_together_unless_cut(docs):
    shards = defaultdict(set)
    text = {r.doc_id: r.text for r in docs.collect()}
    for r in shard_by_metadata(docs, shards=8).collect():
        shards[text[r.doc_id]].add(r.shard)
        assert r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) and r.size == len(text[r.doc_id].encode()) + 1
    assert sum(len(s) > 1 for s in shards.values()) <= 3


def test_target_size_and_odd_rows(docs, odd_docs, no_docs):
    assert shard_by_metadata(docs, target_bytes=200_000).select("shard").distinct().count() == 6
    assert shard_by_metadata(odd_docs, ("lang", "n_chars"), shards=4).count() == odd_docs.count()
    assert shard_by_metadata(no_docs, shards=4).count() == 0

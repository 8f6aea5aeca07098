"""Ranked documents against scoring every document in full."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from billguard.llm import ranked_search
from billguard.llm.ranked_search import PostingList, best_documents, pack_list, search, terms_of


def plain_terms(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, queries, k):
    held = [(key, Counter(plain_terms(t))) for key, t in docs]
    sizes = [sum(c.values()) for _, c in held]
    n, length = sum(s > 0 for s in sizes), sum(sizes)
    df = Counter(t for _, c in held for t in c)
    out = set()
    for item, text in set(queries):
        scored = []
        for (key, c), size in zip(held, sizes):
            score = 0
            for t in set(plain_terms(text)) & c.keys():
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += weight * ((10**9 * c[t]) // (1000 * c[t] + 20 * (50 + (50 * size * n) // length)))
            if score:
                scored.append((-score, key is None, key or 0))
        out |= {(item, rank, None if null else key, -s) for rank, (s, null, key) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("shard", [1 << 15, 150])
def test_ranks_match_full_scoring(spark, monkeypatch, shard):
    monkeypatch.setattr(ranked_search, "SHARD_DOCS", shard)
    rng = random.Random(shard)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "Über", "a_b", "3-4", "中文"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.choice([1, 5, 30, 200])))) for i in range(600)]
    docs += [(1000 + i, docs[3][1]) for i in range(90)] + [(None, docs[3][1]), (5, docs[3][1]), (2000, None), (2001, ""), (2002, "--- ...")]
    rng.shuffle(docs)
    queries = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 25)))) for i in range(20)]
    queries += [queries[0], (30, None), (31, "!!"), (32, "nowhere"), (None, "w0 W1"), (33, docs[3][1] if docs[3][1] else "w1")]
    table = spark.createDataFrame([(k, t, 1, 2) for k, t in docs], "doc_id long, text string, rank int, score int").repartition(3)
    found = search(table, spark.createDataFrame(queries, "item_id long, text string"), k=50)
    assert {tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()} == plain_search(docs, queries, 50)


def test_pruned_lists_match_dense_sums():
    """Frequent terms of little weight stay packed once the threshold has risen."""
    rng = np.random.default_rng(4)
    n = 20000
    lengths = rng.integers(1, 400, n)
    norms = 50 + lengths
    lists, dense, unpacked = [], np.zeros(n, dtype=np.int64), []
    for share, weight in ((0.6, 3), (0.5, 40), (0.2, 700), (0.02, 3000), (0.01, 5000)):
        docs = np.flatnonzero(rng.random(n) < share)
        counts = rng.integers(1, 70000 if share == 0.02 else 9, len(docs))
        heads, body = pack_list(docs, counts, lengths)
        lists.append(PostingList(heads, body, len(docs), weight, norms, lambda x: 50 + x))
        dense[docs] += weight * ((10**9 * counts) // (1000 * counts + 20 * norms[docs]))
    best, scores = best_documents(lists, n, 10)
    order = np.lexsort((np.arange(n), -dense))[:10]
    assert best.tolist() == order.tolist() and scores.tolist() == dense[order].tolist()
    assert lists[0].packed.any() and lists[1].packed.any()


def test_only_ascii_letters_are_lowered():
    assert [t.decode() for t in terms_of("ÀB c3\x00É_x\x80")] == ["Àb", "c3", "É", "x\x80"]


def test_odd_rows_and_empty_tables(spark, odd_docs, no_docs):
    queries = spark.createDataFrame([(1, "same text"), (2, "word1 word2 one")], "item_id long, text string")
    assert search(odd_docs, queries).count() == 5
    assert search(no_docs, queries).count() == 0
    assert search(odd_docs, queries.limit(0)).count() == 0

"""Fingerprints, covering masks and groups against brute force."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from billguard.llm.components import component_labels
from billguard.llm.simhash import covering_masks, fingerprint, near_duplicates, near_links, one_of_each, shared_buckets


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    root = {k: k for k in prints}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4:
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {k: find(k) for k in prints}


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_masks_cover_every_pair_in_the_radius(radius):
    rng = random.Random(radius)
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for _ in range(5000):
        changed = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(changed & m == 0 for m in masks)


def test_links_connect_what_pairs_connect():
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(5)]
    members = np.array(sorted({b ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)) for b in base for _ in range(60)}), dtype=np.int64)
    links = near_links(members, 4)
    assert len(links) < len(members) and all((a ^ b).bit_count() <= 4 for a, b in links)
    assert len(members) - len(links) == len(set(groups_of({int(m): int(m) for m in members}).values()))


@pytest.mark.parametrize("block", [4, 4096])
def test_groups_match_all_pairs(spark, block):
    rng = random.Random(7)
    texts = []
    for _ in range(25):
        words = [rng.choice("abcdefgh") * rng.randint(1, 5) for _ in range(rng.randint(1, 150))]
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words).title() if rng.random() < 0.3 else "\n ".join(words))
            words[rng.randrange(len(words))] = "new"
    texts += [None, "", " ", "É one Two"]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r.doc_id: r for r in near_duplicates(docs, block=block).collect()}
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {k: r.fingerprint % (1 << 64) for k, r in found.items()} == prints
    assert {k: r.component_id for k, r in found.items()} == groups_of(prints)


def test_one_of_each_group(spark, odd_docs, no_docs):
    assert fingerprint("  ") == 0
    kept = one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted((r.doc_id, r.text) for r in kept.collect() if r.doc_id is not None)
    assert [i for i, _ in ids] == [0, 3, 4, 5, 7, 8]
    assert [r.text for r in kept.collect() if r.doc_id is None] == ["no id"]
    assert one_of_each(no_docs).count() == 0


def test_different_texts_of_one_key_all_stay(spark):
    texts = ["the first of three texts", "something else entirely here", "and nothing like the others"]
    rows = [(k, f"{t} {k}") for k in (None, 1) for t in texts] + [(None, "words OF a copy"), (2, "words of a copy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, one_of_each(docs).collect())) == sorted(str(r) for r in docs.collect() if r.text != "words OF a copy")


def test_long_chain_is_one_component(spark):
    ids = list(range(200))
    random.Random(2).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [(500, 501), (7, 7)], "a long, b long")
    labels = {r.node: r.component for r in component_labels(edges).collect()}
    assert labels == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_bucket_rows_are_never_broadcast(spark):
    prints = spark.createDataFrame([(0,), (1,), (-1,)], "print long")
    found = shared_buckets(prints, 4)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    masks = covering_masks(4)
    assert sorted(map(tuple, found.select("print", "table", "n").collect())) == [
        (p, t, 2) for p in (0, 1) for t, mask in enumerate(masks) if not mask & 1
    ]

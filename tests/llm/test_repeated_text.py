"""Repeated strings against a brute-force search over all substrings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from billguard.llm.repeated_text import (
    GRAM, _Hashes, merged_intervals, repeat_digest, shared_blocks, whole_blocks, whole_names, without_repeats,
)

LENGTH = 100


def brute_force(texts, length=LENGTH):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    gone = []
    for d in data:
        flags = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                flags[i : i + length] = [True] * length
        gone.append(flags)
    return data, gone


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    passage, other = prose(rng, 60), prose(rng, 25)
    out = [prose(rng, rng.randint(1, 150)) for _ in range(25)]
    out += [prose(rng, 30) + passage + prose(rng, 30) for _ in range(12)]  # one passage in many texts
    out += [prose(rng, 3) + passage[k : k + 99 + k] for k in range(0, 60, 7)]  # parts of it, some a byte too short
    out += [out[3]] * 4 + [other + " " + other, "ab" * 300, "x" * 99, "y" * 100, "y" * 101, "", None]
    near = prose(rng, 120).split(" ")
    out += [" ".join(near[:i] + ["changed"] + near[i + 1 :]) for i in range(0, 120, 11)]
    return out


@pytest.mark.parametrize("how", [{}, {"crowd": 5}, {"crowd": 1}])  # names of more segments are split, not merged
def test_spans_match_brute_force(spark, texts, how):
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string, row int")
    found = {r["doc_id"]: r for r in without_repeats(docs.repartition(5), length=LENGTH, **how).collect()}
    assert len(found) == len(texts)
    for i, (data, gone) in enumerate(zip(*brute_force(texts))):
        assert bytes(found[i]["kept"]) == bytes(b for b, g in zip(data, gone) if not g), i
        assert found[i]["n_bytes"] == len(data)
        assert sum(s["end"] - s["start"] for s in found[i]["spans"]) == sum(gone)


def test_repeated_rows_are_copies_of_each_other(spark):
    text = prose(random.Random(1), 50)
    docs = spark.createDataFrame([(1, text), (1, text), (None, "short")], "doc_id long, text string")
    rows = repeat_digest(without_repeats(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"], r["n_spans"]) for r in rows) == [
        (0, 0, 0), (1, len(text.encode()), 1), (1, len(text.encode()), 1)
    ]


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blocks_part_the_surroundings_of_a_common_string():
    rng = random.Random(4)
    common = bytes(rng.choices(range(97, 123), k=GRAM))
    texts = [bytes(rng.choices(b"abc", k=120)) + common + bytes(rng.choices(b"abc", k=120)) for _ in range(50)]
    name = _Hashes(np.frombuffer(common, dtype=np.uint8)).all(GRAM)
    owner, spans, shared = shared_blocks(texts, np.repeat(name, 50), [np.empty(0, dtype=np.int64)] * 50, 200, 11)
    assert len(set(shared.tolist())) == len(shared) == 50 * 11
    assert ((spans & 1023) + 1).sum() == 50 * 121


def test_one_of_equal_blocks_stands_for_all():
    rng = random.Random(6)
    passage = bytes(rng.choices(b"abc", k=320))
    texts = [passage] * 40
    name = np.repeat(_Hashes(np.frombuffer(passage[120 : 120 + GRAM], dtype=np.uint8)).all(GRAM), 40)
    none = [np.empty(0, dtype=np.int64)] * 40
    owner, spans, _ = shared_blocks(texts, name, none, 200, 11)
    whole = whole_blocks(texts, owner, spans, 200)
    assert len(whole) == 40 * 11 and len(set(whole.tolist())) == 11
    first = [spans[(owner == i) & (i == 0)] for i in range(40)]
    owner, spans, _ = shared_blocks(texts, name, none, 200, 1, first)
    assert set(owner.tolist()) == {0} and len(spans) == 121


def test_merging_shards_equals_one_order():
    rng = random.Random(2)
    shared = bytes(rng.choices(b"abc", k=400))
    texts = [bytes(rng.choices(b"abc", k=rng.randint(100, 300))) for _ in range(20)]
    texts += [shared[i : i + 260] for i in range(0, 140, 20)] + [b"ab" * 100]
    seen = Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for shard in (1, 700, 1 << 20):
        for t, flags in zip(texts, merged_intervals(texts, LENGTH, shard)):
            assert np.array_equal(flags, [seen[t[i : i + LENGTH]] > 1 for i in range(len(t) - LENGTH + 1)])


def test_no_merge_gets_more_than_its_limit():
    rng = np.random.default_rng(2)
    names = np.sort(np.r_[rng.integers(0, 300, 3000), np.full(400, 150)])
    rows = pd.DataFrame({"name": names, "data": [b"x" * int(k) for k in rng.integers(1, 50, len(names))], "at": range(len(names))})
    for size in (7, 1000, 5000):
        frames = list(whole_names((rows.iloc[i : i + size] for i in range(0, len(rows), size)), 2000))
        assert pd.concat(frames)["at"].tolist() == rows["at"].tolist()
        assert sum(f["name"].nunique() for f in frames) == rows["name"].nunique()
        assert all(f["data"].str.len().sum() <= 2000 or f["name"].nunique() == 1 for f in frames)
        assert len(frames) < 80
    assert list(whole_names([], 10)) == []

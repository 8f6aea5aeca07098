"""Containment search against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from billguard.llm.decontamination import contained_items, without_items


def shingles(text):
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_matches_all_pairs(spark, odd_docs):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice("abcdefghij") * rng.randint(1, 4) for _ in range(n))
    items = [prose(rng.randint(3, 60)) for _ in range(30)] + [None, "", "Short one."]
    docs = [prose(200) for _ in range(20)]
    for k in range(60):
        words = rng.choice(items[:30]).split()
        for _ in range(rng.randint(0, 3)):  # some stay above the bound, some fall below
            words[rng.randrange(len(words))] = "edited"
        docs.append(f"{prose(rng.randint(0, 900))} {', '.join(words).title()}! {prose(20)}")
    d = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    b = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    wanted = {
        (i, j): len(q & s) / len(q) for i, s in enumerate(map(shingles, docs)) for j, q in enumerate(map(shingles, items))
        if q and len(q & s) >= 0.8 * len(q) - 1e-9
    }
    found = {(r.doc_id, r.item_id): r.containment for r in contained_items(d, b).collect()}
    assert found == wanted and wanted
    clean = {r.doc_id for r in without_items(d, b).collect()}
    assert clean == set(range(len(docs))) - {i for i, _ in wanted}
    assert without_items(odd_docs, b).count() == odd_docs.count()


def test_empty_tables(spark, odd_docs, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert contained_items(odd_docs, items).count() == 0
    assert contained_items(no_docs, odd_docs.selectExpr("doc_id as item_id", "text")).count() == 0
    assert without_items(odd_docs, items).columns == odd_docs.columns


def test_clean_rows_stay_beside_leaking_rows_of_their_key(spark):
    text = "a passage of nine words that is a test"
    rows = [(None, text), (None, "clean"), (None, None), (1, text), (1, "clean too"), (1, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = without_items(docs, spark.createDataFrame([(5, text)], "item_id long, text string")).collect()
    assert sorted(map(str, left)) == sorted(map(str, docs.where("text is null or text like 'clean%'").collect()))


def test_repeated_and_null_keys(spark):
    text = "a passage of nine words that is a test"
    docs = spark.createDataFrame([(1, text), (1, text), (1, "clean"), (None, text)], "doc_id long, text string")
    items = spark.createDataFrame([(5, text), (5, text)], "item_id long, text string")
    rows = contained_items(docs, items).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.containment) for r in rows) == [(0, 5, 1.0), (1, 5, 1.0)]

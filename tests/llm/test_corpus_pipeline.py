"""The stages in order, on small hand-made documents and on odd rows."""

from __future__ import annotations

import os

import corpus_pipeline


def prose(start, n=90):
    return " ".join(f"w{start}x{i * i % 101}" for i in range(n))


def test_each_decision_takes_effect(spark, scratch):
    leak = "a benchmark question of some words that nobody should train on at all"
    texts = {i: prose(i) for i in range(40)}
    texts |= {50: prose(3), 51: "too short", 52: f"{prose(77)} {leak} {prose(78)}"}
    rows = [(i, t, "en", f"s{i % 4}", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        os.path.join(scratch, "documents.parquet")
    )
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, scratch))
        assert docs.columns == columns, name
        left.append({r.doc_id for r in docs.collect()})
    assert left[0] == set(texts) - {51}
    assert left[1] == left[0] - {50}
    assert left[2] == left[1] - {52}
    assert left[3] <= left[2]
    placed = corpus_pipeline.run(spark, scratch)
    assert placed.count() == docs.count() and {r.doc_id for r in placed.collect()} == left[3]


def test_odd_rows_pass_every_stage(spark, scratch, odd_docs, no_docs):
    spark.createDataFrame([(1, None), (None, "x")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for docs in (odd_docs, no_docs):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, scratch).collect()

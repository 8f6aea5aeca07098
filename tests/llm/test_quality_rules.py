"""Rule measurements against plain Python, and policies over the stored bits."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from billguard.llm.quality_rules import BITS, STANDARD, Policy, ablation, keep_good, rule_ledger


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = set()
    for i, w in enumerate(zip(words, words[1:], words[2:])):
        if windows[w] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)
    )


def ledger(docs):
    return docs.select("doc_id", "text", rule_ledger(docs["text"]).alias("m")).select("doc_id", "text", "m.*")


def test_measurements_match_plain_python(spark, odd_docs):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("a b c dd é #x <>").replace(" ", "") or "\n" for _ in range(rng.randint(0, 90))) for _ in range(60)]
    texts += ["\n".join(rng.choice(["one line", "two  lines", " ", "", "#|# x"]) for _ in range(20)) for _ in range(20)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in ledger(rows).collect() + ledger(odd_docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(r.text), r.text[:80]
        n_words, *_, repeated = measured(r.text)
        assert r.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)


@pytest.fixture()
def judged(spark):
    clean = " ".join(f"plain{i}" for i in range(80))
    texts = {
        1: clean,
        2: clean.upper(),
        3: " | ".join(clean.split()),
        4: "too short",
        5: "\n".join(["the same line"] * 9 + [clean]),
        6: "again and again " * 60,
    }
    return spark.createDataFrame(list(texts.items()), "doc_id long, text string")


def test_standard_policy(judged):
    assert {r.doc_id for r in keep_good(judged).collect()} == {1}
    assert keep_good(judged).columns == judged.columns


def test_policies_and_ablation_use_stored_bits(judged):
    rows = ledger(judged)
    bits = {r.doc_id: r.failed_rules for r in rows.collect()}
    assert bits[1] == 0 and bits[2] == BITS["shouting"] and bits[3] == BITS["symbols"]
    loose = Policy("loose", ("too_short", "symbols"))
    cost = {(r.policy, r.rule): (r.n_failed, r.n_only_this) for r in ablation(rows, (STANDARD, loose)).collect()}
    assert cost["loose", "symbols"] == (1, 1) and cost[STANDARD.version, "shouting"] == (1, 1)
    assert len(cost) == len(STANDARD.rules) + 2


def test_empty_table(no_docs):
    assert keep_good(no_docs).count() == 0

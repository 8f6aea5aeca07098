"""Quality rules with a bit ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one failure bit per rule, so a policy (a named, versioned set of rules) is
applied, compared or changed later by masking bits, without reading texts again.
All of it is one column expression: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billguard.llm.words import let, shingle_hashes, words

#: Rules by bit: what a document fails on, given its measurements.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "duplicate_lines": lambda m: 2 * m.n_dup_lines > m.n_lines,
    "shouting": lambda m: 10 * m.n_upper > 4 * m.word_chars,
    "word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
}
BITS = {name: 1 << i for i, name in enumerate(RULES)}
BASE = ("too_short", "repeated_words")


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(BITS[r] for r in self.rules)


STANDARD = Policy("2025-1", tuple(RULES))


def _repeated_words(word_array: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text.

    Window hashes are sorted together with their positions, so equal windows become
    neighbours.
    """
    def repeated(k):
        def same(x, y):
            return F.coalesce(x.hash == y.hash, F.lit(False))

        found = F.filter(k, lambda x, i: ((i > 0) & same(x, F.get(k, i - 1))) | same(x, F.get(k, i + 1)))
        return F.transform(found, lambda x: x.at)

    def covered(p):
        steps = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    windows = F.transform(shingle_hashes(word_array, 3), lambda x, i: F.struct(x.alias("hash"), i.alias("at")))
    return let(F.sort_array(let(F.sort_array(windows), repeated)), covered)


def _measurements(text: Column) -> Column:
    def without(pattern):
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def of_words(w):
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            without(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
            without(r"\p{Lu}+").cast("long").alias("n_upper"),
            let(
                F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
                lambda lines: F.struct(
                    F.size(lines).cast("long").alias("n"),
                    (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("dup"),
                ),
            ).alias("lines"),
            _repeated_words(w).alias("n_repeat_words"),
        )

    return let(
        let(words(text), of_words),
        lambda m: F.struct(
            m.n_words.alias("n_words"), m.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
            m.n_upper.alias("n_upper"), m.lines.n.alias("n_lines"), m.lines.dup.alias("n_dup_lines"),
            m.n_repeat_words.alias("n_repeat_words"),
        ),
    )


def rule_ledger(text: Column, policy: Policy = STANDARD) -> Column:
    """Measurements, failure bits and verdict of one text, as one struct column.

    Fields: the measurements (long), ``failed_rules`` (bit mask over
    :data:`BITS`), ``base_failed`` and ``kept``. A null text counts as empty and
    fails ``too_short``; the length of a text has no bound.
    """
    base = sum(BITS[r] for r in BASE)

    def judged(m):
        bits = sum((F.when(rule(m), BITS[name]).otherwise(0) for name, rule in RULES.items()), F.lit(0)).cast("long")
        fields = ("n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words")
        return let(
            bits,
            lambda b: F.struct(
                *[m[f].alias(f) for f in fields],
                b.alias("failed_rules"),
                (b.bitwiseAND(base) != 0).alias("base_failed"),
                (b.bitwiseAND(policy.mask | base) == 0).alias("kept"),
            ),
        )

    return let(F.coalesce(text, F.lit("")), lambda t: let(_measurements(t), judged))


def keep_good(docs: DataFrame, text: str = "text", policy: Policy = STANDARD) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their columns unchanged."""
    return docs.where(rule_ledger(docs[text], policy).kept)


def ablation(ledger: DataFrame, policies: tuple[Policy, ...] = (STANDARD,), bits: str = "failed_rules") -> DataFrame:
    """What each rule of each policy costs: documents that fail it, and those that only it rejects.

    Works on the failure bits alone: documents are first counted per bit
    pattern, of which there are at most two to the number of rules.
    """
    patterns = ledger.groupBy(F.col(bits).alias("_bits")).agg(F.count(F.lit(1)).alias("_n"))
    checks = [
        F.struct(F.lit(p.version).alias("policy"), F.lit(r).alias("rule"), F.lit(BITS[r]).alias("bit"), F.lit(p.mask).alias("mask"))
        for p in policies for r in p.rules
    ]
    each = patterns.select("_bits", "_n", F.explode(F.array(*checks)).alias("c"))
    failed = F.col("_bits").bitwiseAND(F.col("c.bit")) != 0
    alone = F.col("_bits").bitwiseAND(F.col("c.mask")) == F.col("c.bit")
    return each.groupBy("c.policy", "c.rule").agg(
        F.sum(F.when(failed, F.col("_n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(alone, F.col("_n")).otherwise(0)).alias("n_only_this"),
    )

"""Ranked lexical search over a whole corpus with Block-Max MaxScore.

Tasks turn the documents they read into index shards. A shard holds one posting list
a term, packed in blocks of 128 documents; each block also tells its largest term
count and its shortest document, from which follows the most it can add to a score.

A query meets every shard. Its lists are ordered by the most they can add anywhere in
the shard. Those that together can't lift a document into the best ``k`` are
non-essential: candidates come from the other lists only, and the non-essential ones
are consulted just for candidates still in reach. A candidate that the bound of its
block leaves out of reach is dropped before that block is unpacked. The best of all
shards are merged by Spark.

Scores are whole numbers. With N documents that have terms, L terms in all, n terms in
a document, and a term that df documents hold, tf times in this one:

    weight = floor(1000 * ln((2 N + 2) / (2 df + 1)))
    size = 50 + (50 n N) div L
    score = sum of weight * ((10^9 tf) div (1000 tf + 20 size)) over the query's terms
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from billguard.llm.storage import BROADCAST_BYTES, stored
from billguard.operators.joins import path_bytes
from billguard.session import ship_package

#: Runs of letters, digits and non-ASCII characters, in UTF-8.
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BLOCK = 128
#: A shard ends after this many documents or postings.
SHARD_DOCS, SHARD_POSTINGS = 1 << 15, 1 << 21
#: Documents of a shard scored together, and queries that meet a shard together.
_SPAN, _QUERIES = 1 << 12, 256
_HEAD = np.dtype([("first", "<i4"), ("last", "<i4"), ("most", "<i8"), ("shortest", "<i8"), ("at", "<i4"), ("gap", "u1"), ("count", "u1")])


def terms_of(text: str | None) -> list[bytes]:
    """Terms of a text in order, with only A-Z lower-cased."""
    return _TERM.findall((text or "").encode("utf-8", "surrogatepass").lower())


def pack_list(docs: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> tuple[bytes, bytes]:
    """Block heads and packed blocks of one posting list; ``docs`` ascend."""
    heads, body, at = np.zeros(-(-len(docs) // BLOCK), dtype=_HEAD), [], 0
    for i in range(len(heads)):
        d, c = docs[i * BLOCK : (i + 1) * BLOCK], counts[i * BLOCK : (i + 1) * BLOCK]
        gaps = np.diff(d, prepend=d[:1])
        kinds = [np.min_scalar_type(int(x.max())) for x in (gaps, c)]
        heads[i] = (d[0], d[-1], c.max(), lengths[d].min(), at, *(k.itemsize for k in kinds))
        body += [gaps.astype(kinds[0]).tobytes(), c.astype(kinds[1]).tobytes()]
        at += len(d) * sum(k.itemsize for k in kinds)
    return heads.tobytes(), b"".join(body)


class PostingList:
    """A posting list whose blocks are unpacked when they are first needed."""

    def __init__(self, heads: bytes, body: bytes, size: int, weight: int, norms: np.ndarray, norm_of):
        self.heads, self.body, self.weight, self.norms = np.frombuffer(heads, dtype=_HEAD), body, weight, norms
        self.first, self.last = self.heads["first"], self.heads["last"]
        self.tops = self._scores(self.heads["most"], norm_of(self.heads["shortest"]))
        self.top = int(self.tops.max())
        self.packed = np.ones(len(self.heads), dtype=bool)
        # A packed block stands as its first document, so the list is always sorted.
        self.docs = np.repeat(self.first, BLOCK)[:size]
        self.scores = np.zeros(size, dtype=np.int64)

    def _scores(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return self.weight * ((10**9 * counts) // (1000 * counts + 20 * norms))

    def unpack(self, blocks: np.ndarray) -> None:
        for i in blocks[self.packed[blocks]].tolist():
            span = slice(i * BLOCK, min((i + 1) * BLOCK, len(self.docs)))
            n, head = span.stop - span.start, self.heads[i]
            gaps = np.frombuffer(self.body, dtype=f"u{head['gap']}", count=n, offset=head["at"])
            counts = np.frombuffer(self.body, dtype=f"u{head['count']}", count=n, offset=head["at"] + gaps.nbytes)
            self.docs[span] = head["first"] + np.cumsum(gaps, dtype=np.int64)
            self.scores[span] = self._scores(counts.astype(np.int64), self.norms[self.docs[span]])
            self.packed[i] = False

    def between(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents from ``start`` to before ``stop``, and their scores."""
        a, b = np.searchsorted(self.last, start), np.searchsorted(self.first, stop)
        self.unpack(np.arange(a, b))
        docs = self.docs[a * BLOCK : b * BLOCK]
        i, j = np.searchsorted(docs, (start, stop)) + a * BLOCK
        return self.docs[i:j], self.scores[i:j]


def best_documents(lists: list[PostingList], n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents of a shard with the highest sums over ``lists``, best first; equal ones in order."""
    lists = sorted(lists, key=lambda x: x.top)
    reach = np.cumsum([x.top for x in lists], dtype=np.int64)
    best, scores, least = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 1
    for start in range(0, n_docs, _SPAN):
        essential = int(np.searchsorted(reach, least))
        if essential == len(lists):
            break
        sums = np.zeros(min(_SPAN, n_docs - start), dtype=np.int64)
        for x in lists[essential:]:
            docs, parts = x.between(start, start + _SPAN)
            sums[docs - start] += parts
        found = np.flatnonzero(sums)
        sums, found = sums[found], found + start
        for i in range(essential - 1, -1, -1):
            near = sums + reach[i] >= least
            found, sums = found[near], sums[near]
            if not len(found):
                break
            x = lists[i]
            block = np.minimum(np.searchsorted(x.last, found), len(x.last) - 1)
            inside = (x.first[block] <= found) & (found <= x.last[block])
            near = sums + np.where(inside, x.tops[block], 0) + (reach[i - 1] if i else 0) >= least
            found, sums, block, inside = found[near], sums[near], block[near], inside[near]
            x.unpack(np.unique(block[inside]))
            at = np.minimum(np.searchsorted(x.docs, found), len(x.docs) - 1)
            hit = inside & (x.docs[at] == found)
            sums[hit] += x.scores[at[hit]]
        best, scores = np.r_[best, found[sums >= least]], np.r_[scores, sums[sums >= least]]
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        if len(best) == k:
            # Documents come in the order that settles ties, so a later one must score more.
            least = int(scores[-1]) + 1
    return best, scores


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", only: set[bytes] | None = None) -> DataFrame:
    """Index shards of a corpus, stored; a shard is one row.

    Every row is indexed with its whole text; null texts and those without terms count
    for nothing. ``only`` limits the posting lists, not the statistics, to some terms.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = docs.schema[key].dataType.simpleString()
    wanted = None if only is None else spark.sparkContext.broadcast(only)

    def shard(keys: list, lengths: array, names: list[bytes], owners: array, terms: array, counts: array) -> pd.DataFrame:
        # Documents are numbered in the order of their keys, which settles ties; null comes last.
        order = sorted(range(len(keys)), key=lambda i: (keys[i] is None, keys[i]))
        number = np.empty(len(keys), dtype=np.int32)
        number[order] = np.arange(len(keys))
        sizes = np.array(lengths, dtype=np.int64)[order]
        owner, term, count = number[np.array(owners, dtype=np.int64)], np.array(terms, dtype=np.int64), np.array(counts, dtype=np.int64)
        order_ = np.lexsort((owner, term))
        owner, term, count = owner[order_], term[order_], count[order_]
        edges = np.r_[np.flatnonzero(np.diff(term, prepend=-1)), len(term)]
        lists = [pack_list(owner[a:b], count[a:b], sizes) for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({
            "keys": [[keys[i] for i in order]], "lengths": [sizes.tobytes()], "n_docs": [int((sizes > 0).sum())], "n_terms": [int(sizes.sum())],
            "lists": [[
                {"term": names[term[a]], "size": int(b - a), "heads": heads, "body": body}
                for a, b, (heads, body) in zip(edges, edges[1:], lists)
            ]],
        })

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limit = None if wanted is None else wanted.value

        def new():
            return [], array("q"), array("i"), array("i"), array("q"), {}

        keys, lengths, owners, terms, counts, numbers = new()
        for b in batches:
            for k, t in zip(b["_key"].astype(object).where(b["_key"].notna(), None), b["_text"]):
                found = terms_of(t)
                held = Counter(found)
                if limit is not None:
                    held = {x: held[x] for x in held.keys() & limit}
                owners.extend([len(keys)] * len(held))
                terms.extend([numbers.setdefault(x, len(numbers)) for x in held])
                counts.extend(held.values())
                keys.append(k)
                lengths.append(len(found))
                if len(keys) >= SHARD_DOCS or len(owners) >= SHARD_POSTINGS:
                    yield shard(keys, lengths, list(numbers), owners, terms, counts)
                    keys, lengths, owners, terms, counts, numbers = new()
        if keys:
            yield shard(keys, lengths, list(numbers), owners, terms, counts)

    return stored(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInPandas(
        index,
        f"keys array<{kind}>, lengths binary, n_docs long, n_terms long, "
        "lists array<struct<term:binary,size:int,heads:binary,body:binary>>",
    ))


def _query_terms(queries: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame]:
    """Numbered queries, and their terms once each. Repeated rows are one query."""
    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for query, t in zip(b["_query"], b["_text"]):
                found = sorted(set(terms_of(t)))
                yield pd.DataFrame({"_query": [query] * len(found), "term": found})

    numbered = stored(
        queries.select(F.col(key).alias("_id"), F.col(text).alias("_text")).distinct().withColumn("_query", F.monotonically_increasing_id())
    )
    return numbered.select("_id", "_query"), stored(
        numbered.select("_query", "_text").mapInPandas(split, "_query long, term binary")
    )


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
    query_key: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    Returns ``query_key``, ``rank`` (from 1), ``key`` and ``score``. Equal scores go by
    ascending key, null last. Repeated documents are ranked each; repeated queries
    are one. Queries without terms, and those that nothing matches, have no rows.
    """
    spark = docs.sparkSession
    names, terms = _query_terms(queries, query_key, query_text)
    # A vocabulary of proven size goes to the tasks; beyond it all terms are indexed.
    size = sum(path_bytes(spark, f) for f in terms.inputFiles())
    only = {bytes(r[0]) for r in terms.select("term").distinct().collect()} if size <= BROADCAST_BYTES else None
    index = build_index(docs, key, text, only)
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()

    held = index.select(F.explode("lists").alias("l")).groupBy("l.term").agg(F.sum("l.size").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    blocks = F.lit(-(-names.count() // _QUERIES) or 1)
    asked = stored(
        terms.join(held, "term").groupBy("_query").agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("terms"))
        .groupBy(F.pmod(F.xxhash64("_query"), blocks)).agg(F.collect_list(F.struct("_query", "terms")).alias("queries"))
        .select("queries")
    )

    def norm_of(lengths: np.ndarray) -> np.ndarray:
        return 50 + (50 * lengths * n_docs) // max(n_terms, 1)

    def meet(row: Row) -> Iterator[tuple]:
        norms, packed, opened = norm_of(np.frombuffer(row.lengths, dtype=np.int64)), {bytes(x.term): x for x in row.lists}, {}
        for query in row.queries:
            lists = []
            for t in query.terms:
                name = bytes(t.term)
                if name in packed and name not in opened:
                    x = packed[name]
                    opened[name] = PostingList(x.heads, x.body, x.size, t.weight, norms, norm_of)
                if name in opened:
                    lists.append(opened[name])
            for number, score in zip(*best_documents(lists, len(row["keys"]), k)):
                yield query["_query"], row["keys"][number], int(score)

    # Every query meets every shard, a block of queries at a time. Rows are handed over
    # few at a time, as a shard is a large one.
    met = index.select("keys", "lengths", "lists").join(asked)
    kind = docs.schema[key].dataType.simpleString()
    heaps = spark.createDataFrame(met.rdd.flatMap(meet), f"_query long, _key {kind}, score long", verifySchema=False)
    order = Window.partitionBy("_query").orderBy(F.desc("score"), F.asc_nulls_last("_key"))
    ranked = heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(names, "_query").select(F.col("_id").alias(query_key), "rank", F.col("_key").alias(key), "score")

"""Byte-level BPE encoding and decoding of whole corpora.

A tokenizer splits a text into pre-tokens and merges byte pairs within each. Where
a pre-token starts depends on the text before it, so a long text can't be cut just
anywhere. It is cut into overlapping chunks, and tasks pre-tokenise the chunks in
parallel, each as if the text began there. Once two neighbouring chunks agree on a
boundary in their overlap they agree from there on, as matching looks only forward.
The text is stitched at the first such boundary, and the pieces between are encoded
independently. Texts of one chunk need no stitching. A text in which neighbours
never agree, such as one letter a million times, is encoded as one piece.

Token ids travel as little-endian unsigned 32-bit integers in one binary value.
Decoding concatenates the raw bytes of the ids; a character may span two tokens.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billguard.llm.storage import stored
from billguard.session import ship_package

#: Splits text into words with their leading space, numbers, punctuation and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK, OVERLAP = 1 << 16, 1 << 10
#: White space of this length exhausts the stack of the tokenizer's matcher and is encoded apart.
_LONG_SPACE = regex.compile(r"\s{65536,}")
#: Texts encoded before their ids are handed over.
_ROWS = 256


class Codec:
    """A tokenizer given by the content of its rank file and its split pattern."""

    def __init__(self, ranks: bytes, pattern: str):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=table, special_tokens={})
        self._bytes = {rank: token for token, rank in table.items()}

    def encode(self, text: str) -> bytes:
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # The last character of white space belongs to what follows, if anything does.
            end = run.end() - (run.end() < len(text))
            ids += self._encoding.encode_ordinary(text[at : run.start()])
            ids += self._encoding._encode_single_piece(text[run.start() : end])
            at = end
        ids += self._encoding.encode_ordinary(text[at:])
        return np.array(ids, dtype="<u4").tobytes()

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> Codec:
    """One tokenizer a worker process, however many tasks it runs."""
    return Codec(ranks, pattern)


def boundaries(text: str, pattern: str) -> list[int]:
    """Starts of pre-tokens at which a text may be cut: a piece must not end in white space."""
    starts = (m.start() for m in regex.finditer(pattern, text))
    return [s for s in starts if s and not text[s - 1].isspace()]


def _read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(
    docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text",
    pattern: str = SPLIT_PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP,
) -> DataFrame:
    """Token ids of every text, without special tokens.

    Returns one row per input row: ``key``, ``n_tokens`` and ``ids``. Null and empty
    texts have no tokens. ``ranks_path`` names a rank file (a base64 token and its rank
    a line) on the machine that plans the job; its content is sent to the executors.
    Texts of more than ``chunk`` characters are encoded by several tasks. ``pattern``
    must not look behind.
    """
    if not 0 < overlap <= chunk:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(_read_bytes(ranks_path))
    kind = docs.schema[key].dataType.simpleString()

    def encoder(*names: str):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            codec = _codec(ranks.value, pattern)
            for b in batches:
                for at in range(0, len(b), _ROWS):
                    rows = b.iloc[at : at + _ROWS]
                    yield pd.DataFrame({n: rows[n] for n in names} | {"ids": [codec.encode(t) for t in rows["_text"]]})

        return run

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for name, body in zip(b["_name"], b["_text"]):
                starts = range(0, len(body), chunk)
                yield pd.DataFrame({
                    "_name": name, "part": range(len(starts)), "_text": [body[s : s + chunk + overlap] for s in starts],
                })

    def edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            heads, tails = [], []
            for body in b["_text"]:
                found = boundaries(body, pattern)
                heads.append([s for s in found if s < overlap])
                tails.append([s - chunk for s in found if s >= chunk])
            yield pd.DataFrame({"_name": b["_name"], "part": b["part"], "head": heads, "tail": tails})

    bodies = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    short = bodies.where(F.length("_text") <= chunk)
    # Copies of a long text are encoded once.
    long = bodies.where(F.length("_text") > chunk).withColumn("_name", F.sha2("_text", 256))
    chunks = stored(
        long.select("_name", "_text").dropDuplicates(["_name"])
        .mapInPandas(cut, "_name string, part int, _text string").repartition("_name", "part")
    )
    in_order, whole_text = Window.partitionBy("_name").orderBy("part"), Window.partitionBy("_name")
    stitched = (
        chunks.mapInPandas(edges, "_name string, part int, head array<int>, tail array<int>")
        .withColumn("start", F.when(F.col("part") == 0, 0).otherwise(
            F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))))
        .select(
            "_name", "part", "start", (F.lead("start").over(in_order) + chunk).alias("end"),
            F.max(F.col("start").isNull()).over(whole_text).alias("apart"),
        )
    )
    stitched = stored(stitched)
    length = F.coalesce(F.col("end"), F.length("_text")) - F.col("start")
    pieces = chunks.join(stitched.where("not apart"), ["_name", "part"]).select(
        "_name", "part", F.substr("_text", F.col("start") + 1, length).alias("_text")
    )
    joined = (
        pieces.mapInPandas(encoder("_name", "part"), "_name string, part int, ids binary")
        .groupBy("_name").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("p"))
        .select("_name", F.unhex(F.array_join(F.transform("p", lambda x: F.hex(x["ids"])), "")).alias("ids"))
    )
    apart = stitched.where("apart").select("_name").distinct()
    unstitched = long.join(apart, "_name", "left_semi").select("_key", "_text")
    ids = short.unionByName(unstitched).mapInPandas(encoder("_key"), f"_key {kind}, ids binary").unionByName(
        long.select("_key", "_name").join(joined, "_name").select("_key", "ids")
    )
    return ids.select(F.col("_key").alias(key), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def decode(tokens: DataFrame, ranks_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Adds the raw bytes that each row's ``ids`` stand for, as the column ``into``."""
    spark = tokens.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(_read_bytes(ranks_path))
    kept = [c for c in tokens.columns if c != into]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(ranks.value, SPLIT_PATTERN)
        for b in batches:
            for at in range(0, len(b), _ROWS):
                rows = b.iloc[at : at + _ROWS]
                yield rows.assign(**{into: [codec.decode(x or b"") for x in rows[ids]]})

    fields = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in kept)
    return tokens.select(*kept).mapInPandas(run, f"{fields}, `{into}` binary")


def token_digest(decoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Number of tokens with checksums of the ids and of the decoded bytes."""
    return decoded.select(
        key, "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )

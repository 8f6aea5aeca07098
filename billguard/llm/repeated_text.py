"""Exact removal of long repeated strings across a corpus.

A byte goes if it lies in a string of ``length`` bytes that starts anywhere else
too. The search has two parts.

*Meeting places.* Each window of ``length`` bytes is named by the smallest hash of
its 80-byte strings, so equal windows meet under one name wherever they stand.
Consecutive windows of one name form a segment. Segments whose name is unique
repeat nowhere; if all segments of a name are equal, all of their windows repeat.
Only names with differing segments, which stand at the edges of repeats, need
the text.

*Splitting crowded names.* A common passage gives one name to differing segments of
very many texts. Their windows are divided by how far they start before the string
that names them: equal windows agree in that distance, and so in the bytes that all
windows of a block of distances share. Blocks whose shared bytes stand once repeat
nowhere. Blocks that are equal as a whole repeat in full, so one of them stands for
all when the rest is compared window by window. Hashes are only counted, so no task
gathers a name.

*Merging suffix orders.* All other segments that meet are indexed in shards of bounded size,
each with its own Burrows-Wheeler transform over symbols of 50 bytes. The shards'
transforms are merged by refining their interleave: one pass moves every entry
to the bucket of its preceding symbol, after which suffixes are in order of one
symbol more, without sorting suffixes again. The pass in which two neighbours
part gives their common prefix; neighbours still together after ``length`` bytes
form the repeated intervals.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.llm.storage import stored
from billguard.session import ship_package

GRAM, SYMBOL = 80, 50
#: Bytes of a text hashed at once, and of segments merged at once.
_PART, _BATCH, _SHARD = 1 << 19, 1 << 20, 1 << 18
#: A name with differing segments is split, not merged, if it has more segments than this.
_CROWD = 4096
#: Segments of crowded names cut at once.
_ROWS = 2048
#: A run of window starts is one integer: the first start, then in these bits how many follow.
_SPAN_BITS = 10
_BASE = 0x9E3779B97F4A7C15


class _Hashes:
    """64-bit hashes of substrings, from one running sum over the bytes."""

    _powers = np.ones(1, dtype=np.uint64)
    _inverse = np.ones(1, dtype=np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(_Hashes._powers) < n + 1:
            size = 1 << n.bit_length()
            _Hashes._powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, _BASE, dtype=np.uint64)])
            _Hashes._inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, pow(_BASE, -1, 1 << 64), dtype=np.uint64)])
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._powers[:n], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        h = (self.sums[end] - self.sums[start]) * self._inverse[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))

    def all(self, width: int) -> np.ndarray:
        n = len(self.sums) - width
        return self.of(slice(0, n), slice(width, width + n))


def segments(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name, content hash, first and last window start of each segment of a text."""
    found = []
    body = np.frombuffer(data, dtype=np.uint8)
    for at in range(0, len(body) - length + 1, _PART):
        part = body[at : at + _PART + length - 1]
        hashes = _Hashes(part)
        grams = hashes.all(GRAM)
        low = np.uint64((1 << 20) - 1)
        # The position in the low bits makes the leftmost of equal hashes the least.
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
        span, reach = length - GRAM + 1, 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if span > reach:
            least = np.minimum(least[: len(least) - (span - reach)], least[span - reach :])
        anchor = (least & low).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:], len(anchor)] - 1
        found.append((grams[anchor[first]], hashes.of(first, last + length), first + at, last + at))
    if not found:
        empty = np.empty(0, dtype=np.int64)
        return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty
    return tuple(np.concatenate(x) for x in zip(*found))


def _order(values: np.ndarray) -> np.ndarray:
    """Stable order of small non-negative integers."""
    keyed = (values.astype(np.uint64) << np.uint64(32)) | np.arange(len(values), dtype=np.uint64)
    keyed.sort()
    return keyed.astype(np.uint32).view(np.int32)


def merged_intervals(texts: list[bytes], length: int, shard_bytes: int = _SHARD) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes start anywhere else among the texts too."""
    sizes = np.array([len(t) for t in texts])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    n, place = len(data), np.arange(len(data), dtype=np.int32)
    start_of, end_of = (np.repeat(x.astype(np.int32), sizes) for x in (starts, starts + sizes))
    # Symbols that reach beyond their text end it: each is unlike all others.
    whole = place + SYMBOL <= end_of
    symbol = np.empty(n, dtype=np.int32)
    named = np.flatnonzero(whole)
    hashes = _Hashes(data)
    symbol[named] = np.unique(hashes.of(named, named + SYMBOL), return_inverse=True)[1]
    symbol[~whole] = n + np.arange(n - len(named))
    # The symbol before a suffix; before the first one comes the last of the same chain.
    before = place - SYMBOL
    early = before < start_of
    before[early] = (place + (end_of - place - 1) // SYMBOL * SYMBOL)[early]

    cuts = [0]
    for at in np.r_[starts[1:], n]:
        if at - cuts[-1] >= shard_bytes or at == n:
            cuts.append(int(at))
    suffixes, transforms = [], []
    for a, b in zip(cuts, cuts[1:]):
        order = place[a:b]
        for _ in range(-(-int(sizes.max()) // SYMBOL)):
            order = before[order]
            order = order[_order(symbol[order])]
        suffixes.append(order)
        transforms.append(symbol[before[order]])

    shard = np.repeat(np.arange(len(suffixes), dtype=np.int32), np.diff(cuts))
    interval = np.zeros(n, dtype=np.int32)
    for _ in range(length // SYMBOL):
        moved = np.empty(n, dtype=np.int32)
        for s, transform in enumerate(transforms):
            moved[shard == s] = transform
        order = _order(moved)
        shard, moved, interval = shard[order], moved[order], interval[order]
        parts = (moved[1:] != moved[:-1]) | (interval[1:] != interval[:-1])
        interval = np.r_[np.int32(0), np.cumsum(parts, dtype=np.int32)]
    again = np.bincount(interval)[interval] > 1
    repeated = np.empty(n, dtype=bool)
    for s, order in enumerate(suffixes):
        repeated[order] = again[shard == s]
    return [repeated[a : a + max(0, size - length + 1)] for a, size in zip(starts, sizes)]


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    """First and last index of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8))).tolist()
    return [{"first": a, "last": b - 1} for a, b in zip(edges[::2], edges[1::2])]


def _covered(runs: list[np.ndarray], opens: np.ndarray) -> np.ndarray:
    """Which windows lie in the packed ``runs`` of their text; the windows of text ``i`` start at ``opens[i]``."""
    spans = np.concatenate(runs).astype(np.int64)
    first = opens[np.repeat(np.arange(len(runs)), [len(x) for x in runs])] + (spans >> _SPAN_BITS)
    edges = np.zeros(opens[-1] + 1, dtype=np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, first + (spans & ((1 << _SPAN_BITS) - 1)) + 1, -1)
    return np.cumsum(edges[:-1]) > 0


def shared_blocks(
    texts: list[bytes], names: np.ndarray, lone: list[np.ndarray], length: int, step: int, among: list[np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks of ``step`` distances to the naming string: segment, packed run of windows, hash of the bytes they share.

    Equal windows lie in blocks of equal hash. Windows in the runs ``lone`` are left
    out, and so are those outside the runs ``among``, if given.
    """
    sizes = np.array([len(t) for t in texts])
    starts = np.r_[0, np.cumsum(sizes)[:-1]]
    hashes = _Hashes(np.frombuffer(b"".join(texts), dtype=np.uint8))
    grams = hashes.all(GRAM)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(grams)]
    place = np.arange(len(grams)) - starts[owner]
    # The naming string is the leftmost of its kind that lies in all windows of the segment.
    named = np.flatnonzero((grams == names[owner]) & (place >= (sizes - length)[owner]) & (place <= length - GRAM))
    anchor = place[named[np.unique(owner[named], return_index=True)[1]]]

    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    opens = np.r_[0, np.cumsum(counts)]
    window = np.arange(opens[-1]) - opens[owner]
    open_ = ~_covered(lone, opens)
    if among is not None:
        open_ &= _covered(among, opens)
    owner, window = owner[open_], window[open_]

    block = (anchor[owner] - window) // step
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (block[1:] != block[:-1])][: len(owner)])
    owner, block, runs = owner[new], block[new], np.diff(np.r_[new, len(window)])
    begin = starts[owner] + anchor[owner] - block * step
    return owner, (window[new] << _SPAN_BITS) | (runs - 1), hashes.of(begin, begin - step + 1 + length)


def whole_blocks(texts: list[bytes], owner: np.ndarray, spans: np.ndarray, length: int) -> np.ndarray:
    """Hash of all bytes that the windows of each block cover."""
    hashes = _Hashes(np.frombuffer(b"".join(texts), dtype=np.uint8))
    begin = np.r_[0, np.cumsum([len(t) for t in texts])][owner] + (spans >> _SPAN_BITS)
    return hashes.of(begin, begin + (spans & ((1 << _SPAN_BITS) - 1)) + length)


def _split(crowded: DataFrame, length: int) -> DataFrame:
    """Name, content and runs of repeated windows of the segments of crowded names."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[bytes], np.ndarray]]:
        for b in batches:
            for at in range(0, len(b), _ROWS):
                rows = b.iloc[at : at + _ROWS]
                yield rows, rows["data"].tolist(), rows["name"].to_numpy(dtype=np.int64).view(np.uint64)

    def coarse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts, names in pieces(batches):
            all_open = [np.empty(0, dtype=np.int64)] * len(rows)
            owner, spans, shared = shared_blocks(texts, names, all_open, length, isqrt(length - GRAM) + 1)
            yield pd.DataFrame({
                "shared": shared.view(np.int64), "whole": whole_blocks(texts, owner, spans, length).view(np.int64),
                "n": rows["n"].to_numpy()[owner], "segment": rows["segment"].to_numpy()[owner], "span": spans,
            })

    def fine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, texts, names in pieces(batches):
            for among, n in (("single", 1), ("copied", 2)):
                owner, spans, shared = shared_blocks(texts, names, rows["lone"].tolist(), length, 1, rows[among].tolist())
                yield pd.DataFrame({
                    "shared": shared.view(np.int64), "n": n, "segment": rows["segment"].to_numpy()[owner], "span": spans,
                })

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for size, lone in zip(b["size"], b["lone"]):
                again = np.ones(size - length + 1, dtype=bool)
                for span in lone:
                    first = span >> _SPAN_BITS
                    again[first : first + (span & ((1 << _SPAN_BITS) - 1)) + 1] = False
                found.append(_runs(again))
            yield pd.DataFrame({"name": b["name"], "content": b["content"], "runs": found})[[bool(r) for r in found]]

    # Of equal blocks one is kept, with the number of them; shared bytes matter only if they stand once.
    kept = (
        crowded.select("segment", "name", "n", "data")
        .mapInPandas(coarse, "shared long, whole long, n long, segment long, span long")
        .select("n", "segment", "span", F.posexplode(F.array("shared", "whole")).alias("kind", "hash"))
        .groupBy("kind", "hash").agg(F.sum("n").alias("n"), F.min(F.struct("segment", "span")).alias("at"))
        .where("kind = 1 or n = 1")
        .groupBy(F.col("at.segment").alias("_segment")).agg(*[
            F.collect_list(F.when(F.expr(which), F.col("at.span"))).alias(name)
            for name, which in (("lone", "kind = 0"), ("single", "kind = 1 and n = 1"), ("copied", "kind = 1 and n > 1"))
        ])
    )
    none = F.array().cast("array<long>")
    segments_ = stored(
        crowded.join(kept, F.col("segment") == F.col("_segment"), "left").drop("_segment")
        .withColumns({c: F.coalesce(c, none) for c in ("lone", "single", "copied")})
    )
    # A window that is counted once is the only row of its group, so the minima are its own values.
    once = (
        segments_.select("segment", "name", "data", "lone", "single", "copied")
        .mapInPandas(fine, "shared long, n long, segment long, span long")
        .groupBy("shared").agg(F.sum("n").alias("n"), F.min("segment").alias("_segment"), F.min("span").alias("span"))
        .where("n = 1").groupBy("_segment").agg(F.collect_list("span").alias("_more"))
    )
    segments_ = segments_.join(once, F.col("segment") == F.col("_segment"), "left").withColumn(
        "lone", F.concat("lone", F.coalesce("_more", none))
    )
    return segments_.select("name", "content", F.octet_length("data").alias("size"), "lone").mapInPandas(
        runs, "name long, content long, runs array<struct<first:long,last:long>>"
    )


def removed_spans(packed: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Union of the bytes of all windows in the given runs of window starts, as maximal spans."""
    packed = np.sort(packed)
    start = packed >> _SPAN_BITS
    end = np.maximum.accumulate(start + (packed & ((1 << _SPAN_BITS) - 1)) + length)
    opens = np.r_[True, start[1:] > end[:-1]]
    return list(zip(start[opens].tolist(), end[np.r_[opens[1:], True]].tolist()))


def whole_names(batches: Iterable[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    """Rows sorted by name, regrouped in frames of whole names.

    A frame has at most ``limit`` bytes of data, or the rows of one name.
    """
    held = None
    for b in chain(batches, [None]):
        rows = held if b is None else b if held is None else pd.concat([held, b], ignore_index=True)
        if rows is None or not len(rows):
            continue
        ends = np.r_[0, np.cumsum([len(x) for x in rows["data"]])]
        borders = np.flatnonzero(np.diff(rows["name"])) + 1
        if b is None:
            borders = np.r_[borders, len(rows)]
        at = 0
        while len(borders):
            fit = int(np.searchsorted(ends[borders], ends[at] + limit, side="right"))
            if fit == len(borders) and b is not None:
                break  # what follows may still fit in
            cut = borders[max(fit, 1) - 1]
            yield rows.iloc[at:cut]
            at, borders = cut, borders[max(fit, 1) :]
        held = rows.iloc[at:]


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def without_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, crowd: int = _CROWD
) -> DataFrame:
    """What is left of every text once all repeated strings of ``length`` bytes are gone.

    Returns one row per input row: ``key``, ``n_bytes``, ``spans`` (removed byte
    ranges, end exclusive), ``kept`` (the remaining bytes, which may split a
    character). Repeats are judged on the input, all copies of a string go, and
    repeated rows are copies of each other. Null texts are empty. ``length`` must
    be a multiple of 50 from 100 to 1,000. Names of more than ``crowd`` segments are
    split instead of merged, with the same result. Long texts are hashed in parts, so they take a few times their own size.
    """
    if length % SYMBOL or not GRAM < length < 1 << _SPAN_BITS:
        raise ValueError(f"length must be a multiple of {SYMBOL} above {GRAM} and below {1 << _SPAN_BITS}")
    spark = docs.sparkSession
    ship_package(spark)
    bodies = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text")).withColumn(
        "_row", F.xxhash64("_key", "_text")
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            parts = [(row, *segments(_utf8(t), length)) for row, t in zip(b["_row"], b["_text"])]
            if parts:
                rows, names, contents, first, last = zip(*parts)
                yield pd.DataFrame({
                    "name": np.concatenate(names).view(np.int64), "content": np.concatenate(contents).view(np.int64),
                    "row": np.repeat(np.array(rows, dtype=np.int64), [len(x) for x in first]),
                    "span": (np.concatenate(first) << _SPAN_BITS) | (np.concatenate(last) - np.concatenate(first)),
                })

    places = bodies.select("_row", "_text").mapInPandas(cut, "name long, content long, row long, span long")
    meetings = places.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"), (F.min("content") != F.max("content")).alias("differ")
    ).where("n > 1")
    met = stored(places.join(meetings.select("name", "differ", (F.col("n") > crowd).alias("crowded")), "name"))
    first, last = F.shiftright("span", _SPAN_BITS), F.shiftright("span", _SPAN_BITS) + F.col("span").bitwiseAND((1 << _SPAN_BITS) - 1)

    unlike = met.where("differ").groupBy("name", "content", "crowded").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "span")).alias("at")
    )
    wanted = stored(
        unlike.select("name", "content", "crowded", "n", "at.row", "at.span").groupBy(F.col("row").alias("_wanted")).agg(
            F.collect_list(F.struct("name", "content", "crowded", "n", first.alias("first"), last.alias("last"))).alias("_parts")
        )
    )

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = []
            for t, parts in zip(b["_text"], b["_parts"]):
                data = _utf8(t)
                found += [(p["name"], p["content"], p["crowded"], p["n"], data[p["first"] : p["last"] + length]) for p in parts]
            yield pd.DataFrame(found, columns=["name", "content", "crowded", "n", "data"])

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_names(batches, _BATCH):
            rows = rows.drop_duplicates(["name", "content"])
            flags = merged_intervals(rows["data"].tolist(), length)
            runs = [_runs(f | (n > 1)) for f, n in zip(flags, rows["n"])]
            yield pd.DataFrame({"name": rows["name"], "content": rows["content"], "runs": runs})[[bool(r) for r in runs]]

    fetched = stored(
        bodies.join(wanted, F.col("_row") == F.col("_wanted")).select("_text", "_parts")
        .mapInPandas(fetch, "name long, content long, crowded boolean, n long, data binary")
        .withColumn("segment", F.monotonically_increasing_id())
    )
    merged = fetched.where("not crowded").select("name", "content", "n", "data").repartition("name").sortWithinPartitions("name").mapInPandas(
        merge, "name long, content long, runs array<struct<first:long,last:long>>"
    )
    settled = merged.union(_split(fetched.where("crowded").drop("crowded"), length))
    some = met.where("differ").join(stored(settled), ["name", "content"]).select("row", first.alias("first"), F.explode("runs").alias("r"))
    spans = met.where("not differ").select("row", "span").union(
        some.select("row", F.shiftleft(F.col("first") + F.col("r.first"), _SPAN_BITS).bitwiseOR(F.col("r.last") - F.col("r.first")))
    )
    gone = stored(spans.groupBy(F.col("row").alias("_gone")).agg(F.collect_list("span").alias("_spans")))
    kind = docs.schema[key].dataType.simpleString()

    def strip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for k, t, packed in zip(b["_key"], b["_text"], b["_spans"]):
                data = _utf8(t)
                spans = removed_spans(packed, length) if packed is not None else []
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2]))
                out.append((k, len(data), [{"start": a, "end": z} for a, z in spans], kept))
            yield pd.DataFrame(out, columns=["_key", "n_bytes", "spans", "kept"])

    return (
        bodies.join(gone, F.col("_row") == F.col("_gone"), "left").select("_key", "_text", "_spans")
        .mapInPandas(strip, f"_key {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
        .withColumnRenamed("_key", key)
    )


def repeat_digest(stripped: DataFrame, key: str = "doc_id") -> DataFrame:
    """Sizes, number of removed runs and a checksum of what is kept."""
    return stripped.select(
        key, "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )

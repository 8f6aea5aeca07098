"""License notices in texts, exact and with small errors.

Exact phrases are found word by word. Longer notices may be misspelt or reworded
a little: a notice with at most ``k`` edits holds at least one of ``k + 1`` pieces
unchanged, so exact pieces lead to the places where the ``regex`` library's
bounded-error matching then confirms the notice and counts its edits. The words that
tell one license from another, such as its name and version, must be exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.session import ship_package

#: Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Short notices as plain words, with their labels. A tenth of the characters may differ, but none in brackets.
NOTICES = {
    "licensed under the [apache] license version [2 0]": "apache-2.0",
    "released under the [mit] license": "mit",
    "released under the [bsd] license": "bsd",
    "released under the [isc] license": "isc",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "licensed under the [gnu general public] license": "gpl",
    "subject to the terms of the [mozilla public] license": "mpl",
    "licensed under [cc by nc]": "cc-by-nc",
    "licensed under [cc by sa]": "cc-by-sa",
    "licensed under a [creative commons attribution] license": "cc-by",
    "licensed under a [creative commons attribution 4 0] international license": "cc-by",
    "this is free and unencumbered software released into the [public domain]": "public-domain",
    "[all rights] reserved": "reserved",
}
#: A name followed by one of these is that of another license.
_OTHER = r"(?!(?:nc|nd|sa) )"
#: ASCII characters that are not letters or digits separate words; capitals become small.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


def _matcher(notice: str, edits: int) -> regex.Pattern:
    """Bounded-error pattern of a notice whose bracketed words must stand as they are."""
    out = []
    for i, part in enumerate(re.split(r"[\[\]]", notice)):
        if i % 2:
            out.append(f" {regex.escape(part, literal_spaces=True)} {_OTHER}")
        elif part.strip():
            out.append(f"(?:{regex.escape(part.strip(), literal_spaces=True)}){{e<={edits}}}")
    return regex.compile("(?b)" + "".join(out))


@lru_cache(maxsize=8)
def _searches(share: float) -> tuple:
    """For each notice: label, allowed edits, exact pieces with their offsets, matcher, length."""
    out = []
    for notice, label in NOTICES.items():
        plain = notice.replace("[", "").replace("]", "")
        edits = int(len(plain) * share)
        cuts = [round(i * len(plain) / (edits + 1)) for i in range(edits + 2)]
        pieces = [(plain[a:b].encode(), a) for a, b in zip(cuts, cuts[1:])]
        out.append((label, edits, pieces, _matcher(notice, edits), len(plain)))
    return tuple(out)


def _near(body: bytes, share: float) -> list[tuple[int, int, str, int, int]]:
    """Notices in a text of plain words: byte start, byte end, label, edits, length."""
    found = []
    for label, edits, pieces, matcher, size in _searches(share):
        windows: list[list[int]] = []
        places = set()
        for piece, offset in pieces:
            at = body.find(piece)
            while at >= 0:
                places.add(max(0, at - offset - edits - 1))
                at = body.find(piece, at + 1)
        for start in sorted(places):
            end = start + size + 2 * edits + 6  # with the spaces around it and the word after it
            if windows and start <= windows[-1][1]:
                windows[-1][1] = end
            else:
                windows.append([start, end])
        for start, end in windows:
            # Latin-1 keeps one character per byte, so positions stay byte positions.
            for m in matcher.finditer(body[start:end].decode("latin-1")):
                if sum(m.fuzzy_counts) <= edits:
                    first, last = start + m.start() + m[0].startswith(" "), start + m.end() - m[0].endswith(" ")
                    found.append((first, last, label, sum(m.fuzzy_counts), size))
    return found


def scan_text(text: str | None, share: float = 0.1) -> dict:
    """License notices of one text.

    ``exact`` holds (first word, label) of every place of a phrase, ``near`` holds
    (first word, last word, label, edits) of every notice within the error bound,
    and ``score`` is the closeness of the best find: 1 if exact, 0 if none. The time
    grows with the length of the text, however many notices it holds.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).split()
    body = b" " + b" ".join(found) + b" "
    exact = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at = body.find(wanted)
        while at >= 0:
            exact.append((at, label))
            at = body.find(wanted, at + 1)
    near = _near(body, share)
    if exact or near:
        # The word that a byte belongs to is the number of spaces before it, but for the first.
        spaces = np.flatnonzero(np.frombuffer(body, dtype=np.uint8) == 32)

        def word(places):
            return np.searchsorted(spaces, places).tolist()

        exact = list(zip(word([at for at, _ in exact]), (label for _, label in exact)))
        ends = zip(word([n[0] for n in near]), word([n[1] for n in near]))
        near = [(a - 1, b - 1, *n[2:]) for (a, b), n in zip(ends, near)]
    score = 1.0 if exact else max((1 - edits / size for *_, edits, size in near), default=0.0)
    return {"n_words": len(found), "exact": sorted(exact), "near": sorted(n[:4] for n in near), "score": score}


_RESULT = "n_words long, exact array<struct<word:long,label:string>>, near array<struct<first:long,last:long,label:string,edits:int>>, score double"


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row with what :func:`scan_text` finds; a null text is empty."""
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = pd.DataFrame([scan_text(t) for t in b["_text"]], columns=["n_words", "exact", "near", "score"])
            yield pd.concat([b[["_key"]].reset_index(drop=True), found], axis=1)

    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInPandas(scan, f"_key {kind}, {_RESULT}")
    return rows.withColumnRenamed("_key", key)


def license_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts, first and last place and labels of each text."""
    starts = F.transform("exact", lambda e: e.word)

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    exact = F.transform("exact", lambda e: e.label)
    return found.select(
        key, "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(exact).alias("base_labels"),
        listed(F.concat(exact, F.transform("near", lambda n: n.label))).alias("labels"), "score",
    )

"""Word and shingle expressions that run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, which separates words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: What separates the words of a text compared regardless of punctuation.
NON_WORD_RUN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of a text (runs of anything but ASCII white space); null and blank texts have none."""
    return let(
        F.coalesce(F.btrim(text, F.lit(SPACES)), F.lit("")),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE_RUN)),
    )


def plain_words(text: Column) -> Column:
    """Lower-case words without ASCII punctuation; null and blank texts have none."""
    return let(
        F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NON_WORD_RUN, " ")),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " ")),
    )


def shingle_hashes(word_array: Column, length: int) -> Column:
    """64-bit hashes of all runs of ``length`` words, in order; shorter texts have none."""
    return let(
        word_array,
        lambda w: F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - (length - 1), F.lit(0))),
            lambda x, i: F.xxhash64(x, *[w[i + k] for k in range(1, length)]),
        ),
    )

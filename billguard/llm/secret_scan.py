"""Credentials in texts, told apart by who else holds them.

Candidate values are hashed and counted over the whole corpus by distinct
repository and owner. A value that several owners or many repositories hold is a
copied example; one that stays in a few places of its owner looks like a live credential. Well-known forms
(assignments, access keys, long hexadecimal strings) are always reported; bare
mixed tokens, which are too common to report on sight, only when they are
specific to an owner. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billguard.llm.storage import stored
from billguard.llm.words import let

#: Kind, pattern, group holding the secret value, least length of that group.
KINDS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Bare tokens of 20 or more characters with a digit, a capital and a small letter.
BARE = (
    "bare",
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{20,}",
    0,
    20,
)


#: Matches added up at a time, so that the time grows with their number and not its square.
_BLOCK = 256


def _spans(text: Column, order: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches as structs (start, order, end, kind, value hash); positions in code points.

    The pieces between matches and the matches themselves add up to the text,
    so a running sum of their lengths gives each match's start: first within blocks
    of matches, then over the blocks.
    """
    kinds = "array<struct<start:long,ord:int,end:long,kind:string,hash:string>>"
    empty = F.array().cast(kinds)

    def span(start, end, value):
        return F.struct(
            start.alias("start"), F.lit(order).alias("ord"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("hash")
        )

    def add(found, piece):
        start = found.at + F.length(piece.before)
        end = start + F.length(piece.match)
        one = F.array(span(start, end, F.sha2(piece.value, 256)))
        return F.struct(
            end.alias("at"), F.when(F.length(piece.value) >= least, F.concat(found.spans, one)).otherwise(found.spans).alias("spans")
        )

    found = F.struct(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    pieces = let(
        found,
        lambda f: F.transform(
            f.match, lambda m, i: F.struct(f.before[i].alias("before"), m.alias("match"), f.value[i].alias("value"))
        ),
    )
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("at"), empty.alias("spans"))
    blocks = let(pieces, lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p), F.lit(_BLOCK)), lambda first: F.aggregate(F.slice(p, first, _BLOCK), start, add)
    ))

    def placed(b):
        offsets = F.aggregate(b, F.array(zero), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x.at)))
        return let(offsets, lambda o: F.flatten(F.transform(
            b, lambda x, i: F.transform(x.spans, lambda s: span(s.start + o[i], s.end + o[i], s.hash))
        )))

    return F.when(text.rlike(pattern), let(blocks, placed)).otherwise(empty)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def find_secrets(
    docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id",
    example_owners: int = 3, example_repositories: int = 10,
) -> DataFrame:
    """One row per input row: its secrets, and how many look live or copied.

    Columns: ``key``, ``base`` (spans of the well-known forms), ``spans`` (these
    and the owner-specific bare tokens), both arrays of structs ordered by start;
    ``spans`` also tell how many ``owners`` and ``repositories`` hold the value.
    ``n_copied`` counts the spans whose value is held by at least ``example_owners``
    owners or ``example_repositories`` repositories, ``n_live`` the others. A null text is empty; a
    null owner or repository counts as one value of its own. Repeated rows each
    get a row of their own but add nothing to the ownership counts. Texts may hold any
    number of secrets; the time grows with their number.
    """
    found = let(
        F.coalesce(F.col(text), F.lit("")),
        lambda t: F.struct(
            F.array_sort(F.concat(*[_spans(t, i, *k) for i, k in enumerate(KINDS)])).alias("base"),
            _spans(t, len(KINDS), *BARE).alias("bare"),
        ),
    )
    scan = stored(
        docs.select(
            F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), F.col(owner).alias("_owner"),
            F.col(repository).alias("_repo"), found.alias("_found"),
        )
    )
    known = F.col("s.kind") != BARE[0]
    each = scan.select("_row", "_owner", "_repo", F.explode(F.concat("_found.base", "_found.bare")).alias("s"))
    # A bare token that overlaps a known form is part of it. Sorted by start, a row's known
    # forms before the token must end before it, and the next one must start after it.
    before, after = (Window.partitionBy("_row").orderBy(way("s.start")) for way in (F.asc, F.desc))
    overlaps = (F.max(F.when(known, F.col("s.end"))).over(before) > F.col("s.start")) | (
        F.min(F.when(known, F.col("s.start"))).over(after) < F.col("s.end")
    )
    each = each.withColumn("_inside", ~known & F.coalesce(overlaps, F.lit(False))).where("not _inside").drop("_inside")
    owners = (
        each.select(F.col("s.hash").alias("_hash"), "_owner", "_repo").distinct()
        .groupBy("_hash", "_owner").agg(F.count(F.lit(1)).alias("_repos"))
        .groupBy("_hash").agg(F.count(F.lit(1)).alias("_owners"), F.sum("_repos").alias("_repos"))
    )
    judged = each.join(owners, F.col("s.hash") == F.col("_hash")).withColumn(
        "_live", (F.col("_owners") < example_owners) & (F.col("_repos") < example_repositories)
    )
    held = F.struct("s.*", F.col("_owners").alias("owners"), F.col("_repos").alias("repositories"))
    empty = F.array().cast(
        "array<struct<start:long,ord:int,end:long,kind:string,hash:string,owners:long,repositories:long>>"
    )
    by_row = judged.groupBy(F.col("_row").alias("_r")).agg(
        F.array_sort(F.collect_list(F.when(known | F.col("_live"), held))).alias("spans"),
        F.count(F.when(F.col("_live"), 1)).alias("n_live"),
        F.count(F.when(~F.col("_live"), 1)).alias("n_copied"),
    )
    none = F.lit(0).cast("long")
    return scan.join(by_row, F.col("_row") == F.col("_r"), "left").select(
        F.col("_key").alias(key), F.col("_found.base").alias("base"), F.coalesce("spans", empty).alias("spans"),
        F.coalesce("n_live", none).alias("n_live"), F.coalesce("n_copied", none).alias("n_copied"),
    )


def secret_digest(secrets: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts per known form, a fingerprint of their spans, and all spans as text.

    ``held_by`` lists the number of owners and repositories of each span's value.
    """
    def count(kind):
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return secrets.select(
        key, *[count(k[0]) for k in KINDS], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), "n_live", "n_copied",
        F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s.owners, s.repositories)), ",").alias("held_by"),
    )

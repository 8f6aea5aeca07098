"""Main text of web pages, without what belongs to the site rather than the page.

Site templates are found by repetition: every element subtree is hashed, hashes are
counted per host in Spark, and subtrees that recur on many pages of a host are deleted
there. Elements that state their purpose (navigation, forms, adverts, comments, ...)
go even if they recur on no other page, unless they hold the page's main part or most
of its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billguard.llm.storage import stored
from billguard.session import ship_package

#: Elements whose content is no text of the page.
SKIPPED = frozenset("head script style noscript template button select textarea iframe object svg canvas".split())
#: Elements that hold site furniture, as a rule.
ASIDES = frozenset("nav footer aside form dialog menu".split())
#: Class names and ids that mark site furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr header masthead menu nav navbar navigation newsletter notice notices popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar".split()
)
#: What may be joined to them by a hyphen or underscore, as in "site-footer".
PLACES = frozenset("area bar block bottom box container global inner left list main page primary right secondary section site top widget wrap wrapper".split())
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header "
    "hr html legend li main ol p pre section summary table tbody td tfoot th thead title tr ul".split()
) | ASIDES
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends these open elements, up to the element that may hold several of them.
ENDS = {
    "li": ("li", ("ul", "ol", "menu")), "dd": ("dd dt", ("dl",)), "dt": ("dd dt", ("dl",)), "tr": ("tr", ("table",)),
    "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")), "option": ("option", ("select",)),
}
_KEEP_NAMED = ("html", "body", "main", "article")
#: The articles of a page are its main part if they hold at least this share of its text.
_ARTICLE_SHARE = 1 / 3


@lru_cache(maxsize=4096)
def is_furniture(names: str) -> bool:
    """Whether one of the class names or ids marks site furniture as a whole, not just in a part."""
    for name in names.lower().split():
        parts = set(re.split("[-_]+", name)) - {""}
        if parts <= FURNITURE | PLACES and not parts <= PLACES:
            return True
    return False


class _Page(HTMLParser):
    """Collects text blocks with the region and the furniture they stand in, and hashes closed subtrees."""

    def __init__(self, recurring: frozenset[int] = frozenset(), hashing: bool = True):
        super().__init__(convert_charrefs=True)
        self.recurring = recurring
        self.hashing = hashing
        self.blocks: list[tuple[int, int, str]] = []  # region, innermost furniture, text
        self.line: list[str] = []
        self.open: list[list] = []  # tag, skipped, region, furniture, blocks and pieces before, parts of the hash
        self.hashes: set[tuple[int, bool]] = set()
        self.outer = [0]  # the furniture around each piece of furniture; number 0 is none
        self.holds_main: set[int] = set()

    def flush(self) -> None:
        text = " ".join("".join(self.line).split())
        if text:
            _, _, region, furniture = self.open[-1][:4] if self.open else ("", False, 0, 0)
            self.blocks.append((region, furniture, text))
        self.line = []

    def _around(self, furniture: int) -> Iterator[int]:
        while furniture:
            yield furniture
            furniture = self.outer[furniture]

    def main_text(self) -> list[str]:
        """Blocks of the main part: the articles, else ``main``, else the body, without furniture."""
        sizes, total = [0] * len(self.outer), 0
        for _, furniture, text in self.blocks:
            total += len(text)
            for f in self._around(furniture):
                sizes[f] += len(text)
        dropped = {f for f in range(1, len(sizes)) if f not in self.holds_main and 2 * sizes[f] <= total}
        blocks = [(region, text) for region, f, text in self.blocks if dropped.isdisjoint(self._around(f))]
        size = [sum(len(t) for r, t in blocks if r & part) for part in (1, 2)]
        within = size[0] or sum(len(t) for _, t in blocks)
        part = 2 if size[1] and size[1] >= _ARTICLE_SHARE * within else 1 if size[0] else 0
        return [text for region, text in blocks if region & part == part]

    def handle_starttag(self, tag, attrs):
        if tag == "p" or tag in BLOCKS and tag not in ("html", "body"):
            self._end(("p",), ("article", "section", "div", "td", "th", "li", "blockquote", "button", "object"))
        if tag in ENDS:
            own, within = ENDS[tag]
            self._end(tuple(own.split()), within)
        if tag in BLOCKS:
            self.flush()
        if tag in VOID:
            self.line.append(" ")
            return
        _, skip, region, furniture = self.open[-1][:4] if self.open else ("", False, 0, 0)
        skip = skip or tag in SKIPPED
        if tag in ("main", "article") and not skip:
            # Bits: 1 stands for main, 2 for an article.
            region |= 1 if tag == "main" else 2
            self.holds_main.update(self._around(furniture))
        elif not skip and tag not in _KEEP_NAMED:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            if tag in ASIDES or tag == "header" and not region or named and is_furniture(named):
                if tag in BLOCKS:
                    self.outer.append(furniture)
                    furniture = len(self.outer) - 1
                else:
                    skip = True
        self.open.append([tag, skip, region, furniture, len(self.blocks), len(self.line), []])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div", "article", "section", "main", "body", "html"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                while len(self.open) > i:
                    self._close()
                return

    def handle_data(self, data):
        if not (self.open and self.open[-1][1]):
            self.line.append(data)
            # Furniture needs no hashes, unless it turned out to hold the main part.
            if self.hashing and self.open and (self.open[-1][2] or not self.open[-1][3]) and (words := " ".join(data.split())):
                self.open[-1][6].append(words)

    def _end(self, tags, within):
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                while len(self.open) > i:
                    self._close()
                return
            if self.open[i][0] in within:
                return

    def _close(self):
        tag, skip, region, _, blocks, pieces, parts = self.open[-1]
        if tag in BLOCKS:
            self.flush()
        self.open.pop()
        if skip or not parts:
            return
        digest = xxhash.xxh64_intdigest("\x1f".join([tag, *parts]).encode("utf-8", "surrogatepass")) >> 1
        self.hashes.add((digest, region > 0))
        if digest in self.recurring:
            del self.blocks[blocks:]
            if tag not in BLOCKS:
                del self.line[pieces:]
        if self.open:
            self.open[-1][6].append(f"\x1e{digest:x}")

    def read(self, html: str | None) -> _Page:
        self.feed(html or "")
        self.close()
        while self.open:
            self._close()
        self.flush()
        return self


def page_text(html: str | None, recurring: frozenset[int] = frozenset()) -> str:
    """Main text of a page, one line per block.

    The text is that of the ``article`` elements if they hold a good part of it, else
    of ``main``, else of the whole body, without site furniture and without
    ``recurring`` subtrees.
    """
    return "\n".join(_Page(recurring, hashing=bool(recurring)).read(html).main_text())


def subtree_hashes(html: str | None) -> set[tuple[int, bool]]:
    """Hashes of the element subtrees that hold text, and whether they stand in ``main`` or an article."""
    return _Page().read(html).hashes


def extract_pages(
    pages: DataFrame, html: str = "html", url: str = "url", keep: tuple[str, ...] = ("page_id", "url"), least_pages: int = 10,
    share: float = 0.5, outer_share: float = 0.2,
) -> DataFrame:
    """Columns ``keep`` of every row and its main ``text``.

    A subtree is a site template if it stands on at least ``least_pages`` pages and on
    more than ``outer_share`` of the pages of its host; where it stands in ``main`` or an
    article too, on more than ``share``, as sites copy their articles. Null pages give an
    empty text; pages without a host have no templates; repeated rows count as pages
    each. The time grows with the length of a page.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    sited = pages.select(*[F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)], host.alias("_host"), F.col(html).alias("_html"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = [(h, *x) for h, page in zip(b["_host"], b["_html"]) for x in subtree_hashes(page)]
            yield pd.DataFrame(rows, columns=["_host", "_hash", "_inner"])

    with_host = sited.where("_host != ''").select("_host", "_html")
    pages_of = with_host.groupBy("_host").agg(F.count(F.lit(1)).alias("_pages"))
    counts = with_host.mapInPandas(hashed, "_host string, _hash long, _inner boolean").groupBy("_host", "_hash").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_inner").alias("_inner")
    )
    least_share = F.when(F.col("_inner"), share).otherwise(outer_share)
    templates = stored(
        counts.where(F.col("_n") >= least_pages).join(pages_of, "_host").where(F.col("_n") > least_share * F.col("_pages"))
        .groupBy(F.col("_host").alias("_site")).agg(F.collect_set("_hash").alias("_recurring"))
    )
    kept = [c for c in sited.columns if c.startswith("_keep")]

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            text = [
                page_text(page, frozenset(r.tolist()) if r is not None else frozenset())
                for page, r in zip(b["_html"], b["_recurring"])
            ]
            yield b[kept].assign(text=text)

    shape = ", ".join(f"{k} {pages.schema[c].dataType.simpleString()}" for k, c in zip(kept, keep))
    return (
        sited.join(templates, F.col("_host") == F.col("_site"), "left").drop("_site", "_host")
        .mapInPandas(extracted, f"{shape}, text string").withColumnsRenamed(dict(zip(kept, keep)))
    )

"""The main text of web pages, without what surrounds it.

The lines that a page's neighbours on the same site have as well belong to the site and not to
the page: pages are paired by URL path within their host, their lines are aligned by a longest
common subsequence, and shared lines go. Where a page marks articles, those with a line of its own
are its main text, and they stay whole: an article may quote what its neighbour says, while one
that is shared line by line is a teaser. Menus, adverts, comments and other parts that a page
names as such go in either case.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.ordering import with_ordinal
from retailstar.operators.modelling import join_dimension
from retailstar.operators.storage import new_folder, read_table, write_table

#: Elements that hold no text of an article.
DROPPED = frozenset("""
    aside button canvas dialog footer form head iframe input menu nav noscript object script
    select style svg template textarea title video audio""".split())
#: Words in a class, id or role that name such a part of a page.
DROPPED_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer masthead menu modal
    nav navbar navigation newsletter notice notices popup promo search share sidebar social
    sponsored subscribe toolbar""".split())
#: Elements without content, which no end tag closes.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol option p pre search section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that end an open one of the same kind, unless one of the others lies between. All
#: other blocks end an open paragraph.
RENEWED = {"p": {"div", "td", "th", "li", "button"}, "li": {"ul", "ol", "menu"}, "option": {"select"},
           "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"}, "th": {"table"}}

#: A comment or declaration, an element whose content is no markup, or a tag with its attributes.
_MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<raw>iframe|script|style|textarea|title)\b(?>[^"'>]+|"[^"]*"|'[^']*'|["'])*+>.*?(?:</(?P=raw)\b[^>]*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?>[^"'>]+|"[^"]*"|'[^']*'|["'])*+)>?
    """, re.VERBOSE | re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_NAME = re.compile(r"[a-z]+")


class _Blocks:
    """Collects the blocks of text of a page, each with the number of its article or 0."""

    def __init__(self) -> None:
        self.lines: list[str] = []
        self.articles: list[int] = []
        #: Open elements: name, whether text is dropped there, and the number of the article.
        self._open: list[tuple[str, bool, int]] = [("", False, 0)]
        self._started = 0
        self._count: Counter = Counter()
        self._text: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.lines.append(text)
            self.articles.append(self._open[-1][2])

    def close(self, tag: str, outside: frozenset | set = frozenset()) -> None:
        """Close the last open element `tag` with all inside it, unless one of `outside` is among these."""
        if not self._count[tag]:
            return
        at = len(self._open) - 1
        while self._open[at][0] != tag:
            if self._open[at][0] in outside:
                return
            at -= 1
        for name, _, _ in self._open[at:]:
            self._count[name] -= 1
        del self._open[at:]

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS:
            self.end_block()
            if tag in RENEWED:
                self.close(tag, RENEWED[tag])
            if tag not in RENEWED:
                self.close("p", RENEWED["p"])
        if tag in VOID:
            if tag == "br":
                self._text.append(" ")
            return
        _, dropped, article = self._open[-1]
        if not dropped:
            named = main = hidden = False
            if attributes and tag not in ("html", "body"):
                given = {k.lower(): v.strip("\"'").lower() for k, v in _ATTRIBUTE.findall(attributes)}
                names = _NAME.findall(" ".join(given.get(k, "") for k in ("class", "id", "role")))
                named, main, hidden = not DROPPED_NAMES.isdisjoint(names), given.get("role") == "main", "hidden" in given
            dropped = tag in DROPPED or named or hidden or tag == "header" and not article
            if not article and not dropped and (main or tag in ("article", "main")):
                self._started += 1
                article = self._started
        self._open.append((tag, dropped, article))
        self._count[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        self.close(tag)

    def text(self, text: str) -> None:
        if text and not self._open[-1][1]:
            self._text.append(unescape(text))


def page_lines(html: str | None) -> tuple[list[str], list[int]]:
    """The blocks of text of a page without the parts that it names as no article, and the number
    of the marked article that each is in, 0 for none."""
    page, html, at = _Blocks(), html or "", 0
    for found in _MARKUP.finditer(html):
        page.text(html[at:found.start()])
        at = found.end()
        if tag := (found["tag"] or "").lower():
            if found["end"]:
                page.end(tag)
            else:
                page.start(tag, found["attributes"])
    page.text(html[at:])
    page.end_block()
    return page.lines, page.articles


def page_blocks(html: str | None, shared: list[bool] | None = None) -> tuple[bool, list[str]]:
    """Whether a page marks an article that has text, and the blocks of its main text, given which
    of its `page_lines` are `shared` with its neighbours."""
    lines, articles = page_lines(html)
    shared = shared or [False] * len(lines)
    if not any(articles):
        return False, [line for line, gone in zip(lines, shared) if not gone]
    # An article that is a neighbour's as well is still the main text if the page has no other.
    own = {article for article, gone in zip(articles, shared) if article and not gone} or set(articles) - {0}
    return True, [line for line, article in zip(lines, articles) if article in own]


def _parse(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The lines of each page and the place of the longest one, of its articles' if it marks any."""
    for pages in html:
        found = [page_lines(page.as_py()) for page in pages]
        longest = [max(range(len(lines)), key=lambda i: (articles[i] > 0, len(lines[i])), default=None)
                   for lines, articles in found]
        yield pa.StructArray.from_arrays([pa.array([lines for lines, _ in found], pa.list_(pa.string())),
                                          pa.array(longest, pa.int32())], ["lines", "longest"])


def _main_text(html: pa.Array, shared: pa.Array) -> pa.Array:
    return pa.array(["\n\n".join(page_blocks(page.as_py(), gone.as_py())[1]) for page, gone in zip(html, shared)],
                    pa.string())


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the longest common subsequence of `a` with each beginning of `b`."""
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (b == x)))
    return row


def common_lines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which places of `a` belong to a longest common subsequence with `b`.

    Halves `a` where the two parts share most with a beginning and the rest of `b`, so memory
    grows with the lines of a page and not with their product.
    """
    out = np.zeros(len(a), bool)
    places, b = np.flatnonzero(np.isin(a, b)), b[np.isin(b, a)]
    parts = [(places, b)]
    while parts:
        mine, other = parts.pop()
        if len(mine) == 0 or len(other) == 0:
            continue
        if len(mine) == 1:
            out[mine[0]] = (other == a[mine[0]]).any()
            continue
        half = len(mine) // 2
        cut = int(np.argmax(_lengths(a[mine[:half]], other) + _lengths(a[mine[half:]][::-1], other[::-1])[::-1]))
        parts += [(mine[:half], other[:cut]), (mine[half:], other[cut:])]
    return out


def _shared(lines: pa.Array, longest: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
    """Which lines a neighbour has as well. One with the longest line holds the same article, as a
    copy does, and tells nothing."""
    out = []
    for own, top, *others in zip(lines, longest.to_pylist(), before, after):
        own = np.array(own.as_py(), np.int64)
        gone = np.zeros(len(own), bool)
        for other in others:
            if other.is_valid and len(own):
                shared = common_lines(own, np.array(other.as_py(), np.int64))
                if not shared[top]:
                    gone |= shared
        out.append(gone.tolist())
    return pa.array(out, pa.list_(pa.bool_()))


def shared_lines(pages: DataFrame) -> DataFrame:
    """Which lines of each page its neighbours have, as `key` and `shared`, from `key`, `url` and `html`.

    Neighbours are the pages just before and after it on its host when sorted by URL path; rows
    with the same key are one page. Pages of a host spread over tasks by their place in that order,
    so a host of any size does not gather in one task, and only a number per line moves. A page
    that shares nothing, or has no host in its URL and so no neighbours, has no row here.
    """
    parts = r"^(?:[^:/?#]+:)?//([^/?#]*)([^?#]*)"
    host = F.lower(F.regexp_extract("url", parts, 1))
    parse = F.arrow_udf(_parse, "lines array<string>, longest int")
    parsed = (pages.where(host != "")
              .select("key", host.alias("host"), F.regexp_extract("url", parts, 2).alias("path"), "url",
                      parse("html").alias("parsed"))
              .select("key", "host", "path", "url", "parsed.longest",
                      F.transform("parsed.lines", lambda line: F.xxhash64(line)).alias("lines"))
              .dropDuplicates(["key"]))
    placed = with_ordinal(parsed, [F.col("host"), F.col("path"), F.col("url"), F.col("key")], "place")
    near = {side: placed.select((F.col("place") + step).alias("place"), "host", F.col("lines").alias(side))
            for side, step in (("before", 1), ("after", -1))}
    found = (placed.join(near["before"], ["place", "host"], "left").join(near["after"], ["place", "host"], "left")
             .select("key", F.arrow_udf(_shared, "array<boolean>")("lines", "longest", "before", "after").alias("shared"))
             .where(F.exists("shared", lambda gone: gone)))
    path = new_folder(pages.sparkSession, "shared-lines")
    write_table(found, path)
    return read_table(pages.sparkSession, path)


def main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """The main text of each page, as `page` and `text`.

    `page` holds all columns of the row but `html`, so no name can clash. Blocks of text are
    joined by an empty line; inside a block white space, line breaks included, is one space. A
    null or empty page, or one without an article, has an empty text. Repeated rows stay.
    """
    rows = pages.select(F.struct(*[c for c in pages.columns if c != html]).alias("page"), F.col(html).alias("html"),
                        F.xxhash64(url, html).alias("key"))
    shared = shared_lines(rows.select("key", F.col(f"page.{url}").alias("url"), "html"))
    return (join_dimension(rows, shared, "key", "left")
            .select("page", F.arrow_udf(_main_text, "string")("html", "shared").alias("text")))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = spark.read.parquet(f"{source}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page.page_id", "page.url", "text",
                                   F.length("text").cast("long").alias("n_chars"))

"""Main text of web pages, by a site style tree.

Every page is cut into blocks of text.  A block belongs to a node of the page's style: the chain of
elements that hold it, with their classes.  Plain paragraphs, headings and cells are no nodes of their
own but content of the element around them, so a heading goes or stays with what it introduces.

The pages of a host are merged by these nodes.  A content that ``k`` of a node's ``m`` pages hold has the
entropy ``log k / log m``: 1 if every page holds it, 0 if one does.  Its importance is one less its
entropy, and a node's importance is the mean over its contents.  ``m`` counts some pages more than were
seen, so that a few pages that agree by chance prove little.  Branches of low importance are removed from
each page.  Outside an article, where nothing says what belongs together, so is single content.

Elements that are no content wherever they stand (menus, footers, asides, forms, scripts, adverts,
comments) have no importance from the start, and a page with an article keeps nothing outside it.

Pages with the same blocks count as one.  A null or empty page has an empty text.  Pages without a host
in their address form one site.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import new_location

#: Importance up to which nodes and contents are removed, and the pages that are counted besides those seen.
LEAST_IMPORTANCE = 0.2
UNSEEN_PAGES = 4

BLOCKS = "array<struct<node:string,text:string,inside:boolean>>"
_BLOCKS_ARROW = pa.list_(pa.struct([("node", pa.string()), ("text", pa.string()), ("inside", pa.bool_())]))

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that are content of the element around them, unless they have a class.
_PLAIN = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th tbody thead blockquote pre figure figcaption hgroup".split())
_NO_CONTENT = frozenset(
    "head script style noscript template nav header footer aside form button select textarea iframe svg canvas dialog menu object".split()
)
#: Words in a class, id or role that mark an element as no content.
_NO_CONTENT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Inside an article only a whole name says so: "related-posts" does, "related-work" and "entry-header" don't.
_NO_CONTENT_IN_ARTICLE = re.compile(
    r"(?:^|\s)(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|modal|nav|navigation|newsletter|notice|popup|promo|related|share"
    r"|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:-(?:area|articles|banner|bar|block|box|buttons|container|form|icons|links|list|posts|slot|unit|wrapper))*(?:$|\s)",
    re.I,
)


class _Page(HTMLParser):
    """Collects the blocks of a page: node, text, and whether an article holds it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, style, no content
        self.blocks: list[tuple[str, str, bool]] = []
        self.parts: list[str] = []
        self.hidden = self.articles = 0

    def close_feed(self) -> None:
        """Read what is left of a page that breaks off, and end its last block."""
        HTMLParser.close(self)
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts = []
        if text:
            node = "/".join(style for tag, style, _ in self.open if tag not in _INLINE and (tag not in _PLAIN or style != tag))
            self.blocks.append((node, text, self.articles > 0))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _INLINE:
            self.end_block()
        if tag == "br":
            self.parts.append(" ")
        if tag in _VOID:
            return
        if tag in ("p", "li") and any(t == tag for t, _, _ in self.open[-6:]):
            self.end(tag)
        names = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden")}
        inside = tag == "header" and self.articles  # an article's own header holds its title
        named = _NO_CONTENT_IN_ARTICLE if self.articles else _NO_CONTENT_NAMES
        empty = (tag in _NO_CONTENT and not inside) or "hidden" in names or any(
            named.search(v) for v in names.values()
        ) and tag not in ("html", "body", "article", "main")
        self.open.append((tag, f"{tag}.{names['class']}" if names.get("class") else tag, empty))
        self.hidden += empty
        self.articles += tag in ("article", "main")

    def end(self, tag: str) -> None:
        """Close the innermost ``tag`` and what it holds; an end without a start is ignored."""
        if not any(t == tag for t, _, _ in self.open):
            return
        while self.open:
            ended, _, empty = self.open.pop()
            self.hidden -= empty
            self.articles -= ended in ("article", "main")
            if ended == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_block()
        self.end(tag)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def blocks_of(html: str | None) -> list[dict[str, str | bool]]:
    """The page's blocks of text in page order, without elements that are never content."""
    page = _Page()
    page.feed(html or "")
    page.close_feed()
    article = any(inside for _, _, inside in page.blocks)
    return [{"node": node, "text": text, "inside": inside} for node, text, inside in page.blocks if inside or not article]


def _blocks():
    @F.arrow_udf(BLOCKS)
    def blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield pa.array([blocks_of(page.as_py()) for page in pages], _BLOCKS_ARROW)

    return blocks


def importance(pages: DataFrame) -> DataFrame:
    """The site style trees: ``host``, ``node``, ``content`` and ``inside`` (an article), with the
    ``importance`` of the content and of its node (``node_importance``).

    ``pages`` has ``host`` and ``contents``, an array of such contents for each distinct page.
    """
    held = pages.select("host", F.explode("contents").alias("c")).select("host", "c.*")
    contents = held.groupBy("host", "node", "content", "inside").agg(F.count("*").alias("pages"))
    each = pages.select("host", F.explode(F.array_distinct(F.transform("contents", lambda c: c["node"]))).alias("node"))
    nodes = each.groupBy("host", "node").agg(F.count("*").alias("node_pages"))
    scored = contents.join(nodes, ["host", "node"]).withColumn("importance", 1 - F.log("pages") / F.log(F.col("node_pages") + UNSEEN_PAGES))
    means = scored.groupBy("host", "node").agg((F.sum(F.col("importance") * F.col("pages")) / F.sum("pages")).alias("node_importance"))
    return scored.join(means, ["host", "node"]).select("host", "node", "content", "inside", "importance", "node_importance")


def main_text(pages: DataFrame, html_col: str = "html", url_col: str = "url") -> DataFrame:
    """``row`` (the input row without its HTML) and ``main_text``: its blocks joined by line feeds."""
    host = F.coalesce(F.lower(F.regexp_extract(F.col(f"`{url_col}`"), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    others = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html_col])
    rows = pages.select(others.alias("row"), host.alias("host"), _blocks()(F.col(f"`{html_col}`")).alias("blocks"))

    hashed = lambda block: F.xxhash64(block["node"], block["text"])
    content = lambda block: F.struct(F.xxhash64(block["node"]).alias("node"), hashed(block).alias("content"), block["inside"].alias("inside"))
    # Each distinct page once, and each content once a page.
    distinct = rows.select("host", F.array_distinct(F.transform("blocks", content)).alias("contents")).distinct()
    low = F.col("node_importance") <= LEAST_IMPORTANCE
    noise = importance(distinct.checkpoint()).where(low | (~F.col("inside") & (F.col("importance") <= LEAST_IMPORTANCE)))
    # Stored, so that Spark knows their size: where it is small, no page leaves its task.
    stored = new_location(pages.sparkSession, "site-noise")
    noise.groupBy("host").agg(F.collect_set("content").alias("removed")).write.parquet(stored)
    removed = pages.sparkSession.read.parquet(stored)

    kept = F.filter("blocks", lambda block: F.coalesce(~F.array_contains("removed", hashed(block)), F.lit(True)))
    return rows.join(removed, "host", "left").select("row", F.array_join(F.transform(kept, lambda block: block["text"]), "\n").alias("main_text"))

"""Main text of web pages, by removing what their site repeats.

A page is read as a tree of elements.  Every block element's subtree gets a hash of its
tags and text, and Spark counts on how many pages of the host each hash occurs.  Subtrees
that recur on many pages are the site's template and are deleted.  Pages with the same
main text count once, so a much copied article is not taken for a template, and neither
are paragraphs and headings of an article, which other articles may quote.

Some of a template differs from page to page, such as a menu that marks the current page.
So elements that name themselves as no part of the text go too: menus, page headers and
footers, sidebars, notices, adverts, forms, scripts and reader comments, by tag, role,
class or id.  If a page marks its article, only text in there counts.

Each block's white space becomes single spaces; blocks are joined by line breaks in page
order, and character references are decoded.  Unclosed and stray tags are put up with.

Null and empty pages have an empty text.  Pages without a host share one.  Repeated rows
each have their own result, null ids are kept, an empty table gives an empty result and
other columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from compclose.llm.storage import written

#: Elements inside a line of text; all others start a block.
INLINE = frozenset(
    "a abbr acronym area b bdi bdo big br cite code data del dfn em embed font i img input ins kbd mark q rp rt ruby "
    "s samp small source span strike strong sub sup time track tt u var wbr".split())
#: Elements without content between blocks.
EMPTY = frozenset("base col hr link meta param".split())
#: Elements that hold no part of a text.
SKIPPED = frozenset(
    "script style noscript template head nav footer aside form button select textarea label iframe object svg canvas "
    "audio video menu dialog".split())
#: First or last words of a role, class or id that mark the same.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr menu modal nav navbar navigation newsletter notice "
    "popup promo promotion related search share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Elements that span a page or its text; their classes tell how the page looks, not what they are.
FRAMES = frozenset("html body main article".split())
#: Elements of running text.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: ... unless one of these was opened since.
SCOPES = frozenset("ul ol dl table".split())


@dataclass(frozen=True)
class Template:
    """A subtree is template if it is on ``min_pages`` pages and ``min_share`` of its host's pages."""

    min_pages: int = 10
    min_share: float = 0.05


@dataclass(eq=False)
class Element:
    """``text_level``: 2 inside an article, 1 inside a page's main part, else 0."""

    tag: str
    parent: Element | None = None
    skipped: bool = False
    text_level: int = 0
    removable: bool = False
    hash: xxhash.xxh64 = field(default_factory=xxhash.xxh64)
    digest: int = 0
    deleted: bool = False


def _marked(attributes: list[tuple[str, str | None]]) -> bool:
    """Whether a role, class or id says that an element is no part of the text."""
    for name, value in attributes:
        if name in ("role", "class", "id") and value:
            for label in value.lower().split():
                words = [w for w in re.split(r"[^a-z]+", label) if w]
                if words and (words[0] in MARKS or words[-1] in MARKS):
                    return True
    return False


class Page(HTMLParser):
    """The elements of a page, and its text blocks with the element that holds each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements: list[Element] = []
        self.blocks: list[tuple[Element, str]] = []
        self.line: list[str] = []
        self.open = Element("")
        self.open_tags: Counter = Counter()
        self.feed(html)
        self.close()
        while self.open.parent:
            self._end()
        self._break()
        self.text_level = max((e.text_level for e in self.elements if not e.skipped), default=0)

    def _break(self) -> None:
        """End the block that is being read."""
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.open.hash.update(b"\0" + text.encode("utf-8", "replace"))
            self.blocks.append((self.open, text))

    def _end(self) -> None:
        self._break()
        ended, self.open = self.open, self.open.parent
        self.open_tags[ended.tag] -= 1
        # Signed, as Spark has it.
        ended.digest = int.from_bytes(ended.hash.digest(), "big", signed=True)
        self.open.hash.update(b"\1" + ended.hash.digest())

    def _end_through(self, tags: set[str], scopes: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these kinds and all inside it, if there is one."""
        if not any(self.open_tags[t] > 0 for t in tags):
            return
        element = self.open
        while element.parent and element.tag not in tags:
            if element.tag in scopes:
                return
            element = element.parent
        while self.open is not element:
            self._end()
        self._end()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            if tag == "br":
                self.line.append(" ")
            return
        self._end_through({"p"})
        self._end_through(ENDS.get(tag, set()), SCOPES)
        self._break()
        if tag in EMPTY:
            return
        up = self.open
        skipped = (
            up.skipped or tag in SKIPPED or tag not in FRAMES and _marked(attrs)
            or tag == "header" and up.text_level < 2
            or tag == "article" and up.text_level == 2  # a reader's comment on the article
        )
        level = {"article": 2, "main": 1}.get(tag, 0)
        own = Element(tag, up, skipped, max(up.text_level, level))
        own.removable = tag not in FRAMES and (skipped or own.text_level < 2 or tag not in PROSE)
        own.hash.update(tag.encode("utf-8", "replace"))
        self.elements.append(own)
        self.open = own
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in EMPTY:
            self._end_through({tag})

    def handle_data(self, data: str) -> None:
        self.line.append(data)

    def text(self, template: frozenset[int] = frozenset()) -> tuple[str, int]:
        """The main text without template subtrees, and how many blocks these held."""
        for element in self.elements:  # parents come first
            element.deleted = element.parent.deleted or element.removable and element.digest in template
        kept = [text for e, text in self.blocks if not (e.deleted or e.skipped) and e.text_level == self.text_level]
        return "\n".join(kept), sum(e.deleted for e, _ in self.blocks)


def _subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The subtrees of every page that can be template, and a 0 for the page itself."""
    for batch in batches:
        found = []
        for site, page, html in zip(batch["site"], batch["page"], batch["html"]):
            read = Page(html)
            text = int.from_bytes(xxhash.xxh64_digest(read.text()[0].encode("utf-8", "replace")), "big", signed=True)
            found += [(site, page, text, tree) for tree in {0, *(e.digest for e in read.elements if e.removable)}]
        yield pd.DataFrame(found, columns=["site", "page", "text", "tree"])


def _main_text(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        read = [Page(html).text(frozenset(trees if trees is not None else ()))
                for html, trees in zip(batch["html"], batch["trees"])]
        out = batch[["page_id", "no_id", "url"]].copy()
        out["text"], out["template_blocks"] = [t for t, _ in read], [n for _, n in read]
        yield out


def extracted(pages: DataFrame, template: Template = Template()) -> DataFrame:
    """page_id, url, text, n_chars and template_blocks (text blocks deleted as template) of every page."""
    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[^/?#]*//([^/?#]*)", 1))
    page_id = F.col("page_id").cast("bigint")
    keyed = pages.select(F.coalesce(page_id, F.lit(0)).alias("page_id"), page_id.isNull().alias("no_id"), "url",
                         html.alias("html"), F.xxhash64(host).alias("site"), F.xxhash64(html).alias("page"))
    seen = written(keyed.select("site", "page", "html").mapInPandas(
        _subtrees, "site bigint, page bigint, text bigint, tree bigint"), "page-subtrees")

    counts = seen.select("site", "text", "tree").distinct().groupBy("site", "tree").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.where("tree = 0").select("site", F.col("n").alias("pages"))
    recurring = counts.where((F.col("tree") != 0) & (F.col("n") >= template.min_pages)).join(sizes, "site") \
        .where(F.col("n") >= F.col("pages") * template.min_share).select("site", "tree")
    # Template subtrees by page grow with the pages, so the pages move to them once, at any size.
    trees = seen.join(recurring, ["site", "tree"]).groupBy("site", "page").agg(F.collect_set("tree").alias("trees"))

    return (
        keyed.join(trees.hint("merge"), ["site", "page"], "left").select("page_id", "no_id", "url", "html", "trees")
        .mapInPandas(_main_text, "page_id bigint, no_id boolean, url string, text string, template_blocks bigint")
        .select(F.when(~F.col("no_id"), F.col("page_id")).alias("page_id"), "url", "text",
                F.char_length("text").cast("bigint").alias("n_chars"), "template_blocks")
    )

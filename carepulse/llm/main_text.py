"""The article text of a web page, found by tag-path ratios.

A page is read as blocks of text, each with the path of block tags that
leads to it.  Blocks of one path belong together: for every path the text
length and the punctuation per block are added up, smoothed over paths that
share most of their tags, and combined into one score.  The element that
holds most of the best paths' text is kept whole; elsewhere, paths that score
far below the best one are left out.  Page parts whose tags or names say that
they are not the article do not count, unless the article lies in them.

Elements and paths are numbered after those around them, so that sums over
all of them take one walk up or down, however deep a page is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm.stored import table
from carepulse.workspace import prepare_workers

#: Paths below this share of the best path's score are not content.
MIN_SHARE = 0.1
#: Paths above this share tell where the content is.
STRONG_SHARE = 0.5
#: What a path's ratio counts for another path, for each tag that only one of them has.
_FADING = 0.5

_TAG_START = re.compile(r"<(?:(!--)|([!?])|(/?)([a-zA-Z][^\s/>]*))")
_TAG_END = re.compile(r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt "
    "s samp small span strike strong sub sup time tt u var".split()
)
# Elements that never hold article text.
_CHROME = set("head nav footer button select menu svg object audio video canvas map".split())
# Elements that hold none, unless they wrap the whole article.
_ASIDE = {"aside", "form", "dialog"}
# Names in class, id and role that mark such parts.
_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar "
    "comment comments disqus reply replies respond notice notices cookie cookies consent gdpr popup "
    "modal overlay newsletter subscribe signup login share sharing social breadcrumb breadcrumbs menu "
    "nav navbar navigation footer masthead related recommended widget pagination pager copyright "
    "legal disclaimer search complementary contentinfo alert toolbar skip".split()
)
# Elements that are one piece of a text.  Inside an article their names say nothing.
_PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote".split())
_PIECES = _PARAGRAPHS | {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot"}
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
# An opening tag ends open elements of these kinds, as browsers do.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}


@dataclass
class Block:
    """A run of text with nothing but inline tags in it."""

    element: int
    text: str
    linked: int


@dataclass
class Element:
    tag: str
    parent: int
    #: Number of the path of tags that leads here.
    path: int
    chrome: bool
    in_article: bool


@dataclass
class Page:
    """A page's elements and text blocks in order; element 0 is the page itself."""

    elements: list[Element] = field(default_factory=lambda: [Element("", -1, 0, False, False)])
    #: Each path's parent: the path without its last tag.
    paths: list[int] = field(default_factory=lambda: [-1])
    blocks: list[Block] = field(default_factory=list)
    #: Parts that are not the article by their tag or name.
    doubtful: set[int] = field(default_factory=set)
    articles: set[int] = field(default_factory=set)

    def sizes(self, found: list[Block]) -> list[int]:
        """Characters of text in every element."""
        sizes = [0] * len(self.elements)
        for block in found:
            sizes[block.element] += len(block.text)
        for number in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[number].parent] += sizes[number]
        return sizes

    def inside(self, chosen: set[int]) -> list[bool]:
        """For every element, whether it is or lies in one of the chosen ones."""
        found: list[bool] = []
        for number, element in enumerate(self.elements):
            found.append(number in chosen or (number > 0 and found[element.parent]))
        return found

    def content(self) -> list[Block]:
        """The blocks outside doubtful parts.

        Such a part stays if the page's largest article or main element, or
        else most of the text, is in it and outweighs the text outside.
        """
        doubtful = self.inside(self.doubtful)
        rest = sum(len(b.text) for b in self.blocks if not doubtful[b.element])
        sizes = self.sizes(self.blocks)
        if rest == sizes[0]:
            return self.blocks
        held = max((e for e in self.articles if sizes[e]), key=lambda e: (sizes[e], e), default=None)
        spared: set[int] = set()
        if held is None:
            spared = {e for e in self.doubtful if 2 * sizes[e] > sizes[0]}
        elif sizes[held] > rest:
            # An article that is nearly all of the main element is meant as well.
            spared = {e for e in self.articles if 2 * sizes[e] > sizes[held]}
            while held > 0:
                spared.add(held)
                held = self.elements[held].parent
        dropped = self.inside(self.doubtful - spared)
        return [b for b in self.blocks if not dropped[b.element]]


class _Reader:
    """Builds a page from its tags and texts."""

    def __init__(self) -> None:
        self.page = Page()
        self.in_link = False
        self._stack = [0]
        self._open_tags: Counter[str] = Counter()
        self._path_numbers: dict[tuple[int, str], int] = {}
        self._parts: list[str] = []
        self._linked = 0
        #: Hidden inline elements that are open: the tag, and how many parts came before.
        self._hidden: list[tuple[str, int]] = []

    def add(self, text: str) -> None:
        if text and not self.page.elements[self._stack[-1]].chrome:
            self._parts.append(text)
            if self.in_link:
                self._linked += len(text)

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self._parts)).split()) if self._parts else ""
        if text:
            self.page.blocks.append(Block(self._stack[-1], text, self._linked))
        self._parts, self._linked, self._hidden = [], 0, []

    def _pop(self) -> str:
        tag = self.page.elements[self._stack.pop()].tag
        self._open_tags[tag] -= 1
        return tag

    def open(self, tag: str, attributes: str) -> None:
        self.end_block()
        # A new block ends an open paragraph; an item ends the one before it.
        ends = _ENDS.get(tag, set()) | {"p"}
        while self.page.elements[self._stack[-1]].tag in ends:
            self._pop()
        parent, number = self._stack[-1], len(self.page.elements)
        above = self.page.elements[parent]
        # The header of a page is not content; that of an article is.
        chrome = above.chrome or tag in _CHROME or (tag == "header" and not above.in_article)
        if attributes and tag not in ("html", "body"):
            chrome = chrome or bool(_HIDDEN.search(attributes))
            if not (above.in_article and tag in _PARAGRAPHS) and _is_named(attributes):
                self.page.doubtful.add(number)
        if tag in _ASIDE:
            self.page.doubtful.add(number)
        if tag in ("article", "main"):
            self.page.articles.add(number)
        path = self._path_numbers.setdefault((above.path, tag), len(self.page.paths))
        if path == len(self.page.paths):
            self.page.paths.append(above.path)
        in_article = above.in_article or tag in ("article", "main")
        self.page.elements.append(Element(tag, parent, path, chrome, in_article))
        self._stack.append(number)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        self.end_block()
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def inline(self, tag: str, attributes: str, closing: bool) -> None:
        if tag == "a":
            self.in_link = not closing
        if self._hidden and closing and self._hidden[-1][0] == tag:
            self._parts = self._parts[: self._hidden.pop()[1]]
        elif not closing and (self._hidden or _HIDDEN.search(attributes)):
            self._hidden.append((tag, len(self._parts)))


def _is_named(attributes: str) -> bool:
    names = " ".join("".join(m) for m in _NAMED.findall(attributes))
    return any(word.lower() in _NAMES for word in _WORD.findall(names))


def read_page(html: str) -> Page:
    """The page's elements and texts.  A tag that never ends takes the rest of the page with it."""
    reader, at, quotes = _Reader(), 0, True
    while start := _TAG_START.search(html, at):
        reader.add(html[at : start.start()])
        comment, declaration, closing, tag = start.groups()
        if comment or declaration:
            mark = "-->" if comment else ">"
            end = html.find(mark, start.end())
            at = end + len(mark) if end >= 0 else len(html)
            continue
        # Quotes may hold a ">".  Where one is never closed, those after it no longer count.
        whole = _TAG_END.match(html, start.end()) if quotes else None
        quotes = whole is not None
        end = whole.end(1) if whole else html.find(">", start.end())
        if end < 0:
            at = len(html)
            break
        attributes, at, tag = html[start.end() : end], end + 1, tag.lower()
        if tag in _RAW:
            if not closing:
                last = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
                at = last.end() if last else len(html)
        elif tag in _VOID:
            # Of these, only a line break parts words.
            reader.add(" " if tag == "br" else "")
        elif tag == "hr":
            reader.end_block()
        elif tag in _INLINE:
            reader.inline(tag, attributes, bool(closing))
        elif closing:
            reader.close(tag)
        else:
            reader.open(tag, attributes)
    reader.add(html[at:])
    reader.end_block()
    return reader.page


def path_scores(page: Page, found: list[Block]) -> list[float]:
    """For every path, the text and punctuation per block of it and of paths like it."""
    counts, lengths, marks = ([0] * len(page.paths) for _ in range(3))
    for block in found:
        path = page.elements[block.element].path
        counts[path] += 1
        # Linked text speaks against a path.
        lengths[path] += max(0, len(block.text) - 2 * block.linked)
        marks[path] += len(_PUNCTUATION.findall(block.text))
    scores = [length / n * (1 + m / n) if n else 0.0 for n, length, m in zip(counts, lengths, marks, strict=True)]
    # First each path gets what longer paths add, then what comes from all others.
    for path in range(len(scores) - 1, 0, -1):
        scores[page.paths[path]] += _FADING * scores[path]
    for path in range(1, len(scores)):
        scores[path] += _FADING * (scores[page.paths[path]] - _FADING * scores[path])
    return scores


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by one space; empty if there is none."""
    page = read_page(html or "")
    found = page.content()
    by_path = path_scores(page, found)
    scores = [by_path[page.elements[b.element].path] for b in found]
    best = max(scores, default=0)
    strong = [b for b, score in zip(found, scores, strict=True) if score >= STRONG_SHARE * best]
    inside = page.inside({_container(page, strong)})
    kept = (b.text for b, score in zip(found, scores, strict=True) if inside[b.element] or score >= MIN_SHARE * best)
    return " ".join(kept)


def _container(page: Page, strong: list[Block]) -> int:
    """The innermost element that holds most of the text, other than one piece of it; or -1."""
    sizes = page.sizes(strong)
    large = (e for e in range(1, len(sizes)) if 2 * sizes[e] > sizes[0] and page.elements[e].tag not in _PIECES)
    return max(large, default=-1)


def with_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page as ``into``; a null page has an empty one."""
    prepare_workers(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages_html in batches:
            yield pages_html.map(main_text)

    return pages.withColumn(into, extracted(F.coalesce(F.col(f"`{html}`"), F.lit(""))))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = with_main_text(table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

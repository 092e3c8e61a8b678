"""Extract the main text of web pages, without menus, adverts, comments and other surroundings.

The standard library's parser passes its events on as it reads.  They make
lines of text, one for each block of the page, and a tree of the elements that
hold them.  Lines in elements that name themselves as surroundings go.  Of the
others, those with much text for each tag and little of it in links stand out,
once each line's ratio is smoothed with its neighbours'; lines above a
threshold are clusters of content.  The main text is all of the element that
holds these clusters, short lines and headings included.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.common import read, with_python

#: Elements whose text is never shown as such.
UNSEEN = frozenset("head script style template noscript iframe object svg math canvas audio video datalist".split())
#: Elements that hold surroundings by their meaning.
SURROUNDINGS = frozenset("nav footer aside form menu dialog button select textarea".split())
#: Elements that can hold an article.
HOLDERS = frozenset("html body main article section div table tbody tr td center header figure blockquote details ul ol dl".split())
#: Elements that end a line of text, beside those above.
LINES = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre hr address figcaption summary caption thead tfoot th fieldset legend option title".split())
#: Roles that mark surroundings.
ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())
#: Words that mark surroundings when a class or id begins or ends with them.
MARKS = frozenset(
    "ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination "
    "popup promo promotion recommended related replies respond share sharing sidebar signup skip social sponsor sponsored subscribe "
    "subscription toolbar widget".split())
#: Words before a mark that tell how a page is laid out, not what the element is.
LAYOUT = frozenset("has with without no".split())

_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that have no end.
VOID = frozenset("br hr img input link meta col embed source track wbr area base".split())
#: Lines on each side that a line's ratio is smoothed with, and their weights.
REACH = 2
WEIGHTS = np.exp(-0.5 * np.arange(-REACH, REACH + 1) ** 2)
#: So many lines in a row with nothing but links are a menu.
MENU_LINES = 3
#: The share of the content that an element must hold to be looked into.
MOST = 0.8


@functools.cache
def _named_mark(name: str) -> str:
    """The word by which a class or id tells what its element is, if it does."""
    words = [w.lower() for w in _WORDS.findall(name)]
    if words and words[0] not in LAYOUT:
        for word in (words[0], words[-1]):
            if word in MARKS or word == "header":
                return word
    return ""


def _marks(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """What marks an element as surroundings: its tag, its role, its class or its id."""
    marks = {tag} if tag in SURROUNDINGS or tag == "header" else set()
    for name, value in attrs:
        if name == "role" and (value or "").lower() in ROLES:
            marks.add("role")
        elif name in ("class", "id") and value and tag not in ("html", "body", "main"):
            marks.update(map(_named_mark, value.split()))
    return marks - {""}


class Line(NamedTuple):
    """A block's text, the tags since the last one, the characters in links, the element that holds it, and whether it is a heading."""

    text: str
    tags: int
    linked: int
    holder: int
    heading: bool


class PageLines(HTMLParser):
    """The lines of a page, and the tree of elements that hold them.

    ``parents`` and ``names`` describe the elements, the page itself being 0.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parents, self.names = [0], ["page"]
        self._path: list[tuple[str, int, bool]] = [("page", 0, False)]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._tags = self._linked = self._links = 0
        self._heading = False

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.lines.append(Line(text, self._tags, self._linked, self._path[-1][1], self._heading))
            self._tags = 0
        self._text.clear()
        self._linked = self._links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._links += 1
        hidden = self._path[-1][2]
        marks = _marks(tag, attrs) if not hidden and (attrs or tag in SURROUNDINGS or tag == "header") else ()
        marked = tag in UNSEEN or (bool(marks) and not (marks == {"header"} and (self._open["article"] or self._open["main"])))
        if tag in HOLDERS or tag in LINES or marked:
            self._end_line()
            self._heading = tag in HEADINGS
        self._tags += 1
        if (tag in HOLDERS or marked) and tag not in VOID:
            if not hidden and not marked:
                self.parents.append(self._path[-1][1])
                self.names.append(tag)
            self._path.append((tag, len(self.names) - 1, hidden or marked))
            self._open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(0, self._links - 1)
        if tag in HOLDERS or tag in LINES or self._open[tag]:
            self._end_line()
            self._heading = False
        if self._open[tag]:
            closed = None
            while closed != tag:
                closed = self._path.pop()[0]
                self._open[closed] -= 1

    def handle_data(self, data: str) -> None:
        if not self._path[-1][2]:
            self._text.append(data)
            if self._links:
                self._linked += len(data)

    def close(self) -> None:
        """End the page; a tag or comment that never ends shows no text."""
        if re.match("<[a-zA-Z/!?]", self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_line()


def _content(lines: list[Line]) -> tuple[np.ndarray, np.ndarray]:
    """Which lines lie in clusters of much text for few tags, and which are content by themselves."""
    chars = np.array([len(line.text) for line in lines], float)
    tags = np.array([line.tags for line in lines], float)
    linked = np.array([line.linked for line in lines], float)
    ratio = np.maximum(chars - linked, 0) / np.maximum(tags, 1)
    smooth = np.convolve(ratio, WEIGHTS)[REACH:-REACH] / np.convolve(np.ones(len(ratio)), WEIGHTS)[REACH:-REACH]
    limit = min(max(smooth.std(), smooth.mean() / 2), smooth.max())
    heading = np.array([line.heading for line in lines])
    return (smooth >= limit) & (2 * linked <= chars), (ratio >= limit) | heading


def _inside(page: PageLines) -> np.ndarray:
    """Which lines the element with the main text holds."""
    clustered, content = _content(page.lines)
    chars = np.array([len(line.text) for line in page.lines])
    at = np.array([line.holder for line in page.lines])
    size = len(page.names)
    good = np.bincount(at, chars * clustered, size)
    own = np.bincount(at, chars * np.where(content, 1, -1), size)
    best = [(0.0, 0)] * size
    for k in range(size - 1, 0, -1):  # an element comes after its parent
        up = page.parents[k]
        good[up] += good[k]
        own[up] += own[k]
        best[up] = max(best[up], (good[k], k))
    path = [0]
    while best[path[-1]][0] >= MOST * good[0] and best[path[-1]][1]:
        path.append(best[path[-1]][1])
    articles = [k for name in ("main", "article") for k in path if page.names[k] == name]
    if articles:
        chosen = articles[-1]
    else:
        chosen = path.pop()
        # What lies around it belongs to it if most of that is content too.
        while path and own[path[-1]] >= own[chosen]:
            chosen = path.pop()
    inside = np.zeros(size, bool)
    inside[chosen] = True
    for k in range(chosen + 1, size):
        inside[k] = inside[page.parents[k]]
    return inside[at]


def extract(html: str | None) -> str:
    """The main text of a page: its blocks in order, separated by an empty line."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    lines = []
    for only_links, run in groupby(page.lines, lambda line: line.linked >= len(line.text)):
        run = list(run)
        if not only_links or len(run) < MENU_LINES:
            lines += run
    page.lines = lines
    if not page.lines:
        return ""
    return "\n\n".join(line.text for line, kept in zip(page.lines, _inside(page)) if kept)


def main_texts(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main ``text``; a column of that name is replaced, all others are kept.

    Character references are decoded and white space within a block becomes
    one blank.  Null and empty pages, and pages with nothing but surroundings,
    give an empty text.  Broken and unclosed markup is read as far as it goes.
    Rows are independent: repeated ones stay, and an empty table stays empty.
    """
    with_python(pages.sparkSession)

    @F.pandas_udf("string")
    def text(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            yield column.map(extract, na_action=None)

    return pages.withColumn("text", text(F.coalesce(F.col(html).cast("string"), F.lit(""))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all rows of the ``pages`` table."""
    return main_texts(read(spark, data_dir, "pages", "page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

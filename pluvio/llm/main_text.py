"""The main text of web pages, found in the distribution of text over their lines.

Markup is stripped so that every block becomes a line and everything that is
never part of an article (menus, adverts, scripts and so on) leaves blank
lines. Text lengths are summed over windows of lines. Where the sums surge up
from nothing a region of text begins, and where they dive back to nothing it
ends; the text between these points is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

#: Lines in a window; as many blank lines separate two regions.
WINDOW = 3
#: A region outside an article must reach this many characters in a window, or as many as the fullest region.
SURGE = 80

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose start and end separate lines.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements that an open paragraph or list item can't reach out of.
SCOPES = frozenset("article aside div dl fieldset footer form header main nav ol section table td th ul".split())
# Elements that hold no article text wherever they stand.
NEVER = frozenset("aside button canvas datalist dialog footer iframe menu nav noscript object optgroup option script select style svg template textarea title".split())
# Elements that hold none unless an article begins inside them, or around them for a header.
SELDOM = frozenset("form header".split())
# Roles of such elements.
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
# Words in class names and ids that mark such elements.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adsbygoogle|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|login|menu|modal|nav|navbar|"
    r"navigation|newsletter|notice|notification|overlay|pager|pagination|popup|promo\w*|recommended|related|replies|respond|share|sharing|"
    r"sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])|(?:^|\s)(?:site-|main-|top-|page-)?(?:header|masthead|topbar)(?=$|\s)",
    re.IGNORECASE,
)
# Class names such as "has-sidebar" speak of the page, not of the element.
ABOUT_PAGE = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[-_]\S+", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

PLAIN, ARTICLE, SKIPPED, BARRED = range(4)


class _Lines(HTMLParser):
    """Reads a page into ``lines``: text, characters that count, and whether it stands in an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self.open: list[tuple[str, int]] = []
        self.names: Counter[str] = Counter()
        self.words: list[str] = []
        self.linked = 0

    @property
    def state(self) -> int:
        return self.open[-1][1] if self.open else PLAIN

    def end_line(self) -> None:
        text = " ".join("".join(self.words).split())
        if text:
            inside = self.state == ARTICLE
            self.lines.append((text, len(text) if inside else max(len(text) - self.linked, 0), inside))
        self.words, self.linked = [], 0

    def gap(self) -> None:
        self.lines += [("", 0, False)] * WINDOW

    def judge(self, tag: str, attrs: list[tuple[str, str | None]]) -> int:
        """What the text in a new element is, given the elements around it."""
        around = self.state
        if around == BARRED or tag in NEVER:
            return BARRED
        named = {name: value or "" for name, value in attrs}
        label = " ".join(ABOUT_PAGE.sub("", named.get(name, "")) for name in ("class", "id"))
        hidden = "hidden" in named or HIDDEN.search(named.get("style", ""))
        if tag in ("article", "main"):
            return BARRED if hidden or re.search(r"\bcomment", label, re.IGNORECASE) else ARTICLE
        if tag in ("html", "body") or around == SKIPPED:
            return around
        if hidden or named.get("role", "").lower() in ROLES or FURNITURE.search(label):
            return BARRED if re.search(r"comment|related|sidebar|replies", label, re.IGNORECASE) else SKIPPED
        return SKIPPED if tag in SELDOM and not (tag == "header" and around == ARTICLE) else around

    def close_to(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """Closes the nearest open ``tag`` and all that is open in it, unless one of ``within`` comes first."""
        if not self.names[tag]:
            return
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if self.open[at][0] in within:
                return
            at -= 1
        before = self.state
        for name, _ in self.open[at:]:
            self.names[name] -= 1
        del self.open[at:]
        if self.state != before and tag in BLOCKS:
            self.gap()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.close_to("p", SCOPES)
            if tag == "li":
                self.close_to("li", SCOPES)
        elif tag in ("br", "td", "th"):
            self.words.append(" ")
        if tag in VOID:
            return
        state = self.judge(tag, attrs)
        if state != self.state and tag in BLOCKS:
            self.gap()
        self.open.append((tag, state))
        self.names[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.close_to(tag)

    def handle_data(self, data: str) -> None:
        if self.state < SKIPPED:
            self.words.append(data)
            if self.names["a"]:
                self.linked += len(data)


def regions(lengths: np.ndarray) -> list[tuple[int, int, int]]:
    """(first line, line after the last, fullest window) of every stretch between a surge of the window sums and the next dive."""
    sums = np.convolve(lengths, np.ones(WINDOW, np.int64))
    full = np.concatenate([[False], sums > 0, [False]])
    edges = np.flatnonzero(full[1:] != full[:-1])
    # Window i ends at line i, so that the last full one ends WINDOW - 1 lines after the last text.
    return [(a, b - WINDOW + 1, int(sums[a:b].max())) for a, b in zip(edges[::2], edges[1::2])]


def main_text(html: str | None) -> str:
    """The article of one page, its blocks separated by blank lines; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    # A comment or tag that the page breaks off in is no text.
    if page.rawdata.startswith("<!--"):
        page.feed("-->")
    elif re.match(r"</?[a-zA-Z]", page.rawdata):
        page.rawdata = ""
    page.close()
    page.end_line()
    found = regions(np.array([length for _, length, _ in page.lines], np.int64)) if page.lines else []
    in_article = [r for r in found if page.lines[r[0]][2]]
    if not in_article:
        least = min(SURGE, max((fullest for *_, fullest in found), default=0))
        in_article = [r for r in found if r[2] >= least]
    return "\n\n".join(text for a, b, _ in in_article for text, *_ in page.lines[a:b] if text)


@pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the article of each page in ``name``.

    References such as ``&amp;`` are decoded, white space in a block becomes one
    blank, and blocks are joined by an empty line. Null and empty pages, and
    pages without any article, have an empty text. Rows that repeat are kept, an
    empty table gives no rows, and a column already called ``name`` is replaced.
    """
    return pages.withColumn(name, _main_texts(F.coalesce(F.col(html_col), F.lit(""))))

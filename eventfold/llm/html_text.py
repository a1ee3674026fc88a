"""Main text of web pages from parser events and text-to-tag ratios.

The page is read as a stream of parser events into lines, one per block
element.  Lines with much text and few tags, after smoothing over their
neighbours, mark where the content is; the element that holds them is the
content region, and all of its text is kept but for the parts that the markup
itself declares to be something else (menus, notices, adverts, comments ...).
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
# Elements in which an open <p>, <li> ... is not closed by what follows.
CONTAINERS = BLOCKS - frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr tbody thead tfoot".split())
# Elements that a new one of the same kind closes.
CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
NEVER_TEXT = frozenset("script style noscript template title iframe object svg select textarea button canvas audio video head annotation annotation-xml".split())
# Elements that may stand in a <head>; any other one ends it, and so does text.
IN_HEAD = frozenset("title meta link base basefont bgsound script style noscript noframes template".split())
NOT_CONTENT = frozenset("nav footer aside form dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar".split())
# Words that a class name or id is made of when it declares an element to be something else than content.
NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
notice notices sidebar menu navbar nav navigation breadcrumb breadcrumbs footer header masthead comment comments disqus respond share
sharing social related newsletter subscribe subscription popup modal overlay login signup search widget widgets""".split())
# Those that do so within an article too, where many others are ordinary headings.
IN_ARTICLE = NAMES - frozenset("banner promotion footer header masthead respond related overlay login signup search widget widgets".split())
# Words that may stand beside them, as in "comments-section" or "left-sidebar".
BESIDE = frozenset("""area bar block body bottom box button buttons container content form global group holder inner item items left link links list
main outer page panel right section site slot top unit wrap wrapper""".split())
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
SMOOTHING = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
SMOOTHING /= SMOOTHING.sum()


class PageLines(HTMLParser):
    """Collects lines (text, tags, characters in links, element, declared content) and the elements around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [("", False, False, 0)]  # tag, not content, never text, element
        self.open = Counter()
        self.parents, self.tags, self.last = [0], [""], [0]
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self.text: list[str] = []
        self.n_tags = self.linked = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers of the source are not needed."""
        return j

    def end_line(self) -> None:
        if not self.text:
            return
        text = " ".join("".join(self.text).split())
        if text:
            _, other, _, element = self.stack[-1]
            self.lines.append((text, self.n_tags, self.linked, element, not other))
            self.n_tags = self.linked = 0
        self.text.clear()

    def pop_to(self, position: int) -> None:
        for tag, _, _, element in self.stack[position:]:
            self.open[tag] -= 1
            self.last[element] = len(self.parents) - 1
        del self.stack[position:]

    def close_open(self, tags: set[str]) -> None:
        """Close the nearest of ``tags`` unless a container lies between."""
        if any(self.open[t] for t in tags):
            for position in range(len(self.stack) - 1, 0, -1):
                tag = self.stack[position][0]
                if tag in tags:
                    return self.pop_to(position)
                if tag in CONTAINERS:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self.pop_to(len(self.stack) - 1)
        if tag in BLOCKS:
            self.end_line()
            self.close_open({"p"})
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        self.n_tags += 1
        if tag in VOID:
            return
        if tag in CLOSED_BY_NEXT:
            self.close_open(CLOSED_BY_NEXT[tag])
        if tag == "body":
            self.close_open({"head"})
        _, other, never, parent = self.stack[-1]
        element = parent
        if tag in CONTAINERS:
            element = len(self.parents)
            self.parents.append(parent)
            self.tags.append(tag)
            self.last.append(element)
        self.stack.append((tag, other or self.declared_other(tag, attrs), never or tag in NEVER_TEXT, element))
        self.open[tag] += 1

    def declared_other(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        in_article = self.open["article"] or self.open["main"]
        if tag in NOT_CONTENT or (tag == "header" and not in_article):
            return True
        if not attrs or tag in ("html", "body", "main"):
            return False
        values = dict(attrs)
        if "hidden" in values or (values.get("role") or "").lower() in ROLES:
            return True
        names = (values.get("class") or "").split()
        # Within an article, ids of headings and sections name their subject.
        if not in_article or tag == "div":
            names += (values.get("id") or "").split()
        declaring = IN_ARTICLE if in_article or tag == "article" else NAMES
        words = [{word.lower() for word in WORD.findall(name)} for name in names]
        return any(found & declaring and found <= declaring | BESIDE for found in words)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.n_tags += 1
        if self.open[tag]:
            for position in range(len(self.stack) - 1, 0, -1):
                if self.stack[position][0] == tag:
                    return self.pop_to(position)
        return None

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] == "head" and data.strip():
            self.pop_to(len(self.stack) - 1)
        if not self.stack[-1][2]:
            self.text.append(data)
            if self.open["a"]:
                self.linked += len(data)


def smoothed_ratios(lines: list[tuple[str, int, int, int, bool]]) -> np.ndarray:
    """Characters per tag of each line, averaged over its neighbours."""
    ratio = np.array([len(text) / max(1, tags) for text, tags, *_ in lines])
    return np.convolve(np.pad(ratio, 2, mode="edge"), SMOOTHING, mode="valid")


def content_lines(page: PageLines, ratios: np.ndarray) -> list[bool]:
    """Which lines are content, given their smoothed ratios.

    Lines above the mean ratio form clusters; the text in clusters that each
    element holds tells where the content is.  An article with most of it is the
    content.  Else all text is, but for elements beside the clusters that
    consist of links for the most part: menus that are not declared as such.
    """
    lines, parents = page.lines, page.parents
    allowed = np.array([content for *_, content in lines])
    if not allowed.any():
        return allowed.tolist()
    clustered = allowed & (ratios >= min(ratios[allowed].mean(), ratios[allowed].max()))
    held, size, linked = np.zeros((3, len(parents)), dtype=np.int64)
    for (text, _, links, element, content), dense in zip(lines, clustered.tolist()):
        held[element] += len(text) * dense
        size[element] += len(text) * content
        linked[element] += links * content
    for i in range(len(parents) - 1, 0, -1):
        for total in (held, size, linked):
            total[parents[i]] += total[i]
    for tag in ("article", "main"):
        of_kind = [i for i, found in enumerate(page.tags) if found == tag]
        region = max(of_kind, key=held.__getitem__, default=0)  # the outermost if one holds another
        if region and 2 * held[region] >= held[0]:
            return [content and region <= element <= page.last[region] for *_, element, content in lines]
    core = max(i for i, total in enumerate(held) if total >= 0.8 * held[0])
    menu = [False] * len(parents)
    for i in range(1, len(parents)):
        beside = not core <= i <= page.last[core] and not held[i]
        menu[i] = menu[parents[i]] or bool(beside and 2 * linked[i] > size[i])
    return [content and not menu[element] for *_, element, content in lines]


def main_text(html: str | None) -> str:
    """The content of a page as blocks separated by an empty line; empty if there is none."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    page.pop_to(0)
    if not page.lines:
        return ""
    return "\n\n".join(text for (text, *_), content in zip(page.lines, content_lines(page, smoothed_ratios(page.lines))) if content)


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each whole page in ``out_col``; null pages and pages without content give an empty text."""
    @F.pandas_udf("string")
    def text(pages_html: pd.Series) -> pd.Series:
        return pages_html.map(main_text, na_action=None)

    return pages.withColumn(out_col, text(F.col(html_col)))

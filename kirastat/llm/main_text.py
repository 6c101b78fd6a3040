"""Taking the main text out of web pages by scoring the element tree.

Every block of text passes points for its length and its commas to the elements
around it: all to the nearest container and to an enclosing article, half to the
container above. A container loses the share of its text that is links. The best one
is kept, with those of its siblings that look like parts of the same text.

Menus, forms, adverts, comments and other parts that are never the main text are left
out beforehand, by their element or by the beginning of a class or id.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SIBLING_SHARE = 0.2
MOSTLY_LINKS = 0.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("html body main article section div td".split())
BLOCKS = CONTAINERS | frozenset("""address blockquote caption center dd details dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li menu nav ol p pre summary table tbody tfoot th thead tr
    ul aside""".split())
# An element of the first kind ends when one of its own group begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}
LEFT_OUT = frozenset("""head title script style noscript template svg math iframe object canvas audio video nav aside footer
    form button select textarea dialog menu""".split())
# Beginnings of class names and ids of parts that are not the main text.
LEFT_OUT_NAMES = re.compile(r"""(?:^|\s)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side-bar|menu|nav|navbar|
    navigation|breadcrumbs?|footer|comments?|disqus|respond|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|
    newsletter|subscri\w*|signup|login|share|sharing|social|related|recommend\w*|pagination|pager|skip|widget)(?=[\s_-]|$)""",
                            re.IGNORECASE | re.VERBOSE)


TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
TAG_REST = re.compile(r"""(?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*+>""")
NAMING = re.compile(r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"\shidden(?=[\s>/])", re.IGNORECASE)
# Elements whose content is text up to their end tag, whatever it looks like.
RAW_END = {x: re.compile(rf"</{x}(?=[\s/>])", re.IGNORECASE) for x in ("script", "style", "title", "textarea", "iframe")}


class _Tree:
    """Reads a page into containers and blocks of text."""

    def __init__(self) -> None:
        self.open = [("", 0)]
        self.is_open: Counter[str] = Counter()
        self.left_out = 0
        # Of each container: the one around it, an enclosing article, and points.
        self.above, self.article, self.points = [0], [0], [0.0]
        self.size, self.linked = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.pieces: list[str] = []
        self.link_size = 0

    def read(self, html: str) -> None:
        """Pass through the page once, tag by tag; a broken tag or comment at the end is dropped."""
        at, last = 0, html.rfind(">")
        while at < len(html):
            begin = html.find("<", at)
            tag = TAG.match(html, begin) if begin >= 0 else None
            mark = html[begin + 1:begin + 2] if begin >= 0 else ""
            if begin >= 0 and not tag and mark not in ("!", "?", "/"):
                begin = html.find("<", begin + 1)
                self.on_text(html[at:begin] if begin >= 0 else html[at:])
                at = begin if begin >= 0 else len(html)
                continue
            self.on_text(html[at:begin] if begin >= 0 else html[at:])
            if begin < 0 or begin > last:
                return
            if not tag:
                close = "-->" if html.startswith("<!--", begin) else ">"
                end = html.find(close, begin + 2)
                at = end + len(close) if end >= 0 else len(html)
                continue
            rest = TAG_REST.match(html, tag.end())
            at = rest.end() if rest else html.find(">", begin) + 1
            name = tag[2].lower()
            if tag[1]:
                self._pop({name})
                continue
            self.on_start(name, html[tag.end():at])
            if name in RAW_END:
                end = RAW_END[name].search(html, at)
                at = end.start() if end else len(html)

    def _end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            own = self.open[-1][1]
            points = 1 + text.count(",") + len(text) / 100
            self.points[own] += points
            self.points[self.above[own]] += points / 2 * (self.above[own] not in (own, self.article[own]))
            self.points[self.article[own]] += points * (self.article[own] not in (0, own))
            self.size[own] += len(text)
            self.linked[own] += min(self.link_size, len(text))
            self.blocks.append((own, text))
        self.pieces, self.link_size = [], 0

    def _pop(self, down_to: set[str], stop: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these names, and all within it, unless one of ``stop`` is around it."""
        if not any(self.is_open[name] for name in down_to):
            return
        at = len(self.open) - 1
        while self.open[at][0] not in down_to:
            if self.open[at][0] in stop or not at:
                return
            at -= 1
        if any(name in BLOCKS for name, _ in self.open[at:]):
            self._end_block()
        for name, _ in self.open[at:]:
            self.is_open[name] -= 1
        del self.open[at:]
        self.left_out = 0 if self.left_out >= len(self.open) else self.left_out

    def on_start(self, tag: str, attributes: str) -> None:
        if tag in BLOCKS and not self.left_out:
            self._pop({"p"}, BLOCKS - {"p"})
            self._end_block()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in ENDED_BY:
            self._pop(ENDED_BY[tag], frozenset(("ul", "ol", "dl", "table")))
        if tag in VOID:
            return
        own = self.open[-1][1]
        if not self.left_out:
            names = " ".join(x.strip("\"'") for x in NAMING.findall(attributes)) if attributes != ">" else ""
            whole = tag in ("html", "body", "main", "article") and not (tag == "article" and self.is_open["article"])
            if (tag in LEFT_OUT or tag == "header" and not self.is_open["article"] or HIDDEN.search(attributes)
                    or names and not whole and LEFT_OUT_NAMES.search(names)):
                self.left_out = len(self.open)
            elif tag in CONTAINERS:
                number = len(self.above)
                self.above.append(own)
                self.article.append(self.article[own] or number * (tag == "article"))
                self.points.append(0.0)
                self.size.append(0)
                self.linked.append(0)
                own = number
        self.open.append((tag, own))
        self.is_open[tag] += 1

    def on_text(self, text: str) -> None:
        if text and not self.left_out:
            self.pieces.append(unescape(text))
            if self.is_open["a"]:
                self.link_size += len(text)

    def main_text(self) -> str:
        """The blocks of the best container and of its like siblings, in page order."""
        self._end_block()
        size, linked = self.size[:], self.linked[:]
        for k in range(len(size) - 1, 0, -1):
            size[self.above[k]] += size[k]
            linked[self.above[k]] += linked[k]
        share = [x / max(1, y) for x, y in zip(linked, size)]
        score = [x * (1 - y) for x, y in zip(self.points, share)]
        best = max(range(len(score)), key=score.__getitem__)
        around = self.above[best]
        kept = [False] * len(score)
        for k in range(len(score)):
            sibling = k and best and self.above[k] == around and score[k] >= SIBLING_SHARE * score[best]
            kept[k] = k == best or sibling and share[k] < MOSTLY_LINKS or bool(k) and k != around and kept[self.above[k]]
        # Loose blocks beside the best container belong to it within an article, not on the page as a whole.
        kept[around] = kept[around] or bool(self.article[around])
        return "\n\n".join(text for own, text in self.blocks if kept[own])


def main_text(html: str | None) -> str:
    """The main text of one page; empty if there is none."""
    if not html:
        return ""
    tree = _Tree()
    tree.read(html)
    return tree.main_text()


@F.pandas_udf(StringType())
def _main_texts(pages: pd.Series) -> pd.Series:
    return pages.map(main_text)


def extract_main_text(pages: DataFrame, html: str = "html", out: str = "text") -> DataFrame:
    """Add ``out``, the main text of each page, in place of a column of that name.

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line. Whole pages are read, however long or broken. A
    null or empty page, or one without text, gives an empty text. Other columns are kept.
    """
    return pages.withColumn(out, _main_texts(F.col(f"`{html}`").cast("string")))

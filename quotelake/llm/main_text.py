"""Main text of web pages as their maximum-scoring contiguous region.

A page is a sequence of words and tags. Words score positive, those of menus, adverts, forms
and other parts that are never main text score negative, and so do tags that divide blocks, by a
weight learned from pages whose main part is marked up. A linear scan finds the best region.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.llm.shared import text_column

_MAIN = {"article", "main"}
_NEVER = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "svg", "head", "title", "button", "select", "textarea", "dialog", "menu", "object", "canvas"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Their content is no text of the page, so it divides nothing either.
_CODE = {"script", "style"}
# Class names, ids and roles of parts other than the main text, with what may stand around them.
_PART = re.compile(
    r"(?:(?:site|page|global|main|top|bottom|left|right|cookie|post|user|reader)[_-]?)?"
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav|navbar"
    r"|navigation|newsletter|notice|popup|promo|related|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)"
    r"(?:[_-]?(?:area|bar|box|buttons?|container|items?|links?|list|posts?|section|thread|wrapper))?",
    re.IGNORECASE,
)
# The same for parts that a marked main part may have as its own.
_HEADER = re.compile(r"(?:site|page|global|main|top)?[_-]?header", re.IGNORECASE)
# Start tags that end an open element of these names, unless one of the last names lies between.
_BLOCKS = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "li", "dt", "dd", "main", "nav", "ol", "p", "pre", "section", "table", "ul"}
_ENDED_BY = [
    ({"li"}, ["li"], ["ul", "ol", "menu"]),
    ({"dt", "dd"}, ["dt", "dd"], ["dl"]),
    ({"td", "th"}, ["td", "th"], ["table"]),
    ({"tr", "tbody", "tfoot"}, ["tr"], ["table"]),
    ({"option", "optgroup"}, ["option"], ["select"]),
    (_BLOCKS, ["p"], ["td", "th", "table", "button", "object"]),
]


# A tag that the page ends in.
_CUT_TAG = re.compile(r"</?[a-zA-Z][^<>]*\Z")


class _Page(HTMLParser):
    """Items of a page: (tag or "", text, whether it can be main text, whether it lies in a marked main part).

    End tags that may be left out are filled in. A part that its name rules out stays if it holds
    a marked main part or most of the page's words, so a name never costs the whole article.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        # Element 0 is the page. Items name the elements that decide whether they count and are marked.
        self.found: list[tuple[str, str, int, int]] = []
        self.parent, self.never, self.part, self.main, self.words = [0], [False], [False], [False], [0]
        self.open: list[tuple[str, int]] = [("", 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # in self.open, for each name
        self.feed(_CUT_TAG.sub("", html))
        self.close()
        self.items = self._judged()

    def _judged(self) -> list[tuple[str, str, bool, bool]]:
        elements = range(1, len(self.parent))
        for e in elements:
            self.never[e] |= self.never[self.parent[e]]
        words = [0 if never else n for never, n in zip(self.never, self.words)]
        holds = [main and not part for main, part in zip(self.main, self.part)]
        for e in reversed(elements):
            words[self.parent[e]] += words[e]
            holds[self.parent[e]] |= holds[e]
        for e in elements:
            named = self.part[e] and not holds[e] and 2 * words[e] <= words[0]
            self.never[e] |= named or self.never[self.parent[e]]
            self.main[e] |= self.main[self.parent[e]]
        return [(tag, text, not self.never[own], self.main[inside]) for tag, text, own, inside in self.found]

    def _last(self, tags: list[str]) -> int:
        """Place of the innermost open element of these names, or 0."""
        return max((self.places[t][-1] for t in tags if self.places[t]), default=0)

    def _close_from(self, place: int) -> int:
        """Close all open elements from a place on; returns the outermost of them."""
        element = self.open[place][1]
        for tag, _ in self.open[place:]:
            self.places[tag].pop()
        del self.open[place:]
        return element

    def handle_starttag(self, tag, attrs):
        for starts, ended, between in _ENDED_BY:
            if tag in starts and (place := self._last(ended)) > self._last(between):
                self._close_from(place)
        above, own = self.open[-1][1], dict(attrs)
        names = [n for key in ("class", "id", "role") for n in (own.get(key) or "").split()]
        in_main = bool(self._last(["article", "main"]))
        part = any(_PART.fullmatch(n) or not in_main and _HEADER.fullmatch(n) for n in names)
        element = len(self.parent)
        self.parent.append(above)
        self.never.append(tag in _NEVER or tag == "header" and not in_main or "hidden" in own)
        self.part.append(part and tag not in ("html", "body"))
        self.main.append(tag in _MAIN)
        self.words.append(0)
        self.found.append((tag, "", element, above))
        if tag not in _EMPTY:
            self.places[tag].append(len(self.open))
            self.open.append((tag, element))

    def handle_endtag(self, tag):
        own = self.open[-1][1]
        if self.places[tag]:
            own = self._close_from(self.places[tag][-1])
        self.found.append((tag, "", own, self.open[-1][1]))

    def handle_data(self, data):
        tag, element = self.open[-1]
        if tag not in _CODE:
            self.words[element] += len(data.split())
            self.found.append(("", data, element, element))


def tag_weights(pages: Iterator[str]) -> dict[str, float]:
    """Learn from pages with a marked main part how far each tag speaks against main text.

    A weight is the logarithm of how many times more pages have the tag outside than inside, and
    0.1 at least. Tags of parts that are never main text don't count: those parts are known
    without them, and the lists and links of a menu say nothing about those of an article.
    """
    inside, outside = Counter(), Counter()
    for html in pages:
        items = _Page(html).items
        if any(main for *_, main in items):
            inside.update({tag for tag, _, usable, main in items if tag and usable and main})
            outside.update({tag for tag, _, usable, main in items if tag and usable and not main})
    return {t: max(0.1, math.log((outside[t] + 1) / (inside[t] + 1))) for t in inside.keys() | outside.keys()}


def best_region(scores: list[float]) -> slice:
    """The run of items with the greatest sum, in one scan; empty if no sum is positive."""
    best = total = 0.0
    start, region = 0, slice(0)
    for i, score in enumerate(scores):
        total += score
        if total > best:
            best, region = total, slice(start, i + 1)
        if total <= 0:
            total, start = 0.0, i + 1
    return region


def main_text(html: str, weights: dict[str, float], unknown: float = 0.5) -> str:
    """Text of the best region; parts in it that are never main text are left out."""
    items = _Page(html).items
    marked = any(main and usable and text.strip() for _, text, usable, main in items)
    scores = []
    for tag, text, usable, main in items:
        if tag:
            # Tags within a line or within a marked main part don't speak against it.
            scores.append(0 if tag in _INLINE or marked and main else -weights.get(tag, unknown))
        elif usable and (main or not marked):
            scores.append(len(text.split()))
        else:
            scores.append(0 if main else -len(text.split()))
    region = best_region(scores)
    parts = []
    for tag, text, usable, main in items[region]:
        if tag:
            parts.append("" if tag in _INLINE else " ")
        elif usable and (main or not marked):
            parts.append(text)
    return " ".join("".join(parts).split())


def page_texts(pages: DataFrame, samples: int = 500) -> DataFrame:
    """Main text of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text``. Character references are decoded, white space is
    one space, and blocks are joined in page order by one space. A null or empty page and one
    without main text have an empty text. Repeated rows are read once each. Tag weights are
    learned from at most ``samples`` pages that mark their main part, chosen by hash.
    """
    labelled = pages.where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    slot = F.pmod(F.xxhash64("page_id", "url"), F.lit(samples)).alias("slot")
    chosen = labelled.groupBy(slot).agg(F.min_by("html", F.xxhash64("url", "page_id")).alias("html")).orderBy("slot")
    weights = tag_weights(row.html for row in chosen.toLocalIterator() if row.html)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html, weights) for html in text_column(batch, "html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string")

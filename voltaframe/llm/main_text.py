"""The main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, raised for text
outside links and lowered for text inside them. The element whose children have the
largest sum of densities holds the article. From there the selection grows to
enclosing elements as long as none is less dense than the page's body, so that a
heading beside the paragraphs stays; it never leaves an ``article`` or ``main``.

Scripts, forms, menus, page headers and footers, sidebars, adverts, notices and
reader comments are left out beforehand by tag, role, class or id. Such a mark can be
wrong: an element that holds the page's only article, and a form or an element marked by
name that holds most of the text outside links, stays. The page is cut into tags and
texts with one regular expression and handled without recursion, so broken, unclosed and
very deeply nested markup is fine.

Inside a block white space becomes one space; blocks follow in page order, separated
by an empty line. Null and empty pages, and pages without text, give an empty text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from voltaframe.llm.arrow_columns import Compute, add_columns

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Their content is not markup.
RAW = set("script style textarea title noscript iframe template xmp".split())
CONTROLS = set("button select svg canvas".split())
LEFT_OUT = set("nav aside footer form object dialog menu".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
# An open element of the first kind ends where one of the second begins.
ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
}
ENDED_BY_ANY = set().union(*ENDED_BY.values())
# Classes, ids and roles that mark what is not the article.
NOISE = set(
    "ad ads advert adverts advertisement advertising adsense sponsored sponsor promo promotion banner cookie"
    " cookies consent gdpr notice popup modal overlay comment comments disqus respond sidebar menu nav navbar"
    " navigation breadcrumb breadcrumbs masthead footer share sharing social related recommended newsletter"
    " subscribe signup login search complementary contentinfo".split()
)
# They may stand beside such a name, as in "left-menu" or "site-footer".
PLACES = set("site top bottom left right box bar list area slot".split())
# Often longer than the article, and each may be an article element of its own.
READERS = set("comment comments disqus respond".split())
ARTICLE = {"article", "main"}
# How an element is marked: by its tag, by a name or as a form, or as reader comments.
BY_TAG, BY_NAME, BY_READERS = 1, 2, 3


def _mark(tag: str, attributes: str, in_article: bool) -> int:
    """How an element is marked as not being the article; 0 if it is not."""
    if attributes and tag not in ("html", "body"):
        noise = NOISE if in_article else NOISE | {"header"}
        for _, value in ATTRIBUTE.findall(attributes):
            for name in value.strip("\"'").lower().split():
                words = set(re.findall("[a-z]+", name))
                if words & noise and words <= noise | PLACES:
                    return BY_READERS if words & READERS else BY_NAME
        if HIDDEN.search(attributes):
            return BY_NAME
    if tag == "form":
        return BY_NAME
    return BY_TAG if tag in LEFT_OUT or (tag == "header" and not in_article) else 0


class Page:
    """Elements in page order: parent, tag and the counts the densities need."""

    def __init__(self, content: str) -> None:
        self.tags, self.parents = ["html"], [-1]
        self.own, self.own_linked = [0], [0]
        # (element, text) in page order; a text of None ends a block.
        self.pieces: list[tuple[int, str | None]] = []
        self._open = [0]
        # How many elements of a tag are open, and the place of the open paragraph.
        self._counts, self._paragraph = Counter(["html"]), 0
        # Open links and articles, now and (after the kind of mark) where each marked element began.
        self._links = self._articles = 0
        self._marked: dict[int, tuple[int, int, int]] = {}
        self._read(content)
        self._leave_out()

    def _text(self, text: str, linked: bool) -> None:
        if text:
            node, text = self._open[-1], html.unescape(text)
            size = len("".join(text.split()))
            self.own[node] += size
            self.own_linked[node] += size * linked
            self.pieces.append((node, text))

    def _close(self, place: int) -> None:
        for node in reversed(self._open[place:]):
            self._counts[self.tags[node]] -= 1
            if node in self._marked:
                _, self._links, self._articles = self._marked[node]
        del self._open[place:]

    def _start(self, tag: str) -> None:
        # A paragraph ends before any block, so one is open at most.
        if tag not in INLINE and self._counts["p"]:
            self._close(self._paragraph)
        elif self.tags[self._open[-1]] == "head" and tag not in VOID:
            self._close(len(self._open) - 1)
        while tag in ENDED_BY_ANY:
            # Inline elements without an end tag end with the block around them.
            place = next((i for i in range(len(self._open) - 1, 0, -1) if self.tags[self._open[i]] not in INLINE), 0)
            if tag not in ENDED_BY.get(self.tags[self._open[place]], ()):
                break
            self._close(place)
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.own.append(0)
        self.own_linked.append(0)
        if tag not in VOID:
            self._paragraph = len(self._open) if tag == "p" else self._paragraph
            self._counts[tag] += 1
            self._open.append(len(self.tags) - 1)

    def _read(self, content: str) -> None:
        at, end = 0, len(content)
        while at < end:
            found = MARKUP.search(content, at)
            self._text(content[at : found.start() if found else end], self._links > 0)
            if not found:
                break
            at = found.end()
            closing, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
            if not tag:
                continue
            tag = tag.lower()
            if tag in RAW and not closing:
                close = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(content, at)
                at = close.end() if close else end
                continue
            if tag not in INLINE:
                self.pieces.append((self._open[-1], None))
            elif tag == "br":
                self.pieces.append((self._open[-1], " "))
            if tag in CONTROLS:
                # Without an end tag before the next one of its kind, only the tag is left out.
                close = re.compile(rf"<(/?){tag}\b[^>]*>", re.IGNORECASE).search(content, at)
                at = close.end() if close and close[1] and not closing else at
            elif closing:
                self._links -= tag == "a" and self._links > 0
                self._articles -= tag in ARTICLE and self._articles > 0
                for place in range(len(self._open) - 1, 0, -1) if self._counts[tag] else ():
                    if self.tags[self._open[place]] == tag:
                        self._close(place)
                        break
            elif tag != "html":
                self._start(tag)
                mark = 0 if tag in VOID else _mark(tag, attributes, self._articles > 0)
                if mark:
                    self._marked[len(self.tags) - 1] = mark, self._links, self._articles
                self._links += tag == "a"
                self._articles += tag in ARTICLE

    def _leave_out(self) -> None:
        """Remove marked elements, but not those that hold the article."""
        n = len(self.tags)
        marks = [self._marked.get(i, (0,))[0] for i in range(n)]
        plain = [a - b for a, b in zip(self.own, self.own_linked)]
        articles = [int(t in ARTICLE) for t in self.tags]
        # Is the element, or one around it, marked?
        inside = marks[:]
        for node in range(1, n):
            inside[node] = inside[node] or inside[self.parents[node]]
        alone = not any(a and not i for a, i in zip(articles, inside))
        for node in range(n - 1, 0, -1):
            if marks[node] != BY_READERS:
                plain[self.parents[node]] += plain[node]
                articles[self.parents[node]] += articles[node]
        new, kept = [0] * n, [0]
        for node in range(1, n):
            most = marks[node] == BY_NAME and 2 * plain[node] > plain[0]
            stays = not marks[node] or (marks[node] != BY_READERS and (most or (alone and articles[node])))
            if new[self.parents[node]] < 0 or not stays:
                new[node] = -1
            else:
                new[node] = len(kept)
                kept.append(node)
        self.pieces = [(new[node], text) for node, text in self.pieces if new[node] >= 0]
        self.parents = [-1, *(new[self.parents[i]] for i in kept[1:])]
        self.tags, self.own, self.own_linked = ([x[i] for i in kept] for x in (self.tags, self.own, self.own_linked))

    def main_text(self) -> str:
        """The text of the selected element."""
        chosen = self._select()
        last, inside = chosen, {chosen}
        for node in range(chosen + 1, len(self.tags)):
            if self.parents[node] in inside:
                inside.add(node)
                last = node
        blocks, block = [], []
        for node, text in [*self.pieces, (chosen, None)]:
            if text is None:
                blocks.append(" ".join("".join(block).split()))
                block = []
            elif chosen <= node <= last and node in inside:
                block.append(text)
        return "\n\n".join(b for b in blocks if b)

    def _select(self) -> int:
        n = len(self.tags)
        chars, linked = self.own[:], self.own_linked[:]
        tags, link_tags = [0] * n, [int(t == "a") for t in self.tags]
        for node in range(n - 1, 0, -1):
            parent = self.parents[node]
            chars[parent] += chars[node]
            linked[parent] += linked[node]
            tags[parent] += tags[node] + 1
            link_tags[parent] += link_tags[node]
        body = next((i for i, t in enumerate(self.tags) if t == "body"), 0)
        share = linked[body] / max(chars[body], 1)

        def density(c: int, t: int, lc: int, lt: int) -> float:
            if not c:
                return 0.0
            base = log(c / max(c - lc, 1) * lc + share * c + e)
            return c / max(t, 1) * log(max(c / max(lc, 1) * max(t, 1) / max(lt, 1), 1)) / log(base + 1)

        densities = [density(*x) for x in zip(chars, tags, linked, link_tags)]
        sums = [density(c, 1, lc, 1) for c, lc in zip(self.own, self.own_linked)]
        for node in range(1, n):
            if self.tags[node] not in INLINE:
                sums[self.parents[node]] += densities[node]
        chosen = max(range(n), key=sums.__getitem__)
        while self.tags[chosen] not in ARTICLE and chosen not in (0, body):
            parent = self.parents[chosen]
            if parent in (0, body) or densities[parent] < densities[body]:
                break
            chosen = parent
        return chosen


def extract_main_text(pages: DataFrame, content: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of each page."""

    def start() -> Compute:
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            column = batch.column(batch.schema.get_field_index(content))
            return [pa.array((Page(x.as_py() or "").main_text() for x in column), pa.string())]

        return compute

    return add_columns(pages, StructType([StructField(text, StringType())]), start)

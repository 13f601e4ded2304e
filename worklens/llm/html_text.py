"""The main text of web pages, by their density of text.

The standard library's streaming parser turns a page into blocks, the lines of the page as
a reader sees them. Elements that never hold the main text, such as menus and scripts, are
left out at once. Each block has a ratio of text to tags; the ratios are smoothed over
neighbouring blocks and split in two clusters, and the dense cluster shows where the
content is. Forms and parts with names such as "sidebar" or "comments" are left out unless
they hold the article or much of the dense text, since layouts use these names for what is
around the content, too. Of the rest, the smallest part of the page that holds all dense
text is the main text, with all its blocks, however short.

Defined cases: a null or empty page has empty text, as has one without text outside of
menu elements and the like. Broken markup is read as far as it goes. Rows that repeat give equal
rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby s "
                   "samp small span strike strong sub sup time tt u var wbr br".split())
HIDDEN = frozenset("script style template noscript head title nav footer aside button select textarea "
                   "option iframe object svg canvas audio video dialog".split())
ARTICLE = frozenset(("article", "main"))
# Elements that can stand in a page's head. Any other one ends it, as does text.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# These open in the main text at the latest; a part that is never closed ends there. Paragraphs
# also stand in sidebars and footers.
IN_TEXT = frozenset("article main h1 h2 h3 h4 h5 h6 p".split())
WITH_PARAGRAPHS = ("aside", "footer")
TAGS = re.compile(r"<(/?)([a-z]+)(?=[\s/>])(?:[^<>]*(/)>)?", re.IGNORECASE)
# What stands beside the part with the dense text and still belongs to it, and the least
# length of such a paragraph.
HEADINGS, PARAGRAPH = ("h1", "h2", "h3"), 40
# Elements that hold one block of a longer text.
SINGLE = frozenset("p h1 h2 h3 h4 li pre blockquote td dd".split())
# Words in a class, id or role that name parts beside the main text.
BESIDE = re.compile(
    r"(?<![a-z])(?<!no-)(?<!has-)(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|"
    r"modal|nav|navbar|navigation|menu|breadcrumbs?|sidebar|complementary|footer|contentinfo|masthead|"
    r"(?<!entry[-_])(?<!post[-_])(?<!article[-_])(?<!story[-_])header|"
    r"comments?|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|"
    r"search|pagination|pager|widget|toolbar)(?![a-z])")
# Those that name texts of their own, which can be longer than the main text.
OTHER_TEXTS = re.compile(r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|"
                         r"comments?|replies|disqus|related|recommended|newsletter|subscribe|signup|login")
# The share of the dense text from which a part is not beside it.
MUCH, NEARLY_ALL = 0.5, 0.9
SMOOTHING = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)


class Blocks(HTMLParser):
    """Collects (element, text, tags) of each block, in page order. Elements are numbered as
    they open, so those inside an element follow it without a gap."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.names, self.parents, self.articles = [""], [0], [0]  # by element; 0 is the page
        self.open: list[tuple[str, int]] = [("", 0)]
        self.open_names: Counter[str] = Counter()
        self.hidden = 0  # the depth at which a hidden part began
        self.beside: dict[int, tuple[str, str]] = {}  # elements that may be beside the main text, and why
        self.tags_before: list[tuple[int, int]] = []  # by depth of those that are open
        self.parts: list[str] = []
        self.tags = 0
        self.blocks: list[tuple[int, str, int]] = []
        self.never_closed: set[str] = set()  # hidden elements that open more often than they close

    def read_page(self, html: str) -> None:
        """Parse a whole page. A tag whose quote is never closed ends at its next ``>``; any
        other markup that the page breaks off in is left out."""
        open_tags: Counter[str] = Counter()
        for ends, tag, closed in TAGS.findall(html):
            if not closed and (tag := tag.lower()) in HIDDEN:
                open_tags[tag] += -1 if ends else 1
        self.never_closed = {tag for tag, n in open_tags.items() if n > 0}
        self.feed(html)
        while self.rawdata.startswith("<") and len(self.rawdata) > 1:
            is_tag = self.rawdata[1].isalpha() and not self.cdata_elem
            rest = self.rawdata.partition(">")[2] if is_tag else ""
            self.rawdata = ""
            self.feed(rest)
        self.close()
        self.end_block()

    def parse_html_declaration(self, i: int) -> int:
        """Skip a declaration or marked section, of any kind."""
        if self.rawdata.startswith("<![CDATA[", i) and (end := self.rawdata.find("]]>", i)) > 0:
            return end + 3
        return self.rawdata.find(">", i) + 1 or -1

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((self.open[-1][1], text, self.tags))
                self.tags = 0
            self.parts = []

    def name_beside(self, tag: str, attributes: list[tuple[str, str | None]]) -> tuple[str, str] | None:
        """The name that puts an element beside the main text, if any does, and the word in
        it that says so. Within an article, a header is part of it."""
        in_article = self.articles[self.open[-1][1]] > 0
        if tag in ("html", "body") or tag in ARTICLE and not in_article:
            return None
        if tag == "form" or tag == "header" and not in_article:
            return "", tag
        if tag != "header":
            for k, v in attributes:
                for name in v.lower().split() if v and k in ("class", "id", "role") else ():
                    found = BESIDE.search(name)
                    if found and not (in_article and found[1] == "header"):
                        return name, found[1]
        return None

    def open_element(self, tag: str, beside: tuple[str, str] | None = None) -> None:
        element = self.open[-1][1]
        if (tag not in INLINE or beside) and not self.hidden:
            article = self.articles[element]
            self.parents.append(element)
            element = len(self.names)
            self.names.append(tag)
            self.articles.append(article or (element if tag in ARTICLE else 0))
            if beside:
                self.beside[element] = beside
                self.tags_before.append((len(self.open), self.tags))
        self.open.append((tag, element))
        self.open_names[tag] += 1

    def in_head(self) -> bool:
        """Whether the page's head is open, with no element open in it."""
        return self.hidden > 0 and self.open[-1][0] == "head" and self.hidden == len(self.open) - 1

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.hidden and (tag == "body" or tag not in IN_HEAD and self.in_head()):
            self.close_element("head")
        if self.hidden and self.never_closed and tag in IN_TEXT:
            part = self.open[self.hidden][0]
            if part in self.never_closed and not (tag == "p" and part in WITH_PARAGRAPHS):
                self.close_element(part)
        if self.hidden:
            if tag not in VOID:
                self.open_element(tag)
            return
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
            if tag == "p" or tag == "li":  # these end at the next of their kind
                self.close_element(tag, until=("ul", "ol", "div", "td", "section", "article", "main", "body"))
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in HIDDEN or tag not in ("html", "body") and any(k == "hidden" for k, _ in attributes):
            self.end_block()
            self.hidden = len(self.open)
            self.open_element(tag)
            return
        beside = self.name_beside(tag, attributes)
        if beside:
            self.end_block()
        self.open_element(tag, beside)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        """Hidden elements that close themselves, such as icons, hide nothing after them."""
        if tag in HIDDEN:
            self.tags += not self.hidden
        else:
            self.handle_starttag(tag, attributes)

    def close_element(self, tag: str, until: tuple[str, ...] = ()) -> None:
        if not self.open_names[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            name = self.open[depth][0]
            if name == tag:
                self.open_names.subtract(e[0] for e in self.open[depth:])
                del self.open[depth:]
                while self.tags_before and self.tags_before[-1][0] >= depth:
                    self.tags = self.tags_before.pop()[1]
                if self.hidden and depth <= self.hidden:
                    self.hidden = 0
                return
            if name in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if not self.hidden:
            self.tags += 1
            if tag not in INLINE or tag == self.names[self.open[-1][1]]:
                self.end_block()
        self.close_element(tag)

    def handle_data(self, data: str) -> None:
        if self.hidden and self.in_head() and data.strip():
            self.close_element("head")
        if not self.hidden:
            self.parts.append(data)

    def ends(self) -> list[int]:
        """The last element inside each element."""
        last = list(range(len(self.names)))
        for element in reversed(last[1:]):
            parent = self.parents[element]
            last[parent] = max(last[parent], last[element])
        return last


def dense(blocks: list[tuple[int, str, int]]) -> np.ndarray:
    """Which blocks belong to the dense one of two clusters, after smoothing."""
    ratios = np.array([len(text) / (tags + 1) for _, text, tags in blocks])
    weight = np.convolve(np.ones(len(ratios)), SMOOTHING, "full")[2:-2]
    smooth = np.convolve(ratios, SMOOTHING, "full")[2:-2] / weight
    cut = smooth.mean()
    for _ in range(20):
        low, high = smooth[smooth < cut], smooth[smooth >= cut]
        if not len(low) or (new := (low.mean() + high.mean()) / 2) == cut:
            break
        cut = new
    return smooth >= min(cut, smooth.max())


def sums(elements: list[int], sizes: list[int], last: list[int]) -> list[int]:
    """For each element, the total of the ``sizes`` inside it."""
    before = np.append(0, np.bincount(elements, sizes, len(last)).cumsum())
    return (before[np.array(last) + 1] - before[:-1]).astype(int).tolist()


def without_beside(parser: Blocks, last: list[int]) -> list[tuple[int, str, int]]:
    """The blocks that are not in a part beside the main text.

    A part stays if it holds one of the page's larger articles, or much of the dense text:
    of the largest article's if it is in there, else of the page's. Parts with the same
    name, such as the boxes that some layouts put each paragraph in, also stay if together
    they hold as much.
    """
    blocks = parser.blocks
    if not parser.beside or not blocks:
        return blocks
    elements, lengths = [e for e, _, _ in blocks], [len(text) for _, text, _ in blocks]
    size = sums(elements, (dense(blocks) * lengths).tolist(), last)
    articles: Counter[int] = Counter()
    for element, length in zip(elements, lengths):
        articles[parser.articles[element]] += length
    del articles[0]
    largest, most = articles.most_common(1)[0] if articles else (0, 0)
    large = [a for a, length in articles.items() if 2 * length >= most]
    holds_article = sums(large, [1] * len(large), last) if large else [0] * len(last)

    def is_much(length: int, word: str, inside: bool) -> bool:
        is_other = OTHER_TEXTS.fullmatch(word) is not None
        if not inside:
            return not is_other and length > NEARLY_ALL * size[0]
        return length > (NEARLY_ALL if is_other else MUCH) * size[largest]

    # Outermost parts by name, but for those that stay around others of their name and for
    # forms and headers, which have none.
    alike: dict[tuple[str, str, bool], list[int]] = {}
    stay, following = set(), {}
    for element, (name, word) in reversed(parser.beside.items()):
        inside = largest <= element <= last[largest]
        around = following.get(name, len(last)) <= last[element]
        following[name] = element
        if holds_article[element] and element not in articles or is_much(size[element], word, inside):
            stay.add(element)
            if around or not name:
                continue
        found = alike.setdefault((name, word, inside), [])
        while found and found[-1] <= last[element]:
            found.pop()
        found.append(element)
    ends = np.zeros(len(last) + 1, int)
    for (_, word, inside), found in alike.items():
        if not is_much(sum(size[e] for e in found), word, inside):
            for element in found:
                if element not in stay:
                    ends[element] += 1
                    ends[last[element] + 1] -= 1
    is_gone = ends.cumsum() > 0
    return [block for block in blocks if not is_gone[block[0]]]


def main_text(html: str) -> str:
    """The main text of a page: its blocks in order, one a line."""
    parser = Blocks()
    parser.read_page(html)
    last = parser.ends()
    blocks = without_beside(parser, last)
    if not blocks:
        return ""
    chosen = dense(blocks)
    # An article that holds most of the dense text is the main text. Else it is the
    # smallest part with all of it.
    held: Counter[int] = Counter()
    for (element, text, _), is_dense in zip(blocks, chosen):
        if is_dense:
            held[parser.articles[element]] += len(text)
    around, size = held.most_common(1)[0]
    if not around or 2 * size < held.total():
        elements = [element for (element, _, _), is_dense in zip(blocks, chosen) if is_dense]
        around, end = min(elements), max(elements)
        while last[around] < end:
            around = parser.parents[around]
        if parser.names[around] in SINGLE:
            around = parser.parents[around]
    outer = {0}
    if not parser.articles[around]:
        above = around
        while above := parser.parents[above]:
            outer.add(above)

    def is_beside(element: int, text: str) -> bool:
        """Headings, leads and last paragraphs next to the part or to what it stands in."""
        name = parser.names[element]
        return parser.parents[element] in outer and (name in HEADINGS or name == "p" and len(text) >= PARAGRAPH)

    return "\n".join(text for element, text, _ in blocks
                     if around <= element <= last[around] or not parser.articles[around] and is_beside(element, text))


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the HTML."""
    schema = pages.drop(text_col).withColumnRenamed(html_col, text_col).schema
    at = [n for n in pages.columns if n != text_col or n == html_col].index(html_col)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            columns[at] = pa.array([main_text(h.as_py() or "") for h in columns[at]], pa.string())
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return (pages if text_col == html_col else pages.drop(text_col)).mapInArrow(extract, schema)

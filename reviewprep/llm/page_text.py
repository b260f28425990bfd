"""Main text of web pages by a tree-structured graphical model over their elements.

Every element of a page is main text or not. What an element looks like (its tag, the words of
its class, id and role and of those around it, whether all its text is in links) speaks for one or the other, and a
child tends to be what its parent is. Messages passed up and down the tree give the exact
probability of each element. Both kinds of potentials are counted from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewprep.llm.page_examples import PAGES, PLAIN_PAGES

SILENT = {"script", "style", "template", "noscript", "head", "title", "svg", "iframe", "object", "textarea", "select", "button"}
# Silent elements that may stand inside a paragraph without parting it.
WITHIN = SILENT - {"head", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# A start tag ends an open element of these kinds, unless one of ``HOLDS`` stands between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
HOLDS = {"ul", "ol", "dl", "table", "body", "html", "div", "article", "section", "main", "aside", "button"}
UNFINISHED = re.compile(r"<(?:[/a-zA-Z][^>]*)?")
CONTAINERS = {"#page", "html", "body", "div", "article", "section", "main"}
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    parent: int
    tag: str
    words: list[str]
    signs: list[str]
    attributes: dict[str, str | None]
    around: frozenset[str] = frozenset()
    linked: int = 0
    unlinked: int = 0


@dataclass
class PageTree(HTMLParser):
    """The block elements of a page, parents before children, and its texts in order: the
    element each stands in, or -1 for a boundary between blocks. Inline elements belong to the
    block around them."""

    html: str
    elements: list[Element] = field(default_factory=lambda: [Element(-1, "#page", [], [], {})])
    texts: list[tuple[int, str]] = field(default_factory=list)
    open: list[int] = field(default_factory=lambda: [0])
    open_tags: Counter = field(default_factory=Counter)
    silent: int = 0
    links: int = 0

    def __post_init__(self) -> None:
        HTMLParser.__init__(self)
        cut = self.html.rfind("<")  # a tag that the page breaks off in is no text
        self.feed(self.html[:cut] if cut >= 0 and UNFINISHED.fullmatch(self.html, cut) else self.html)
        self.close()
        for element in reversed(self.elements[1:]):
            self.elements[element.parent].linked += element.linked
            self.elements[element.parent].unlinked += element.unlinked
        only_links = [bool(element.linked and not element.unlinked) for element in self.elements]
        for element, only in zip(self.elements, only_links):
            # Said once, of the outermost element: those inside it tell nothing more.
            if only and not (element.parent >= 0 and only_links[element.parent]):
                element.signs.append("only links")

    def _close_from(self, place: int) -> None:
        for i in self.open[place:]:
            self.silent -= self.elements[i].tag in SILENT
            self.open_tags[self.elements[i].tag] -= 1
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        ended = set() if tag in INLINE or tag in WITHIN else ENDS.get(tag, {"p"})
        for place in range(len(self.open) - 1, 0, -1) if any(self.open_tags[x] for x in ended) else ():
            kind = self.elements[self.open[place]].tag
            if kind in ended:
                self._close_from(place)
                break
            if kind in HOLDS:
                break
        self.links += tag == "a"
        if tag == "br":
            self.texts.append((self.open[-1], " "))
        if tag in INLINE:
            return
        if tag not in WITHIN:
            self.texts.append((-1, ""))
        if tag in VOID:
            return
        attributes = dict(attrs)
        names = " ".join(attributes.get(x) or "" for x in ("class", "id", "role"))
        words = sorted({word.lower() for word in NAME_WORDS.findall(names)})
        parent = self.elements[self.open[-1]]
        # What an article is, its own label passes on; that something is in a menu or a list says more.
        own = {f"in {word}" for word in parent.words} | ({f"in <{parent.tag}>"} - {f"in <{x}>" for x in CONTAINERS})
        around = parent.around if own <= parent.around else parent.around | own
        self.elements.append(Element(self.open[-1], tag, words, [f"<{tag}>", *words, *sorted(around)], attributes, around))
        self.open.append(len(self.elements) - 1)
        self.open_tags[tag] += 1
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        self.links -= tag == "a" and self.links > 0
        if tag in INLINE:
            return
        if tag not in WITHIN:
            self.texts.append((-1, ""))
        for place in range(len(self.open) - 1, 0, -1) if self.open_tags[tag] > 0 else ():
            if self.elements[self.open[place]].tag == tag:
                self._close_from(place)
                break

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        element = self.elements[self.open[-1]]
        self.texts.append((self.open[-1], data))
        if self.links:
            element.linked += len(data.strip())
        else:
            element.unlinked += len(data.strip())


@dataclass
class PageModel:
    """``signs``: how likely a sign is at main text and at the rest. ``steps[p][c]``: how
    likely a child is ``c`` (1: main text) if its parent is ``p``. ``plain`` is the model for pages
    without an article of their own, on which all is main text but for what is marked as something else."""

    signs: dict[str, tuple[float, float]]
    steps: list[list[float]]
    plain: PageModel | None = None

    def marginals(self, elements: list[Element], page: int = 0) -> list[float]:
        """The probability of each element to be main text, by sum-product messages, if the page
        itself is (``page`` 1) or is not (0)."""
        (rest_rest, rest_main), (main_rest, main_main) = self.steps
        below = []
        for element in elements:
            rest = main = 1.0
            for sign in element.signs:
                at_rest, at_main = self.signs.get(sign, (1.0, 1.0))
                rest, main = rest * at_rest, main * at_main
            total = rest + main
            below.append([rest / total, main / total])
        up: list[tuple[float, float]] = [(1.0, 1.0)] * len(elements)
        for i in range(len(elements) - 1, 0, -1):
            rest, main = below[i]
            to_rest, to_main = rest_rest * rest + rest_main * main, main_rest * rest + main_main * main
            total = to_rest + to_main
            up[i] = to_rest, to_main = to_rest / total, to_main / total
            own = below[elements[i].parent]
            own[0], own[1] = own[0] * to_rest, own[1] * to_main
            total = own[0] + own[1]
            own[0], own[1] = own[0] / total, own[1] / total
        beliefs = [[1.0 - page, float(page)]]
        for i in range(1, len(elements)):
            rest, main = beliefs[elements[i].parent]
            if elements[i].parent:
                rest, main = rest / up[i][0], main / up[i][1]  # without this child's own message
            to_rest = (rest * rest_rest + main * main_rest) * below[i][0]
            to_main = (rest * rest_main + main * main_main) * below[i][1]
            total = to_rest + to_main
            beliefs.append([to_rest / total, to_main / total])
        return [main for _, main in beliefs]


def train_page_model(pages: list[str] = PAGES, plain_pages: list[str] = PLAIN_PAGES) -> PageModel:
    """Count the potentials from labelled pages: HTML in which ``data-main`` marks elements
    with main text and ``data-rest`` exceptions inside them. On ``plain_pages`` all is main text
    but for the exceptions."""
    model = _count_potentials(pages, 0)
    model.plain = _count_potentials(plain_pages, 1)
    return model


def _count_potentials(pages: list[str], page: int) -> PageModel:
    seen, totals, steps = Counter(), Counter(), Counter()
    for html in pages:
        elements = PageTree(html).elements
        labels = [page]
        for element in elements[1:]:
            inherited = labels[element.parent]
            labels.append(1 if "data-main" in element.attributes else 0 if "data-rest" in element.attributes else inherited)
            steps[inherited, labels[-1]] += 1
            totals[labels[-1]] += 1
            seen.update((sign, labels[-1]) for sign in element.signs)
    shares = {sign: tuple((seen[sign, y] + 0.1) / (totals[y] + 1) for y in (0, 1)) for sign in {s for s, _ in seen}}
    moves = [[(steps[p, c] + 0.1) / (steps[p, 0] + steps[p, 1] + 0.2) for c in (0, 1)] for p in (0, 1)]
    return PageModel(shares, moves)


def main_text(html: str | None, model: PageModel) -> str:
    """The blocks of main text of a page, one line each, white space inside them made single."""
    page = PageTree(html or "")
    chances = model.marginals(page.elements)
    if not any(chances[element.parent] > 0.5 for element in page.elements[1:]):
        # No element with others in it stands out as the article, so the page itself is it.
        chances = model.plain.marginals(page.elements, page=1)
    blocks, block = [], []
    for i, text in [*page.texts, (-1, "")]:
        if i < 0:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif chances[i] > 0.5:
            block.append(text)
    return "\n".join(x for x in blocks if x)


def extract_main_text(html: Column, model: PageModel) -> Column:
    """The main text of each page; empty for a null, an empty page or one without main text."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, model) for page in pages], dtype=object)

    return extracted(html)

"""Main text of web pages by minimum-cut labelling.

A page is read as a row of text blocks. A classifier states what it costs to call a block content
or boilerplate, and edges between neighbours and between blocks under the same element make it
costly to part them. The labelling of least total cost is a minimum cut.
"""

import re
from collections import deque
from collections.abc import Iterable
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is not shown or not prose.
SILENT = frozenset("head script style noscript template svg iframe object select option button textarea "
                   "canvas audio video datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt "
                   "s samp small span strike strong sub sup time tt u var".split())
#: Formulas stand in a line of text; their annotations repeat them in another notation.
MATH = frozenset("math maction menclose merror mfenced mfrac mglyph mi mmultiscripts mn mo mover mpadded mphantom "
                 "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr mlabeledtr munder "
                 "munderover none semantics".split())
ANNOTATIONS = frozenset(("annotation", "annotation-xml"))
#: Elements and words in class, id and role that mark what surrounds an article.
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies dialog discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "notification pager pagination popup promo promoted promotion related replies reply search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split())
#: Some of these words also name parts of an article, so inside one they only lean towards boilerplate.
DOUBTFUL_WORDS = frozenset("discussion menu modal promotion related search social".split())
CONTENT_TAGS = frozenset(("article", "main"))
#: An end tag left out: starting the first closes an open one of the second.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
SURE = 50.0


class _Element:
    """An element that is no inline one. ``mark`` is the innermost form or element with a boilerplate
    word around the text. Some such elements wrap the whole page, so ``settle_marks`` decides what a
    mark means."""

    __slots__ = ("tag", "silent", "boilerplate", "content", "doubtful", "depth", "last", "parent",
                 "mark", "outer", "inside", "own", "wraps", "leaning")

    def __init__(self, tag, attrs, parent):
        self.tag, self.parent, self.depth, self.last = tag, parent, parent.depth + 1 if parent else 0, None
        values = dict(attrs)
        words = set(re.findall(r"[a-z]+", " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()))
        hidden = "hidden" in values or re.search(r"display\s*:\s*none", values.get("style") or "")
        self.silent = tag in SILENT or bool(parent and parent.silent)
        self.content = tag in CONTENT_TAGS or bool(parent and parent.content)
        self.boilerplate = bool(parent and parent.boilerplate or hidden or tag in BOILERPLATE_TAGS
                                or not self.content and (tag == "header" or "header" in words))
        self.outer = self.mark = parent.mark if parent else None
        self.doubtful = bool(parent and parent.doubtful)
        self.inside = self.own = 0
        self.wraps, self.leaning = False, bool(parent and parent.leaning)
        if tag == "main" or tag == "article" and not words & BOILERPLATE_WORDS:
            # Teasers and comments are articles too, so one inside a mark has to convince by its text.
            self.doubtful = tag == "article" and (self.doubtful or self.mark is not None)
            self.mark = None
        elif self.content and tag != "form" and words & BOILERPLATE_WORDS <= DOUBTFUL_WORDS:
            self.leaning = self.leaning or bool(words & DOUBTFUL_WORDS)
        elif tag == "form" or words & BOILERPLATE_WORDS and tag not in ("html", "body", *CONTENT_TAGS):
            self.mark = self


class _Blocks(HTMLParser):
    """Text blocks in page order: (text, characters in links, innermost block element)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = _Element("html", (), None)
        self.blocks, self.text, self.linked, self.links = [], [], 0, 0
        self.formula, self.annotation = False, ""

    def end_block(self):
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.linked, self.at))
        self.text, self.linked = [], 0

    def close_to(self, element):
        while self.at is not element:
            self.at = self.at.parent

    def handle_starttag(self, tag, attrs):
        if self.annotation == "annotation-xml":
            return
        # Any other element ends a formula or a plain annotation whose end tag is missing.
        self.formula = tag == "math" or self.formula and (tag in MATH or tag in INLINE or tag in ANNOTATIONS)
        self.annotation = tag if self.formula and tag in ANNOTATIONS else ""
        if self.formula and (tag in MATH or tag in ANNOTATIONS):
            return
        if tag == "br":
            self.text.append(" ")
        elif tag in INLINE:
            self.links += tag == "a"
        else:
            self.end_block()
            shut = CLOSES.get(tag, ())
            open_ = self.at
            while open_ is not self.root and (open_.tag == "p" or open_.tag in shut):
                open_ = open_.parent
            self.close_to(open_)
            if tag == "body" and self.at.tag == "head":
                self.at = self.at.parent
            if tag not in VOID:
                self.at = _Element(tag, attrs, self.at)

    def handle_endtag(self, tag):
        if self.annotation and tag not in (self.annotation, "math"):
            return
        if self.formula and (tag in MATH or tag in ANNOTATIONS):
            self.formula, self.annotation = tag != "math", ""
            return
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        open_ = self.at
        while open_ is not self.root and open_.tag != tag:
            open_ = open_.parent
        if open_ is not self.root:
            self.close_to(open_.parent)

    def handle_data(self, data):
        if not self.at.silent and not self.annotation:
            self.text.append(data)
            self.linked += self.links > 0 and len(data)


def settle_marks(blocks: list[tuple[str, int, _Element]]) -> None:
    """Find the marked elements that wrap the page rather than a part beside the article: they hold
    most of its text, and hardly any stands outside of marks."""
    marks: dict[int, _Element] = {}
    total = clear = 0
    for text, linked, element in blocks:
        if element.boilerplate:
            continue
        size = len(text) - linked
        total += size
        mark = element.mark
        if mark is None:
            clear += size
        else:
            mark.own += size
        while mark is not None and id(mark) not in marks:
            marks[id(mark)] = mark
            mark = mark.outer
    for mark in sorted(marks.values(), key=lambda m: -m.depth):
        mark.inside += mark.own
        if mark.outer is not None:
            mark.outer.inside += mark.inside
    for mark in sorted(marks.values(), key=lambda m: m.depth):
        if (mark.outer is None or mark.outer.wraps) and 2 * mark.inside > total and 10 * clear < mark.inside:
            mark.wraps = True
            clear += mark.own


def costs(text: str, linked: int, element: _Element) -> tuple[float, float]:
    """What it costs to call a block content, and to call it boilerplate."""
    if element.boilerplate or element.mark and not element.mark.wraps:
        return SURE, 0.0
    share = linked / len(text)
    as_content = 4.0 * share + (0.5 if len(text) < 40 else 0.0) + (0.2 if element.mark else 0.0) + 3.0 * element.leaning
    as_boilerplate = min(len(text), 400) / 100 * (1 - min(1.0, share))
    if element.content and not element.doubtful:
        as_boilerplate += 6.0
    if re.fullmatch("h[1-6]", element.tag):
        as_boilerplate += 1.0
    return as_content, as_boilerplate


def least_cut(content: list[float], boilerplate: list[float], edges: Iterable[tuple[int, int, float]]) -> list[bool]:
    """For each block, whether the labelling of least total cost calls it content.

    A block whose own costs differ by more than all its edges weigh is settled at once and
    passes its edges on to its neighbours' costs. The rest is a maximum flow along shortest paths;
    what the source still reaches is boilerplate's side of the cut.
    """
    n = len(content)
    near: list[dict[int, float]] = [{} for _ in range(n)]
    for i, j, w in edges:
        near[i][j] = near[i].get(j, 0) + w
        near[j][i] = near[j].get(i, 0) + w
    a, b = list(content), list(boilerplate)
    label: list[bool | None] = [None] * n
    todo = deque(range(n))
    while todo:
        i = todo.popleft()
        if label[i] is None and abs(a[i] - b[i]) >= sum(near[i].values()):
            label[i] = a[i] <= b[i]
            for j, w in near[i].items():
                (b if label[i] else a)[j] += w
                del near[j][i]
                todo.append(j)
            near[i] = {}
    left = [i for i in range(n) if label[i] is None]
    # Flow from the blocks that lean to content to those that lean to boilerplate.
    room = {i: b[i] - a[i] for i in left}
    tiny = 1e-9
    while True:
        before = {i: i for i in left if room[i] > tiny}
        queue, end = deque(before), None
        while queue and end is None:
            i = queue.popleft()
            for j, w in near[i].items():
                if w > tiny and j not in before:
                    before[j] = i
                    if room[j] < -tiny:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            break
        path = [end]
        while before[path[-1]] != path[-1]:
            path.append(before[path[-1]])
        flow = min(room[path[-1]], -room[end], *(near[i][j] for j, i in zip(path, path[1:], strict=False)))
        room[path[-1]] -= flow
        room[end] += flow
        for j, i in zip(path, path[1:], strict=False):
            near[i][j] -= flow
            near[j][i] += flow
    for i in left:
        label[i] = i in before
    return label


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none.

    Character references are decoded and white space inside a block becomes one space.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    settle_marks(blocks)
    content, boilerplate = zip(*(costs(*x) for x in blocks), strict=True) if blocks else ((), ())
    edges, last = [], {}
    for i, (_, _, element) in enumerate(blocks):
        parent = element.parent or element
        if i:
            other = blocks[i - 1][2]
            apart = abs(element.depth - other.depth) + (parent is not (other.parent or other))
            edges.append((i - 1, i, 1.0 / (1 + apart)))
        if (j := last.get(id(parent))) is not None and j < i - 1:
            edges.append((j, i, 0.5))
        last[id(parent)] = i
    keep = least_cut(list(content), list(boilerplate), edges)
    return "\n".join(x[0] for x, k in zip(blocks, keep, strict=True) if k)


def extract_main_text(html: Column) -> Column:
    """``main_text`` of every page; a null page gives an empty text."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    return extract(html)

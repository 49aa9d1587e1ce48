"""Main text of web pages by a minimum cut.

A page is read into blocks of text.  A small linear classifier gives each block a cost for calling it content and
one for calling it boilerplate; these are its capacities to the two terminals of a graph.  Edges between
neighbouring blocks, heavier the closer they stand in the document tree, make it costly to part them.  The
minimum cut is the cheapest labelling of the whole page, so a short line amid an article stays with it and a long
sentence in a footer does not.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiresignal.llm.texts import map_batches

# Elements whose text is never shown as part of the page.
UNREAD = {"script", "style", "template", "noscript", "title", "head", "select", "textarea", "button", "svg", "iframe", "object"}
# Elements within a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr", "br"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that an opening tag of the same kind closes, since their end tags may be left out.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
CONTENT_TAGS, BOILERPLATE_TAGS = {"article", "main"}, {"nav", "footer", "aside", "dialog", "menu"}
# These and named elements are boilerplate too, unless they turn out to be around the page's own text.
FORM_TAGS, PAGE_TAGS = {"form", "fieldset"}, {"html", "body"}
CONTENT_NAMES = {"article", "content", "entry", "main", "post", "story", "body", "text"}
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "cookies",
    "consent", "disclaimer", "footer", "form", "header", "login", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "recommended", "related", "reply", "replies", "respond", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
TAG_START = re.compile("<[a-zA-Z/!?]")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Weights of the classifier, in favour of content.
BIAS, WORD, MOST_WORDS, SENTENCE, HEADING, LINKED = -1.0, 0.08, 40, 0.7, 0.5, -4.0
# The bias is for pages whose text stands in blocks of this many words or more; it falls with shorter ones.
USUAL_WORDS = 20
INSIDE_CONTENT, INSIDE_BOILERPLATE, NAMED_CONTENT = 4.0, -10.0, 1.5
# Cost of parting two neighbours with the same parent; it falls with their distance in the tree.
SMOOTHNESS = 1.5
# What is left of that cost between a block of links and one without.
UNLIKE = 0.3
# An element holds the page's own text if the text outside all boilerplate is less than this share of what it holds.
LITTLE_OUTSIDE = 0.1


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    depth: int
    names: frozenset[str] = frozenset()
    doubtful: bool = False  # boilerplate by a name, or a form, unless it wraps the page's own text
    wraps: bool = False
    lean: float = 0.0  # what the elements around a block say of it

    def own_lean(self) -> float:
        if self.tag in PAGE_TAGS:
            return 0.0
        if self.tag in CONTENT_TAGS:
            return INSIDE_CONTENT
        if self.tag in BOILERPLATE_TAGS or self.doubtful and not self.wraps:
            return INSIDE_BOILERPLATE
        if self.tag == "header" and self.parent.lean <= 0 and not self.wraps:  # the page's own; an article's holds its title
            return INSIDE_BOILERPLATE
        return NAMED_CONTENT if self.names & CONTENT_NAMES else 0.0


@dataclass
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())

    def link_share(self) -> float:
        return min(1.0, self.linked / max(1, len(self.text())))


class BlockReader(HTMLParser):
    """Reads a page into blocks of text."""

    def __init__(self, page: str):
        super().__init__()
        self.open = [Element("", None, 0)]
        self.elements: list[Element] = []  # each after the one around it
        self.blocks: list[Block] = []
        self.unread = self.links = 0
        self.block: Block | None = None
        unfinished = TAG_START.search(page, page.rfind(">") + 1)  # a tag that the page's end cuts short is not shown
        self.feed(page[:unfinished.start()] if unfinished else page)
        self.close()
        find_wrappers(self.elements, self.blocks)
        for element in self.elements:
            element.lean = element.parent.lean + element.own_lean()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        self.block = None
        if tag in VOID:
            return
        if tag in SELF_CLOSING and self.open[-1].tag == tag:
            self.handle_endtag(tag)
        if tag == "body":
            self.unread = 0  # a head without an end
        self.unread += tag in UNREAD
        names = frozenset(part.lower() for key, value in attrs if key in ("class", "id", "role") and value
                          for part in NAME_PARTS.findall(value))
        doubtful = tag in FORM_TAGS or (tag not in CONTENT_TAGS | BOILERPLATE_TAGS | PAGE_TAGS and bool(names & BOILERPLATE_NAMES)
                                        and not names & {"article", "main", "body"})
        self.open.append(Element(tag, self.open[-1], self.open[-1].depth + 1, names, doubtful))
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.block = None
        depth = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag), 0)
        if depth:
            self.unread = max(0, self.unread - sum(element.tag in UNREAD for element in self.open[depth:]))
            del self.open[depth:]
            self.links = 0

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """``<![`` and what follows up to ``>`` is a comment on a web page, whatever it says."""
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if self.unread:
            return
        if self.block is None:
            if data.isspace():
                return
            self.block = Block(self.open[-1])
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if self.links:
            self.block.linked += len(data)


def find_wrappers(elements: list[Element], blocks: list[Block]) -> None:
    """Mark what is around the page's own text, such as a form or a ``has-sidebar`` around the whole page.

    That text is a ``main``.  Without one, and without an article outside boilerplate, it is an article longer than
    all text outside; or, where next to nothing is outside, what the fullest doubtful element holds.  So comments and
    teasers stay boilerplate beside a text, even if they are articles.  Links don't count as text.
    """
    if not any(element.doubtful for element in elements):
        return
    found = [element for element in elements if element.tag == "main"]
    if not found:
        region: dict[Element | None, Element | None] = {}  # the nearest doubtful element
        holder: dict[Element | None, Element | None] = {}  # the nearest doubtful element or article
        barred: set[Element | None] = set()  # boilerplate by its tag, and all within
        for element in elements:
            above = element.parent
            region[element] = element if element.doubtful else region.get(above)
            holder[element] = element if element.doubtful or element.tag == "article" else holder.get(above)
            if element.tag in BOILERPLATE_TAGS or above in barred or element.tag == "header" and not holder[element]:
                barred.add(element)
        outside, held = 0, Counter()
        for block in blocks:
            if block.element not in barred:
                size = len(block.text()) - block.linked
                around = region.get(block.element)
                outside += 0 if around else size
                for element in {around, holder.get(block.element)} - {None}:
                    held[element] += size
        articles = [element for element in held if element.tag == "article"]
        longest = max(articles, key=held.get, default=None)
        fullest = max((element for element in held if element.doubtful), key=held.get, default=None)
        if all(region[article] for article in articles):
            if longest and held[longest] > outside:
                found = [longest]
            elif fullest and outside < LITTLE_OUTSIDE * held[fullest]:
                found = [fullest]
    for element in found:
        while element and not element.wraps:
            element.wraps, element = True, element.parent


def usual_words(blocks: list[Block]) -> int:
    """Half of the page's words outside boilerplate and links stand in blocks of at least this many words."""
    sizes = sorted(block.text().count(" ") + 1 for block in blocks if block.element.lean >= 0 and block.link_share() < 0.5)
    left = sum(sizes) / 2
    for size in reversed(sizes):
        left -= size
        if left <= 0:
            return size
    return USUAL_WORDS


def content_leaning(block: Block, bias: float = BIAS) -> float:
    """The classifier's log-odds that a block is content."""
    text = block.text()
    words = text.count(" ") + 1
    return (bias + WORD * min(words, MOST_WORDS) + SENTENCE * text.endswith((".", "!", "?", ":", "…", "\"", "”", "»"))
            + HEADING * (block.element.tag in ("h1", "h2", "h3")) + LINKED * block.linked / max(1, len(text))
            + block.element.lean)


def tree_distance(a: Element, b: Element) -> int:
    """Steps between two elements over their nearest common one."""
    steps = 0
    while a is not b:
        if a.depth < b.depth:
            a, b = b, a
        a, steps = a.parent, steps + 1
    return steps


def minimum_cut(leanings: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest cut parts it from the sink.

    A node's leaning is its capacity from the source, or to the sink if negative.  Flow goes along shortest paths.
    What can no longer reach the sink from some node is closed for good, so nothing is searched twice in vain.
    """
    left = list(leanings)
    room: list[dict[int, float]] = [{} for _ in leanings]
    for a, b, weight in edges:
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    with_source = [False] * len(left)
    for start in range(len(left)):
        while left[start] > 1e-9 and not with_source[start]:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                node = queue.popleft()
                for to, free in room[node].items():
                    if free > 1e-9 and to not in came and not with_source[to]:
                        came[to] = node
                        queue.append(to)
                        if left[to] < -1e-9:
                            end = to
                            break
            if end is None:
                for node in came:
                    with_source[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = [(b, a) for a, b in zip(path, path[1:])]
            flow = min(left[start], -left[end], *(room[a][b] for a, b in steps))
            left[start] -= flow
            left[end] += flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return with_source


def main_text(page: str) -> str:
    """The blocks that the cut leaves with the content, in page order, with an empty line between them."""
    blocks = [block for block in BlockReader(page).blocks if block.text()]
    edges, last = [], {}
    for i, block in enumerate(blocks):
        parent = block.element.parent
        for near in {i - 1, last.get(parent, i - 1)} - {-1}:  # the one before, and the one before under the same parent
            alike = 1 - (1 - UNLIKE) * abs(blocks[near].link_share() - block.link_share())
            edges.append((near, i, SMOOTHNESS * alike / max(1, tree_distance(blocks[near].element, block.element) - 1)))
        last[parent] = i
    bias = BIAS * min(1.0, usual_words(blocks) / USUAL_WORDS)
    kept = minimum_cut([content_leaning(block, bias) for block in blocks], edges)
    return "\n\n".join(block.text() for block, keep in zip(blocks, kept) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text for every page; the text of a null or empty page is empty.

    Repeated rows each have their text; other columns are dropped.
    """
    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(page) for page in batch["html"].to_pylist()]
        return pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string())})

    return map_batches(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")), extract,
                       "page_id long, url string, text string")

"""Main text of web pages by a minimum cut.

A page is a row of text blocks. Each block costs something to call content and
something to call boilerplate, by where it stands, how much of it is links and
how long it is. Neighbouring blocks, the more so the closer they are in the
page's tree, cost something to tell apart. The labels with the least total cost
are a minimum cut between content and boilerplate.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|svg|iframe|object|title|textarea|select|math)\b"""
    r"""[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|</?[a-z][^>]*>|<[!?/][^>]*>""",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Names such as ``has-sidebar`` tell of a page's layout, not of the element itself.
_LAYOUT_NAME = re.compile(r"(?<![\w-])(?:has|with|without|no)[-_][\w-]+", re.I)

_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr input link meta".split()
)
_NO_END = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements of these kinds end where another of the same kind begins.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
_CONTENT_TAGS = frozenset("article main".split())
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog button fieldset head".split())
_CONTENT_NAMES = frozenset("article content entry post story body main text prose".split())
#: With these in its name, a header is that of the article and not of the page.
_ARTICLE_NAMES = frozenset("article entry post story".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adslot advert advertisement adverts advertising alert aside banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies copyright discussion disqus "
    "dropdown footer form gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice notification pager pagination "
    "popup promo promotion promoted recommended related replies reply respond search share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Inside an article, longer names tell of boilerplate only if their other words are of these.
_CONTAINER_WORDS = frozenset(
    "area bar block bottom box button buttons container group icons inner item items left link links list "
    "main post posts primary right secondary section slot top unit wrap wrapper".split()
)
#: Ids inside an article are often made from its headings; these are not.
_BOILERPLATE_IDS = frozenset("adslot breadcrumb breadcrumbs comments disqus masthead navbar respond sidebar".split())
#: Cost of a label that the nearest telling element speaks against.
_PLACE_COST = 4.0
#: The same for the elements made for articles, which tell more than names do.
_ARTICLE_COST = 5.0
#: The same for a main heading that no other element tells of.
_HEADING_COST = 1.0
_LINK_COST = 3.0
#: Cost of telling two neighbouring blocks apart, if they have the same parent.
_SMOOTHNESS = 0.8


@dataclass(slots=True)
class _Element:
    tag: str
    number: int
    depth: int
    #: Above 0 for content, below for boilerplate, by the nearest telling element.
    place: float


@dataclass(slots=True)
class Block:
    """Text between two block-level tags."""

    text: str
    link_share: float
    path: tuple[int, ...]
    place: float


def _tells_of_boilerplate(kind: str, value: str) -> bool:
    """Whether a class, role or id inside an article has a name that as a whole means boilerplate."""
    for name in _LAYOUT_NAME.sub("", value).split():
        parts = {x.lower() for x in _NAME_PARTS.findall(name)}
        if kind == "id":
            if name.lower() in _BOILERPLATE_IDS:
                return True
        elif parts & _BOILERPLATE_NAMES and parts <= _BOILERPLATE_NAMES | _CONTAINER_WORDS:
            if not ("header" in parts and parts & _ARTICLE_NAMES):
                return True
    return False


def _place(tag: str, attributes: str, outer: float) -> float:
    """What an element says of its text, or else what its parent says."""
    if tag in _BOILERPLATE_TAGS:
        # The header of an article holds its title.
        return outer if tag == "header" and outer > 0 else -_PLACE_COST
    names: set[str] = set()
    boilerplate = False
    for name, value in _ATTRIBUTE.findall(attributes) if attributes else ():
        kind, value = name.lower(), value.strip("\"'")
        if kind == "hidden" or (kind == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return -2 * _PLACE_COST
        if kind in ("class", "id", "role"):
            parts = _NAME_PARTS.findall(_LAYOUT_NAME.sub("", value))
            names.update(x.lower() for x in parts)
            boilerplate = boilerplate or (outer >= _ARTICLE_COST and _tells_of_boilerplate(kind, value))
    if names & _ARTICLE_NAMES:
        names.discard("header")
    if outer < _ARTICLE_COST:
        boilerplate = tag not in ("body", "html") and bool(names & _BOILERPLATE_NAMES)
    if boilerplate:
        return -_PLACE_COST
    if tag in _CONTENT_TAGS or names & _CONTENT_NAMES:
        # Inside boilerplate, such as a list of comments, an article is a part of it.
        return outer if outer < 0 else _ARTICLE_COST if tag in _CONTENT_TAGS else max(outer, _PLACE_COST)
    return outer or _HEADING_COST * (tag == "h1")


@dataclass(slots=True)
class _Page:
    open: list[_Element] = field(default_factory=lambda: [_Element("", 0, 0, 0.0)])
    blocks: list[Block] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    in_link: bool = False
    made: int = 0

    def add(self, text: str) -> None:
        self.parts.append(text)
        if self.in_link:
            self.linked += len(text.strip())

    def close_block(self) -> None:
        text = " ".join(unescape("".join(self.parts)).split())
        if text:
            path = tuple(e.number for e in self.open)
            share = min(1.0, self.linked / len(text))
            self.blocks.append(Block(text, share, path, self.open[-1].place))
        self.parts, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _SELF_CLOSING and self.open[-1].tag == tag:
            self.open.pop()
        self.made += 1
        outer = self.open[-1]
        place = _place(tag, attributes, outer.place)
        self.open.append(_Element(tag, self.made, outer.depth + 1, place))

    def end(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order; unclosed and stray tags are tolerated."""
    page, at = _Page(), 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            page.add(html[at : m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            page.in_link = not m["end"]
        if tag == "br":
            page.add(" ")
        elif tag and (tag not in _INLINE or "hidden" in m["rest"]):
            page.close_block()
            if m["end"]:
                page.end(tag)
            elif tag not in _NO_END:
                page.start(tag, m["rest"])
        elif tag and m["end"] and page.open[-1].tag == tag:
            page.close_block()
            page.end(tag)
    page.add(html[at:])
    page.close_block()
    return page.blocks


def _preference(block: Block, told: bool) -> float:
    """Cost of the label boilerplate less that of the label content.

    Unless an element of the page has ``told`` where its content is, short text
    without links is not taken for boilerplate.
    """
    words = block.text.count(" ") + 1
    length = min(words, 20) / 10 - 0.5
    if not told and not block.link_share:
        length = max(length, 0.1)
    return block.place + length - _LINK_COST * block.link_share * (block.place < _PLACE_COST)


def _smoothness(blocks: list[Block]) -> list[tuple[int, int, float]]:
    """Edges between blocks next to each other, and between siblings with others between."""
    edges, last_child = [], {}
    for i, block in enumerate(blocks):
        for parent in block.path[-2:]:
            sibling = last_child.get(parent)
            if sibling is not None and sibling < i - 1:
                edges.append((sibling, i, _SMOOTHNESS / 2))
            last_child[parent] = i
        if i:
            before = blocks[i - 1].path
            shared = sum(a == b for a, b in zip(before, block.path, strict=False))
            apart = len(before) + len(block.path) - 2 * shared
            edges.append((i - 1, i, _SMOOTHNESS / (1 + apart / 2)))
    return edges


def minimum_cut(preference: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels with the least cost: true for content.

    ``preference`` is each node's net capacity from the source, or to the sink
    if it is below 0. Nodes that outweigh all their edges keep their side in
    every minimum cut, which leaves little for the flow to decide.
    """
    links: list[dict[int, float]] = [{} for _ in preference]
    for a, b, capacity in edges:
        links[a][b] = links[a].get(b, 0.0) + capacity
        links[b][a] = links[b].get(a, 0.0) + capacity
    excess, settled = list(preference), [False] * len(preference)
    queue = deque(range(len(preference)))
    while queue:
        node = queue.popleft()
        if settled[node] or abs(excess[node]) < sum(links[node].values()):
            continue
        settled[node] = True
        for other, capacity in links[node].items():
            del links[other][node]
            excess[other] += capacity if excess[node] > 0 else -capacity
            queue.append(other)
        links[node] = {}
    _push_flow(excess, links)
    return _source_side(excess, links, settled)


def _push_flow(excess: list[float], links: list[dict[int, float]]) -> None:
    """Augment along shortest paths from nodes above 0 to nodes below 0 until none is left.

    What a search reaches without finding a node below 0 has no way out, and no later
    path leads through it. So such nodes are never searched again.
    """
    closed = [False] * len(excess)
    for source in range(len(excess)):
        while excess[source] > 1e-9 and links[source] and not closed[source]:
            before, queue, sink = {source: source}, deque([source]), None
            while queue and sink is None:
                node = queue.popleft()
                for other, capacity in links[node].items():
                    if capacity > 1e-9 and other not in before and not closed[other]:
                        before[other] = node
                        queue.append(other)
                        if excess[other] < -1e-9:
                            sink = other
                            break
            if sink is None:
                for node in before:
                    closed[node] = True
                break
            path, node = [], sink
            while node != source:
                path.append((before[node], node))
                node = before[node]
            flow = min(excess[source], -excess[sink], *(links[a][b] for a, b in path))
            for a, b in path:
                links[a][b] -= flow
                links[b][a] += flow
            excess[source] -= flow
            excess[sink] += flow


def _source_side(excess, links, settled) -> list[bool]:
    """Nodes that the source still reaches."""
    content = [e > 1e-9 for e in excess]
    queue = deque(i for i, c in enumerate(content) if c and not settled[i])
    while queue:
        for other, capacity in links[queue.popleft()].items():
            if capacity > 1e-9 and not content[other]:
                content[other] = True
                queue.append(other)
    return content


def main_text(html: str) -> str:
    """The page's content blocks in order, one in a line."""
    blocks = text_blocks(html)
    told = any(b.place > 0 for b in blocks)
    content = minimum_cut([_preference(b, told) for b in blocks], _smoothness(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, content, strict=True) if keep)


def extracted_text(html: Column) -> Column:
    """Main text of each page; empty for a null or empty page and where there is none.

    White space inside a block becomes one space, character references are
    decoded, and blocks are joined by one line feed.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "") for p in pages], pa.string())

    return F.arrow_udf(extract, "string").asNondeterministic()(html.cast("string"))

"""Main text of web pages by a minimum cut over their blocks.

A page is a row of text blocks. A classifier gives the cost of calling each one
content or boilerplate, from the elements around it, their names and how its
text looks; neighbouring blocks, and blocks of one container, cost something to
call differently. The cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrospark.llm.quality_model import fit_logistic

#: Pages, about, whose clearly placed blocks teach the text model.
TRAINING_PAGES = 2_000
#: Cost of separating neighbours in one container, neighbours elsewhere, and blocks of a container around others.
SIBLINGS, NEIGHBOURS, CONTAINER = 2.0, 0.5, 0.5
#: What the elements around a block say for content: article or main, a content name, a name and a tag of something else.
IN_ARTICLE, CONTENT_NAME, OTHER_NAME, OTHER_TAG = 5.0, 2.0, -4.0, -6.0
#: The same for text outside the article of a page that has one.
OUTSIDE = -2.5
#: An element with this share of the article's or page's text is its layout; its tag and names set nothing aside.
LAYOUT = 0.8

_MARKUP = re.compile(r"<!--|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)")
#: The end of a tag, or the start of a quoted value, which may hold a `>`.
_TAG_END = re.compile(r""">|=\s*+(["'])""")
#: Elements whose content is no text of the page.
_HIDDEN = frozenset("script style noscript template iframe svg object canvas select textarea button title annotation annotation-xml".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i img input ins kbd label link mark meta q s samp small span strike strong sub sup time tt u var wbr".split())
#: Parts of formulas, which stand inside a line of text.
_FORMULA = frozenset("math semantics mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom msub msup msubsup munder mover munderover mmultiscripts mprescripts mtable mtr mtd".split())
_VOID = frozenset("br hr img input link meta wbr area base col embed source track".split())
_CONTENT_TAGS = frozenset(("article", "main"))
_OTHER_TAGS = frozenset("nav footer aside form menu dialog head".split())
#: Words in a class, id or role that mark content and everything else.
_CONTENT_NAMES = re.compile(r"(?<![a-z])(?:article|content|post|entry|story|main|body|text)(?![a-z])", re.I)
_OTHER_NAMES = re.compile(r"(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|side-?bar|menus?|nav\w*|footer|header|masthead|breadcrumbs?|cookies?|consent|notices?|alerts?|popup|modal|comments?|replies|disqus|share|sharing|social|related|recommended|newsletter|subscribe|sign-?up|login|search|widget|pagination|pager|copyright|legal)(?![a-z])", re.I)
_NAMED = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_UNSEEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)


@dataclass(slots=True)
class Element:
    """around: number of the element around it; named: 1 if its names speak of content, -1 of something else; hidden: not shown."""

    around: int
    tag: str
    named: int
    hidden: bool


@dataclass(slots=True)
class Block:
    """text; container: number of the element around it; linked: characters in links; place: what the elements around it say for content."""

    text: str
    container: int
    heading: bool
    linked: int
    place: float = 0.0


def _element(around: int, tag: str, attributes: str) -> Element:
    names = " ".join(_NAMED.findall(attributes)) if "=" in attributes else ""
    named = 0 if not names or tag in ("body", "html") else -1 if _OTHER_NAMES.search(names) else int(bool(_CONTENT_NAMES.search(names)))
    return Element(around, tag, named, bool(attributes and _UNSEEN.search(attributes)))


def _tag_end(page: str, at: int, last: dict[str, int]) -> int:
    """Where the tag whose attributes start at `at` ends; last: where each kind of quote occurs last.

    A quote that nothing closes counts as a plain character.
    """
    first, here = page.find(">", at), at
    while first >= 0 and (mark := _TAG_END.search(page, here)):
        if not mark[1]:
            return mark.start()
        if last[mark[1]] < mark.end():
            return first
        here = page.index(mark[1], mark.end()) + 1
    return first if first >= 0 else len(page)


def _place(elements: list[Element], found: list[Block]) -> None:
    """Set what the elements around each block say for content.

    What is set aside stays so inside, whatever is in it. But elements around the
    article, or around most of a page without one, only describe the layout, as
    in class="has-sidebar" or a form around everything.
    """
    size = [0] * len(elements)
    for block in found:
        size[block.container] += len(block.text)
    for k in range(len(elements) - 1, 0, -1):
        size[elements[k].around] += size[k]
    core = max((k for k, e in enumerate(elements) if e.tag in _CONTENT_TAGS and e.named >= 0 and size[k]), key=size.__getitem__, default=0)
    layout, k = {0}, core
    while k:
        layout.add(k)
        k = elements[k].around
    inside, place = [core == 0], [0.0]
    for k, e in enumerate(elements[1:], 1):
        inside.append(k == core or inside[e.around])
        above, says = place[e.around], 0.0
        if k not in layout and not (inside[k] and size[k] >= LAYOUT * size[core]):
            if e.hidden or e.tag in _OTHER_TAGS or (e.tag == "header" and above < IN_ARTICLE):
                says = OTHER_TAG
            elif e.named < 0:
                says = OTHER_NAME
        if min(above, says) < 0:
            place.append(min(above, says))
        else:
            place.append(max(above, IN_ARTICLE if e.tag in _CONTENT_TAGS else CONTENT_NAME if e.named > 0 else 0.0))
    for block in found:
        block.place = place[block.container] or (OUTSIDE if core and not block.heading else 0.0)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without scripts, styles and comments."""
    found: list[Block] = []
    elements = [Element(0, "", 0, False)]
    stack, unclosed = [0], Counter()  # numbers and tags of the open elements
    last = {quote: page.rfind(quote) for quote in "\"'"}
    parts: list[str] = []
    linked, link, at, heading = 0, False, 0, False

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join("".join(parts).split())):
            found.append(Block(text, stack[-1], heading, linked))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(unescape(raw) if "&" in raw else raw)
            linked += len(raw) if link else 0

    while mark := _MARKUP.search(page, at):
        add(page[at : mark.start()])
        at = mark.end()
        if mark[2] is None:
            if mark[0] == "<!--":
                end = page.find("-->", at)
                at = end + 3 if end >= 0 else len(page)
            continue
        ends, tag, end = bool(mark[1]), mark[2].lower(), _tag_end(page, at, last)
        attributes, at = page[at:end], end + 1
        if tag in _HIDDEN and not ends:
            if tag != "svg" or not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}[\s>]", re.I).search(page, at)
                at = page.find(">", end.start()) + 1 or len(page) if end else len(page)
            continue
        if tag == "a":
            link = not ends
        if tag in _INLINE or tag in _FORMULA:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if tag in _VOID:
            continue
        if tag == "p" or tag[0] == "h" and tag[1:].isdigit():
            heading = tag != "p" and not ends  # these hold text only and often lack an end
            continue
        if not ends:
            elements.append(_element(stack[-1], tag, attributes))
            stack.append(len(elements) - 1)
            unclosed[tag] += 1
        elif unclosed[tag]:
            while (inner := elements[stack.pop()].tag) != tag:
                unclosed[inner] -= 1
            unclosed[tag] -= 1
    add(page[at:])
    close()
    _place(elements, found)
    return found


def traits(block: Block) -> list[float]:
    """How a block's text looks, in numbers of about unit size."""
    text = block.text
    n = text.count(" ") + 1
    return [1.0, min(n, 60) / 20, min(n, 4) / 4, min(1.0, block.linked / len(text)), float(text[-1] in ".!?…"), float(block.heading), min(1.0, 10 * (text.count("©") + text.count("·") + text.count("|")) / n)]


def minimum_cut(supply: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the source when nodes with supply are cheapest cut from those with demand.

    supply: capacity from the source less that to the sink; edges: capacity both ways.
    Each node with supply sends flow along the shortest free path to a demand.
    When it reaches none, neither can any later path through the nodes that it
    reached: they stay with the source and are not searched again.
    """
    supply = list(supply)
    free: list[dict[int, float]] = [{} for _ in supply]
    for (a, b), capacity in edges.items():
        free[a][b] = free[a].get(b, 0) + capacity
        free[b][a] = free[b].get(a, 0) + capacity
    settled = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 1e-9 and not settled[start]:
            came = {start: start}
            queue, end = [start], None
            for a in queue:
                if supply[a] < -1e-9:
                    end = a
                    break
                for b, capacity in free[a].items():
                    if capacity > 1e-9 and b not in came and not settled[b]:
                        came[b] = a
                        queue.append(b)
            if end is None:
                for a in queue:
                    settled[a] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came[path[-1]])
            steps = list(zip(path[1:], path))
            amount = min(supply[start], -supply[end], *(free[a][b] for a, b in steps))
            supply[start] -= amount
            supply[end] += amount
            for a, b in steps:
                free[a][b] -= amount
                free[b][a] += amount
    return settled


def cost(block: Block, weights: list[float]) -> float:
    """What it costs to call a block boilerplate, less what it costs to call it content; short texts say less."""
    looks = sum(w * t for w, t in zip(weights, traits(block), strict=True))
    most = 1 + min(block.text.count(" ") + 1, 40) / 20
    return block.place + max(-most, min(most, looks))


def label(found: list[Block], weights: list[float]) -> list[bool]:
    """Which blocks are content.

    Neighbours of one container that lean the same way share a node: as no other
    edge is stronger than theirs, no cheapest cut separates them.
    """
    node: list[int] = []
    supply: list[float] = []
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for k, block in enumerate(found):
        gain = cost(block, weights)
        before = found[k - 1] if k else None
        together = before is not None and before.container == block.container
        if together and (supply[-1] > 0) == (gain > 0):
            supply[-1] += gain
        else:
            supply.append(gain)
            here = len(supply) - 1
            if here:
                edges[here - 1, here] = SIBLINGS if together else NEIGHBOURS
            if (far := last.get(block.container, here)) < here - 1:
                edges[far, here] = CONTAINER
        node.append(len(supply) - 1)
        last[block.container] = node[-1]
    kept = minimum_cut(supply, edges)
    return [kept[k] for k in node]


def main_text(page: str | None, weights: list[float]) -> str:
    """The content blocks of a page, joined by one space."""
    found = blocks(page) if page else []
    return " ".join(b.text for b, keep in zip(found, label(found, weights), strict=True) if keep)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clear = [b for page in batch.column(0).to_pylist() for b in blocks(page) if b.place not in (0, OUTSIDE)]
        yield pa.record_batch({"x": pa.array([traits(b) for b in clear], pa.list_(pa.float64())), "y": pa.array([float(b.place > 0) for b in clear], pa.float64())})


def learn(pages: DataFrame, key: str = "page_id", html: str = "html") -> list[float]:
    """Weights of the text model, from blocks of about TRAINING_PAGES pages whose place is marked.

    The same pages are taken at every run. Zero weights without such blocks.
    """
    filled = pages.where(F.col(html).isNotNull())
    every = max(1, filled.count() // TRAINING_PAGES)
    sample = filled.where(F.pmod(F.xxhash64(key), F.lit(every)) == 0).select(html)
    rows = sample.mapInArrow(_examples, "x array<double>, y double").groupBy("x", "y").count().toPandas()
    if rows.empty:
        return [0.0] * len(traits(Block("x", 0, False, 0)))
    rows = rows.loc[rows.index.repeat(np.minimum(rows["count"], 50))]
    return fit_logistic(np.array(rows.x.tolist()), rows.y.to_numpy()).tolist()


def extract(pages: DataFrame, weights: list[float], html: str = "html") -> DataFrame:
    """The rows of pages with text, the page's main text, and n_chars, its code points.

    Text is empty for pages that are NULL, empty or without content. Long pages
    are read whole, repeated rows each give their text, and input columns of
    these names are replaced.
    """
    each: Callable[[pa.Array], pa.Array] = lambda found: pa.array([main_text(p.as_py(), weights) for p in found], pa.string())
    return pages.withColumn("text", F.arrow_udf(each, "string")(F.col(html))).withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, learn(pages)).drop("html")

"""Main text of web pages by a minimum cut.

A page is read as a row of text blocks. For each block, its containers, links
and length give a score for being part of the article. Positive scores become
capacities from the source, negative ones capacities to the sink. Neighbouring
blocks are joined by edges, more strongly if they share their container, so
that a block of weak evidence follows its surroundings. The minimum cut of this
network separates the article from the rest. A container's names do not count
against it if it holds the article, or most of the text where hardly any is left
outside, as a form around the whole page does.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from betaframe.llm.tables import read_table

# Comments and elements that hold no markup, which run to the end of the page if unclosed; then tags.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?![\w:-])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
# An element that is not shown: by its style, for readers of screens, or by the attribute of that name.
HIDDEN = re.compile(
    r"\bstyle\s*=\s*(?:\"[^\"]*display\s*:\s*none|'[^']*display\s*:\s*none|display\s*:\s*none)"
    r"|\baria-hidden\s*=\s*[\"']?true|^(?:[^\"']|\"[^\"]*\"|'[^']*')*?(?<=\s)hidden(?![\w:-])",
    re.IGNORECASE,
)

# Elements whose content is no text of the page, if they are closed.
SKIPPED = frozenset("noscript template svg math iframe object select button".split())
RAW = frozenset("script style title textarea".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var picture audio video canvas map output meter progress nobr".split()
)
REST_TAGS = frozenset("nav aside footer form menu dialog fieldset".split())
REST_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar complementary "
    "cookie cookies consent gdpr notice notices alert popup modal overlay dialog newsletter subscribe subscription "
    "signup social share sharing menu nav navbar navigation breadcrumb breadcrumbs footer contentinfo comment comments "
    "commentlist disqus discussion respond reply replies related recommended widget pagination pager login search "
    "toolbar copyright".split()
)
HEAD_NAMES = frozenset("header masthead topbar".split())
# Words that say where or in what form a container stands: "footer-left" is a footer, "has-footer" is none.
PLACE_WORDS = frozenset(
    "site page main top bottom left right primary secondary global box bar area block wrap wrapper container inner outer "
    "section group list item items link links button buttons icon icons form field text body content title heading "
    "author meta post posts article articles wp js id for the and by to us".split()
)
TEXT_NAMES = frozenset("article content post entry story".split())


@dataclass(frozen=True)
class ExtractionWeights:
    """Scores of a block, in log odds, and the capacities between neighbours."""

    article: float = 6.0
    text_name: float = 2.0
    rest: float = -9.0
    links: float = -4.0
    long_text: float = 1.5
    short_text: float = -1.0
    adjacent: float = 0.4
    same_container: float = 0.6


@lru_cache(maxsize=20_000)
def _container_kind(tag: str, attributes: str) -> tuple[str, str]:
    """(``rest``, ``head`` or nothing; ``article``, ``text`` or nothing) from an element's tag and names."""
    names = " ".join("".join(found) for found in NAMES.findall(attributes))
    names = re.sub(r"([a-z])([A-Z])", r"\1-\2", names).lower().split()
    names = [{word for word in re.split(r"[^a-z]+", name) if len(word) > 1} for name in names]
    against = ""
    if tag in REST_TAGS or HIDDEN.search(attributes) or any(_named(name, REST_NAMES) for name in names):
        against = "rest"
    elif tag == "header" or any(_named(name, HEAD_NAMES) for name in names):
        against = "head"
    words = set().union(*names)
    if tag in ("article", "main") or {"main"} in names:
        return against, "article"
    return against, "text" if words & TEXT_NAMES else ""


def _named(name: set[str], kinds: frozenset[str]) -> bool:
    """Whether a name as a whole, but for words of place, is of ``kinds``."""
    return bool(name & kinds) and name <= kinds | REST_NAMES | PLACE_WORDS


@dataclass
class Element:
    """A container: its place among all is its number, ``parent`` that of the one around it."""

    parent: int
    against: str
    kind: str
    container: int
    size: int = 0


def _lift_wrappers(elements: list[Element]) -> None:
    """Clears ``against`` of containers that hold the article or most of the text. Sizes are those of the own text."""
    for own in reversed(elements[1:]):
        elements[own.parent].size += own.size
    total = elements[0].size

    def free() -> list[bool]:
        found = [True]
        for own in elements[1:]:
            found.append(found[own.parent] and not own.against)
        return found

    outside = free()
    articles = [at for at, own in enumerate(elements) if own.kind == "article" and own.against != "rest" and own.size]
    if articles:
        largest = max(articles, key=lambda at: elements[at].size)
        if 2 * elements[largest].size > total or not any(outside[at] for at in articles):
            while largest:
                elements[largest].against = ""
                largest = elements[largest].parent
        return
    while total:
        outside = free()
        hidden = [at for at, own in enumerate(elements) if own.against and outside[own.parent]]
        widest = max(hidden, key=lambda at: elements[at].size, default=0)
        left = total - sum(elements[at].size for at in hidden)
        if 2 * elements[widest].size <= total or not widest or left > 0.1 * total:
            return
        elements[widest].against = ""


def _element_scores(elements: list[Element], weights: ExtractionWeights) -> list[float]:
    """What each container adds to the score of its blocks, with those around it."""
    # Where a page marks no article, all of it is taken for text that nothing speaks against.
    marked = any(own.kind == "article" and own.against != "rest" for own in elements)
    scores, inside = [0.0 if marked else weights.text_name], [False]
    for own in elements[1:]:
        score, within = scores[own.parent], inside[own.parent]
        if own.against == "rest" or own.against == "head" and not within:
            score += weights.rest
        elif own.kind == "article" and not within:
            score, within = score + weights.article, True
        elif own.kind == "text" and not within:
            score += weights.text_name
        scores.append(score)
        inside.append(within)
    return scores


def _skipped_ends(tags: list[re.Match[str]]) -> dict[int, int]:
    """Where the content of each skipped element ends: by the place of its start tag, that of its end tag.

    An element without an end tag of its own, or closed with what is around it, has none.
    """
    ends: dict[int, int] = {}
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()
    for found in tags:
        tag = (found.group(3) or "").lower()
        if not tag or tag in VOID or tag in INLINE:
            continue
        if not found.group(2):
            if not (tag in SKIPPED | RAW and found.group(4).endswith("/")):
                opened.append((tag, found.start()))
                count[tag] += 1
        elif count[tag]:
            while True:
                own, start = opened.pop()
                count[own] -= 1
                if own == tag:
                    break
            if tag in SKIPPED:
                ends[start] = found.end()
    return ends


def page_blocks(page: str, weights: ExtractionWeights) -> list[tuple[str, float, int]]:
    """(text, score, container) of each text block in page order."""
    blocks: list[tuple[str, float, int]] = []
    elements = [Element(0, "", "", 0)]
    open_elements: list[tuple[str, int]] = [("", 0)]
    parts: list[str] = []
    linked = containers = in_link = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            element = open_elements[-1][1]
            words = text.count(" ") + 1
            elements[element].size += max(0, len(text) - linked)
            score = weights.links * min(1.0, linked / len(text))
            score += weights.long_text * min(1.0, (words - 5) / 20) if words > 5 else weights.short_text
            blocks.append((text, score, element))
        linked = 0

    at = 0
    tags = list(MARKUP.finditer(page))
    skipped = _skipped_ends(tags)
    for found in tags:
        if found.start() < at:
            continue
        if found.start() > at:
            parts.append(page[at : found.start()])
            if in_link:
                linked += found.start() - at
        at = found.end()
        tag = found.group(3)
        if not tag:
            continue
        tag, closing = tag.lower(), found.group(2)
        if tag in SKIPPED or tag in RAW:
            at = skipped.get(found.start(), at)
            continue
        if tag == "a":
            in_link = 0 if closing else 1
        if tag == "br":
            parts.append(" ")
        if tag in INLINE and not closing and _container_kind(tag, found.group(4))[0] != "rest":
            continue
        if tag in VOID and tag != "hr" or tag in INLINE and closing and all(tag != own[0] for own in open_elements):
            continue
        close_block()
        if tag == "hr":
            continue
        if closing:
            if any(tag == own[0] for own in open_elements):
                while open_elements.pop()[0] != tag:
                    pass
            continue
        if open_elements[-1][0] == "p":
            open_elements.pop()
        around = open_elements[-1][1]
        against, kind = _container_kind(tag, found.group(4))
        containers += 1
        # Paragraphs and headings belong to the container around them.
        plain = tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6") and not against and not kind
        container = elements[around].container if plain else containers
        open_elements.append((tag, len(elements)))
        elements.append(Element(around, against, kind, container))
    parts.append(page[at:])
    close_block()
    _lift_wrappers(elements)
    scores = _element_scores(elements, weights)
    return [(text, scores[element] + score, elements[element].container) for text, score, element in blocks]


def source_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A positive score is a node's capacity from the source, a negative one its
    capacity to the sink. Edges carry their capacity both ways. Flow goes along
    shortest paths until no node with supply reaches one with demand.
    """
    left = list(scores)
    room: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    while True:
        came_from = {node: node for node, supply in enumerate(left) if supply > 1e-9}
        waiting = deque(came_from)
        end = None
        while waiting and end is None:
            node = waiting.popleft()
            for other, capacity in room[node].items():
                if capacity > 1e-9 and other not in came_from:
                    came_from[other] = node
                    if left[other] < -1e-9:
                        end = other
                        break
                    waiting.append(other)
        if end is None:
            return [node in came_from for node in range(len(scores))]
        path = [end]
        while came_from[path[-1]] != path[-1]:
            path.append(came_from[path[-1]])
        steps = list(zip(path[1:], path))
        flow = min(left[path[-1]], -left[end], *(room[a][b] for a, b in steps))
        left[path[-1]] -= flow
        left[end] += flow
        for a, b in steps:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None, weights: ExtractionWeights | None = None) -> str:
    """The article of a page: its blocks in page order, joined by blank lines; empty if there is none."""
    weights = weights or ExtractionWeights()
    blocks = page_blocks(page or "", weights)
    edges = []
    last_in: dict[int, int] = {}
    for at, (_, _, container) in enumerate(blocks):
        if at:
            edges.append((at - 1, at, weights.adjacent))
        if container in last_in:
            edges.append((last_in[container], at, weights.same_container))
        last_in[container] = at
    content = source_side([score for _, score, _ in blocks], edges)
    return "\n\n".join(text for (text, _, _), kept in zip(blocks, content) if kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text. Null and repeated ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            sizes = pa.array(map(len, texts), pa.int64())
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), sizes]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    plain = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "html")
    return plain.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))

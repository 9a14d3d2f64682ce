"""Main text of web pages by minimum-cut labelling of their blocks.

A page becomes a list of text blocks, gathered into regions: consecutive blocks
with the same nearest container. A linear classifier scores each region; the
score is its capacity to the content or to the boilerplate terminal. Regions
that follow each other or lie close in the document tree are joined by smoothness
edges. The minimum cut then labels all regions of the page together.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as part of a page's prose.
HIDDEN = ("script", "style", "template", "noscript", "svg", "title", "textarea", "select", "button", "iframe", "object")

# Elements that run on within a line of text; all others start and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Classifier weights of an element for the text inside it: positive for content.
TAG_WEIGHTS = {
    "article": 4, "main": 3, "nav": -9, "footer": -9, "aside": -9, "form": -9, "menu": -9, "dialog": -9, "header": -5,
}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|header|legal|login|masthead"
    r"|menu|modal|nav|navbar|navigation|newsletter|notice|notification|pager|pagination|popup|promo\w*|related|replies|search"
    r"|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_\d-])",
    re.I,
)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?=$|[\s_-])", re.I)
BOILERPLATE_ROLES = frozenset("alert banner complementary contentinfo dialog form menu navigation search".split())
NAMED_BOILERPLATE, NAMED_CONTENT = -9, 2
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Inside an article, a single boilerplate name counts only if this share of the element's text is linked or the text is short.
MOSTLY_LINKED = 0.3

# Weights of a region's own text: a constant, its share of linked characters, and having a sentence's length.
BASE, LINKED, SENTENCE = 0.5, -3.0, 1.5
SENTENCE_CHARS = 80

# Capacities of the smoothness edges.
FOLLOWING, ENCLOSED = 0.4, 0.4

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # An empty drawing; the slash at the end of an unquoted value belongs to the value.
    r"|<svg(?=[\s/])(?:=\s*\"[^\"]*\"|=\s*'[^']*'|=\s*[^\s\"'>][^\s>]*|[^>/=]|/(?!>))*+/>"
    rf"|<({'|'.join(HIDDEN)})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Region:
    """Consecutive blocks with one nearest container, whose own weights are summed up in ``context``."""

    container: int
    parent: int
    context: float
    blocks: list[str] = field(default_factory=list)
    linked: int = 0

    def score(self) -> float:
        """Log-odds that this is content."""
        size = sum(map(len, self.blocks))
        sentence = max(map(len, self.blocks)) >= SENTENCE_CHARS
        return self.context + BASE + LINKED * min(1, self.linked / size) + SENTENCE * sentence


def element_weight(tag: str, attributes: str) -> tuple[float, list[str]]:
    """The classifier's weight for an element's tag, role and content names, and which attributes name boilerplate."""
    weight, named = TAG_WEIGHTS.get(tag, 0), []
    if attributes and tag not in ("html", "body"):
        for name, *values in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values)
            if name == "role":
                weight += NAMED_BOILERPLATE * (value.lower() in BOILERPLATE_ROLES)
            elif BOILERPLATE_NAMES.search(value):
                named.append(name)
            elif CONTENT_NAMES.search(value):
                weight += NAMED_CONTENT
    return weight, named


def telling_names(tag: str, named: list[str], around: list[str], in_content: bool) -> tuple[list[str], bool]:
    """Which of an element's boilerplate names count, and whether that depends on its text.

    ``around`` has the tags of the open elements. Many sites derive the ids of
    headings, anchors and sections from words of the text, and an article's own
    header and headings belong to it whatever their class.
    """
    article = in_content and "article" in around
    line = tag if tag not in INLINE else next((t for t in reversed(around) if t not in INLINE), "")
    if article and (line in HEADINGS or line == "header"):
        return [], False
    if line in HEADINGS or (article and tag in INLINE):
        named = [name for name in named if name != "id"]
    section = in_content and tag == "section" and named == ["id"]
    return named, len(named) == 1 and (article or section)


def add_doubtful_names(found: list[Region], parents: list[int], doubtful: dict[int, bool]) -> None:
    """Weigh the names of containers whose whole text is mostly links or, unless ``doubtful`` says no, short."""
    size, linked, longest = ([0] * len(parents) for _ in range(3))
    for region in found:
        size[region.container] += sum(map(len, region.blocks))
        linked[region.container] += region.linked
        longest[region.container] = max(longest[region.container], *map(len, region.blocks))
    for k in range(len(parents) - 1, 0, -1):
        size[parents[k]] += size[k]
        linked[parents[k]] += linked[k]
        longest[parents[k]] = max(longest[parents[k]], longest[k])
    added = [0.0] * len(parents)
    for k in range(1, len(parents)):
        counts = k in doubtful and (linked[k] >= MOSTLY_LINKED * size[k] or (doubtful[k] and longest[k] < SENTENCE_CHARS))
        added[k] = added[parents[k]] + NAMED_BOILERPLATE * counts
    for region in found:
        region.context += added[region.container]


def regions(page: str) -> list[Region]:
    """Text blocks of a page, gathered by their nearest container that carries a weight."""
    found: list[Region] = []
    # Open elements: tag, number of the nearest weighted container, that container's parent, summed weight.
    stack: list[tuple[str, int, int, float]] = [("", 0, 0, 0.0)]
    text: list[str] = []
    linked = in_link = 0
    # The container around each container, and those with a doubtful name: whether a short text confirms it.
    parents, doubtful = [0], {}

    def end_block() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            _, container, parent, context = stack[-1]
            if not found or found[-1].container != container:
                found.append(Region(container, parent, context))
            found[-1].blocks.append(block)
            found[-1].linked += linked
        linked = 0

    def end_inline(tag: str) -> None:
        """Close the last open inline element of this name; blocks that it doesn't enclose whole go on without it."""
        depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
        if not depth:
            return
        (_, outer, outer_parent, outer_context), (_, own, _, own_context) = stack[depth - 1 : depth + 1]
        if own != outer:
            end_block()
            for d in range(depth + 1, len(stack)):
                name, container, parent, context = stack[d]
                if container == own:
                    container, parent = outer, outer_parent
                elif parent == own:
                    parent = parents[container] = outer
                stack[d] = name, container, parent, context - own_context + outer_context
        del stack[depth]

    at = 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            text.append(page[at : token.start()])
            linked += in_link and token.start() - at
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        closing = bool(token[2])
        if tag == "br":
            text.append(" ")
        inline = tag in INLINE
        if inline and (closing or (tag == "a" and in_link)):
            end_inline(tag)
        if tag == "a":
            in_link = not closing
        if inline and closing:
            continue
        weight, named = (0, []) if closing else element_weight(tag, token[4])
        doubt = False
        if named:
            named, doubt = telling_names(tag, named, [name for name, *_ in stack], stack[-1][3] > 0)
            weight += 0 if doubt else NAMED_BOILERPLATE * len(named)
        if weight or doubt or not inline:
            end_block()
        if closing:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in VOID and not token[4].endswith("/"):
            if tag in ("p", "li"):
                block = next(d for d in range(len(stack) - 1, -1, -1) if stack[d][0] not in INLINE)
                if stack[block][0] == tag:
                    del stack[block:]
            _, container, parent, context = stack[-1]
            if weight or doubt:
                # A header inside an article holds its headline, not the site's.
                weight = 0 if tag == "header" and weight == TAG_WEIGHTS["header"] and context > 0 else weight
                parents.append(container)
                container, parent, context = len(parents) - 1, container, context + weight
                if doubt:
                    doubtful[container] = tag != "section" or named != ["id"]
            stack.append((tag, container, parent, context))
    text.append(page[at:])
    end_block()
    if doubtful:
        add_doubtful_names(found, parents, doubtful)
    return found


def content_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes a minimum cut leaves with the content terminal.

    Positive scores are capacities from the content terminal, negative ones to
    the boilerplate terminal. Flow is pushed along shortest paths until none is left.
    """
    source, sink = len(scores), len(scores) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(scores) + 2)]
    for node, score in enumerate(scores):
        a, b = (source, node) if score > 0 else (node, sink)
        room[a][b], room[b][a] = abs(score), 0.0
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    while True:
        came: dict[int, int] = {source: source}
        queue = deque([source])
        while queue and sink not in came:
            a = queue.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in came:
                    came[b] = a
                    queue.append(b)
        if sink not in came:
            return [node in came for node in range(len(scores))]
        path, b = [], sink
        while b != source:
            path.append((came[b], b))
            b = came[b]
        flow = min(room[a][b] for a, b in path)
        for a, b in path:
            room[a][b] -= flow
            room[b][a] += flow


def main_text(page: str | None) -> str:
    """The page's article, its blocks in page order with an empty line between them; "" if it has none."""
    found = regions(page or "")
    if not found:
        return ""
    edges, last_of = [], {}
    for k, region in enumerate(found):
        if k:
            edges.append((k - 1, k, FOLLOWING))
        if (near := last_of.get(region.container, last_of.get(region.parent))) is not None and near != k - 1:
            edges.append((near, k, ENCLOSED))
        last_of[region.container] = k
    content = content_side([region.score() for region in found], edges)
    return "\n\n".join(block for region, kept in zip(found, content) if kept for block in region.blocks)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page. A null or empty page has an empty text."""

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    return pages.withColumn("text", extract(html_column))


def extracted_pages(pages: DataFrame) -> DataFrame:
    """Main text and its length in code points for every page."""
    return extract_main_text(pages.select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )

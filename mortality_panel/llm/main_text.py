"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. A linear classifier, learned from small pages with
known parts, weighs length, links, punctuation, position and the names of elements
into a cost of calling a block content or boilerplate; blocks that
are neighbours, or children of the same element, pay for getting different
labels. The labelling of least total cost is a minimum cut between a source
(content) and a sink (boilerplate), found per page by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortality_panel.llm.common import read_table
from mortality_panel.llm.page_examples import PAGES
from mortality_panel.session import ship_package

# Elements whose text is never shown as text.
HIDDEN = frozenset("script style noscript template svg math iframe object head title select option "
                   "textarea button canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that run on inside a line; all others begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that the next one of their kind closes.
UNCLOSED = frozenset("p li dt dd tr td th".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("nav footer aside menu dialog".split())
CONTENT_TAGS = frozenset("article main".split())
ROLES = frozenset("navigation banner contentinfo complementary search form dialog menu".split())
# Words in a class or id that speak against an element wherever it stands.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar "
    "navigation menu breadcrumb breadcrumbs masthead sidebar share sharing social subscribe "
    "newsletter signup login cookie cookies consent gdpr popup modal overlay comment comments "
    "replies disqus respond pagination pager".split())
# Words that also name parts of an article.
LOOSE_NAMES = frozenset("banner header footer aside widget related recommended notice reply tags "
                        "copyright legal disclaimer search form".split())
CONTENT_NAMES = frozenset("article content main post entry story body text".split())
# A class like "has-sidebar" tells of another element.
ABOUT_OTHERS = frozenset("has with no without".split())

# Costs of neighbours, and of children of one element, that get different labels.
NEIGHBOURS, SIBLINGS = 0.6, 0.6
MOST_WORDS = 40

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Place(NamedTuple):
    """What the open elements around a text say about it."""

    tag: str = ""
    number: int = 0
    article: bool = False
    named: bool = False
    apart: bool = False
    loose: bool = False
    hidden: bool = False
    link: bool = False
    heading: bool = False


@dataclass
class Block:
    parent: int
    place: Place
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def features(self, text: str, page_has_content: bool) -> list[float]:
        p = self.place
        inside = p.article or p.named
        return [1.0, min(text.count(" ") + 1, MOST_WORDS) / MOST_WORDS,
                min(1.0, self.linked / max(1, len(text))), text[-1] in ".!?…。", p.heading,
                p.article, p.named, page_has_content and not inside, p.apart, p.loose]


def name_evidence(tag: str, key: str, value: str, inside: bool) -> tuple[bool, bool, bool]:
    """Whether a class or id names content, boilerplate, or what may be either.

    Inside an article, ids of several words and ids of headings are mostly links
    to its sections ("related-work"), so they say nothing unless they name comments.
    """
    content = apart = loose = False
    for name in value.split():
        found = [w.lower() for w in _NAME.findall(name)]
        words = set(found)
        if words & ABOUT_OTHERS:
            continue
        good = bool(words & CONTENT_NAMES)
        section = inside and key == "id" and (len(found) > 1 or tag in HEADINGS)
        if words & BOILERPLATE_NAMES and not (section and not words & {"comment", "comments"}):
            apart = True
        elif words & LOOSE_NAMES:
            loose = loose or not good and not (inside and len(found) > 1)
        else:
            content = content or good
    return content, apart, loose


class _Page(HTMLParser):
    """Collects text blocks with what the elements around them say."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Place()]
        self.count = 0
        self.block: Block | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.block = None
        elif tag == "br" and self.block:
            self.block.parts.append(" ")
        if tag in VOID:
            return
        if tag in UNCLOSED:
            for k in range(len(self.open) - 1, 0, -1):
                if self.open[k].tag == tag:
                    del self.open[k:]
                    break
                if self.open[k].tag not in INLINE:
                    break
        _, _, article, named, apart, loose, hidden, link, heading = self.open[-1]
        inside = article or named
        if tag in CONTENT_TAGS and not article:
            article, loose = True, False
        apart = apart or tag in BOILERPLATE_TAGS or (tag == "header" and not inside)
        loose = loose or tag == "form"
        for key, value in attrs:
            if key in ("class", "id") and value and tag not in ("html", "body"):
                good, bad, unsure = name_evidence(tag, key, value, inside)
                named, apart, loose = named or good, apart or bad, loose or unsure
            elif key == "role" and value in ROLES:
                apart = True
            elif key == "hidden" or key == "style" and value and \
                    "display:none" in value.replace(" ", "").lower():
                hidden = True
        self.count += 1
        self.open.append(Place(tag, self.count, article, named, apart, loose, hidden or tag in HIDDEN,
                               link or tag == "a", heading or tag in HEADINGS))

    def _close(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.block = None
        self._close(tag)

    def handle_data(self, data: str) -> None:
        place = self.open[-1]
        if place.hidden:
            return
        if self.block is None:
            if data.isspace():
                return
            # Blocks of one parent: the element that holds the block's own element.
            parent = self.open[-2].number if len(self.open) > 1 else 0
            self.block = Block(parent, place)
            self.blocks.append(self.block)
        self.block.parts.append(data)
        if place.link:
            self.block.linked += len(data)


def read_blocks(html: str) -> tuple[list[Block], list[str]]:
    """The text blocks of a page and their texts, white space made single."""
    page = _Page()
    page.feed(html)
    page.close()
    found = [(b, t) for b in page.blocks if (t := " ".join("".join(b.parts).split()))]
    return [b for b, _ in found], [t for _, t in found]


def block_features(blocks: list[Block], texts: list[str]) -> np.ndarray:
    has_content = any((b.place.article or b.place.named) and not b.place.apart for b in blocks)
    return np.array([b.features(t, has_content) for b, t in zip(blocks, texts, strict=True)], float)


def fit_weights(pages: list[str], penalty: float = 0.02, steps: int = 30) -> np.ndarray:
    """Logistic regression (Newton's method) on pages whose main blocks begin with ``+``."""
    rows, labels = [], []
    for html in pages:
        blocks, texts = read_blocks(html)
        rows.append(block_features(blocks, [t.removeprefix("+") for t in texts]))
        labels += [t.startswith("+") for t in texts]
    x, y = np.vstack(rows), np.array(labels, float)
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


@lru_cache(maxsize=1)
def learned_weights() -> np.ndarray:
    return fit_weights(PAGES)


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label every node True (source side) or False at the least total cost.

    A node pays ``-cost`` for True if its cost is negative and ``cost`` for False
    if it is positive; an edge pays its weight when its ends differ. A node whose
    own cost outweighs all its edges has that label in some minimum cut, so it is
    fixed first and its edges move to its neighbours' costs; what remains is
    solved by augmenting paths.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, w in edges:
        near[a][b] = near[a].get(b, 0.0) + w
        near[b][a] = near[b].get(a, 0.0) + w
    left, label = list(costs), [None] * len(costs)
    todo = deque(range(len(costs)))
    while todo:
        a = todo.popleft()
        if label[a] is None and abs(left[a]) >= sum(near[a].values()):
            label[a] = left[a] > 0
            for b, w in near[a].items():
                left[b] += w if label[a] else -w
                del near[b][a]
                todo.append(b)
            near[a] = {}
    rest = [a for a, x in enumerate(label) if x is None]
    if rest:
        source, sink = len(costs), len(costs) + 1
        flow: dict[int, dict[int, float]] = {a: dict(near[a]) for a in rest}
        flow[source], flow[sink] = {}, {}
        for a in rest:
            flow[source][a], flow[a][source] = max(left[a], 0.0), 0.0
            flow[a][sink], flow[sink][a] = max(-left[a], 0.0), 0.0
        while True:
            seen, queue = {source: source}, deque([source])
            while queue and sink not in seen:
                a = queue.popleft()
                for b, w in flow[a].items():
                    if w > 1e-9 and b not in seen:
                        seen[b] = a
                        queue.append(b)
            if sink not in seen:
                break
            path, b = [], sink
            while b != source:
                path.append((seen[b], b))
                b = seen[b]
            most = min(flow[a][b] for a, b in path)
            for a, b in path:
                flow[a][b] -= most
                flow[b][a] += most
        for a in rest:
            label[a] = a in seen
    return label


def main_text(html: str | None) -> str:
    """The main text of one page: content blocks in page order, joined by a space.

    Character references are decoded and white space inside a block becomes one
    space. A null or empty page, or one without content, gives an empty text.
    """
    if not html:
        return ""
    blocks, texts = read_blocks(html)
    if not blocks:
        return ""
    edges, last = [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, NEIGHBOURS))
        if block.parent in last:
            edges.append((last[block.parent], k, SIBLINGS))
        last[block.parent] = k
    costs = block_features(blocks, texts) @ learned_weights()
    labels = minimum_cut(costs.tolist(), edges)
    return " ".join(t for t, kept in zip(texts, labels, strict=True) if kept)


def extract(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text`` and ``n_chars``; other columns are kept."""
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def label(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [main_text(h) for h in frame["html"]]
            yield frame[kept].assign(text=texts)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in kept]
    return pages.select(*kept, "html").mapInPandas(label, ", ".join([*fields, "text string"])) \
        .withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    ship_package(spark)
    return extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))

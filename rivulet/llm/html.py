"""Main text of web pages by minimum cut.

A page is cut into blocks of text.  A classifier gives each block the log odds
of being content, which become capacities from the source or to the sink.
Neighbouring blocks, and blocks under the same parent, are joined by edges
whose capacity is the price of labelling them differently.  The minimum cut
labels all blocks of the page at once.

The classifier is a naive Bayes model of a block's ancestors, class names,
length and share of linked text.  It is fitted on at most ``SAMPLE_PAGES``
pages that have an ``article`` or ``main``; blocks in it count as content, except
those in an element that ``SIDE`` names.  Other pages do not say where their
content is, so nothing is learned from them.

Defined results: null or empty pages, and pages without content, give an empty
text; broken markup is read as a browser would read it, as far as it goes.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_PAGES = 2000
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED = frozenset("head script style noscript template title svg select textarea button iframe".split())
#: What a head can hold; anything else ends a head that was left open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that hold articles as well as what surrounds them.
NEUTRAL = frozenset("html body div section".split())
#: Elements, classes and ids of what surrounds an article.
SIDE = frozenset("nav footer header aside form menu dialog ad ads advert advertisement banner sidebar comments "
                 "comment cookie notice promo sponsor share social related breadcrumb".split())
MAIN = frozenset(["article", "main"])
SMOOTHNESS = 1.0
_SPACE = re.compile(r"\s+")


class Block(NamedTuple):
    text: str
    parent: int           # number of the element that holds it
    names: frozenset      # tags, classes and ids of all elements around it
    linked: float         # share of the text inside links


class _Reader(HTMLParser):
    """Collects the blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: name, number, names of it and all around it, and the last two of its block.
        self.open: list[tuple[str, int, frozenset, tuple]] = [("", 0, frozenset(), (0, frozenset()))]
        self.names: Counter[str] = Counter()
        self.count = 0
        self.text: list[str] = []
        self.linked = 0
        self.links = 0
        self.skipping = 0

    def close_page(self) -> None:
        """Read what the parser still holds back, such as a cut-off tag."""
        HTMLParser.close(self)
        self.flush()

    def parse_html_declaration(self, i: int) -> int:
        """Read ``<![...>`` as a comment, as browsers do; the parser would reject many of them."""
        if self.rawdata.startswith("<![", i):
            return self.parse_bogus_comment(i)
        return super().parse_html_declaration(i)

    def flush(self) -> None:
        text = _SPACE.sub(" ", "".join(self.text)).strip()
        if text:
            self.blocks.append(Block(text, *self.open[-1][3], min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def end_head(self) -> None:
        while self.names["head"]:
            self.leave("head")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.end_head()
        if tag not in INLINE:
            self.flush() if tag != "br" else self.text.append(" ")
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "tr", "dt", "dd", "option") and any(e[0] == tag for e in self.open[-3:]):
            self.leave(tag)
        words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        self.count += 1
        names = self.open[-1][2] | {tag, *re.findall(r"[a-z]+", words)}
        self.open.append((tag, self.count, names, self.open[-1][3] if tag in INLINE else (self.count, names)))
        self.names[tag] += 1
        self.links += tag == "a"
        self.skipping += tag in SKIPPED

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.leave(tag)

    def leave(self, tag: str) -> None:
        if self.names[tag]:
            while True:
                name = self.open.pop()[0]
                self.names[name] -= 1
                self.links -= name == "a"
                self.skipping -= name in SKIPPED
                if name == tag:
                    return

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip(" \t\n\r\f"):
            self.end_head()
        if not self.skipping:
            self.text.append(data)
            self.linked += len(data) if self.links else 0


def read_blocks(html: str | None) -> list[Block]:
    """The blocks of text of a page, in page order, without scripts and the like."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close_page()
    return reader.blocks


def _features(block: Block) -> set[str]:
    return set(block.names - NEUTRAL) | {f"length {min(8, len(block.text).bit_length())}", f"linked {round(3 * block.linked)}"}


def fit(pages: list[str]) -> dict[str, float]:
    """Log odds of content for each feature, from those pages that mark their article."""
    seen: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for html in pages:
        blocks = read_blocks(html)
        if not any(b.names & MAIN for b in blocks):
            continue
        for block in blocks:
            seen[bool(block.names & MAIN) and not block.names & SIDE].update(_features(block) | {""})
    content, other = seen[True], seen[False]
    odds = {f: math.log((content[f] + 0.5) / (content[""] + 1) * (other[""] + 1) / (other[f] + 0.5))
            for f in content | other}
    # What is known of markup holds also where the sample lacks it.
    known = {"linked 0": 1.0, "linked 1": 0.5, "linked 2": -1.0, "linked 3": -2.0}
    return known | {s: -4.0 for s in SIDE} | {m: 4.0 for m in MAIN} | odds


def minimum_cut(odds: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side, by shortest augmenting paths in phases."""
    n = len(odds)
    source, sink = n, n + 1
    heads: list[list[int]] = [[] for _ in range(n + 2)]
    to: list[int] = []
    room: list[float] = []

    def join(a: int, b: int, forth: float, back: float) -> None:
        heads[a].append(len(to))
        heads[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((forth, back))

    for i, value in enumerate(odds):
        join(source, i, value, 0.0) if value > 0 else join(i, sink, -value, 0.0)
    for a, b, price in edges:
        join(a, b, price, price)
    while True:
        level = {source: 0}
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in heads[a]:
                if room[e] > 1e-9 and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(n)]
        turn = [0] * (n + 2)
        path: list[int] = []
        at = source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[full] ^ 1]
                del path[full:]
            while turn[at] < len(heads[at]):
                e = heads[at][turn[at]]
                if room[e] > 1e-9 and level.get(to[e], -1) == level[at] + 1:
                    break
                turn[at] += 1
            if turn[at] < len(heads[at]):
                path.append(heads[at][turn[at]])
                at = to[path[-1]]
            elif path:
                at = to[path.pop() ^ 1]
                turn[at] += 1
            else:
                break


def main_text(html: str | None, odds: dict[str, float]) -> str:
    """Text of the blocks that the minimum cut labels as content."""
    blocks = read_blocks(html)
    costs = [sum(odds.get(f, 0.0) for f in _features(b)) for b in blocks]
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            other = blocks[i - 1].names
            shared = len(block.names & other) / max(1, len(block.names | other))
            edges.append((i - 1, i, SMOOTHNESS * shared))
        if last.get(block.parent, i - 1) < i - 1:
            edges.append((last[block.parent], i, SMOOTHNESS))
        last[block.parent] = i
    return " ".join(b.text for b, keep in zip(blocks, minimum_cut(costs, edges)) if keep)


def extract(pages: DataFrame, key: str = "page_id", html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``, the main text."""
    # Choosing by hash leaves tasks nothing to send but the sample itself.
    marked = pages.where(F.col(html).rlike(r"(?i)<(article|main)\b"))
    steps = max(1, marked.count() // SAMPLE_PAGES)
    sample = (marked.where(F.pmod(F.xxhash64(html), F.lit(steps)) == 0).select(html)
              .limit(SAMPLE_PAGES).collect())
    odds = fit([row[0] for row in sample])
    kept = [c for c in pages.columns if c not in (html, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = pa.array([main_text(h.as_py(), odds) for h in part.column(html)], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [texts], [*kept, "text"])

    return pages.mapInArrow(run, pages.select(kept).withColumn("text", F.lit("")).schema)

"""Main text of web pages by a graphical model over the page's element tree.

Every block element is a node that is either content or not. Its tag, names, length and links speak for one
of the two, and so does its parent: parent-child potentials tie neighbours together. Sum-product messages,
first up and then down the tree, give each node its marginal probability. All tables of the model are counted
on labelled pages.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.texts import bound_batches, per_text

#: Elements that run on inside a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg iframe object select textarea".split())
#: An opening tag ends these open elements.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
FEATURES = 1 << 12


@dataclass
class Block:
    parent: int
    tag: str
    names: str = ""
    chars: int = 0
    links: int = 0


@dataclass
class Page:
    """Blocks with parents before children, and the runs of text in page order with their block."""

    blocks: list[Block] = field(default_factory=lambda: [Block(-1, "page")])
    runs: list[tuple[int, str]] = field(default_factory=list)


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page, self.open, self.text = Page(), [0], []
        self.hidden: list[str] = []
        self.link = False

    def end_run(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        if text:
            self.page.runs.append((self.open[-1], text))

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            self.text.append(" ")
        elif tag in HIDDEN:
            self.hidden.append(tag)
        elif tag in INLINE:
            self.link |= tag == "a"
        elif not self.hidden or tag == "body":
            self.hidden.clear()
            self.end_run()
            self.link = False
            ended = ENDS.get(tag, ()) if tag in ENDS else ("p",)
            if self.page.blocks[self.open[-1]].tag in ended:
                self.open.pop()
            names = " ".join(value for key, value in attrs if value and key in ("class", "id", "role"))
            self.page.blocks.append(Block(self.open[-1], tag, names))
            self.open.append(len(self.page.blocks) - 1)
        else:
            self.hidden.append(tag)

    def handle_endtag(self, tag):
        if tag in self.hidden:
            del self.hidden[len(self.hidden) - 1 - self.hidden[::-1].index(tag):]
        elif tag in HIDDEN:
            pass
        elif tag == "a":
            self.link = False
        elif tag not in INLINE and tag not in VOID and (
                not self.hidden or any(self.page.blocks[i].tag == tag for i in self.open[1:])):
            self.hidden.clear()  # an element that was never closed ends with the block around it
            self.end_run()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.page.blocks[self.open[depth]].tag == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)
            block = self.page.blocks[self.open[-1]]
            size = len(data.strip())
            block.chars += size
            block.links += size * self.link


def read_page(html: str) -> Page:
    """The block tree of a page; unclosed and stray tags are tolerated."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.end_run()
    blocks = reader.page.blocks
    for block in reversed(blocks[1:]):  # sizes of whole subtrees
        blocks[block.parent].chars += block.chars
        blocks[block.parent].links += block.links
    return reader.page


def features(block: Block) -> list[int]:
    """Buckets of what is known of a block by itself."""
    names = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", block.names).lower())
    share = 4 * block.links // block.chars if block.chars else 5
    seen = {f"tag {block.tag}", f"size {block.chars.bit_length() // 2}", f"links {share}", *(f"name {n}" for n in names)}
    return [zlib.crc32(s.encode()) % FEATURES for s in sorted(seen)]


def label_blocks(page: Page, main_text: str) -> list[bool]:
    """Content flags of a labelled page: a run is content if the main text goes on with it, an element if
    most of its text is."""
    inside, at, main_text = [0] * len(page.blocks), 0, " ".join(main_text.split())
    for block, text in page.runs:
        found = main_text.find(text, at)
        if found >= 0:
            at = found + len(text)
            inside[block] += len(text)
    for i in range(len(page.blocks) - 1, 0, -1):
        inside[page.blocks[i].parent] += inside[i]
    return [2 * n > b.chars for n, b in zip(inside, page.blocks)]


@dataclass(frozen=True)
class PageModel:
    """``evidence``: P(feature | other), P(feature | content); ``pairs``: P(child | parent)."""

    evidence: np.ndarray
    pairs: np.ndarray
    threshold: float = 0.5

    def marginals(self, page: Page) -> list[float]:
        """The probability of each block to be content, given the whole page."""
        (keep0, turn1), (turn0, keep1) = self.pairs.tolist()
        own = []
        for block in page.blocks:
            logs = np.log(self.evidence[features(block)]).sum(axis=0)  # a product would run out of digits
            odds = np.maximum(np.exp(logs - logs.max()), 1e-12)
            own.append((odds / odds.sum()).tolist())
        up = [list(pair) for pair in own]
        sent = [(1.0, 1.0)] * len(own)
        for i in range(len(own) - 1, 0, -1):
            a, b = up[i]
            to0, to1 = keep0 * a + turn1 * b, turn0 * a + keep1 * b
            total = to0 + to1
            sent[i] = (to0 / total, to1 / total)
            parent = up[page.blocks[i].parent]
            parent[0], parent[1] = parent[0] * sent[i][0], parent[1] * sent[i][1]
            total = parent[0] + parent[1]
            parent[0], parent[1] = parent[0] / total, parent[1] / total
        belief = up
        for i in range(1, len(own)):
            above = belief[page.blocks[i].parent]
            rest0, rest1 = above[0] / max(sent[i][0], 1e-300), above[1] / max(sent[i][1], 1e-300)
            down0, down1 = keep0 * rest0 + turn0 * rest1, turn1 * rest0 + keep1 * rest1
            a, b = belief[i][0] * down0, belief[i][1] * down1
            belief[i] = [a / (a + b), b / (a + b)]
        return [b for _, b in belief]

    def main_text(self, html: bytes | None) -> str:
        """The text of all content blocks, in page order, joined by blanks; empty for a missing page."""
        page = read_page((html or b"").decode())
        content = self.marginals(page)
        return " ".join(text for block, text in page.runs if content[block] > self.threshold)

    def column(self, html: Column | str) -> Column:
        """Text column for a column of pages."""
        return per_text("text string", lambda page: (self.main_text(page),))(html)["text"]


def _count(batches):
    """Sums over one partition: (table, place, label, count); table 0 has features, 1 parent-child pairs."""
    counts, pairs = np.zeros((FEATURES, 2), np.int64), np.zeros((2, 2), np.int64)
    for batch in batches:
        for html, main_text in zip(*(column.to_pylist() for column in batch.columns)):
            page = read_page(html)
            labels = label_blocks(page, main_text)
            for i, block in enumerate(page.blocks):
                counts[features(block), int(labels[i])] += 1
                if i:
                    pairs[int(labels[block.parent]), int(labels[i])] += 1
    for table, sums in enumerate((counts, pairs)):
        place, label = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array([table] * len(place), pa.int32()), pa.array(place, pa.int32()), pa.array(label, pa.int32()),
             pa.array(sums[place, label])], names=["kind", "place", "label", "n"])


def train(labelled: DataFrame) -> PageModel:
    """The model of all labelled pages: ``html``, and ``text`` with the main text of that page."""
    bound_batches(labelled.sparkSession)
    sums = (labelled.select("html", "text").dropna().mapInArrow(_count, "kind int, place int, label int, n long")
            .groupBy("kind", "place", "label").agg(F.sum("n").alias("n")).collect())  # at most 2 * FEATURES + 4 rows
    counts, pairs = np.full((FEATURES, 2), 0.5), np.ones((2, 2))
    for row in sums:
        (pairs if row.kind else counts)[row.place, row.label] += row.n
    return PageModel(counts / counts.sum(axis=0), pairs / pairs.sum(axis=1, keepdims=True))


def extract_pages(pages: DataFrame, model: PageModel) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every row of ``pages``
    (``page_id``, ``url``, ``html``); missing pages have an empty text."""
    return pages.select("page_id", "url", model.column("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))

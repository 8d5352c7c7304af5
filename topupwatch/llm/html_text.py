"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A logistic classifier of a block's text and
surroundings gives the cost of calling it content or boilerplate; these costs
are the capacities to the two terminals.  Edges between neighbouring blocks,
stronger the closer they stand in the document tree, make it costly to label
them differently.  The maximum flow separates content from boilerplate.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupwatch.llm.common import map_batches, stored, text_slices

# Comments, declarations and elements that hold plain text which is never shown.  Of a
# page's head, only the title has text; the head's own end tag is often left out.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|title|iframe|textarea)\b[^>]*+(?:>|\Z).*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)",
                    re.S | re.I)
# An unclosed tag or quote runs to the page's end, so each character is read once.
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)")
# Other elements that are not shown or not read; they end with the element around them.
UNREAD = frozenset("noscript template svg select button".split())
DEEPEST = 512      # as in browsers, elements nested deeper count as neighbours
HINT = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
                   "sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article main section div nav header footer aside form ul ol dl table body figure blockquote details dialog".split())
# Class and id words that name what is not the article.
OUTSIDE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|aside|widget|"
                     r"comments?|replies|reply|disqus|respond|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|login|"
                     r"share|social|related|recommended|copyright|navigation|search|complementary|contentinfo)(?=$|[\s_-])", re.I)
INSIDE = re.compile(r"(?:^|[\s_-])(?:article|content|post|entry|story|main|body|text)(?=$|[\s_-])", re.I)
FEATURES = ("in article or main", "in nav, header, footer, aside or form", "in a container named as an extra", "in a container named as content",
            "share of link text", "words (log)", "ends as a sentence", "paragraph or heading", "list item", "bias")
# What the markup says by itself, in log-odds of being content; training starts here and is pulled back to it.
PLACES = 3     # the first features say where a block stands
PRIOR = np.array([3.0, -6.0, -6.0, 1.0, -3.0, 0.3, 0.5, 0.5, -0.5, -0.5])
TRAINING_PAGES = 2_000
NEAR, SAME_PARENT = 0.5, 1.0


@dataclass
class Block:
    text: str
    features: np.ndarray
    path: tuple[int, ...]      # numbers of the containers around it


def page_blocks(page: str) -> list[Block]:
    """The page's runs of text between block-level tags, in page order."""
    page = HIDDEN.sub(" ", page)
    stack: list[tuple[str, int, int, int, int]] = [("", 0, 0, 0, 0)]   # tag, number, in article, outside, named (+1, -1)
    unread = 0                                                        # how many of them are not read
    blocks, words, linked, link, last, made, kind = [], [], 0, False, 0, 0, ""

    def close():
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            article, outside = any(s[2] for s in stack), any(s[3] for s in stack)
            n = len(text.split())
            blocks.append(Block(text, np.array([
                article, outside, any(s[4] < 0 for s in stack), any(s[4] > 0 for s in stack), min(linked / len(text), 1), np.log(n),
                text[-1] in ".!?…\"”", kind in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre"), kind in ("li", "dt", "dd", "td"), 1], float),
                tuple(s[1] for s in stack)))
        linked = 0

    def number_of(name):
        """The innermost open element's number; 0 for none and for those inside unread ones."""
        return next((s[1] for s in reversed(stack) if s[0] == name), 0)

    def leave(name):
        nonlocal unread
        if any(s[0] == name for s in stack):
            gone = ""
            while gone != name:
                gone = stack.pop()[0]
                unread -= gone in UNREAD

    for tag in TAG.finditer(page):
        text = "" if unread else page[last:tag.start()]
        words.append(text)
        linked += len(text) if link else 0
        last = tag.end()
        end, name = tag[1], tag[2].lower()
        if name == "a":
            link = not end
        if name in UNREAD or (unread and name in CONTAINERS and not (end and number_of(name))):
            if end:
                leave(name)
            elif not tag[3].endswith("/") and len(stack) < DEEPEST:
                stack.append((name, 0, 0, 0, 0))
                unread += name in UNREAD
            continue
        if unread and name not in CONTAINERS:
            continue
        if name in INLINE:
            if name == "br":
                words.append(" ")
            continue
        close()
        if name not in CONTAINERS:
            kind = "" if end else name
        elif end:
            leave(name)
            kind = ""
        elif name not in VOID and not tag[3].endswith("/") and len(stack) < DEEPEST:
            made += 1
            named = " ".join(m[1].strip("\"'") for m in HINT.finditer(tag[3]))
            stack.append((name, made, name in ("article", "main"), name in ("nav", "header", "footer", "aside", "form", "dialog")
                          and not (name == "header" and any(s[2] for s in stack)),
                          -1 if OUTSIDE.search(named) else 1 if INSIDE.search(named) else 0))
            kind = ""
    words.append("" if unread else page[last:])
    close()
    return blocks


def min_cut(content: np.ndarray, edges: dict[tuple[int, int], float]) -> np.ndarray:
    """Which nodes stay with the source: ``content`` > 0 is a node's capacity
    from the source, < 0 its capacity to the sink; edges hold both ways."""
    n = len(content)
    around: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), w in edges.items():
        around[a][b] = around[a].get(b, 0.0) + w
        around[b][a] = around[b].get(a, 0.0) + w
    # A terminal stronger than all edges of a node settles it; its edges then pull its neighbours.
    left, settled = content.astype(float).copy(), np.zeros(n, int)
    queue = deque(range(n))
    while queue:
        i = queue.popleft()
        if not settled[i] and abs(left[i]) >= sum(around[i].values()):
            settled[i] = 1 if left[i] > 0 else -1
            for j, w in around[i].items():
                left[j] += w * settled[i]
                del around[j][i]
                queue.append(j)
            around[i] = {}
    # Shortest augmenting paths through what is still open.
    while True:
        came = {i: -1 for i in range(n) if not settled[i] and left[i] > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            i = queue.popleft()
            for j, w in around[i].items():
                if w > 1e-9 and j not in came:
                    came[j] = i
                    if left[j] < -1e-9:
                        end = j
                        break
                    queue.append(j)
        if end is None:
            return np.array([settled[i] > 0 or i in came for i in range(n)])
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        flow = min(left[path[-1]], -left[end], *(around[a][b] for b, a in zip(path, path[1:])))
        left[path[-1]] -= flow
        left[end] += flow
        for b, a in zip(path, path[1:]):
            around[a][b] -= flow
            around[b][a] += flow


def main_text(page: str, weights: np.ndarray = PRIOR) -> str:
    """The page's content blocks, one per line."""
    blocks = page_blocks(page)
    edges: dict[tuple[int, int], float] = {}
    last_in: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        if i:
            shared = sum(a == b for a, b in zip(block.path, blocks[i - 1].path))
            edges[i - 1, i] = NEAR * shared / max(len(block.path), len(blocks[i - 1].path))
        if block.path in last_in:   # the block before it in the same container
            pair = last_in[block.path], i
            edges[pair] = edges.get(pair, 0.0) + SAME_PARENT
        last_in[block.path] = i
    kept = min_cut(np.array([b.features @ weights for b in blocks]), edges) if blocks else []
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def fit_block_weights(pages: DataFrame, rows: int = TRAINING_PAGES) -> np.ndarray:
    """Weights of the block classifier, learned on at most ``rows`` pages.

    Pages that mark their article teach it: their blocks inside count as
    content, all others as boilerplate.  What says where a block stands is hidden
    from training, so the other features learn to tell content by itself, and the
    prior keeps its weights for the place.  Without such pages the prior holds.
    """
    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, "html"):
            own = [b.features for t in texts for b in page_blocks(t)]
            yield pa.RecordBatch.from_pydict({"x": pa.array(own, pa.list_(pa.float64()))})

    ids = stored(pages.where(F.contains(F.lower("html"), F.lit("<article"))).select("page_id")
                 .orderBy(F.xxhash64("page_id"), "page_id").limit(rows), "training-page-ids")
    chosen = pages.select("page_id", "html").join(F.broadcast(ids), "page_id", "left_semi")     # at most ``rows`` ids
    found = chosen.transform(map_batches, examples, "x array<double>").groupBy("x").count().toArrow()
    if not found.num_rows:
        return PRIOR
    x, n = np.array(found.column("x").to_pylist()), found.column("count").to_numpy()
    y = (x[:, 0] > 0) & (x[:, 1] == 0) & (x[:, 2] == 0)
    x[:, :PLACES] = 0
    weights = PRIOR.copy()
    for _ in range(300):   # ridge towards the prior
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 0.5 * (x.T @ (n * (p - y)) / n.sum() + 0.05 * (weights - PRIOR))
    return weights


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``text``, the main text of ``html``, to every row.  A null page is
    empty; an input column named text is replaced."""
    kept = pages.drop("text")
    schema = T.StructType([*kept.schema.fields, T.StructField("text", T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, "html"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([main_text(t, weights) for t in texts], pa.string())], names=schema.names)

    return kept.transform(map_batches, extract, schema)

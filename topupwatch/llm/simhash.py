"""SimHash near-duplicate groups through anchor-point covering.

Fingerprints of 64 bits link when they differ in at most ``MAX_BITS`` = 2 bits.
The anchors are a covering code of the 64-bit space: the perfect Hamming code
on 63 bits (every point lies within one bit of exactly one codeword), times
the last bit as it is.  Each distinct fingerprint is copied to every anchor
whose cell comes within one bit of it.  Two fingerprints at distance two or
less have a point between them that is within one bit of both, so they meet at
that point's anchor.  An anchor only sees fingerprints within two bits in the
code's 63 bits, so its group is bounded (about 4,000) at any input size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.llm.common import map_batches, stored, text_slices
from topupwatch.llm.components import connected_components

SHINGLE_WORDS = 3
SEED = 42
MAX_BITS = 2


def fingerprints(texts: list[str], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit SimHash of each text.

    A-Z is lower-cased, words are split at ASCII white space; a text with
    fewer words than a shingle is one shingle, one without words gives 0.
    """
    hashes, sizes = [], []
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        if len(words) > shingle_words:
            own = [digest(s, SEED) for s in map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))]
        else:
            own = [digest(b" ".join(words), SEED)] if words else []
        hashes.append(np.array(own, np.uint64))
        sizes.append(len(own))
    out = np.zeros(len(texts), np.uint64)
    for i, (own, n) in enumerate(zip(hashes, sizes)):
        ones = np.zeros(64, np.int64)
        for at in range(0, n, 65536):
            bits = np.unpackbits(own[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        if n:
            out[i] = np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0]
    return out


def _syndromes(points: np.ndarray) -> np.ndarray:
    """XOR of the positions (1 to 63) of the set bits below the last one."""
    out = np.zeros(len(points), np.int64)
    for k in range(6):
        mask = np.uint64(sum(1 << (i - 1) for i in range(1, 64) if i >> k & 1))
        out |= (np.bitwise_count(points & mask) & 1).astype(np.int64) << k
    return out


def anchors(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (index of point, anchor) whose cell lies within one bit of the point."""
    syndrome = _syndromes(points)
    bit = np.concatenate(([0], 1 << np.arange(63, dtype=np.uint64))).astype(np.uint64)
    nearest = points ^ bit[syndrome]
    rows = [np.arange(len(points)), np.arange(len(points))]
    found = [nearest, nearest ^ np.uint64(1 << 63)]
    off = np.flatnonzero(syndrome)
    for i in range(1, 64):
        j = syndrome[off] ^ i
        use = j > i   # each pair of positions once; position 0 is no bit
        rows.append(off[use])
        found.append(points[off[use]] ^ bit[i] ^ bit[j[use]])
    return np.concatenate(rows), np.concatenate(found)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = batch.column("fingerprint").to_numpy().view(np.uint64)
        for at in range(0, len(points), 50_000):
            part = points[at:at + 50_000]
            rows, anchor = anchors(part)
            yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64), "point": part[rows].view(np.int64)})


def near_links(points: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Enough links between the points of one anchor to connect all that link:
    a point already reached from an earlier one is not linked to it again."""
    points = np.unique(points)
    group = np.arange(len(points))
    links = []
    for i in range(len(points) - 1):
        near = i + 1 + np.flatnonzero(np.bitwise_count(points[i + 1:] ^ points[i]) <= max_bits)
        for j in near[group[near] != group[i]]:
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return [(int(points[i].view(np.int64)), int(points[j].view(np.int64))) for i, j in links]


def _link_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [x for own in batch.column("points") for x in near_links(own.values.to_numpy().view(np.uint64))]
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in links], pa.int64()),
                                          "b": pa.array([b for _, b in links], pa.int64())})


def fingerprint_links(points: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within two bits."""
    return (points.select("fingerprint").transform(map_batches, _to_anchors, "anchor long, point long")
            .groupBy("anchor").agg(F.collect_list("point").alias("points"))   # bounded by the code
            .where(F.size("points") > 1).select("points")
            .transform(map_batches, _link_groups, "a long, b long").distinct())


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (long), component_id.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints, the document's own included.  Null and blank texts have
    fingerprint 0 and link like any other; repeated rows give repeated rows;
    other columns are ignored.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                              "fingerprint": fingerprints(texts, shingle_words).view(np.int64)})

    prints = stored(documents.select("doc_id", "text").transform(map_batches, compute, "doc_id long, fingerprint long"),
                    "simhash-fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "simhash-distinct")
    links = stored(fingerprint_links(points), "simhash-links")
    first = points.withColumnRenamed("doc_id", "first_id")
    members = connected_components(links, "a", "b")   # fingerprint, its component's smallest fingerprint
    joined = first.join(members, first["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    ids = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_print = joined.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")

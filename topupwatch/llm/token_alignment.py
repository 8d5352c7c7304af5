"""Which tokens of two vocabularies stand for the same bytes.

Both encodings of a text cover the same bytes.  An as-of merge finds, for each
token's start, the other side's token that covers it; both directions together
give every overlap.  Where two overlapping tokens end at the same byte, a group
ends: the smallest stretches that both sides cut out whole.  Tokens of a group
are linked, and links are weighed by how many documents hold them.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupwatch.llm.byte_vocabulary import ByteVocabulary, Memory, vocabulary
from topupwatch.llm.common import hinted, map_batches, stored, text_slices
from topupwatch.llm.sentencepiece_scan import Pieces

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<struct<a: int, b: int, times: long>>")
# A space or several, and the word after them: no piece reaches into the next one.
SPACED_WORD = re.compile(" +[^ ]*")


class PieceVocabulary:
    """A SentencePiece model's ids and bytes, word by word."""

    def __init__(self, model: bytes):
        self.pieces = Pieces(model)
        processor = self.pieces.model
        self.bytes = [bytes([int(p[3:5], 16)]) if processor.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in enumerate(map(processor.id_to_piece, range(processor.get_piece_size())))]
        self.length = np.array(list(map(len, self.bytes)))
        self.encoded = Memory(self._encoded)

    def _encoded(self, word: str) -> bytes:
        """The word's ids, or none if they don't give it back, as with a written word mark."""
        ids = self.pieces.encode(word)
        return array("i", ids).tobytes() if b"".join(map(self.bytes.__getitem__, ids)) == word.encode() else b""

    def encode(self, text: str) -> bytes:
        """Ids (32 bits each) of a text that starts with a space; none if they don't give it back."""
        words = SPACED_WORD.findall(text) if self.pieces.by_word else [text]
        ids = b"".join(map(self.encoded.__getitem__, words))
        return ids if self.length[np.frombuffer(ids, "i4")].sum() == len(text.encode()) else b""


class Aligner:
    """Aligns a slice of documents at a time."""

    def __init__(self, a_file: bytes, b_file: bytes):
        self.a: ByteVocabulary = vocabulary(a_file)
        self.b = PieceVocabulary(b_file)
        self.a_size, self.b_size = max(self.a.tokens) + 1, len(self.b.bytes)
        self.a_length = np.array([len(self.a.tokens.get(i, b"")) for i in range(self.a_size)])
        self.b_length = self.b.length
        # A token's name and what follows it: a comma inside a group, else "|" or ";".
        self.names = [f"{i}{end}" for size, ends in ((self.a_size, ",|"), (self.b_size, ",;")) for end in ends for i in range(size)]

    def _encode(self, text: str) -> tuple[bytes, bytes]:
        b = self.b.encode(" " + text) if text else b""
        return (self.a.encode(" " + text) if b else b""), b     # the first side never loses anything

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` after ``doc_id``."""
        docs = len(texts)
        sides = list(map(self._encode, texts))
        ids_a, ids_b = (np.frombuffer(b"".join(x), "i4").astype(np.int64) for x in zip(*sides))
        n_a, n_b = (np.array([len(x) // 4 for x in side]) for side in zip(*sides))
        # Both sides hold the same bytes, so their positions agree from text to text.
        end_a, end_b = self.a_length[ids_a].cumsum(), self.b_length[ids_b].cumsum()
        a = pd.DataFrame({"start": end_a - self.a_length[ids_a], "doc": np.repeat(np.arange(docs), n_a), "a": np.arange(len(ids_a))})
        b = pd.DataFrame({"start": end_b - self.b_length[ids_b], "doc": np.repeat(np.arange(docs), n_b), "b": np.arange(len(ids_b))})
        over_b = pd.merge_asof(a, b, on="start", by="doc")["b"].to_numpy()     # over each start of a
        over_a = pd.merge_asof(b, a, on="start", by="doc")["a"].to_numpy()
        start_a, start_b, doc_a, doc_b = (x.to_numpy() for x in (a["start"], b["start"], a["doc"], b["doc"]))
        other = start_a[over_a] < start_b                                       # equal starts are in the first half
        pair_a = np.concatenate([np.arange(len(ids_a)), over_a[other]])
        pair_b = np.concatenate([over_b, np.flatnonzero(other)])

        closing = end_a[pair_a] == end_b[pair_b]
        last_a, last_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        last_a[pair_a[closing]] = last_b[pair_b[closing]] = True
        group_a, group_b = last_a.cumsum() - last_a, last_b.cumsum() - last_b
        size_a, size_b = np.bincount(group_a), np.bincount(group_b)

        # In a group with one token on a side, the overlaps are all pairs.
        plain = np.minimum(size_a, size_b)[group_a[pair_a]] == 1
        keys = [self._key(doc_a[pair_a[plain]], ids_a[pair_a[plain]], ids_b[pair_b[plain]])]
        times = [np.ones(len(keys[0]), np.int64)]
        for found in self._crossed(np.minimum(size_a, size_b) > 1, group_a, group_b, ids_a, ids_b, doc_a):
            keys.append(found[0])
            times.append(found[1])
        links, bounds = self._links(np.concatenate(keys), np.concatenate(times), docs)

        per_doc = [np.bincount(doc_a[last_a], minlength=docs), np.bincount(doc_a[last_a], size_a * size_b, docs).astype(np.int64)]
        return [*(pa.array(x, pa.int64()) for x in (n_a, n_b, *per_doc)),
                pa.array(self._written(ids_a, ids_b, last_a, last_b, group_a, group_b, size_a, size_b, n_a + n_b), pa.string()),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), links)]

    def _key(self, doc, a, b):
        return (doc * self.a_size + a) * self.b_size + b

    def _crossed(self, wide, group_a, group_b, ids_a, ids_b, doc_a):
        """Pairs of ids in groups with several tokens on both sides, and how often
        each occurs: repeated ids are counted first, then multiplied."""
        if not wide.any():
            return
        doc_of = np.zeros(len(wide), np.int64)
        doc_of[group_a] = doc_a
        a, a_times = np.unique(group_a[wide[group_a]] * self.a_size + ids_a[wide[group_a]], return_counts=True)
        b, b_times = np.unique(group_b[wide[group_b]] * self.b_size + ids_b[wide[group_b]], return_counts=True)
        group = a // self.a_size
        first, after = (np.searchsorted(b // self.b_size, group, side) for side in ("left", "right"))
        partners = after - first
        i = np.repeat(np.arange(len(a)), partners)
        j = np.arange(len(i)) - np.repeat(partners.cumsum() - partners, partners) + first[i]
        yield self._key(doc_of[group[i]], a[i] % self.a_size, b[j] % self.b_size), a_times[i] * b_times[j]

    def _links(self, keys, times, docs):
        """Each document's distinct pairs of ids, with the number of their links."""
        order = np.argsort(keys)
        keys, times = keys[order], times[order]
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, times = keys[starts], np.add.reduceat(times, starts) if len(starts) else times
        doc, pair = np.divmod(keys, self.a_size * self.b_size)
        a, b = np.divmod(pair, self.b_size)
        links = pa.StructArray.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times, pa.int64())], ["a", "b", "times"])
        return links, np.searchsorted(doc, np.arange(docs + 1))

    def _written(self, ids_a, ids_b, last_a, last_b, group_a, group_b, size_a, size_b, n):
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        codes = np.empty(len(ids_a) + len(ids_b), np.int64)
        codes[np.arange(len(ids_a)) + (size_b.cumsum() - size_b)[group_a]] = ids_a + last_a * self.a_size
        codes[np.arange(len(ids_b)) + size_a.cumsum()[group_b]] = 2 * self.a_size + ids_b + last_b * self.b_size
        ends = n.cumsum()
        return ["".join(map(self.names.__getitem__, codes[end - size:end].tolist()))[:-1] for end, size in zip(ends, n)]


@cache
def _aligner(a_file: bytes, b_file: bytes) -> Aligner:
    return Aligner(a_file, b_file)


def align_tokens(documents: DataFrame, a_file: bytes, b_file: bytes) -> DataFrame:
    """Align the tokens of a byte-level BPE (a) and a SentencePiece model (b).

    Per row of ``documents``, repeated ones included: numbers of tokens, groups
    and links, the groups written out, and the distinct linked pairs of ids.  The
    second vocabulary puts a space before a text, so the first gets one too.  A
    null or empty text, and one that a vocabulary cannot give back, has no
    tokens.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    files = documents.sparkSession.sparkContext.broadcast((a_file, b_file))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files.value)
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *aligner.align(texts)], [c.split()[0] for c in ALIGNED.split(", ")][:7])

    return map_batches(documents.select("doc_id", "text"), align, ALIGNED)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents, and drop their links.

    A pair of ids counts in how many documents it is linked.  ``n_best`` is the
    number of links whose pair counts as much as any of its first id;
    ``count_sum`` adds the counts of all links.  A pair has one row per document
    at most, so even the commonest one is a small part of all rows.
    """
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    links = aligned.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("documents"))
    best = F.col("documents") == F.max("documents").over(Window.partitionBy("a"))
    counts = stored(counts.withColumn("best", best), "linked-pairs")
    weights = links.join(hinted(counts), ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("documents") * F.col("times")).alias("count_sum"))
    return aligned.drop("links").join(weights, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])

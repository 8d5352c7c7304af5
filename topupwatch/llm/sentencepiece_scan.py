"""SentencePiece encoding and decoding; very long texts by a parallel max-plus scan.

A segmentation is the model's own exactly if each pair of neighbouring pieces
is, so a path of pieces has weight 0 when it is the model's and minus infinity
when it is not.  A long text is cut into chunks.  For each chunk a transfer
matrix holds the best weight from every piece that can cover its left edge to
every piece that can cover its right edge.  Max-plus products of the matrices
settle which piece covers each edge, and every chunk is then encoded on its
own between its two settled edges.  The ids equal those of encoding the text
in one go.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece as spm
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topupwatch.llm.common import map_batches, stored, text_slices

# A text beyond this many characters is cut into chunks of that size.
CHUNK_CHARS = 50_000
# Distinct words whose ids a task remembers.
REMEMBERED = 200_000
# Field 3 (normalizer_spec) with its field 3 (add_dummy_prefix) false: appended
# to a serialized model, it overrides that setting alone.
NO_PREFIX = b"\x1a\x02\x18\x00"


class Pieces:
    """A SentencePiece model that encodes fragments of a text."""

    def __init__(self, model: bytes):
        self.model = spm.SentencePieceProcessor(model_proto=model + NO_PREFIX)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.known = set(pieces)
        self.longest = max(map(len, pieces))
        # Without a piece that goes from a word on into a space, words encode alone.
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces)
        self.seen: dict[str, list[int]] = {}

    def encode(self, fragment: str) -> list[int]:
        return self.model.encode(fragment)

    def encode_texts(self, texts: list[str]) -> list[list[int]]:
        """Ids of whole texts, which start with the model's word mark.

        Words are encoded once and remembered, unless spaces repeat.
        """
        split = [None if not self.by_word or "  " in t or t[-1:] == " " or t[:1] == " " else t.split(" ") for t in texts]
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        new = [w for w in set(chain.from_iterable(w for w in split if w)) if w not in self.seen]
        self.seen.update(zip(new, self.model.encode([" " + w for w in new], num_threads=1)))
        return [[] if not t else self.encode(" " + t) if words is None else
                list(chain.from_iterable(map(self.seen.__getitem__, words))) for t, words in zip(texts, split)]

    def edge_pieces(self, left: str, right: str) -> list[tuple[int, int]]:
        """Pieces that can cover the last character of ``left``, as characters
        taken from either side of the edge; nothing left of it gives one start."""
        if not left:
            return [(0, 0)]
        marked_left, marked_right = left.replace(" ", "▁"), right.replace(" ", "▁")
        return [(i, j) for i in range(1, min(self.longest, len(left)) + 1)
                for j in range(min(self.longest - i, len(right)) + 1)
                if i + j == 1 or marked_left[len(left) - i:] + marked_right[:j] in self.known]

    def transfer(self, before: str, body: str, after: str) -> np.ndarray:
        """Max-plus matrix of a chunk: rows are the pieces over its left edge,
        columns those over its right edge."""
        text, a, b = before + body + after, len(before), len(before) + len(body)
        entries, exits = self.edge_pieces(before, body), self.edge_pieces(text[:b], after)
        if not after:
            exits = [(i, j) for i, j in exits if j == 0]

        def starts(i, j, end):
            return not i or self._begins(self.encode(text[a - i:end]), self.encode(text[a - i:a + j]))

        def ends(start, i, j):
            return self._ends(self.encode(text[start:b + j]), self.encode(text[b - i:b + j]))

        inner = range(a + self.longest, b - self.longest)
        cuts = [c for c in (self._word_edge(text, inner, 1), self._word_edge(text, inner, -1)) if c] if self.by_word else []
        if cuts:   # both edges are independent of each other
            begin = np.array([starts(i, j, cuts[0]) for i, j in entries])
            finish = np.array([ends(cuts[-1], i, j) for i, j in exits])
            valid = begin[:, None] & finish[None, :]
        else:
            valid = np.array([[starts(i, j, b + n) and ends(a - i, m, n) for m, n in exits] for i, j in entries])
        return np.where(valid, 0.0, -np.inf)

    @staticmethod
    def _word_edge(text: str, inner: range, step: int) -> int | None:
        return next((c for c in inner[::step] if text[c] == " " and text[c - 1] != " "), None)

    @staticmethod
    def _begins(ids: list[int], first: list[int]) -> bool:
        return ids[:len(first)] == first

    @staticmethod
    def _ends(ids: list[int], last: list[int]) -> bool:
        return ids[-len(last):] == last


@cache
def _pieces(model: bytes) -> Pieces:
    return Pieces(model)


def settled_edges(matrices: list[np.ndarray]) -> list[int]:
    """The piece (by number) over every edge of a text, from its chunks' matrices."""
    reach = [np.zeros(1)]
    for m in matrices:                       # prefix products
        reach.append((reach[-1][:, None] + m).max(axis=0))
    edge = int(reach[-1].argmax())
    edges = [edge]
    for m, before in zip(reversed(matrices), reversed(reach[:-1])):
        edge = int((before + m[:, edge]).argmax())
        edges.append(edge)
    return edges[::-1]


def _encode_long(texts: DataFrame, model, chunk: int) -> DataFrame:
    """(key, ids) of texts over ``chunk`` characters."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model.value)
        for batch, own in text_slices(batches):
            for key, text in zip(batch.column("key").to_pylist(), own):
                text, side = " " + text, pieces.longest
                # A last chunk shorter than a piece would let one piece cover both of its edges.
                starts = range(0, max(len(text) - 2 * side, 1), chunk)
                for n, at in enumerate(starts):
                    end = len(text) if n + 1 == len(starts) else at + chunk
                    before, body, after = text[max(0, at - side):at], text[at:end], text[end:end + side]
                    matrix = pieces.transfer(before, body, after)
                    yield pa.RecordBatch.from_pydict({
                        "key": [key], "chunk": [n], "before": [before], "body": [body], "after": [after],
                        "width": [matrix.shape[1]], "weights": [matrix.ravel().tolist()]})

    def settle(rows: pd.DataFrame) -> pd.DataFrame:   # a text's matrices, without its chunks
        rows = rows.sort_values("chunk")
        edges = settled_edges([np.reshape(w, (-1, n)) for w, n in zip(rows["weights"], rows["width"])])
        return pd.DataFrame({"key": rows["key"], "chunk": rows["chunk"], "enter": edges[:-1], "leave": edges[1:]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model.value)
        for batch in batches:
            ids = []
            for row in batch.to_pylist():
                enter = pieces.edge_pieces(row["before"], row["body"])[row["enter"]][1]
                exits = pieces.edge_pieces(row["before"] + row["body"], row["after"])
                if not row["after"]:
                    exits = [(i, j) for i, j in exits if j == 0]
                ids.append(pieces.encode((row["body"] + row["after"])[enter:len(row["body"]) + exits[row["leave"]][1]]))
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "chunk": batch.column("chunk"),
                                              "ids": pa.array(ids, pa.list_(pa.int32()))})

    chunks = stored(texts.transform(map_batches, cut, "key long, chunk long, before string, body string, after string, "
                                          "width long, weights array<double>"), "long-text-chunks")
    edges = chunks.select("key", "chunk", "width", "weights").groupBy("key").applyInPandas(
        settle, "key long, chunk long, enter long, leave long")
    return (chunks.drop("width", "weights").join(edges, ["key", "chunk"])
            .transform(map_batches, encode, "key long, chunk long, ids array<int>")
            .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
            .select("key", F.flatten("parts.ids").alias("ids")))


def encode_documents(documents: DataFrame, model: bytes, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Add ``ids`` (array of int), the piece ids of ``text``, to every row.

    Null and empty texts have no ids.  Repeated rows are kept.  An input column
    named ids is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("ids")
    short = F.coalesce(F.length("text"), F.lit(0)) <= chunk
    schema = T.StructType([*kept.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(pieces.encode_texts(texts), pa.list_(pa.int32()))], names=schema.names)
        pieces.seen.clear()   # the worker process lives on for other tasks

    # Equal long texts are encoded once, under their hash.
    key = F.xxhash64("text")
    long_rows = kept.where(~short).withColumn("long_text_key", key)
    long_ids = _encode_long(long_rows.select(F.col("long_text_key").alias("key"), "text").dropDuplicates(["key"]), shared, chunk)
    joined = long_rows.join(long_ids.withColumnRenamed("key", "long_text_key"), "long_text_key").select(schema.names)
    return kept.where(short).transform(map_batches, encode, schema).unionByName(joined)


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for (empty for none or null).

    It equals the encoded text, but for the sign U+2581, which the model uses
    for spaces.  An input column of that name is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kept = encoded.drop("decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = pieces.model.decode([ids or [] for ids in part.column("ids").to_pylist()])
                # The word mark that encoding puts before a text.
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array([t.removeprefix(" ") for t in texts], pa.string())],
                                                 names=schema.names)

    return kept.transform(map_batches, decode, schema)

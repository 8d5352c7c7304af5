"""What each quality filter removes alone, and what only its place in the order decides.

Four filters look at one text.  The fifth removes repeats of earlier texts.  A
counting Bloom filter clears most texts of that first: tasks sketch their own
texts, the sketches are merged, and a text with a cell that counted only once
occurs once.  Only the other texts are shuffled, to find the smallest id of each
distinct one.  The five results of a text form a mask.  Counts per mask add up, and
they settle every order of the filters without looking at the texts again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupwatch.llm.common import hinted, map_batches, stored, text_slices

# The filters; a text's mask has the bit 2^i if it fails filter i.
FILTERS = "ABCDE"      # short, repetitive, capitals, symbols, repeat of an earlier text
REPEATED = 16
LEAST_WORDS, LEAST_DISTINCT, MOST_CAPITALS = 200, 50, 2      # the last two in per cent
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"

# The sketch: a text counts in four cells of one block, one in each quarter of it.
# Eight cells for each text let about one in forty single texts look repeated.
CELLS, TEXTS_PER_BLOCK = 4096, 512
# Texts that a task sketches before it hands its counts on.
SKETCHED = 1_000_000


def text_failures(text: str) -> int:
    """The mask of the filters that need only the text itself."""
    raw = text.encode()
    words = raw.split()          # of bytes, this splits at ASCII white space alone
    return ((len(words) < LEAST_WORDS)
            + 2 * (100 * len(set(words)) < LEAST_DISTINCT * len(words))
            + 4 * (100 * (len(raw) - len(raw.translate(None, CAPITALS))) > MOST_CAPITALS * len(text))
            + 8 * (len(raw.translate(None, SYMBOLS)) < len(raw)))


def _text() -> Column:
    return F.coalesce("text", F.lit(""))


def _facts(documents: DataFrame) -> DataFrame:
    """(doc_id, part, failed, hash) of every row."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(map(text_failures, texts), pa.int32()),
                 batch.column("hash")], ["doc_id", "part", "failed", "hash"])

    rows = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), "text", F.xxhash64(_text()).alias("hash"))
    return map_batches(rows, judge, "doc_id long, part string, failed int, hash long")


def _placed(df: DataFrame, blocks: int) -> DataFrame:
    """Add the ``block`` of each hash and the bits that choose its ``cells``."""
    return df.withColumn("block", F.pmod("hash", F.lit(blocks))).withColumn("cells", F.xxhash64("hash"))


def _cell(bits, quarter: int):
    return quarter * CELLS // 4 + ((bits >> (10 * quarter)) & (CELLS // 4 - 1))


def sketch_repeats(placed: DataFrame) -> DataFrame:
    """(block, crowded): per block of the counting Bloom filter, a bit for each
    cell that counted more than one text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            rows += batch.num_rows
            if rows >= SKETCHED:
                yield counted(np.concatenate(waiting))
                waiting, rows = [], 0
        if waiting:
            yield counted(np.concatenate(waiting))

    def counted(rows: np.ndarray) -> pa.RecordBatch:
        block, bits = rows.T
        cells, times = np.unique(np.concatenate([block * CELLS + _cell(bits, q) for q in range(4)]), return_counts=True)
        cells = np.repeat(cells, np.minimum(times, 2))       # counters stop at two
        starts = np.flatnonzero(np.diff(cells // CELLS, prepend=-1))
        return pa.RecordBatch.from_arrays(
            [pa.array(cells[starts] // CELLS), pa.ListArray.from_arrays(
                pa.array([*starts, len(cells)], pa.int32()), pa.array(cells % CELLS, pa.int16()))], ["block", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):      # bounds the memory for counters
                part = batch.slice(start, 512)
                counts, n = part.column("counts"), part.num_rows
                row = np.repeat(np.arange(n), np.diff(counts.offsets.to_numpy()))
                crowded = np.bincount(row * CELLS + counts.flatten().to_numpy(), minlength=n * CELLS) > 1
                words = np.packbits(crowded, bitorder="little").view("<i8")
                yield pa.RecordBatch.from_arrays(
                    [part.column("block"), pa.ListArray.from_arrays(
                        pa.array(np.arange(n + 1) * (CELLS // 64), pa.int32()), pa.array(words))], ["block", "crowded"])

    sketches = map_batches(placed.select("block", "cells"), count, "block long, counts array<short>")
    merged = sketches.groupBy("block").agg(F.flatten(F.collect_list("counts")).alias("counts"))
    return map_batches(merged, merge, "block long, crowded array<long>")


def _perhaps_repeated() -> Column:
    """Whether all four cells of a row joined to its block are crowded."""
    found = F.lit(True)
    for quarter in range(4):
        cell = F.lit(quarter * CELLS // 4) + F.shiftrightunsigned("cells", 10 * quarter).bitwiseAND(CELLS // 4 - 1)
        word = F.get("crowded", F.floor(cell / 64).cast("int"))
        found = found & (F.getbit(word, (cell % 64).cast("int")) == 1)
    return found


def failure_masks(documents: DataFrame) -> DataFrame:
    """(doc_id, part, failed): the mask of failed filters of every row.

    ``part`` is the source, empty for null; a null text counts as empty.  A row
    repeats if a smaller doc_id anywhere has the same text, so repeated rows
    with one id, or with none, do not count as repeats of each other.
    """
    facts = stored(_facts(documents), "text-failures")
    blocks = facts.count() // TEXTS_PER_BLOCK + 1
    placed = _placed(facts, blocks)
    sketch = hinted(stored(sketch_repeats(placed), "repeat-sketch"), CELLS // 64)
    texts = _placed(documents.select("doc_id", _text().alias("text"), F.xxhash64(_text()).alias("hash")), blocks)
    first = stored(texts.join(sketch, "block").where(_perhaps_repeated())
                   .groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id"), "first-texts")
    # Among texts that may repeat, all but the first of each repeat it.
    first = first.where("doc_id is not null").distinct().withColumn("first", F.lit(True))
    repeated = F.col("doc_id").isNotNull() & F.col("suspect") & F.col("first").isNull()
    return (placed.join(sketch, "block").select("doc_id", "part", "failed", _perhaps_repeated().alias("suspect"))
            .join(hinted(first), "doc_id", "left")
            .select("doc_id", "part", (F.col("failed") + F.when(repeated, REPEATED).otherwise(0)).alias("failed")))


def _steps() -> Column:
    """Every step of every order of the filters: its filter's bit, and the bits of those before."""
    bits = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [{"filter_order": "".join(order), "step": i + 1, "bit": bits[name], "before": sum(bits[x] for x in order[:i])}
             for order in permutations(FILTERS) for i, name in enumerate(order)]
    return F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, bit: int, before: int>>")


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step in it.

    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter,
    but removed before), ``unique_fails`` (failing its filter alone), and of the
    removed ones those labelled good or toxic.  ``shapley`` adds up what the filter
    removes over all orders.  An id with several labels counts as good or toxic if
    one of them says so.
    """
    labels = labels.groupBy("doc_id").agg((F.max("quality") == 1).cast("long").alias("good"), (F.max("toxic") == 1).cast("long").alias("toxic"))
    masks = (failure_masks(documents).join(labels, "doc_id", "left").groupBy("part", "failed")
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))

    def total(what: str, where: str) -> Column:
        return F.expr(f"aggregate(filter(masks, m -> {where}), 0L, (total, m) -> total + {what})")

    removed = "m.failed & bit != 0 and m.failed & before = 0"
    return (masks.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("masks"))   # at most 32
            .select("part", "masks", F.inline(_steps()))
            .select("part", "filter_order", "step",
                    total("m.n", "m.failed & (before | bit) = 0").alias("kept"),
                    total("m.n", removed).alias("removed"),
                    total("m.n", "m.failed & bit != 0 and m.failed & before != 0").alias("redundant"),
                    total("m.n", "m.failed = bit").alias("unique_fails"),
                    total("m.good", removed).alias("good_lost"),
                    total("m.toxic", removed).alias("toxic_lost"),
                    # Of the filters that a text fails, each comes first in the same share of the 120 orders.
                    total("m.n * (120 div bit_count(m.failed))", "m.failed & bit != 0").alias("shapley")))

"""Language-model scores by prediction by partial matching (PPM).

A document is its lower-cased words joined by spaces, then one end sign.  A
byte is predicted from the longest known context before it.  Each context
gives half a count of every distinct follower to an escape (method D), and an
escape goes on in the next shorter context without the bytes already seen in
the longer one (symbol exclusion), so the chances of all bytes sum to one in
every context.

Every context of the training documents counts, however rare.  The contexts are
dealt into blocks by their newest ``SPLIT`` bytes, so that no task holds all of
them.  Byte runs that are frequent in the training text are scored in place;
all others go to their context's block, which returns a sum for each document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.llm.common import map_batches, stored, text_slices

ORDER = 6     # with the byte after it, a context must fit a 64-bit key
# Contexts that share their newest SPLIT bytes are in one of 2 ** BLOCK_BITS blocks.
SPLIT = 3
BLOCK_BITS = 6
# Byte runs from this share of the training text on (at most 1 / RUN_SHARE) are scored in place.
RUN_SHARE = 2.0 ** -22
ESCAPE = 0.5
# Words from this share of the tokens on (at most 1 / WORD_SHARE) are counted in
# place; rarer ones are joined with the word table.
WORD_SHARE = 2.0 ** -17
END = b"\xff"   # no UTF-8 text holds this byte
SMOOTHING = 0.1
# Distinct byte runs a task merges before it hands them on, and words, which take more memory each.
MERGE_AT = 1_000_000
MERGE_WORDS_AT = 300_000
# Rows handed on at once.
BLOCK_ROWS = 1 << 14


def words_of(text: str) -> list[bytes]:
    """Lower-cases A-Z and splits at ASCII white space."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def byte_stream(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """All documents' bytes, each after ORDER end signs, and the bounds
    (first byte, after its own end sign) of each."""
    bodies = [b" ".join(words) for words in documents]
    pad = END * ORDER
    data = np.frombuffer(pad + pad.join(bodies) + pad, np.uint8)
    sizes = np.array([len(b) for b in bodies], np.int64)
    starts = ORDER + np.cumsum(np.concatenate(([0], sizes[:-1] + ORDER)))
    return data, np.column_stack((starts, starts + sizes + 1))


def byte_runs(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Every coded byte with the ORDER bytes before it, and how many each document has.

    A run has its context's newest byte on top and the coded byte at the
    bottom, so all contexts with the same newest bytes are neighbours."""
    data, bounds = byte_stream(documents)
    keys = np.zeros(len(data) - ORDER, np.uint64)
    for back in (*range(1, ORDER + 1), 0):
        keys = (keys << np.uint64(8)) | data[ORDER - back:len(data) - back]
    coded = np.zeros(len(data) + 1, np.int8)
    coded[bounds[:, 0]] += 1
    coded[bounds[:, 1]] -= 1
    return keys[np.cumsum(coded, dtype=np.int8)[ORDER:-1] > 0], bounds[:, 1] - bounds[:, 0]


def _merged(parts):
    keys, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(n, first) if len(keys) else n


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte plane by byte plane."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _by_block(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each block that has some of the runs, and where these stand, in their order."""
    newest = keys >> np.uint64(8 * (ORDER + 1 - SPLIT))
    block = ((newest * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BLOCK_BITS)).astype(np.uint8)
    order = np.argsort(block, kind="stable")
    bounds = np.searchsorted(block[order], np.arange(2 ** BLOCK_BITS + 1))
    return ((i, order[a:b]) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: Counter[bytes] = Counter()

    def rows():
        whole = pa.RecordBatch.from_pydict({"word": pa.array(list(words), pa.binary()), "n": pa.array(list(words.values()), pa.int64())})
        return (whole.slice(at, BLOCK_ROWS) for at in range(0, whole.num_rows, BLOCK_ROWS))

    for _, texts in text_slices(batches):
        for text in texts:
            words.update(words_of(text))
        words[END] += len(texts)
        if len(words) > MERGE_WORDS_AT:
            yield from rows()
            words.clear()
    yield from rows()


COUNTS = "block int, size int, runs binary, n binary"


def _count_row(block: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "size": pa.array([len(keys)], pa.int32()),
                                       "runs": [_packed(keys)], "n": [_packed(n)]})


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs and their counts, a row for each block."""
    parts: list[tuple[np.ndarray, np.ndarray]] = []

    def rows():
        keys, n = _merged(parts)
        return (_count_row(block, keys[at], n[at]) for block, at in _by_block(keys))

    for _, texts in text_slices(batches):
        parts.append(np.unique(byte_runs([words_of(t) for t in texts])[0], return_counts=True))
        if sum(len(k) for k, _ in parts) > 2 * MERGE_AT:
            parts[:] = [_merged(parts)]
            if len(parts[0][0]) > MERGE_AT:
                yield from rows()
                parts.clear()
    if parts:
        yield from rows()


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block, from rows sorted by block."""
    block, parts, waiting = None, [], 0
    for row in (r for batch in batches for r in batch.to_pylist()):
        if row["block"] != block and parts:
            yield _count_row(block, *_merged(parts))
            parts, waiting = [], 0
        block = row["block"]
        parts.append((_unpacked(row["runs"], row["size"], np.uint64), _unpacked(row["n"], row["size"], np.int64)))
        waiting += row["size"]
        if waiting > max(MERGE_AT, len(parts[0][0])):
            parts, waiting = [_merged(parts)], 0
    if parts:
        yield _count_row(block, *_merged(parts))


def _shorter(runs: np.ndarray) -> np.ndarray:
    """The runs without their context's oldest byte."""
    return (runs >> np.uint64(16) << np.uint64(8)) | (runs & np.uint64(255))


def _found(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the keys stand, and whether they do."""
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


class Level:
    """All contexts of one length, with what an escape from each finds in the next shorter one."""

    def __init__(self, runs: np.ndarray, n: np.ndarray, below: Level | None):
        self.runs, self.n = runs, n
        self.contexts, first = np.unique(runs >> np.uint64(8), return_index=True)
        self.total, self.seen = np.add.reduceat(n, first), np.diff(np.append(first, len(runs)))
        if below:
            at = np.searchsorted(below.contexts, self.contexts >> np.uint64(8))
            excluded = np.add.reduceat(below.n[np.searchsorted(below.runs, _shorter(runs))], first)
            self.left, self.left_seen = below.total[at] - excluded, below.seen[at] - self.seen


def levels_of(runs: np.ndarray, n: np.ndarray, length: int, shorter: list[Level]) -> list[Level]:
    """The levels up to contexts of ``length`` bytes, on top of the ``shorter`` ones."""
    if not len(runs):
        return shorter
    counted = [(runs, n)]
    for _ in range(length - len(shorter)):
        counted.append(_merged([(_shorter(counted[-1][0]), counted[-1][1])]))
    levels = list(shorter)
    for own in reversed(counted):
        levels.append(Level(*own, levels[-1] if levels else None))
    return levels


def log_chances(levels: list[Level], runs: np.ndarray) -> np.ndarray:
    """The log10 chance of each run's last byte after the bytes before it."""
    chance = np.full(len(runs), 1 / 256)
    escaped = np.full(len(runs), 1 / max(256 - len(levels[0].runs), 1) if levels else 1.0)
    before = np.zeros(len(runs), np.int64)
    for length, level in enumerate(levels):
        context = runs >> np.uint64(8 * (ORDER + 1 - length))
        at, known = _found(level.contexts, context)
        own, counted = _found(level.runs, (context << np.uint64(8)) | (runs & np.uint64(255)))
        n = np.where(counted, level.n[own], 0)
        if length:
            left = np.maximum(level.left[at], 1)
            escape = np.where(level.left[at] > 0, ESCAPE * level.left_seen[at] / left, 1)
            escaped = np.where(before > 0, (before - ESCAPE) / left, escape * escaped)
        here = np.where(n > 0, n - ESCAPE, ESCAPE * level.seen[at] * escaped) / level.total[at]
        chance, before = np.where(known, here, chance), n
    return np.log10(chance)


class FrequentRuns:
    """Log chances by run.  Each slot holds one run, the most frequent that falls there."""

    def __init__(self, runs: np.ndarray, n: np.ndarray, logs: np.ndarray):
        self.shift = np.uint64(64 - max(10, (2 * len(runs)).bit_length()))
        order = np.argsort(n, kind="stable")
        self.runs = np.full(1 << (64 - int(self.shift)), 2 ** 64 - 1, np.uint64)   # no run has 64 bits
        self.logs = np.zeros(len(self.runs), np.float64)
        slots = self._slots(runs[order])
        self.runs[slots], self.logs[slots] = runs[order], logs[order]

    def _slots(self, runs: np.ndarray) -> np.ndarray:
        return ((runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs' log chances, 0 for those not held, and which are held."""
        slots = self._slots(runs)
        held = self.runs[slots] == runs
        return np.where(held, self.logs[slots], 0.0), held


@cache
def _frequent(shared) -> FrequentRuns:
    return FrequentRuns(*shared.value)


def _row_keys(batch: pa.RecordBatch, texts: list[str]) -> np.ndarray:
    """A key for each row's id and text; only equal rows share one."""
    return np.array([xxhash.xxh64_intdigest(f"{i}\n{t}".encode("utf-8", "surrogatepass")) >> 1
                     for i, t in zip(batch.column("doc_id").to_pylist(), texts)], np.int64)


def _run_scores(documents: DataFrame, training: DataFrame) -> DataFrame:
    """(row_key, score): parts of every row's PPM score, to be summed."""
    spark = documents.sparkSession
    blocks = 2 ** BLOCK_BITS
    counts = stored(training.select("text").transform(map_batches, _count_runs, COUNTS)
                    .repartition(blocks, "block").sortWithinPartitions("block").transform(map_batches, _merge_runs, COUNTS), "training-runs")

    def counted(row) -> tuple[np.ndarray, np.ndarray]:
        return _unpacked(row["runs"], row["size"], np.uint64), _unpacked(row["n"], row["size"], np.int64)

    def short_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            runs, n = counted(row)
            for _ in range(ORDER + 1 - SPLIT):
                runs = _shorter(runs)
            runs, n = _merged([(runs, n)])
            yield pa.RecordBatch.from_pydict({"run": runs.view(np.int64), "n": n})

    short = counts.transform(map_batches, short_runs, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).orderBy("run").toArrow()
    short = short.column("run").to_numpy().view(np.uint64), short.column("n").to_numpy()
    bar = max(short[1].sum() * RUN_SHARE, 1)
    shared_short = spark.sparkContext.broadcast(short)

    def frequent_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shorter = levels_of(*shared_short.value, SPLIT - 1, [])
        for row in (r for batch in batches for r in batch.to_pylist()):
            runs, n = counted(row)
            often = n >= bar
            yield pa.RecordBatch.from_pydict({"run": runs[often].view(np.int64), "n": n[often],
                                              "log": log_chances(levels_of(runs, n, ORDER, shorter), runs[often])})

    found = counts.transform(map_batches, frequent_runs, "run long, n long, log double").toArrow()
    frequent = spark.sparkContext.broadcast((found.column("run").to_numpy().view(np.uint64), *(found.column(c).to_numpy() for c in ("n", "log"))))
    asked = "block int, asks boolean, size int, runs binary, n binary, rows binary, each binary"

    def in_place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of the frequent runs, and for each block the other runs by row."""
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def row(block, runs, n, rows, each):
            return pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int32()), "asks": [True], "size": pa.array([len(runs)], pa.int32()), "runs": pa.array([_packed(runs)], pa.binary()),
                "n": pa.array([n], pa.binary()), "rows": [rows.tobytes()], "each": pa.array([each], pa.binary())})

        def rest():
            runs, rows = (np.concatenate(x) for x in zip(*waiting))
            for block, at in _by_block(runs):
                own = rows[at]
                first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                yield row(block, runs[at], None, own[first], np.diff(np.append(first, len(own))).astype(np.int32).tobytes())

        for batch, texts in text_slices(batches):
            keys = _row_keys(batch, texts)
            runs, sizes = byte_runs([words_of(t) for t in texts])
            logs, held = _frequent(frequent).find(runs)
            sums = np.add.reduceat(logs, np.cumsum(sizes) - sizes)
            yield row(int(keys[0]) % blocks, runs[:0], sums.tobytes(), keys, None)
            waiting.append((runs[~held], np.repeat(keys, sizes)[~held]))
            if sum(len(r) for r, _ in waiting) > MERGE_AT:
                yield from rest()
                waiting.clear()
        if waiting:
            yield from rest()

    def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every row's sum over a block; the block's counts come before what is asked of it."""
        shorter = levels_of(*shared_short.value, SPLIT - 1, [])
        block, runs, levels, logs = None, np.empty(0, np.uint64), shorter, np.empty(0)
        for row in (r for batch in batches for r in batch.to_pylist()):
            if row["block"] != block:
                block, runs, levels = row["block"], np.empty(0, np.uint64), shorter
            if not row["asks"]:
                runs, n = counted(row)
                levels = levels_of(runs, n, ORDER, shorter)
                logs = log_chances(levels, runs)
                continue
            keys = np.frombuffer(row["rows"], np.int64)
            if row["each"] is None:
                sums = np.frombuffer(row["n"], np.float64)
            else:
                wanted, each = _unpacked(row["runs"], row["size"], np.uint64), np.frombuffer(row["each"], np.int32)
                at, known = _found(runs, wanted) if len(runs) else (np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool))
                own = np.zeros(len(wanted))
                own[known] = logs[at[known]]
                own[~known] = log_chances(levels, wanted[~known])
                sums = np.add.reduceat(own, np.cumsum(each) - each)
            yield pa.RecordBatch.from_pydict({"row_key": keys, "score": sums})

    nothing = F.lit(None).cast("binary")
    return (documents.transform(map_batches, in_place, asked)
            .union(counts.select("block", F.lit(False), "size", "runs", "n", nothing, nothing))
            .repartition(blocks, "block").sortWithinPartitions("block", "asks")
            .transform(map_batches, in_blocks, "row_key long, score double"))


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Score all ``documents`` (doc_id, text) with models of ``training`` (text).

    Per row: doc_id, n_tokens, n_known, train_tokens, base_score (a
    smoothed word-frequency model, in log10) and score (PPM, in log10).  The
    end of a text is a token.  A null text is empty; equal rows give equal rows;
    other columns are ignored.  Without training text all bytes are alike.
    """
    texts = documents.select("doc_id", "text")
    words = stored(training.select("text").transform(map_batches, _count_words, "word binary, n long")
                   .groupBy("word").agg(F.sum("n").alias("seen")), "training-words")
    total, distinct = words.agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count("*")).first()
    rare = max(total * WORD_SHARE, 1)
    frequent = words.where(F.col("seen") >= rare).toArrow()
    norm = math.log10(total + SMOOTHING * (distinct + 1))
    known = documents.sparkSession.sparkContext.broadcast({
        w: math.log10(n + SMOOTHING) - norm for w, n in zip(frequent.column("word").to_pylist(), frequent.column("seen").to_pylist())})

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = known.value.get
        for batch, texts in text_slices(batches):
            split = [words_of(t) for t in texts]
            found = [[x for x in map(find, own) if x is not None] for own in split]
            end = find(END)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "row_key": _row_keys(batch, texts),
                "n_tokens": pa.array([len(own) + 1 for own in split], pa.int64()),
                "n_known": pa.array([len(x) + (end is not None) for x in found], pa.int64()),
                "base_score": pa.array([math.fsum(x) + (end or 0) for x in found], pa.float64())})

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = known.value
        for batch, texts in text_slices(batches):
            own = [Counter(w for w in words_of(t) if w not in common) for t in texts]
            if END not in common:
                for x in own:
                    x[END] += 1
            yield pa.RecordBatch.from_pydict({
                "row_key": np.repeat(_row_keys(batch, texts), [len(x) for x in own]),
                "word": pa.array([w for x in own for w in x], pa.binary()), "n": pa.array([n for x in own for n in x.values()], pa.int64())})

    scored = texts.transform(map_batches, whole, "doc_id long, row_key long, n_tokens long, n_known long, base_score double")
    parts = (texts.transform(map_batches, rare_words, "row_key long, word binary, n long")
             .join(words.where(F.col("seen") < rare), "word", "left")
             .select("row_key", F.when(F.col("seen").isNotNull(), F.col("n")).otherwise(0).alias("rare_known"),
                     (F.col("n") * (F.log10(F.coalesce("seen", F.lit(0)) + SMOOTHING) - norm)).alias("rare_score"), F.lit(0.0).alias("score"))
             .union(_run_scores(texts, training).select("row_key", F.lit(0).cast("long"), F.lit(0.0), "score")))
    sums = parts.groupBy("row_key").agg(*(F.sum(c).alias(c) for c in ("rare_known", "rare_score", "score")))
    whole_rows = scored.groupBy("doc_id", "row_key").agg(
        F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("n_tokens", "n_known", "base_score")))
    # Equal rows bring their parts once each.
    return whole_rows.join(sums, "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "doc_id", "n_tokens", (F.col("n_known") + (F.col("rare_known") / F.col("copies")).cast("long")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.col("rare_score") / F.col("copies")).alias("base_score"), (F.col("score") / F.col("copies")).alias("score"))

"""Removal of repeated and near-repeated lines by an exact set-similarity join.

A line's tokens are its distinct runs of five words.  All lines order them
alike, rare ones first.  Two lines can only reach a Jaccard similarity of 0.8
if they share a token in their first fifth (the prefix), if their sizes are
close, if enough tokens follow the shared one, and if their parities differ in
few bits.  The pairs left by these filters are verified on their full token sets, and a line with a similar
earlier line (by doc_id, then line) is removed.  A line is compared with its
earliest partners first and with the others only while none was similar.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.llm.common import hinted, map_batches, stored, text_slices

SHINGLE_WORDS = 5
# Jaccard similarity from which lines count as repeats: 4 / 5.
SHARED, TOTAL = 4, 5
BUCKETS = 1 << 16
TOKEN_BITS = 52
# Lines sorted at once; their number and a token share 64 bits.
SORTED_LINES = 1 << (64 - TOKEN_BITS)
# Line sets a task remembers to drop their repeats before the shuffle.
REMEMBERED = 200_000
# The filter of shared tokens has at most 2^29 bits (64 MB), in slices of 2^16.
FILTER_BITS, SLICE = 29, 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xC2B2AE3D27D4EB4F)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(n - 1, b, np.uint64)))) for b in (BASE, inverse))


@cache
def _byte_values() -> np.ndarray:
    values = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of five words within a line, with the number of the
    text and of the line in it.  A-Z counts as lower case; shorter lines have none."""
    data = np.frombuffer("\n".join(texts).encode("utf-8", "surrogatepass"), np.uint8)
    blank = np.concatenate(([True], data <= 32, [True]))
    begins = np.flatnonzero(blank[:-1] & ~blank[1:])
    ends = np.flatnonzero(~blank[:-1] & blank[1:])
    if len(begins) < SHINGLE_WORDS:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    power, inverse = _powers(1 << max(20, int(len(data)).bit_length()))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_byte_values()[data] * power[:len(data)])))
    words = (total[ends] - total[begins]) * inverse[begins]
    words ^= words >> np.uint64(32)
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, begins)
    last = len(words) - SHINGLE_WORDS + 1
    runs = words[:last].copy()
    for i in range(1, SHINGLE_WORDS):
        runs = runs * MIX + words[i:last + i]
    runs ^= runs >> np.uint64(31)
    runs *= BASE
    inside = line[:last] == line[SHINGLE_WORDS - 1:]
    first_line = np.cumsum([0, *(t.count("\n") + 1 for t in texts)])
    line = line[:last][inside]
    text = np.searchsorted(first_line, line, side="right") - 1
    return runs[inside], text, line - first_line[text]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for _, texts in text_slices(batches):
        counts += np.bincount(_bucket(shingles(texts)[0]), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"bucket": used, "n": counts[used]})


def rarity_ranks(documents: DataFrame) -> tuple[np.ndarray, int]:
    """The rank of every token bucket by its number of tokens in all documents, and their sum."""
    counts = np.zeros(BUCKETS, np.int64)
    rows = (documents.select("text").transform(map_batches, _count_buckets, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    ranks = np.empty(BUCKETS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    return ranks, int(counts.sum())


def line_sets(texts: list[str], ranks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of lines: text number, line number, start of each line's tokens,
    and the distinct tokens, rare ones first."""
    hashes, text, line = shingles(texts)
    if not len(hashes):
        return
    tokens = (ranks[_bucket(hashes)] << np.uint64(TOKEN_BITS - 16)) | ((hashes << np.uint64(16)) >> np.uint64(80 - TOKEN_BITS))
    heads = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (line[1:] != line[:-1]))))
    bounds = np.append(heads, len(tokens))
    for at in range(0, len(heads), SORTED_LINES):
        own = heads[at:at + SORTED_LINES]
        low, high = own[0], bounds[at + len(own)]
        number = np.repeat(np.arange(len(own), dtype=np.uint64), np.diff(np.append(own, high)))
        keyed = np.sort((number << np.uint64(TOKEN_BITS)) | tokens[low:high])
        keyed = keyed[np.concatenate(([True], keyed[1:] != keyed[:-1]))]
        starts = np.searchsorted(keyed >> np.uint64(TOKEN_BITS), np.arange(len(own) + 1, dtype=np.uint64))
        yield text[own], line[own], starts, keyed & np.uint64((1 << TOKEN_BITS) - 1)


def prefix_size(n):
    """How many of n ordered tokens two similar sets must share one of."""
    return n - -(-n * SHARED // TOTAL) + 1


def _prefix_places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The line (by number) and the place in it of every prefix token."""
    n = prefix_size(sizes)
    row = np.repeat(np.arange(len(n)), n)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)


def _bits(tokens: np.ndarray, size: int) -> np.ndarray:
    """The two bits of each token in a Bloom filter of ``size`` (a power of two)."""
    mixed = (tokens.view(np.uint64) ^ (tokens.view(np.uint64) >> np.uint64(27))) * BASE
    return np.stack([mixed >> np.uint64(32), mixed ^ (mixed >> np.uint64(29))]) & np.uint64(size - 1)


def shared_tokens(documents: DataFrame, ranks, total: int) -> np.ndarray:
    """A Bloom filter of the prefix tokens that several lines have.

    Most tokens are a line's own, and with this filter only their hashes are
    shuffled.  Tasks set the bits of one slice each.  The filter's size is bounded:
    with more tokens than it is made for, it lets more pass and loses none.
    """
    size = 1 << min(FILTER_BITS, max(16, int(total // SHINGLE_WORDS).bit_length()))

    def prefix_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            for _, _, starts, tokens in line_sets(texts, ranks.value):
                row, place = _prefix_places(np.diff(starts))
                own, times = np.unique(tokens[starts[row] + place].view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_pydict({"token": np.repeat(own, np.minimum(times, 2))})

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(_bits(batch.column("token").to_numpy(), size)).astype(np.int64)
            starts = np.flatnonzero(np.diff(bits // SLICE, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(bits[starts] // SLICE), pa.ListArray.from_arrays(
                pa.array([*starts, len(bits)], pa.int32()), pa.array(bits % SLICE, pa.int32()))], ["slice", "bits"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, filled = None, np.zeros(SLICE, bool)
        for batch in batches:
            for part, bits in zip(batch.column("slice").to_pylist(), batch.column("bits")):
                if at not in (None, part):
                    yield packed(at, filled)
                    filled[:] = False
                at = part
                filled[bits.values.to_numpy()] = True
        if at is not None:
            yield packed(at, filled)

    def packed(part, filled):
        return pa.RecordBatch.from_pydict({"slice": [part], "bits": [np.packbits(filled, bitorder="little").tobytes()]})

    shared = documents.transform(map_batches, prefix_tokens, "token long").groupBy("token").count().where("count > 1")
    slices = (shared.select("token").transform(map_batches, set_bits, "slice long, bits array<int>").repartition("slice").sortWithinPartitions("slice")
              .transform(map_batches, merge, "slice long, bits binary").toArrow())
    filled = np.zeros((size // SLICE, SLICE // 8), np.uint8)
    for part, bits in zip(slices.column("slice").to_pylist(), slices.column("bits").to_pylist()):
        filled[part] = np.frombuffer(bits, np.uint8)
    return filled.ravel()


def may_be_shared(tokens: np.ndarray, filled: np.ndarray) -> np.ndarray:
    bits = _bits(tokens, len(filled) * 8)
    return ((filled[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


# ``shape`` packs the set's size (upper half) and the token's place in it, to
# move fewer columns; -1 marks a known repeat.
PREFIX_ROWS = "token long, line_set long, parity long, shape long, doc_id long, line int"


def set_parities(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of 64 classes of tokens a set holds an odd number of.  Two sets differ
    in at least as many tokens as their parities in bits."""
    return np.bitwise_xor.reduceat(np.uint64(1) << ((tokens * MIX) >> np.uint64(58)), starts[:-1]).view(np.int64)


def _prefixes(ranks, shared):
    """A row for each prefix token that other lines may have.  Of equal lines in a task only the first is
    spelled out; the others get a token of their own, so that they spread evenly."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, tuple[int, int]] = {}
        for batch, texts in text_slices(batches):
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for text, line, starts, tokens in line_sets(texts, ranks.value):
                mixed = (tokens ^ (tokens >> np.uint64(23))) * MIX
                sets = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts[:-1]).view(np.int64)
                size, doc = np.diff(starts), ids[text]
                later = np.zeros(len(sets), bool)
                for i, own in enumerate(zip(sets.tolist(), zip(doc.tolist(), line.tolist()))):
                    first = seen.setdefault(*own)
                    if own[1] < first:
                        seen[own[0]] = own[1]
                    later[i] = own[1] > first
                if len(seen) > REMEMBERED:
                    seen.clear()
                row, place = _prefix_places(size)
                token = tokens[starts[row] + place].view(np.int64)
                kept = np.where(later[row], place == 0, may_be_shared(token, shared.value))
                row, place, token = row[kept], place[kept], token[kept]
                token = np.where(later[row], doc[row] * 1_000_003 + line[row], token)
                yield pa.RecordBatch.from_pydict({
                    "token": token, "line_set": sets[row], "parity": set_parities(tokens, starts)[row], "shape": np.where(later[row], -1, size[row] << 32 | place), "doc_id": doc[row],
                    "line": line[row].astype(np.int32)})
    return rows


# A line sharing a token with others, and an earlier one to compare it with;
# ``more`` tells that others follow.  A known repeat has the shape -1.
FOUND_ROWS = "token long, parity long, shape long, doc_id long, line int, other_id long, other_line int, more boolean"
PAIR = ["doc_id", "line", "other_id", "other_line"]
# How many earlier lines of each token a line is compared with before the next
# look; after the last step come all others.  In a large group of near copies
# nearly every line is settled by its first partners, so the pairs grow with
# the lines, not with their square.
STEPS = (1, 16)


def _whole_tokens(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[list[np.ndarray]]:
    """The columns of rows sorted by token, cut between tokens only."""
    rest = None
    for batch in batches:
        columns = [batch.column(n).to_numpy(zero_copy_only=False) for n in names]
        if rest:
            columns = [np.concatenate(x) for x in zip(rest, columns)]
        if not len(columns[0]):
            continue
        cut = np.searchsorted(columns[0], columns[0][-1])   # the last token may go on
        rest = [c[cut:] for c in columns]
        if cut:
            yield [c[:cut] for c in columns]
    if rest:
        yield rest


def partners(token, parity, shape, doc, line, asks, tried: int, upto: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs (row, earlier row) of rows sorted by token and position: for each
    row that ``asks``, the earlier rows of its token that pass the filters,
    from the one after the first ``tried`` to number ``upto``; and which rows
    have more.  All tokens are walked at once, from their first row on."""
    size, place = shape >> 32, shape & 0xFFFFFFFF
    heads = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1])))
    start = np.repeat(heads, np.diff(np.append(heads, len(token))))
    count, rows, step, out = np.zeros(len(token), np.int64), np.flatnonzero(asks), 0, []
    while True:
        rows = rows[(start[rows] + step < rows) & (count[rows] <= upto)]
        if not len(rows):
            break
        other = start[rows] + step
        small, large = np.minimum(size[rows], size[other]), np.maximum(size[rows], size[other])
        least = -(-SHARED * (small + large) // (SHARED + TOTAL))
        # At the first token that two sets share, all others that they share follow.
        most = np.minimum(size[rows] - place[rows], size[other] - place[other])
        # Similar sets differ in a ninth of both sizes at most.
        apart = np.bitwise_count((parity[rows] ^ parity[other]).view(np.uint64)).astype(np.int64)
        near = ((most >= least) & (TOTAL * small >= SHARED * large) & ((SHARED + TOTAL) * apart <= (TOTAL - SHARED) * (small + large))
                & ((doc[rows] != doc[other]) | (line[rows] != line[other])))
        count[rows[near]] += 1
        new = near & (count[rows] > tried) & (count[rows] <= upto)
        out.append((rows[new], other[new]))
        step += 1
    later, earlier = (np.concatenate(x) for x in zip(*out)) if out else (np.empty(0, np.int64),) * 2
    return later, earlier, count > upto


def _found(token, parity, shape, doc, line, other_id, other_line, more) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"token": token, "parity": parity, "shape": shape, "doc_id": doc, "line": line,
                                       "other_id": other_id, "other_line": other_line, "more": more})


def _share_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats, and all different lines that share a token, each with its first partner."""
    for columns in _whole_tokens(batches, ["token", "line_set", "parity", "shape", "doc_id", "line"]):
        marked = columns[3] == -1
        repeated_docs, repeated_numbers = [columns[4][marked]], [columns[5][marked]]
        same = columns[0][1:] == columns[0][:-1]
        kept = ~marked & (np.append(same, False) | np.append(False, same))   # most tokens stand alone
        columns = [c[kept] for c in columns]
        order = np.lexsort((columns[5], columns[4], columns[1], columns[0]))
        token, line_set, parity, shape, doc, line = (c[order] for c in columns)
        if len(token):
            new = np.concatenate(([True], (token[1:] != token[:-1]) | (line_set[1:] != line_set[:-1])))
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            again = ((doc != doc[first]) | (line != line[first])) & (shape & 0xFFFFFFFF == 0)   # told once, by the first token
            repeated_docs.append(doc[again])
            repeated_numbers.append(line[again])
            token, parity, shape, doc, line = (c[new] for c in (token, parity, shape, doc, line))
            order = np.lexsort((shape, line, doc, token))
            token, parity, shape, doc, line = (c[order] for c in (token, parity, shape, doc, line))
            same = token[1:] == token[:-1]
            kept = np.append(same, False) | np.append(False, same)
            token, parity, shape, doc, line = (c[kept] for c in (token, parity, shape, doc, line))
            later, earlier, more = partners(token, parity, shape, doc, line, np.ones(len(token), bool), 0, STEPS[0])
            alone = np.ones(len(token), bool)
            alone[later] = False
            alone = np.flatnonzero(alone)
            rows, other = np.concatenate((later, alone)), np.concatenate((earlier, np.zeros(len(alone), np.int64)))
            none = np.arange(len(rows)) >= len(later)
            yield _found(token[rows], parity[rows], shape[rows], doc[rows], line[rows], pa.array(doc[other], mask=none),
                         pa.array(line[other], mask=none), more[rows])
        docs = np.concatenate(repeated_docs)
        yield _found(*np.zeros((2, len(docs)), np.int64), np.full(len(docs), -1), docs, np.concatenate(repeated_numbers),
                     pa.nulls(len(docs), pa.int64()), pa.nulls(len(docs), pa.int32()), np.zeros(len(docs), bool))


def _further(tried: int, upto: float):
    """The next partners of the lines that ask."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _whole_tokens(batches, ["token", "parity", "shape", "doc_id", "line", "asks"]):
            order = np.lexsort((columns[2], columns[4], columns[3], columns[0]))
            token, parity, shape, doc, line, asks = (c[order] for c in columns)
            later, earlier, more = partners(token, parity, shape, doc, line, asks, tried, upto)
            yield _found(token[later], parity[later], shape[later], doc[later], line[later], doc[earlier], line[earlier], more[later])
    return rows


def _similar(documents: DataFrame, pairs: DataFrame, ranks) -> DataFrame:
    """The candidates' later lines whose token sets reach the similarity."""
    wanted = stored(pairs.select("doc_id", "line").union(pairs.select("other_id", "other_line")).distinct()
                    .groupBy("doc_id").agg(F.collect_set("line").alias("lines")), "candidate-line-numbers")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            ids, wanted_lines = batch.column("doc_id").to_pylist(), [set(x) for x in batch.column("lines").to_pylist()]
            for text, line, starts, tokens in line_sets(texts, ranks.value):
                rows = [i for i, (t, n) in enumerate(zip(text.tolist(), line.tolist())) if n in wanted_lines[t]]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[text[i]] for i in rows], pa.int64()),
                    "line": pa.array([line[i] for i in rows], pa.int32()),
                    "tokens": pa.array([tokens[starts[i]:starts[i + 1]].view(np.int64) for i in rows], pa.list_(pa.int64()))})

    tokens = stored(documents.select("doc_id", "text").join(hinted(wanted, F.size("lines")), "doc_id")
                    .transform(map_batches, sets, "doc_id long, line int, tokens array<long>")
                    .dropDuplicates(["doc_id", "line"]), "candidate-lines")
    other = tokens.toDF("other_id", "other_line", "other_tokens")
    both = F.size(F.array_intersect("tokens", "other_tokens"))
    return (pairs.join(tokens, ["doc_id", "line"]).join(other, ["other_id", "other_line"])
            .where(TOTAL * both >= SHARED * (F.size("tokens") + F.size("other_tokens") - both))
            .select("doc_id", "line").distinct())


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, lines): per document, the numbers (from 0) of its lines that
    repeat or nearly repeat an earlier line of any document."""
    rows = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    broadcast = documents.sparkSession.sparkContext.broadcast
    ranks, total = rarity_ranks(rows)
    ranks = broadcast(ranks)
    filled = broadcast(shared_tokens(rows, ranks, total))
    shared = stored(rows.transform(map_batches, _prefixes(ranks, filled), PREFIX_ROWS).repartition("token")
                    .sortWithinPartitions("token").transform(map_batches, _share_tokens, FOUND_ROWS), "shared-tokens")
    repeats, lines = shared.where("shape = -1").select("doc_id", "line"), shared.where("shape >= 0")
    found = lines
    for tried, upto in zip((*STEPS, None), (*STEPS[1:], float("inf"), None)):
        near = stored(_similar(rows, found.where("other_id is not null").select(PAIR).distinct(), ranks), "similar-lines")
        repeats = repeats.union(near)
        asking = stored(found.where("more").select("doc_id", "line").distinct()
                        .join(near, ["doc_id", "line"], "left_anti").withColumn("asks", F.lit(True)), "unsettled-lines")
        if asking.isEmpty():
            break
        tokens = stored(lines.join(hinted(asking), ["doc_id", "line"], "left_semi").select("token").distinct(), "unsettled-tokens")
        found = stored(lines.join(hinted(tokens), "token", "left_semi").join(hinted(asking), ["doc_id", "line"], "left")
                       .select("token", "parity", "shape", "doc_id", "line", F.coalesce("asks", F.lit(False)).alias("asks"))
                       .repartition("token").sortWithinPartitions("token")
                       .transform(map_batches, _further(tried, upto), FOUND_ROWS), "further-partners")
    return repeats.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines, plus ``n_removed``.

    Lines under five words stay, so do the first line of each set and all
    lines of rows without a doc_id.  Rows with the same doc_id count as one
    document.  A null text stays null; a document may end up empty.  Input
    columns named n_removed are replaced.
    """
    kept = documents.drop("n_removed")
    repeats = hinted(stored(repeated_lines(kept), "repeated-lines"), F.size("lines"))
    repeated = repeats["lines"]                       # input columns may have any name
    joined = kept.join(repeats, kept["doc_id"] == repeats["doc_id"], "left")
    left = F.array_join(F.filter(F.split(kept["text"], "\n"), lambda x, i: ~F.array_contains(repeated, i)), "\n")
    text = F.when(repeated.isNull(), kept["text"]).otherwise(left)
    return joined.select(*(text.alias(c) if c == "text" else kept[c] for c in kept.columns),
                         F.coalesce(F.size(repeated), F.lit(0)).alias("n_removed"))

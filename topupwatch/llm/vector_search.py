"""Exact top-k inner-product search with a pivot-distance index.

An extra component gives all vectors the same length, which turns the largest
inner product into the smallest distance.  Every vector is keyed by its
nearest pivot and its distance to it, and the index is sorted by that key, so
each pivot's vectors form thin rings.  By the triangle inequality a query can
be no closer to a vector than its own distance to the pivot differs from the
ring's.  A query takes the rings in the order of that bound and stops once the
bound cannot beat its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupwatch.llm.common import map_batches, stored

PIVOTS = 32
RING_ROWS = 512
# Queries broadcast at once; more are searched block by block.
QUERY_ROWS = 8_192
# Vectors that give queries their first bar.
SAMPLE_ROWS = 2_048
EXACT = 2.0 ** 52   # doubles hold integers below this exactly


def scaled(vector: Column, factor: int = 256) -> Column:
    """Components as floor(factor * x), computed in doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; shorter vectors end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = column.flatten().to_numpy()
    return out


class Pivots:
    """Distances between vectors of equal length (after the extra component)."""

    def __init__(self, points: np.ndarray, longest: float):
        self.longest = longest            # the largest squared length of all vectors
        self.points = points
        self.extra = self._extra(points)

    def _extra(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0))

    def distances(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """From each vector to each pivot; a query's extra component is 0."""
        extra = np.zeros(len(vectors)) if query else self._extra(vectors)
        squares = (vectors ** 2).sum(axis=1) + extra ** 2
        return np.sqrt(np.maximum(squares[:, None] + self.longest - 2 * (vectors @ self.points.T + np.outer(extra, self.extra)), 0))


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search_rings(rings, ids: np.ndarray, queries: np.ndarray, bars: np.ndarray, pivots: Pivots, k: int):
    """Top k of every query among ``rings`` [(pivot, low, high, ids, vectors)]."""
    apart = pivots.distances(queries, query=True)
    squares = (queries ** 2).sum(axis=1)
    pivot, low, high = (np.array([r[i] for r in rings]) for i in range(3))
    own = apart[:, pivot.astype(int)]
    gap = np.maximum(np.maximum(low - own, own - high), 0) * (1 - 1e-9)
    most = (squares[:, None] + pivots.longest - gap ** 2) / 2 * (1 + 1e-9) + 1e-3   # the best score a ring can hold
    found = [(np.empty(0, np.int64), np.empty(0)) for _ in ids]
    bars = bars.copy()
    for step in np.argsort(-most, axis=1).T:      # each query's next best ring
        going = most[np.arange(len(ids)), step] >= bars
        if not going.any():
            break
        for ring in np.unique(step[going]):
            rows = np.flatnonzero(going & (step == ring))
            scores = queries[rows] @ rings[ring][4].T
            for row, own_scores in zip(rows, scores):
                keep = (own_scores >= bars[row]) & (rings[ring][3] != ids[row])
                if keep.any():
                    x, s = (np.concatenate(p) for p in zip(found[row], (rings[ring][3][keep], own_scores[keep])))
                    top = _best(x, s, k)
                    found[row] = x[top], s[top]
                    if len(top) == k:
                        bars[row] = max(bars[row], s[top[-1]])
    return found


def top_inner_products(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows of ``vectors`` (vec_id,
    vector of whole numbers) where ``queries`` holds.

    Every other row is a candidate; ties go to the smaller vec_id.  Null
    vectors and ids take no part, nor do vectors with a null or non-finite component;
    shorter vectors count as ending in zeros.  Equal rows count once.
    """
    spark = vectors.sparkSession
    usable = stored(vectors.where("vec_id is not null and vector is not null")
                    .where(F.forall("vector", lambda x: x.isNotNull())).select("vec_id", "vector").distinct(), "search-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    width, longest = usable.agg(F.max(F.size("vector")), F.max(squares)).first()
    result = "query_id long, vec_id long, score long"
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if longest >= EXACT:
        raise ValueError("components are too large for exact scores")
    drawn = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    sample = drawn.column("vec_id").to_numpy(), _matrix(drawn.column("vector"), width)
    pivots = Pivots(sample[1][:PIVOTS], longest)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = pivots.distances(_matrix(batch.column("vector"), width))
            nearest = apart.argmin(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(nearest.astype(np.int32)), pa.array(apart[np.arange(len(apart)), nearest]),
                                              *batch.columns], names=["pivot", "distance", "vec_id", "vector"])

    # Ranges of (pivot, distance) also split a pivot that many vectors are near to.
    index = stored(usable.transform(map_batches, key, "pivot int, distance double, vec_id long, vector array<long>")
                   .repartitionByRange("pivot", "distance", "vec_id").sortWithinPartitions("pivot", "distance"), "search-index")
    asked = usable.where(queries)
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        own = part.column("vec_id").to_numpy(), _matrix(part.column("vector"), width)
        scores = np.where(own[0][:, None] == sample[0], -np.inf, own[1] @ sample[1].T)
        bars = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(own[0]), -np.inf)
        shared = spark.sparkContext.broadcast((*own, bars, pivots))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, vectors, bars, pivots = shared.value
            for batch in batches:
                pivot, apart = batch.column("pivot").to_numpy(), batch.column("distance").to_numpy()
                points, own = _matrix(batch.column("vector"), vectors.shape[1]), batch.column("vec_id").to_numpy()
                cuts = np.flatnonzero(np.diff(pivot)) + 1
                cuts = np.unique(np.concatenate((cuts, np.arange(0, len(own), RING_ROWS), [0, len(own)])))
                rings = [(pivot[a], apart[a:b].min(), apart[a:b].max(), own[a:b], points[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                if rings and len(ids):
                    top = search_rings(rings, ids, vectors, bars, pivots, k)
                    yield pa.RecordBatch.from_pydict({
                        "query_id": np.repeat(ids, [len(x) for x, _ in top]), "vec_id": np.concatenate([x for x, _ in top]),
                        "score": np.concatenate([s for _, s in top]).astype(np.int64)})

        hits = index.transform(map_batches, search, result)
        found = hits if found is None else found.unionByName(hits)
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("loss"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))   # at most k rows from each batch
            .select("query_id", F.posexplode("best").alias("at", "x"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", (-F.col("x.loss")).alias("score")))

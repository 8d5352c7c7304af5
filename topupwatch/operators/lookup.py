"""The province lookup.

Reports group by province *name*; codes that share a name merge.  Logs are
heavily skewed by province code, so reports never shuffle raw records by
code: they aggregate per code first (map-side partial aggregation absorbs
any hot code) and join only those small aggregates to the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when a count proves it small.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_CHARS = 64 * 1024 * 1024


# Column metadata recording that a side was proven small by a size check.
CHECKED_SMALL = "topupwatch.checked_small"


def _size(df: DataFrame) -> tuple[int, int]:
    text = [F.length(F.col(f.name).cast("string")) for f in df.schema.fields]
    size_expr = sum((F.coalesce(t, F.lit(0)) for t in text), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.sum(size_expr).alias("chars")).first()
    return stats["n"], stats["chars"] or 0


def _is_checked(df: DataFrame) -> bool:
    return any(f.metadata.get(CHECKED_SMALL) for f in df.schema.fields)


def size_checked(side: DataFrame, evidence: DataFrame | None = None,
                 max_rows: int = BROADCAST_MAX_ROWS,
                 max_chars: int = BROADCAST_MAX_CHARS) -> DataFrame:
    """Mark ``side`` as proven small, or return it unmarked.

    ``evidence`` may be the input ``side`` is derived from, when ``side``
    can have no more rows or characters than it (a projection or a
    de-duplication of it); counting the input then needs no shuffle.
    """
    rows, chars = _size(evidence if evidence is not None else side)
    if rows > max_rows or chars > max_chars:
        # Too big for these bounds: drop any earlier proof as well.
        return side.select(*[F.col(c).alias(c, metadata={}) for c in side.columns])
    first = side.columns[0]
    return side.withColumn(first, F.col(first).alias(first, metadata={CHECKED_SMALL: True}))


def broadcast_if_small(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       max_chars: int = BROADCAST_MAX_CHARS) -> DataFrame:
    """Mark ``side`` for broadcast after checking its row count and text size.

    A side already proven small (``size_checked``) is not counted again.
    Beyond the bounds the side is returned unchanged and Spark plans a
    shuffle join (with AQE splitting skewed partitions).  On a streaming
    side nothing is checked or hinted.
    """
    if side.isStreaming:
        return side
    if _is_checked(side):
        return F.broadcast(side)
    rows, chars = _size(side)
    if rows <= max_rows and chars <= max_chars:
        return F.broadcast(side)
    return side


def join_province(records: DataFrame, dimension: DataFrame,
                  code_col: str = "provinceCode") -> DataFrame:
    """Attach ``province`` to each record whose code is in the dimension.

    Codes match by exact string equality; records with a NULL or unknown
    code are left out (reports quarantine them separately).
    """
    dim = broadcast_if_small(dimension.select(F.col("code"), F.col("province")))
    return records.join(dim, records[code_col] == dim["code"], "inner").drop(dim["code"])


def aggregate_by_province(records: DataFrame, keys: list[str], aggs: dict[str, Column],
                          dimension: DataFrame, code_col: str = "provinceCode") -> DataFrame:
    """Aggregate records per (province name, keys) with re-combinable aggregates.

    ``aggs`` maps an output name to an additive aggregate (count or sum).
    Step 1 aggregates per (code, keys) before any shuffle of raw records;
    step 2 joins those per-code partials to the dimension (inner: unknown
    codes drop out) and sums them per province name.
    """
    dim = broadcast_if_small(dimension.select("code", "province"))
    if records.isStreaming:
        # A stream keeps one running aggregation: look up each record (the
        # static dimension is broadcast), then aggregate by name once.
        named = records.join(dim, records[code_col] == dim["code"], "inner")
        return named.groupBy("province", *keys).agg(
            *[expr.alias(name) for name, expr in aggs.items()])
    per_code = records.groupBy(F.col(code_col).alias("_code"), *keys).agg(
        *[expr.alias(name) for name, expr in aggs.items()])
    named = per_code.join(dim, per_code["_code"] == dim["code"], "inner")
    return named.groupBy("province", *keys).agg(
        *[F.sum(name).alias(name) for name in aggs])


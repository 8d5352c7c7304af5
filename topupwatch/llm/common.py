"""Helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupwatch.session import new_run_dir

# Texts are worked on in slices of about this many characters, so a task's
# memory does not depend on how many rows Arrow puts into a batch.
SLICE_CHARS = 500_000
BATCH_BYTES = "4m"
# A join side of at most so many numbers (about 20 MB) may be broadcast.
BROADCAST_ENTRIES = 1_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a re-run.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(column: str, folds: int) -> Column:
    """A row's fold: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def hinted(df: DataFrame, entries: Column | int = 1) -> DataFrame:
    """``df``, marked for a broadcast if it is proven small: at most
    ``BROADCAST_ENTRIES`` rows, or array entries where ``entries`` counts them.
    Beyond that the join shuffles.  ``df`` should be stored, as it is counted."""
    size = df.agg(F.sum(F.lit(entries) if isinstance(entries, int) else entries)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_ENTRIES else df


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` with batches limited by size: texts can be long, and the
    session's limit in rows alone would let a batch grow with them.

    Worker processes outlive their tasks, so each task ends by giving its freed
    memory back to the system; later stages on the executor need it."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)   # glibc only
        if trim:
            trim(0)

    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df.mapInArrow(task, schema)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches into slices of about ``limit`` characters (a longer text is
    a slice of its own); a null text reads as empty."""
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(text)
        if start < len(texts):
            yield batch.slice(start), texts[start:]

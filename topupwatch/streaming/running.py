"""Running reports and the live jobs that keep report tables current.

Every report is the same DataFrame transform as in batch, applied to the
decoded broker stream.  Buckets are string keys taken from the request
stamp, with no event-time watermark on them, so a record arriving hours
late still updates its own hour (buckets never close).

Results leave through ``foreachBatch`` into versioned snapshot tables:
micro-batch ``n`` writes version ``n + 1`` from version ``n``, so a batch
replayed after a crash rewrites the same version and never double counts.
State and stream position recover together from the checkpoint.
"""

from __future__ import annotations

from contextlib import contextmanager
from typing import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topupwatch.sinks import snapshots
from topupwatch.streaming.sources import LIVE_TRIGGER

AVAILABLE_NOW = "available_now"


def start(stream: DataFrame, checkpoint: str,
          on_batch: Callable[[DataFrame, int], None], output_mode: str = "update",
          trigger: str = LIVE_TRIGGER, name: str | None = None) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``on_batch``.

    ``trigger`` is ``'available_now'`` (process what exists, then stop) or a
    processing-time interval such as ``'10 seconds'`` for a live job.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(on_batch))
    if name:
        writer = writer.queryName(name)
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def run(query: StreamingQuery, trigger: str) -> StreamingQuery:
    """Wait for an ``available_now`` query to finish; return a live one as is."""
    if trigger == AVAILABLE_NOW:
        query.awaitTermination()
    return query


@contextmanager
def computed_once(batch: DataFrame):
    """The micro-batch's rows, computed in parallel before a table write (few
    tasks, several reads) uses them."""
    rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def refuse_foreign_table(spark: SparkSession, target: str, checkpoint: str) -> None:
    """A new checkpoint numbers its versions from 1 again, so on a table that
    a stream has already written readers would never see its updates."""
    written = snapshots.latest_version(spark, target)
    if written and not snapshots.exists(spark, f"{checkpoint.rstrip('/')}/offsets"):
        raise ValueError(f"{target} was written up to version {written} with another checkpoint than "
                         f"{checkpoint}; go on with that checkpoint, or seed a new table from this one")


def upsert_each_batch(spark: SparkSession, target: str, key: list[str],
                      shape: Callable[[DataFrame], DataFrame]):
    """Batch handler: merge the batch's changed rows into ``target`` by ``key``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as rows:
            snapshots.upsert_version(spark, target, shape(rows), key, batch_id + 1)
        snapshots.prune(spark, target)
    return handle


def replace_each_batch(spark: SparkSession, target: str,
                       shape: Callable[[DataFrame], DataFrame]):
    """Batch handler: replace ``target`` with ``shape(batch)``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as rows:
            snapshots.replace_version(shape(rows), target, batch_id + 1)
        snapshots.prune(spark, target)
    return handle


def keep_current(spark: SparkSession, report: DataFrame, key: list[str], target: str,
                 checkpoint: str, shape: Callable[[DataFrame], DataFrame] = lambda d: d,
                 trigger: str = LIVE_TRIGGER, seed: DataFrame | None = None,
                 name: str | None = None) -> StreamingQuery:
    """Keep ``target`` holding the latest running row of every key.

    ``seed`` holds the table's rows before the first run (written once, as
    version 0, when the target is new); stored rows of keys the stream
    never touches stay exactly as they are.
    """
    if seed is not None and snapshots.latest_version(spark, target) is None:
        snapshots.create_table(seed, target)
    refuse_foreign_table(spark, target, checkpoint)
    query = start(report, checkpoint, upsert_each_batch(spark, target, key, shape),
                  "update", trigger, name)
    return run(query, trigger)


def add_into(spark: SparkSession, root: str, partial: DataFrame, key: list[str],
             measures: list[str], version: int) -> None:
    """Write ``version`` = previous totals plus this batch's partial sums.

    For state kept in a table rather than the state store: every measure is
    additive, and version ``n`` is always derived from the version before
    it, so rewriting it for a replayed batch gives the same totals.
    """
    previous = snapshots.latest_version(spark, root, before=version)
    if previous is None:
        merged = partial
    else:
        merged = (snapshots.read_version(spark, root, previous).unionByName(partial)
                  .groupBy(*key).agg(*[F.sum(m).alias(m) for m in measures]))
    snapshots.write_version(merged, root, version)

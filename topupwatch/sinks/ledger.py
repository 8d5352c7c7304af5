"""The consumer offset ledger: next offset to read per group and partition."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEDGER_KEY = ["group_id", "topic", "partition"]


def next_positions(records: DataFrame, group_id: str) -> DataFrame:
    """``1 + largest offset`` per (topic, partition) of the processed records."""
    return (records.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("next_offset"))
            .select(F.lit(group_id).alias("group_id"), "topic", "partition", "next_offset"))


def never_backwards(positions: DataFrame, saved: DataFrame) -> DataFrame:
    """Keep a run's saved position from moving back when a batch ends lower.

    Batches of a replayed source need not end at increasing offsets; the
    position written is the larger of the batch's and the one already saved.
    """
    before = saved.select(*LEDGER_KEY, F.col("next_offset").alias("_saved"))
    joined = positions.join(before, LEDGER_KEY, "left")
    return joined.select(*LEDGER_KEY, F.greatest("next_offset", F.coalesce(
        "_saved", F.lit(0)).cast("long")).alias("next_offset"))

"""Saved consumer positions and resuming from them.

Positions are kept per ``(group_id, topic, partition)`` as separate columns,
so topic names containing hyphens are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupwatch.operators.lookup import broadcast_if_small
from topupwatch.sources.messages import RECORD_KEY, distinct_records

POSITION_KEY = ["group_id", "topic", "partition"]


def offset_ledger_current(commits: DataFrame) -> DataFrame:
    """The position a restart would read: the latest commit per partition.

    Ties on ``committed_at`` go to the larger ``next_offset``; a later commit
    with a smaller offset (a reset) still wins.  Identical repeated commits
    collapse naturally in the aggregate.
    """
    latest = F.max(F.struct("committed_at", "next_offset")).alias("latest")
    return (commits.groupBy(*POSITION_KEY).agg(latest)
            .select(*POSITION_KEY, "latest.next_offset", "latest.committed_at"))


def saved_positions(commits: DataFrame, group_id: str) -> DataFrame:
    """``(topic, partition, next_offset)`` of one consumer group."""
    return (offset_ledger_current(commits.where(F.col("group_id") == group_id))
            .select("topic", "partition", "next_offset"))


def records_from_saved_positions(messages: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Distinct records at or after a group's ``saved_positions``.

    Partitions without a saved position start at offset 0; when the saved
    positions cannot be read (None) every record is read.
    The positions table has one row per topic partition, so it is joined by
    broadcast when its checked size allows.
    """
    keys = messages.select(*RECORD_KEY)
    if positions is not None:
        keys = (keys.join(broadcast_if_small(positions), ["topic", "partition"], "left")
                .where(F.col("offset") >= F.coalesce(F.col("next_offset"), F.lit(0)))
                .select(*RECORD_KEY))
    return keys.dropDuplicates(RECORD_KEY)


def consumer_group_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """How many records each consumer group has still to read, and since when they wait.

    A group that ever saved a position of a topic reads all its partitions, from
    offset 0 where it saved none.  Each record is counted once, at the last
    position that lies before it.  The groups' sums then run from the newest
    position back, so more groups do not mean more reading.
    """
    saved = offset_ledger_current(commits).drop("committed_at")
    partitions = messages.select("topic", "partition").union(saved.select("topic", "partition")).distinct()
    read = (saved.select("group_id", "topic").distinct().join(partitions, "topic")
            .join(saved, POSITION_KEY, "left").fillna(0, ["next_offset"]))
    # One position per group at most.
    cuts = read.groupBy("topic", "partition").agg(F.collect_set("next_offset").alias("_cuts"))
    last_cut = F.array_max(F.filter("_cuts", lambda cut: cut <= F.col("offset")))
    waiting = (distinct_records(messages.select(*RECORD_KEY, "timestamp"))
               .join(broadcast_if_small(cuts), ["topic", "partition"])
               .groupBy("topic", "partition", last_cut.alias("next_offset"))
               .agg(F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("since"))
               .where("next_offset is not null"))
    onwards = Window.partitionBy("topic", "partition").orderBy(F.desc("next_offset")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = read.unionByName(waiting, allowMissingColumns=True)
    return (both.withColumn("lag", F.coalesce(F.sum("records").over(onwards), F.lit(0)))
            .withColumn("waiting_since", F.min("since").over(onwards))
            .where("group_id is not null").select(*POSITION_KEY, "next_offset", "lag", "waiting_since"))


# DuckDB: latest commit per (group, topic, partition), ties to the larger offset.
OFFSET_LEDGER_CURRENT_SQL = """SELECT group_id, topic, "partition", next_offset, committed_at
FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                   ORDER BY committed_at DESC, next_offset DESC) AS rn
      FROM offset_commits)
WHERE rn = 1"""

# DuckDB: records at or after the saved positions of group topup-monitor.
SOURCE_RESUME_OFFSETS_SQL = """WITH pos AS (
  SELECT topic, "partition", next_offset
  FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                     ORDER BY committed_at DESC, next_offset DESC) AS rn
        FROM offset_commits WHERE group_id = 'topup-monitor')
  WHERE rn = 1
)
SELECT DISTINCT m.topic, m."partition", m."offset"
FROM topup_messages m LEFT JOIN pos p ON m.topic = p.topic AND m."partition" = p."partition"
WHERE m."offset" >= coalesce(p.next_offset, 0)"""

# DuckDB: every group reads every record of its topics.
CONSUMER_GROUP_LAG_SQL = f"""WITH pos AS ({OFFSET_LEDGER_CURRENT_SQL}),
m AS (SELECT DISTINCT topic, "partition", "offset", timestamp FROM topup_messages),
parts AS (SELECT topic, "partition" FROM m UNION SELECT topic, "partition" FROM pos),
reads AS (
  SELECT g.group_id, p.topic, p."partition", coalesce(pos.next_offset, 0) AS next_offset
  FROM (SELECT DISTINCT group_id, topic FROM pos) g JOIN parts p ON p.topic = g.topic
  LEFT JOIN pos ON pos.group_id = g.group_id AND pos.topic = p.topic AND pos."partition" = p."partition"
)
SELECT r.group_id, r.topic, r."partition", r.next_offset, count(m."offset") AS lag, min(m.timestamp) AS waiting_since
FROM reads r LEFT JOIN m ON m.topic = r.topic AND m."partition" = r."partition" AND m."offset" >= r.next_offset
GROUP BY ALL"""

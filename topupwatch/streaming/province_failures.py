"""The live failure table, with a quarantine that can be replayed.

A failure whose province code the dimension lacks cannot be counted yet.  It is
kept aside.  Once the dimension has the code, ``replay_known`` hands the record
to the running job as a second input, and the job adds it to the totals like any
other record.  So a replayed record never overwrites what was counted before.

Each record counts once.  A micro-batch writes what it keeps aside, then the
table, and its totals last; once they stand, the batch is never done again, so
no record can be both aside and counted.  The replayed records are their own
ledger: a record that is there is not handed over again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topupwatch.operators.lookup import broadcast_if_small
from topupwatch.operators.reports import failure_rows
from topupwatch.sinks import snapshots
from topupwatch.sources.messages import RECORD_KEY, as_decoded
from topupwatch.streaming.running import computed_once, refuse_foreign_table, run, start
from topupwatch.streaming.sources import LIVE_TRIGGER

FAILURE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("provinceCode", T.StringType()), T.StructField("hour", T.StringType())])

_KEY = ["hour", "province"]


@dataclass
class FailureTables:
    """Folders of the job: the report table, its running totals, the records
    kept aside, and those handed back."""

    table: str
    totals: str
    aside: str
    replayed: str

    @classmethod
    def below(cls, root: str) -> FailureTables:
        return cls(*(f"{root.rstrip('/')}/{name}" for name in ("table", "totals", "aside", "replayed")))


def _named(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Rows with the province name of their code, null where it is unknown."""
    names = broadcast_if_small(dimension.select(F.col("code").alias("provinceCode"), "province"))
    return rows.join(names, "provinceCode", "left")


def _count_batch(spark: SparkSession, tables: FailureTables, dimension: Callable[[], DataFrame]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version in snapshots.finished_versions(spark, tables.totals):
            # Stopped between its totals and the commit: only the record keys seen are still to be saved.
            batch.count()
            return
        with computed_once(_named(batch, dimension())) as rows:
            (rows.where("province is null").select(*FAILURE_SCHEMA.names)
             .write.mode("overwrite").parquet(f"{tables.aside}/batch={version}"))
            counts = rows.where("province is not null").groupBy(*_KEY).agg(F.count(F.lit(1)).alias("cnt"))
            previous = snapshots.latest_version(spark, tables.totals, before=version)
            if previous is None:
                merged = counts
            else:
                before = snapshots.read_version(spark, tables.totals, previous)
                merged = before.unionByName(counts).groupBy(*_KEY).agg(F.sum("cnt").alias("cnt"))
            snapshots.upsert_version(spark, tables.table, merged.join(counts.select(*_KEY), _KEY, "left_semi"), _KEY, version)
            snapshots.write_version(merged, tables.totals, version)
        for root in (tables.table, tables.totals):
            snapshots.prune(spark, root)
    return handle


def keep_failures(spark: SparkSession, stream: DataFrame, dimension: Callable[[], DataFrame], tables: FailureTables,
                  checkpoint: str, trigger: str = LIVE_TRIGGER, seed: DataFrame | None = None) -> StreamingQuery:
    """Keep the failures per (hour, province name) current, replayed records included.

    ``dimension`` is called for every micro-batch, so a running job sees new
    codes.  ``seed`` holds the table's rows before the first run.
    """
    if seed is not None and snapshots.latest_version(spark, tables.table) is None:
        snapshots.create_table(seed, tables.table)
    refuse_foreign_table(spark, tables.table, checkpoint)
    for folder in (tables.aside, tables.replayed):
        snapshots.make_folder(spark, folder)
    replayed = spark.readStream.schema(FAILURE_SCHEMA).parquet(tables.replayed)
    rows = failure_rows(as_decoded(stream)).select(*FAILURE_SCHEMA.names).unionByName(replayed)
    return run(start(rows, checkpoint, _count_batch(spark, tables, dimension), "append", trigger), trigger)


def still_aside(spark: SparkSession, tables: FailureTables) -> DataFrame:
    """Failures kept aside and not handed back yet: their codes are null or unknown."""
    done = spark.read.schema(FAILURE_SCHEMA).parquet(tables.replayed).select(*RECORD_KEY)
    # What an unfinished batch wrote is not final yet.
    finished = snapshots.latest_version(spark, tables.totals) or 0
    aside = spark.read.schema(T.StructType([*FAILURE_SCHEMA, T.StructField("batch", T.LongType())])).parquet(tables.aside)
    return aside.where(F.col("batch") <= finished).drop("batch").join(done, RECORD_KEY, "left_anti")


def replay_known(spark: SparkSession, tables: FailureTables, dimension: DataFrame) -> None:
    """Hand records kept aside back to the job, if ``dimension`` now has their code.

    Repeating it does nothing, and after a stop it hands over the rest: the job
    reads only whole files, and their records are left out from then on.  Run one
    replay at a time.
    """
    known = _named(still_aside(spark, tables), dimension).where("province is not null")
    known.select(*FAILURE_SCHEMA.names).write.mode("append").parquet(tables.replayed)

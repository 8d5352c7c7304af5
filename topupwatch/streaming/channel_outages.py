"""The live table of channel outages.

No record is too late: a late failure can join two stretches and a late success
can split one.  The job therefore keeps every channel's results by day, counted
per stamp.  A micro-batch works out the days it touches again, and then joins the
few runs that reach over the end of a day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topupwatch.operators.outages import channel_results, day_runs, stamp_runs, stretches
from topupwatch.sinks import snapshots
from topupwatch.sources.messages import as_decoded
from topupwatch.streaming.running import computed_once, refuse_foreign_table, run, start
from topupwatch.streaming.sources import LIVE_TRIGGER

_COUNTS = T.StructType([T.StructField("channel", T.StringType()), T.StructField("stamp", T.StringType()),
                        T.StructField("failed", T.LongType()), T.StructField("records", T.LongType()),
                        T.StructField("day", T.StringType()), T.StructField("batch", T.LongType())])
_RUNS = T.StructType([T.StructField(c, T.StringType()) for c in ("channel", "stamp", "first_failure", "last_failure")]
                     + [T.StructField("failures", T.LongType()), T.StructField("after_success", T.BooleanType()),
                        T.StructField("open", T.BooleanType()), T.StructField("day", T.StringType())])


@dataclass
class OutageTables:
    """Folders of the job: the stretches, each day's runs, and the results by day."""

    table: str
    runs: str
    results: str

    @classmethod
    def below(cls, root: str) -> OutageTables:
        return cls(*(f"{root.rstrip('/')}/{name}" for name in ("table", "runs", "results")))


def _replace_partitions(df: DataFrame, target: str, *columns: str) -> None:
    """Write the partitions that ``df`` holds anew and leave the others."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(target)


def _update(spark: SparkSession, tables: OutageTables):
    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("channel", "stamp").agg(F.sum("failed").alias("failed"), F.count(F.lit(1)).alias("records"))
        with computed_once(counts.withColumn("day", F.substring("stamp", 1, 8))) as rows:
            _replace_partitions(rows.withColumn("batch", F.lit(batch_id).cast("long")), tables.results, "day", "batch")
            touched = [r["day"] for r in rows.select("day").distinct().collect()]       # the days of one micro-batch
        kept = spark.read.schema(_COUNTS).parquet(tables.results).where(F.col("day").isin(touched))
        _replace_partitions(day_runs(stamp_runs(kept, "records")), tables.runs, "day")
        snapshots.replace_version(stretches(spark.read.schema(_RUNS).parquet(tables.runs)), tables.table, batch_id + 1)
        snapshots.prune(spark, tables.table)
    return handle


def keep_outages(spark: SparkSession, stream: DataFrame, tables: OutageTables, checkpoint: str,
                 trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Keep the stretches of failing top-ups per channel current."""
    refuse_foreign_table(spark, tables.table, checkpoint)
    results = channel_results(as_decoded(stream)).select("channel", "stamp", "failed")
    return run(start(results, checkpoint, _update(spark, tables), "append", trigger), trigger)

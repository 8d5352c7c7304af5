"""Stretches in which a sales channel's top-ups keep failing.

A stretch is a run of failures without a success between them, none of which
starts over an hour after the one before.  Runs are found in three steps: within
each minute, then each day, then over all days.  A step hands on only the runs
that can still grow, which are those at either end of its span.  So no step sorts
more than a few rows per minute or day of a channel, however many top-ups it
sells, and a late record changes only its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupwatch.functions.outcomes import NOTIFY_SQL, is_success
from topupwatch.functions.payload import DECODED_RECORDS_SQL
from topupwatch.functions.stamps import STAMP_FORMAT_SQL, START_STAMP_VALID_SQL, start_stamp_valid, start_time
from topupwatch.operators.filters import notify
from topupwatch.sources.messages import RECORD_KEY, distinct_records

LEAST_FAILURES = 3
LONGEST_PAUSE_MS = 60 * 60 * 1000


def channel_results(decoded: DataFrame) -> DataFrame:
    """Distinct accepted notifications as (channel, stamp, failed)."""
    rows = (decoded.where(notify() & start_stamp_valid() & F.col("bussinessRst").isNotNull() & F.col("channelCode").isNotNull())
            .select(*RECORD_KEY, "timestamp", F.col("channelCode").alias("channel"),
                    F.substring("requestId", 1, 17).alias("stamp"), (~is_success()).cast("long").alias("failed")))
    return distinct_records(rows)


def stamp_runs(results: DataFrame, counted: str | None = None) -> DataFrame:
    """The shortest runs: one row per channel and stamp, at most a thousand a second.

    ``counted`` names the column with the number of results in a row, if rows
    stand for several.  ``after_success`` says that a success comes right before the run's failures;
    a run can also be just that success.
    """
    failures, all_results = F.sum("failed"), F.sum(counted) if counted else F.count(F.lit(1))
    return results.groupBy("channel", "stamp").agg(failures.alias("failures"), (failures < all_results).alias("after_success")).select(
        "channel", "stamp", *[F.when(F.col("failures") > 0, F.col("stamp")).alias(c) for c in ("first_failure", "last_failure")],
        "failures", "after_success")


def _joined(runs: DataFrame, span: list[str]) -> DataFrame:
    """Join neighbouring runs within each span.

    ``open`` marks runs that failures outside the span can still lengthen.  Of
    the others, only those long enough are kept.
    """
    in_order = Window.partitionBy("channel", *span).orderBy("stamp")
    before = F.last("last_failure", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_millis(start_time("first_failure")) - F.unix_millis(start_time("_before"))
    starts = F.col("after_success") | F.coalesce(pause > LONGEST_PAUSE_MS, F.lit(False))
    runs = runs.withColumn("_before", before).withColumn("_run", F.sum(starts.cast("long")).over(in_order))
    joined = runs.groupBy("channel", *span, "_run").agg(
        F.min_by("after_success", "stamp").alias("after_success"), F.min("stamp").alias("stamp"),
        F.min("first_failure").alias("first_failure"), F.max("last_failure").alias("last_failure"), F.sum("failures").alias("failures"))
    whole = Window.partitionBy("channel", *span)
    is_open = (F.col("_run") == F.max("_run").over(whole)) | ((F.col("_run") == F.min("_run").over(whole)) & ~F.col("after_success"))
    return joined.withColumn("open", is_open).drop("_run").where(F.col("open") | (F.col("failures") >= LEAST_FAILURES))


def day_runs(stamps: DataFrame) -> DataFrame:
    """Runs of each channel and day, from ``stamp_runs``."""
    minutes = _joined(stamps.withColumn("minute", F.substring("stamp", 1, 12)), ["minute"]).withColumn("day", F.substring("minute", 1, 8)).drop("minute")
    days = _joined(minutes.where("open").drop("open"), ["day"])
    return days.unionByName(minutes.where("not open"))


def stretches(days: DataFrame) -> DataFrame:
    """The stretches of at least three failures, from ``day_runs``."""
    over_days = _joined(days.where("open").drop("open", "day"), []).drop("open")
    return over_days.unionByName(days.where("not open").drop("open", "day")).where(F.col("failures") >= LEAST_FAILURES).select(
        "channel", "first_failure", "last_failure", "failures")


def channel_outages(decoded: DataFrame) -> DataFrame:
    return stretches(day_runs(stamp_runs(channel_results(decoded))))


# DuckDB: number each record's successes so far; failures with one number and no long pause are a stretch.
CHANNEL_OUTAGES_SQL = f"""WITH {DECODED_RECORDS_SQL},
r AS (
  SELECT channelCode AS channel, substr(requestId, 1, 17) AS stamp, bussinessRst <> '0000' AS failed
  FROM fields WHERE {NOTIFY_SQL} AND {START_STAMP_VALID_SQL} AND bussinessRst IS NOT NULL AND channelCode IS NOT NULL
),
s AS (SELECT *, sum((NOT failed)::INT) OVER (PARTITION BY channel ORDER BY stamp, failed ROWS UNBOUNDED PRECEDING) AS successes FROM r),
p AS (
  SELECT *, epoch_ms(strptime(stamp, {STAMP_FORMAT_SQL})) - lag(epoch_ms(strptime(stamp, {STAMP_FORMAT_SQL})))
    OVER (PARTITION BY channel, successes ORDER BY stamp) > {LONGEST_PAUSE_MS} AS paused
  FROM s WHERE failed
),
g AS (SELECT *, count_if(coalesce(paused, false)) OVER (PARTITION BY channel, successes ORDER BY stamp ROWS UNBOUNDED PRECEDING) AS part FROM p)
SELECT channel, min(stamp) AS first_failure, max(stamp) AS last_failure, count(*) AS failures
FROM g GROUP BY channel, successes, part HAVING count(*) >= {LEAST_FAILURES}"""

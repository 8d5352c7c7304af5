"""The live monitoring jobs.

Each job takes a streaming DataFrame of broker records (from
``streaming.sources``), the folders of its tables and checkpoint, and a
trigger.  By default a job starts a micro-batch every ten seconds until it is
stopped; with the ``available_now`` trigger it processes what has arrived and
ends.  Either
way a restart on the same checkpoint resumes state and position together.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topupwatch.functions.stamps import key_day, start_stamp_valid, start_time
from topupwatch.functions.money import fee_amount
from topupwatch.operators import overview, rejects, reports
from topupwatch.operators.filters import notify_success
from topupwatch.sinks import counters, ledger, snapshots
from topupwatch.sources.messages import (
    MESSAGE_COLUMNS, RECORD_KEY, as_decoded, decoded_messages, distinct_records, is_marked_distinct, mark_distinct,
    spread_stream_by_key,
)
from topupwatch.streaming.running import (
    AVAILABLE_NOW, add_into, keep_current, refuse_foreign_table, replace_each_batch, run, start,
)
from topupwatch.streaming.sources import LIVE_TRIGGER

log = logging.getLogger(__name__)


@contextmanager
def _step(batch_id: int, name: str):
    started = time.perf_counter()
    yield
    log.info("batch %d: %s took %.2fs", batch_id, name, time.perf_counter() - started)


HOUR_MONEY_TYPES = {"hour": "string", "cnt": "bigint", "money": "double"}
FAIL_HOUR_TYPES = {"hour": "string", "province": "string", "cnt": "bigint"}
PROVINCE_RATE_TYPES = {"province": "string", "success_rate": "string", "cnt": "bigint"}
COUNTER_TYPES = {"hash_key": "string", "field": "string", "value": "string"}


# Running reports: latest row per key, state in the checkpoint -------------

def hourly_success_totals(spark: SparkSession, stream: DataFrame, target: str,
                          checkpoint: str, trigger: str = LIVE_TRIGGER,
                          seed: DataFrame | None = None, as_store: bool = False) -> StreamingQuery:
    """Running count and fees of successful notifications per hour.

    ``as_store`` writes the stored table's layout ``(hour, cnt, money)``.
    """
    report = reports.hourly_success_totals(as_decoded(stream))
    if as_store:
        def shape(d):
            return snapshots.with_types(
                d.select("hour", F.col("orders").alias("cnt"), F.col("amount").alias("money")),
                HOUR_MONEY_TYPES)
    else:
        def shape(d):
            return d
    return keep_current(spark, report, ["hour"], target, checkpoint, shape, trigger, seed)


def province_hour_failures(spark: SparkSession, stream: DataFrame, dimension: DataFrame,
                           target: str, checkpoint: str, trigger: str = LIVE_TRIGGER,
                           seed: DataFrame | None = None,
                           as_store: bool = False) -> StreamingQuery:
    """Running failures per (hour, province); unknown codes never reach it."""
    report = reports.province_hour_failures(as_decoded(stream), dimension)
    if as_store:
        def shape(d):
            return snapshots.with_types(
                d.select("hour", "province", F.col("failures").alias("cnt")), FAIL_HOUR_TYPES)
    else:
        def shape(d):
            return d
    return keep_current(spark, report, ["hour", "province"], target, checkpoint, shape,
                        trigger, seed)


def province_success_rate(spark: SparkSession, stream: DataFrame, dimension: DataFrame,
                          target: str, checkpoint: str,
                          trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Running orders and successes per province; the rate is formatted from
    the merged totals of each emitted row."""
    counts = reports.province_counts(as_decoded(stream), dimension)
    return keep_current(spark, counts, ["province"], target, checkpoint,
                        reports.with_success_rate, trigger)


def daily_overview(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
                   trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Running overview figures per day (one running aggregation)."""
    report = overview.daily_overview_exact(overview.overview_records(as_decoded(stream)))
    return keep_current(spark, report, ["day"], target, checkpoint,
                        overview.publish_overview, trigger)


def minute_order_count(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
                       trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Running orders per (day, minute of day): the overview's second query."""
    report = overview.minute_order_count(as_decoded(stream))
    return keep_current(spark, report, ["day", "minute_of_day"], target, checkpoint,
                        lambda d: d, trigger)


def watermarked_hourly_totals(spark: SparkSession, stream: DataFrame, target: str,
                              checkpoint: str, lateness: str = "2 hours",
                              trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Bounded-state variant of the hourly totals.

    Hours are event-time windows on the request stamp with a watermark:
    once the newest stamp seen is ``lateness`` past an hour's end, that hour
    is final and its state is dropped; a record arriving after a batch whose
    watermark had already passed its stamp is discarded (Spark checks late
    rows against the previous batch's watermark, so dropping is guaranteed
    only from then on).  The default job keeps every hour open instead.
    """
    decoded = as_decoded(stream)
    fee = fee_amount()
    rows = (decoded.where(notify_success() & start_stamp_valid() & fee.isNotNull())
            .select(*RECORD_KEY, start_time().alias("event_time"), fee.alias("fee")))
    # Copies share their request stamp, so the event-time watermark also
    # bounds the copy-removal state.
    rows = (rows.withWatermark("event_time", lateness)
            .dropDuplicates(RECORD_KEY + ["event_time"]))
    totals = (rows.groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("fee").alias("amount")))
    utc_start = F.to_utc_timestamp(F.col("w.start"), F.current_timezone())
    report = totals.select(F.date_format(utc_start, "yyyyMMddHH").alias("hour"), "orders",
                           F.col("amount").cast("double").alias("amount"))
    return keep_current(spark, report, ["hour"], target, checkpoint, lambda d: d, trigger)


# Ranking jobs ----------------------------------------------------------------

def top_provinces(spark: SparkSession, stream: DataFrame, dimension: DataFrame, target: str,
                  checkpoint: str, trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Replace the top-ten table every batch with the current ten busiest
    provinces.  The running per-province totals are emitted whole each batch
    (complete mode); their size is the number of provinces."""
    counts = reports.province_counts(as_decoded(stream), dimension)

    def shape(d):
        top = reports.rank_top(reports.with_success_rate(d))
        return top.select("province", "success_rate", F.col("orders").alias("cnt"))
    refuse_foreign_table(spark, target, checkpoint)
    query = start(counts, checkpoint, replace_each_batch(spark, target, shape),
                  "complete", trigger)
    return run(query, trigger)


def top_active_provinces(spark: SparkSession, stream: DataFrame, dimension: DataFrame,
                         target: str, checkpoint: str, trigger: str = LIVE_TRIGGER,
                         seed: DataFrame | None = None) -> StreamingQuery:
    """Legacy ranking: each batch ranks only the provinces it touched, by
    all-time orders, and upserts that top ten; idle leaders go stale."""
    counts = reports.province_counts(as_decoded(stream), dimension)

    def shape(d):
        top = reports.rank_top(reports.with_success_rate(d))
        return snapshots.with_types(
            top.select("province", "success_rate", F.col("orders").alias("cnt")),
            PROVINCE_RATE_TYPES)
    return keep_current(spark, counts, ["province"], target, checkpoint, shape, trigger, seed)


# The daily counter hashes and the fan-out job ------------------------------------

@dataclass
class FanOutTables:
    """Folders of the tables one subscription keeps current."""

    counters: str
    minute_totals: str
    rejects: str
    ledger: str
    hour_money: str | None = None
    fail_hour: str | None = None
    province_totals: str | None = None
    top_provinces: str | None = None


_MINUTE_MEASURES = ["orders", "successes", "amount_exact", "latency_ms", "latency_digits"]


def _minute_partials(batch: DataFrame) -> DataFrame:
    recs = overview.overview_records(batch)
    return overview.minute_overview(recs).select(
        "day", "minute_of_day", F.col("orders").cast("long").alias("orders"),
        F.col("successes").cast("long").alias("successes"),
        F.col("amount_exact").cast("decimal(38,2)").alias("amount_exact"),
        F.col("latency_ms").cast("long").alias("latency_ms"),
        F.col("latency_digits").cast("long").alias("latency_digits"))


def _publish_counters(spark: SparkSession, tables: FanOutTables, changed_days: DataFrame,
                      version: int) -> None:
    minutes = snapshots.read_version(spark, tables.minute_totals, version)
    touched = minutes.join(changed_days, "day", "left_semi")
    rows = snapshots.with_types(counters.counter_rows(touched), COUNTER_TYPES)
    snapshots.upsert_version(spark, tables.counters, rows, counters.HASH_KEY, version)


def fan_out_batch(spark: SparkSession, tables: FanOutTables, group_id: str,
                  dimension: DataFrame | None = None, parallel_writes: int = 4):
    """Batch handler writing every table of one subscription, then the ledger.

    The batch holds distinct, decoded broker records and is kept (memory and
    disk) while the tables are written.  The table updates only read the
    batch and their own previous versions, so they run as concurrent Spark
    jobs; the consumer positions are saved last, only after every table
    write succeeded, so a saved position never runs ahead of the tables.
    Every write is version ``batch_id + 1`` derived from the version before
    it, so a replayed batch rewrites identical tables.
    """
    def rejects_table(batch, batch_id, version):
        names = rejects.MESSAGE_REPORTS if dimension is not None else ["daily_overview"]
        found = reduce(DataFrame.unionByName, (
            rejects.message_rejects(batch, name, dimension).withColumn("report", F.lit(name)) for name in names))
        found.write.mode("overwrite").parquet(f"{tables.rejects}/batch={batch_id}")

    def counter_hashes(batch, batch_id, version):
        partial = _minute_partials(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            add_into(spark, tables.minute_totals, partial, ["day", "minute_of_day"],
                     _MINUTE_MEASURES, version)
            _publish_counters(spark, tables, partial.select("day").distinct(), version)
        finally:
            partial.unpersist()

    def hourly_table(batch, batch_id, version):
        hourly = (reports.hourly_success_rows(batch).groupBy("hour")
                  .agg(F.count("*").alias("cnt"), F.sum("fee").cast("decimal(38,2)").alias("money")))
        _add_then_upsert(spark, tables.hour_money, hourly, ["hour"], ["cnt", "money"], version,
                         HOUR_MONEY_TYPES)

    def failure_table(batch, batch_id, version):
        failures = reports.province_hour_failures(batch, dimension).select(
            "hour", "province", F.col("failures").cast("long").alias("cnt"))
        _add_then_upsert(spark, tables.fail_hour, failures, ["hour", "province"], ["cnt"],
                         version)

    def province_tables(batch, batch_id, version):
        partial_counts = reports.province_counts(batch, dimension).select(
            "province", F.col("orders").cast("long").alias("orders"),
            F.col("successes").cast("long").alias("successes"))
        add_into(spark, tables.province_totals, partial_counts, ["province"],
                 ["orders", "successes"], version)
        if tables.top_provinces:
            totals = snapshots.read_version(spark, tables.province_totals, version)
            top = reports.rank_top(reports.with_success_rate(totals)).select(
                "province", "success_rate", F.col("orders").alias("cnt"))
            snapshots.replace_version(top, tables.top_provinces, version)

    def ledger_table(batch, batch_id, version):
        positions = ledger.next_positions(batch, group_id)
        previous = snapshots.latest_version(spark, tables.ledger, before=version)
        if previous is not None:
            saved = snapshots.read_version(spark, tables.ledger, previous)
            positions = ledger.never_backwards(positions, saved)
        snapshots.upsert_version(spark, tables.ledger, positions, ledger.LEDGER_KEY, version)

    writers = [("rejects", rejects_table), ("counter hashes", counter_hashes)]
    if tables.hour_money:
        writers.append(("hourly table", hourly_table))
    if tables.fail_hour and dimension is not None:
        writers.append(("failure table", failure_table))
    if tables.province_totals and dimension is not None:
        writers.append(("province tables", province_tables))

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        # The stream already removed copies, so the reports skip that step.
        batch = mark_distinct(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if batch.isEmpty():
                return

            def timed(name, write):
                with _step(batch_id, name):
                    write(batch, batch_id, version)

            with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
                # The threads keep the query's job group, so stopping it stops them.
                as_query = inheritable_thread_target(batch.sparkSession)
                futures = [pool.submit(as_query(timed), name, write) for name, write in writers]
                for future in futures:
                    future.result()   # re-raises the first failed write
            timed("ledger", ledger_table)
            for root in _version_roots(tables):
                snapshots.prune(spark, root)
        finally:
            batch.unpersist()
    return handle


def _version_roots(tables: FanOutTables) -> list[str]:
    roots = [tables.minute_totals, tables.counters, tables.ledger]
    for root in (tables.hour_money, tables.fail_hour):
        if root:
            roots += [f"{root}/totals", f"{root}/table"]
    roots += [r for r in (tables.province_totals, tables.top_provinces) if r]
    return roots


def _add_then_upsert(spark, root, partial, key, measures, version, types=None):
    """Running totals kept beside a stored table: totals under ``root/totals``,
    the stored table under ``root/table`` with every changed key replaced.
    ``types`` are the stored table's; the totals stay exact."""
    add_into(spark, f"{root}/totals", partial, key, measures, version)
    totals = snapshots.read_version(spark, f"{root}/totals", version)
    changed = totals.join(partial.select(*key), key, "left_semi")
    snapshots.upsert_version(spark, f"{root}/table", snapshots.with_types(changed, types or {}), key, version)


def fan_out(spark: SparkSession, stream: DataFrame, tables: FanOutTables, checkpoint: str,
            group_id: str, dimension: DataFrame | None = None,
            trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """One subscription feeding the overview hashes, the reports and the ledger.

    The query itself only decodes the stream and, where records can come
    twice, removes copies; the running totals live in versioned tables that
    each batch derives from the previous version.
    """
    for root in _version_roots(tables):
        refuse_foreign_table(spark, root, checkpoint)
    if dimension is not None:
        dimension = dimension.persist()
    rows = stream if is_marked_distinct(stream) else spread_stream_by_key(stream)
    decoded = distinct_records(decoded_messages(rows))
    query = start(decoded, checkpoint, fan_out_batch(spark, tables, group_id, dimension),
                  "append", trigger)
    return run(query, trigger)


# Landing ---------------------------------------------------------------------------

def deliver(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
            trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Write each broker record once, unparsed.

    The file sink commits each micro-batch atomically in its metadata log, so a
    retried batch never lands twice.
    """
    return _append_files(distinct_records(stream).select(*MESSAGE_COLUMNS), target, checkpoint, trigger)


def land(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str,
         trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Write each broker record once, decoded, into a table partitioned by day.

    Copies are removed here (keyed state), so readers of the table never
    need to.  Every task writes its own share of each day, so neither a hot
    day nor the records without one wait for a few writers.  The file sink's
    commit log makes every batch land exactly once.
    """
    landed = distinct_records(as_decoded(stream)).withColumn("day", key_day())
    return _append_files(landed, target, checkpoint, trigger, "day")


def keep_rejects(spark: SparkSession, stream: DataFrame, report: str, target: str, checkpoint: str,
                 dimension: DataFrame | None = None, trigger: str = LIVE_TRIGGER) -> StreamingQuery:
    """Write each record that ``report`` cannot use once, with the first
    problem found.  Runs beside the report's own job, on the same stream."""
    found = rejects.message_rejects(as_decoded(stream), report, dimension)
    return _append_files(found, target, checkpoint, trigger)


def _append_files(rows: DataFrame, target: str, checkpoint: str, trigger: str, *partitions: str) -> StreamingQuery:
    writer = (rows.writeStream.format("parquet").partitionBy(*partitions)
              .option("path", target).option("checkpointLocation", checkpoint))
    if trigger == AVAILABLE_NOW:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return run(writer.start(), trigger)

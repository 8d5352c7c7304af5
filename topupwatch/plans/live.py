"""Streaming jobs over a folder of input tables.

The broker-record table is replayed as a file stream; each job runs with
the ``available_now`` trigger into a fresh run folder below the shared
checkpoint folder (tables and checkpoints), and returns its final table as
Spark reads it back.  Production runs call the same library functions with
a Kafka stream; their default trigger starts a micro-batch every ten seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupwatch.functions.payload import LOG_FIELDS
from topupwatch.plans import inputs
from topupwatch.session import new_run_dir
from topupwatch.sinks import ledger, snapshots
from topupwatch.sources import offsets
from topupwatch.sources.messages import (
    LANDED_SCHEMA, spread_stream_by_key,
)
from topupwatch.sources.tables import read_table
from topupwatch.streaming import live
from topupwatch.streaming.channel_outages import OutageTables, keep_outages
from topupwatch.streaming.running import AVAILABLE_NOW
from topupwatch.streaming.sources import file_stream, landed_stream, table_glob

MONITOR_GROUP = "topup-monitor"


def broker_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the broker table as a stream, spread over the cluster by record key.

    The table can be a single file read by one task; spreading it lets every
    task decode, and the streams' copy removal (keyed the same way) reuses
    the partitioning.  A Kafka stream is already read in parallel, one task
    per topic partition, and is not spread.
    """
    return spread_stream_by_key(file_stream(spark, table_glob(data_dir, inputs.MESSAGES)))


def _run_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    root = new_run_dir(spark, name)
    return f"{root}/table", f"{root}/checkpoint"


# Landing the stream -------------------------------------------------------------

def source_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct broker record once, unparsed, replayed from the earliest offset."""
    target, checkpoint = _run_folders(spark, "broker_records")
    live.deliver(spark, broker_stream(spark, data_dir), target, checkpoint, trigger=AVAILABLE_NOW)
    return spark.read.parquet(target)


INGEST_SCHEMA = LANDED_SCHEMA


def ingest_messages(spark: SparkSession, data_dir: str, target: str | None = None,
                    checkpoint: str | None = None) -> DataFrame:
    """Land the broker stream once as decoded log rows, partitioned by day.

    Every report can then read the typed table (with partition pruning on
    ``day``) instead of decoding JSON again.  Corrupt records are kept and
    flagged; the file sink lands each record exactly once across restarts.
    """
    run_target, run_checkpoint = _run_folders(spark, "ingest")
    target, checkpoint = target or run_target, checkpoint or run_checkpoint
    live.land(spark, broker_stream(spark, data_dir), target, checkpoint, trigger=AVAILABLE_NOW)
    out = spark.read.schema(INGEST_SCHEMA).parquet(target)
    return out.select("topic", "partition", "offset", "timestamp", "corrupt", "day",
                      *LOG_FIELDS)


# Running reports ------------------------------------------------------------------

def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hourly success totals; the final table holds the latest per hour."""
    target, checkpoint = _run_folders(spark, "hourly_totals")
    live.hourly_success_totals(spark, broker_stream(spark, data_dir), target, checkpoint, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, target)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals whose buckets never close: late records update their own hour.

    The hour is the request stamp's, never the arrival time, and no
    watermark applies to it, so no late record is dropped.
    """
    target, checkpoint = _run_folders(spark, "late_hourly_totals")
    live.hourly_success_totals(spark, broker_stream(spark, data_dir), target, checkpoint, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, target)


def stream_watermarked_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals with bounded state: hours close two hours after their end."""
    target, checkpoint = _run_folders(spark, "watermarked_hourly_totals")
    live.watermarked_hourly_totals(spark, broker_stream(spark, data_dir), target, checkpoint, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, target)


def stream_province_hour_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _run_folders(spark, "province_hour_failures")
    live.province_hour_failures(spark, broker_stream(spark, data_dir),
                                inputs.dimension(spark, data_dir), target, checkpoint, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, target)


def stream_province_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    target, checkpoint = _run_folders(spark, "province_success_rate")
    live.province_success_rate(spark, broker_stream(spark, data_dir),
                               inputs.dimension(spark, data_dir), target, checkpoint, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, target)


def stream_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily overview; a second running query keeps the minute counts."""
    root = new_run_dir(spark, "daily_overview")
    stream = broker_stream(spark, data_dir)
    live.daily_overview(spark, stream, f"{root}/days", f"{root}/checkpoint-days", trigger=AVAILABLE_NOW)
    live.minute_order_count(spark, broker_stream(spark, data_dir), f"{root}/minutes",
                            f"{root}/checkpoint-minutes", trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, f"{root}/days")


# Live jobs keeping stored tables current ------------------------------------------------

def live_hourly_success_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stored hourly table current by upserting changed hours."""
    target, checkpoint = _run_folders(spark, "live_hour_money")
    seed = snapshots.with_types(read_table(spark, data_dir, inputs.HOUR_MONEY_STORE),
                                live.HOUR_MONEY_TYPES)
    live.hourly_success_totals(spark, broker_stream(spark, data_dir), target, checkpoint,
                               seed=seed, as_store=True, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, target)


def live_province_hour_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stored failures-per-hour-and-province table current by upsert.

    Records it cannot use, such as those with an unknown province code, are
    kept in a rejects table beside it.
    """
    root = new_run_dir(spark, "live_fail_hour")
    dimension = inputs.dimension(spark, data_dir)
    seed = snapshots.with_types(read_table(spark, data_dir, inputs.FAIL_HOUR_STORE),
                                live.FAIL_HOUR_TYPES)
    live.keep_rejects(spark, broker_stream(spark, data_dir), "province_hour_failures",
                      f"{root}/rejects", f"{root}/checkpoint-rejects", dimension, trigger=AVAILABLE_NOW)
    live.province_hour_failures(spark, broker_stream(spark, data_dir), dimension, f"{root}/table",
                                f"{root}/checkpoint", seed=seed, as_store=True, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, f"{root}/table")


def channel_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the stretches in which a sales channel's top-ups keep failing current."""
    root = new_run_dir(spark, "channel_outages")
    tables = OutageTables.below(root)
    keep_outages(spark, broker_stream(spark, data_dir), tables, f"{root}/checkpoint", AVAILABLE_NOW)
    return snapshots.read_current(spark, tables.table)


def live_top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the top-ten table each batch; ends equal to the batch top ten."""
    target, checkpoint = _run_folders(spark, "live_top_provinces")
    live.top_provinces(spark, broker_stream(spark, data_dir),
                       inputs.dimension(spark, data_dir), target, checkpoint, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, target)


def stream_top_active_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legacy ranking of the provinces active in each batch, upserted into
    the stored top-province table."""
    target, checkpoint = _run_folders(spark, "top_active_provinces")
    seed = snapshots.with_types(read_table(spark, data_dir, inputs.PROVINCE_RATE_STORE),
                                live.PROVINCE_RATE_TYPES)
    live.top_active_provinces(spark, broker_stream(spark, data_dir),
                              inputs.dimension(spark, data_dir), target, checkpoint, seed=seed, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, target)


def _fan_out_tables(spark: SparkSession, data_dir: str, root: str,
                    reports: bool) -> live.FanOutTables:
    tables = live.FanOutTables(
        counters=f"{root}/counters", minute_totals=f"{root}/minute_totals",
        rejects=f"{root}/rejects", ledger=f"{root}/ledger")
    snapshots.create_table(snapshots.with_types(
        read_table(spark, data_dir, inputs.COUNTER_STORE).select(
            "hash_key", "field", "value"), live.COUNTER_TYPES), tables.counters)
    current = offsets.offset_ledger_current(read_table(spark, data_dir, inputs.COMMITS))
    snapshots.create_table(current.select(*ledger.LEDGER_KEY, "next_offset"), tables.ledger)
    if reports:
        tables.hour_money = f"{root}/hour_money"
        tables.fail_hour = f"{root}/fail_hour"
        tables.province_totals = f"{root}/province_totals"
        tables.top_provinces = f"{root}/top_provinces"
        snapshots.create_table(snapshots.with_types(
            read_table(spark, data_dir, inputs.HOUR_MONEY_STORE), live.HOUR_MONEY_TYPES),
            f"{tables.hour_money}/table")
        snapshots.create_table(snapshots.with_types(
            read_table(spark, data_dir, inputs.FAIL_HOUR_STORE), live.FAIL_HOUR_TYPES),
            f"{tables.fail_hour}/table")
    return tables


def live_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-day counter hashes current with absolute totals.

    Rejected records go to a rejects table, and the consumer position is
    saved after the hashes are written.
    """
    root = new_run_dir(spark, "live_daily_overview")
    tables = _fan_out_tables(spark, data_dir, root, reports=False)
    live.fan_out(spark, broker_stream(spark, data_dir), tables, f"{root}/checkpoint",
                 MONITOR_GROUP, trigger=AVAILABLE_NOW)
    return snapshots.read_current(spark, tables.counters)


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """One subscription keeps the hashes, three report tables and the ledger current.

    Returns the row count of every table the run keeps.
    """
    root = new_run_dir(spark, "fan_out")
    tables = _fan_out_tables(spark, data_dir, root, reports=True)
    live.fan_out(spark, broker_stream(spark, data_dir), tables, f"{root}/checkpoint",
                 MONITOR_GROUP, inputs.dimension(spark, data_dir), trigger=AVAILABLE_NOW)
    kept = {"counters": tables.counters, "ledger": tables.ledger,
            "hour_money": f"{tables.hour_money}/table",
            "fail_hour": f"{tables.fail_hour}/table", "top_provinces": tables.top_provinces}
    parts = [snapshots.read_current(spark, path).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table"), "rows") for name, path in kept.items()]
    parts.append(spark.read.parquet(tables.rejects).agg(F.count(F.lit(1)).alias("rows"))
                 .select(F.lit("rejects").alias("table"), "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _live_sql() -> dict[str, str]:
    from topupwatch.functions.stamps import START_STAMP_VALID_SQL
    from topupwatch.operators.reports import PROVINCE_HOUR_FAILURES_SQL, TOP_PROVINCES_SQL
    from topupwatch.plans.publish import SINK_DAILY_COUNTERS_SQL
    from topupwatch.sources.messages import PARSE_LOG_JSON_SQL
    return {
        "live_top_provinces": f"""SELECT province, success_rate, orders AS cnt
FROM ({TOP_PROVINCES_SQL})""",
        "live_province_hour_failures": f"""WITH r AS ({PROVINCE_HOUR_FAILURES_SQL})
SELECT hour, province, cnt::BIGINT AS cnt FROM fail_hour_store s
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.hour = s.hour AND r.province = s.province)
UNION ALL SELECT hour, province, failures AS cnt FROM r""",
        "live_daily_overview": f"""WITH s AS ({SINK_DAILY_COUNTERS_SQL})
SELECT hash_key, field, value FROM counter_store c
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.hash_key = c.hash_key AND s.field = c.field)
UNION ALL SELECT hash_key, field, value FROM s""",
        "ingest_messages": f"""WITH p AS ({PARSE_LOG_JSON_SQL})
SELECT p.topic, p."partition", p."offset", m.timestamp, p.corrupt,
  CASE WHEN {START_STAMP_VALID_SQL} THEN substr(requestId, 1, 8) END AS day,
  serviceName, interFacRst, bussinessRst, provinceCode, requestId, receiveNotifyTime,
  chargefee, shouldfee, prodCnt, channelCode, clientIp, endReqTime, orderId, viceName,
  startReqTime, sysId
FROM p JOIN (SELECT DISTINCT topic, "partition", "offset", timestamp FROM topup_messages) m
  ON p.topic = m.topic AND p."partition" = m."partition" AND p."offset" = m."offset\"""",
        "source_log_stream": """SELECT DISTINCT topic, "partition", "offset", timestamp, key, value
FROM topup_messages""",
    }


_SQL = _live_sql()

# DuckDB statements of the final tables of the live jobs.
LIVE_TOP_PROVINCES_SQL = _SQL["live_top_provinces"]
LIVE_PROVINCE_HOUR_FAILURES_SQL = _SQL["live_province_hour_failures"]
LIVE_DAILY_OVERVIEW_SQL = _SQL["live_daily_overview"]
INGEST_MESSAGES_SQL = _SQL["ingest_messages"]
SOURCE_LOG_STREAM_SQL = _SQL["source_log_stream"]


def stream_ingested_reports(spark: SparkSession, data_dir: str,
                            root: str | None = None) -> DataFrame:
    """Decode once, report many times, as streams.

    The ingest job lands each broker record once (copy removal happens
    only there); the hourly totals, the province-hour failures and the
    daily overview then stream from the landed table, each with its own
    checkpoint and only its aggregate state.  Returns the row count of each
    report table.
    """
    root = root or new_run_dir(spark, "ingested_reports")
    ingest_messages(spark, data_dir, f"{root}/landed", f"{root}/checkpoint-ingest")
    dimension = inputs.dimension(spark, data_dir)
    live.hourly_success_totals(spark, landed_stream(spark, f"{root}/landed"),
                               f"{root}/hourly", f"{root}/checkpoint-hourly", trigger=AVAILABLE_NOW)
    live.province_hour_failures(spark, landed_stream(spark, f"{root}/landed"), dimension,
                                f"{root}/failures", f"{root}/checkpoint-failures", trigger=AVAILABLE_NOW)
    live.daily_overview(spark, landed_stream(spark, f"{root}/landed"), f"{root}/days",
                        f"{root}/checkpoint-days", trigger=AVAILABLE_NOW)
    parts = [snapshots.read_current(spark, f"{root}/{name}")
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
             for name in ("hourly", "failures", "days")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

"""Batch jobs that publish reports into tables through the replay-safe sinks.

Each job stages its tables below the shared checkpoint folder (a fresh run
folder per call) unless a target folder is given, and returns the final
table as Spark reads it back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupwatch.operators import audit, overview, rejects, reports, statements
from topupwatch.plans import inputs
from topupwatch.session import new_run_dir
from topupwatch.sinks import counters, ledger, snapshots
from topupwatch.sources import offsets
from topupwatch.sources.tables import read_table

MONITOR_GROUP = "topup-monitor"


HOUR_MONEY_TYPES = {"hour": "string", "cnt": "bigint", "money": "double"}
PROVINCE_RATE_TYPES = {"province": "string", "success_rate": "string", "cnt": "bigint"}


def hourly_rows_for_store(decoded: DataFrame) -> DataFrame:
    """``hourly_success_totals`` in the stored table's layout."""
    totals = reports.hourly_success_totals(decoded)
    return totals.select("hour", F.col("orders").alias("cnt"), F.col("amount").alias("money"))


def sink_upsert(spark: SparkSession, data_dir: str, target: str | None = None,
                times: int = 2) -> DataFrame:
    """Merge hourly success totals into the stored hourly table by hour.

    The merge is applied ``times`` times over the same input to show that a
    replayed write leaves the table unchanged.
    """
    target = target or new_run_dir(spark, "hour_money")
    store = read_table(spark, data_dir, inputs.HOUR_MONEY_STORE)
    snapshots.create_table(snapshots.with_types(store, HOUR_MONEY_TYPES), target)
    changes = snapshots.with_types(hourly_rows_for_store(inputs.decoded(spark, data_dir)),
                                   HOUR_MONEY_TYPES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for version in range(1, times + 1):
            snapshots.upsert_version(spark, target, changes, ["hour"], version)
    finally:
        changes.unpersist()
    return snapshots.read_current(spark, target)


def upsert_top_provinces(spark: SparkSession, data_dir: str,
                         target: str | None = None) -> DataFrame:
    """Upsert the current top ten into the stored top-province table.

    Former entries are kept (the compatible behaviour), so the table can
    hold more than ten rows and stale names.
    """
    target = target or new_run_dir(spark, "province_rate")
    store = read_table(spark, data_dir, inputs.PROVINCE_RATE_STORE)
    snapshots.create_table(snapshots.with_types(store, PROVINCE_RATE_TYPES), target)
    top = reports.top_provinces(inputs.decoded(spark, data_dir),
                                inputs.dimension(spark, data_dir))
    changes = top.select("province", "success_rate", F.col("orders").alias("cnt"))
    snapshots.upsert_version(spark, target, changes, ["province"], 1)
    return snapshots.read_current(spark, target)


def request_hour_rows(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """``request_hour_totals`` in the province-hour request table's layout."""
    totals = reports.request_hour_totals(lines, dimension)
    return totals.select("province", "hour", F.col("orders").alias("recharge_cnt"),
                         F.col("amount").alias("money"))


def sink_append(spark: SparkSession, data_dir: str, target: str | None = None,
                runs: int = 2) -> DataFrame:
    """Append the province-hour request report ``runs`` times (a rerun duplicates)."""
    target = target or new_run_dir(spark, "province_hour_requests")
    rows = request_hour_rows(inputs.lines(spark, data_dir), inputs.dimension(spark, data_dir))
    for _ in range(runs):
        snapshots.append(rows, target)
    return spark.read.parquet(target)


def archive_request_reports(spark: SparkSession, data_dir: str,
                            target: str | None = None) -> DataFrame:
    """Read the archived log files once and append the three request reports.

    One pass decodes the lines and aggregates them per (province code,
    minute); only that small aggregate is kept (memory and disk) while the
    failure, per-minute and per-hour reports are derived from it and
    appended.  Returns the row count of each appended table.
    """
    target = target or new_run_dir(spark, "archive_requests")
    code_minutes = reports.request_code_minutes(inputs.lines(spark, data_dir)).persist(
        StorageLevel.MEMORY_AND_DISK)
    dimension = inputs.dimension(spark, data_dir)
    try:
        failure, minute, hour = reports.request_reports_from_minutes(code_minutes, dimension)
        tables = {
            "fail_recharge_req": failure.select(
                "province", F.col("failures").alias("fail_cnt"),
                F.col("failure_rate").alias("fail_rate")),
            "province_req_minute": minute.select(
                "province", "minute", F.col("orders").alias("recharge_cnt"),
                F.col("amount").alias("money")),
            "province_req_hour": hour.select(
                "province", "hour", F.col("orders").alias("recharge_cnt"),
                F.col("amount").alias("money")),
        }
        for name, df in tables.items():
            snapshots.append(df, f"{target}/{name}")
    finally:
        code_minutes.unpersist()
    counts = [spark.read.parquet(f"{target}/{name}")
              .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name in tables]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def sink_daily_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily overview as absolute counter-hash rows ``(hash_key, field, value)``."""
    records = overview.overview_records(inputs.decoded(spark, data_dir))
    return counters.counter_rows(overview.minute_overview(records))


def sink_offset_ledger(spark: SparkSession, data_dir: str, group_id: str = MONITOR_GROUP,
                       target: str | None = None) -> DataFrame:
    """The ledger after ``group_id`` published the hourly totals of every broker record.

    The report is written first; the positions follow only once it is.
    Positions of other groups, and partitions the run did not touch, keep
    their latest saved commit.
    """
    target = target or new_run_dir(spark, "offset_ledger")
    snapshots.append(reports.hourly_success_totals(inputs.decoded(spark, data_dir)), f"{target}/hourly_totals")
    current = offsets.offset_ledger_current(read_table(spark, data_dir, inputs.COMMITS))
    base = current.select(*ledger.LEDGER_KEY, "next_offset")
    processed = ledger.next_positions(inputs.messages(spark, data_dir), group_id)
    snapshots.create_table(base, f"{target}/ledger")
    snapshots.upsert_version(spark, f"{target}/ledger", processed, ledger.LEDGER_KEY, 1)
    return snapshots.read_current(spark, f"{target}/ledger")


def quarantine_overview_rejects(spark: SparkSession, data_dir: str,
                                target: str | None = None,
                                on_bad_record: str = "reject") -> DataFrame:
    """Write the records the daily overview rejects to a rejects table.

    ``on_bad_record='fail'`` raises on the first rejected record instead.
    """
    target = target or new_run_dir(spark, "overview_rejects")
    found = rejects.message_rejects(inputs.decoded(spark, data_dir), "daily_overview")
    if on_bad_record == "fail":
        found = rejects.fail_on_first(found, "daily_overview")
    snapshots.append(found, target)
    return spark.read.parquet(target)


def reject_bad_records(spark: SparkSession, data_dir: str,
                       target: str | None = None) -> DataFrame:
    """Write every report's rejected records, with reasons, to one table."""
    target = target or new_run_dir(spark, "rejects")
    found = rejects.all_rejects(inputs.decoded(spark, data_dir), inputs.lines(spark, data_dir),
                                inputs.dimension(spark, data_dir))
    snapshots.append(found, target)
    return spark.read.parquet(target)


def channel_statements(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Daily statement per sales channel, each order billed once.

    The orders sold are written below ``target``; those that cannot be billed stay
    there with ``billable`` false.
    """
    target = target or new_run_dir(spark, "sold_orders")
    snapshots.append(statements.sold_orders(inputs.decoded(spark, data_dir)), target)
    return statements.channel_statements(spark.read.parquet(target))


def audit_stored_reports(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every stored figure that the log does not bear out, and every one that is missing.

    The log's totals per province code and minute are written below ``target``
    first, so the three reports share one pass over the log.
    """
    target = target or new_run_dir(spark, "audit_totals")
    snapshots.append(audit.code_minute_totals(inputs.decoded(spark, data_dir)), target)
    figures = audit.recomputed_figures(spark.read.parquet(target), inputs.dimension(spark, data_dir))
    stored = (read_table(spark, data_dir, name) for name in (inputs.FAIL_HOUR_STORE, inputs.HOUR_MONEY_STORE, inputs.COUNTER_STORE))
    return audit.faulty_figures(audit.stored_figures(*stored), figures)


def _publish_sql() -> dict[str, str]:
    from topupwatch.operators.overview import _overview_sql_parts
    from topupwatch.operators.reports import (
        HOURLY_SUCCESS_TOTALS_SQL, REQUEST_HOUR_TOTALS_SQL, TOP_PROVINCES_SQL,
    )
    from topupwatch.sources.offsets import OFFSET_LEDGER_CURRENT_SQL
    counters_sql = _overview_sql_parts() + """, d AS (
  SELECT day, count(*) AS orders, count_if(success) AS successes,
         coalesce(sum(fee), 0) AS amount, sum(latency_digits) AS latency
  FROM ov GROUP BY day
)
SELECT day AS hash_key, 'rechargeCount' AS field, orders::VARCHAR AS value FROM d
UNION ALL SELECT day, 'successRechargeCount', successes::VARCHAR FROM d WHERE successes > 0
UNION ALL SELECT day, 'rechargeMoney', CAST(amount AS DECIMAL(38,2))::VARCHAR FROM d
  WHERE successes > 0
UNION ALL SELECT day, 'rechargeTime', latency::VARCHAR FROM d
UNION ALL SELECT day, minute_of_day, count(*)::VARCHAR FROM ov GROUP BY day, minute_of_day"""
    return {
        "sink_upsert": f"""WITH h AS ({HOURLY_SUCCESS_TOTALS_SQL})
SELECT hour, cnt::BIGINT AS cnt, money FROM hour_money_store
WHERE hour NOT IN (SELECT hour FROM h)
UNION ALL SELECT hour, orders AS cnt, amount AS money FROM h""",
        "upsert_top_provinces": f"""WITH t AS ({TOP_PROVINCES_SQL})
SELECT province, success_rate, cnt::BIGINT AS cnt FROM province_rate_store
WHERE province NOT IN (SELECT province FROM t)
UNION ALL SELECT province, success_rate, orders AS cnt FROM t""",
        "sink_append": f"""WITH r AS ({REQUEST_HOUR_TOTALS_SQL})
SELECT province, hour, orders AS recharge_cnt, amount AS money FROM r
UNION ALL SELECT province, hour, orders, amount FROM r""",
        "sink_daily_counters": counters_sql,
        "sink_offset_ledger": f"""WITH cur AS ({OFFSET_LEDGER_CURRENT_SQL}),
p AS (SELECT 'topup-monitor' AS group_id, topic, "partition", max("offset") + 1 AS next_offset
      FROM topup_messages GROUP BY topic, "partition")
SELECT group_id, topic, "partition", next_offset FROM cur
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.group_id = cur.group_id AND p.topic = cur.topic
                  AND p."partition" = cur."partition")
UNION ALL SELECT group_id, topic, "partition", next_offset FROM p""",
    }


_SQL = _publish_sql()

# DuckDB statements of the published tables.
SINK_UPSERT_SQL = _SQL["sink_upsert"]
UPSERT_TOP_PROVINCES_SQL = _SQL["upsert_top_provinces"]
SINK_APPEND_SQL = _SQL["sink_append"]
SINK_DAILY_COUNTERS_SQL = _SQL["sink_daily_counters"]
SINK_OFFSET_LEDGER_SQL = _SQL["sink_offset_ledger"]

"""Comparing stored report tables with totals recomputed from the log.

After a crash or a restart, a stored figure can be lost, counted twice or
overwritten.  The log is decoded once into small totals per province code and
minute; every report is recomputed from these and held against its table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.functions.money import fee_amount
from topupwatch.functions.outcomes import is_success
from topupwatch.functions.stamps import key_minute, latency_digits, start_stamp_valid
from topupwatch.operators.filters import notify, notify_exact, notify_failed, notify_success
from topupwatch.operators.lookup import aggregate_by_province
from topupwatch.operators.overview import overview_record_valid
from topupwatch.operators.reports import HOURLY_SUCCESS_TOTALS_SQL, PROVINCE_HOUR_FAILURES_SQL
from topupwatch.sinks.counters import counter_rows
from topupwatch.sources.messages import RECORD_KEY, distinct_records

# Money stored as a double can be off in its last digits.
TOLERANCE = 0.005

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_FIGURE = ["report", "bucket", "item"]


def code_minute_totals(decoded: DataFrame) -> DataFrame:
    """The totals of all stored reports per (province code, minute), in one pass.

    ``failures`` feeds the failures report, ``successes_any`` and ``money`` the
    hourly one; the other columns are the daily overview's.
    """
    fee = fee_amount()
    counted = F.coalesce(notify_exact() & overview_record_valid(), F.lit(False))
    hourly = notify_success() & fee.isNotNull()
    rows = decoded.where(notify() & start_stamp_valid()).select(
        *RECORD_KEY, "timestamp", "provinceCode", key_minute().alias("minute"),
        notify_failed().cast("long").alias("failures"), hourly.cast("long").alias("successes_any"), F.when(hourly, fee).alias("money"),
        counted.cast("long").alias("orders"), (counted & is_success()).cast("long").alias("successes"),
        F.when(counted & is_success(), fee).alias("amount_exact"), F.when(counted, latency_digits()).alias("latency_digits"))
    measures = ["failures", "successes_any", "money", "orders", "successes", "amount_exact", "latency_digits"]
    return distinct_records(rows).groupBy("provinceCode", "minute").agg(*[F.sum(m).alias(m) for m in measures])


def recomputed_figures(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """``(report, bucket, item, recomputed)`` of every report, from ``code_minute_totals``."""
    totals = totals.withColumn("hour", F.substring("minute", 1, 10))
    failures = aggregate_by_province(totals.where("failures > 0"), ["hour"], {"failures": F.sum("failures")}, dimension).select(
        F.lit("failures").alias("report"), F.col("hour").alias("bucket"), F.col("province").alias("item"), F.col("failures").cast("double").alias("recomputed"))
    hours = totals.where("successes_any > 0").groupBy("hour").agg(F.sum("successes_any").alias("cnt"), F.sum("money").alias("money"))
    minutes = totals.where("orders > 0").groupBy(F.substring("minute", 1, 8).alias("day"), F.substring("minute", 9, 4).alias("minute_of_day")).agg(
        F.sum("orders").alias("orders"), F.sum("successes").alias("successes"),
        F.coalesce(F.sum("amount_exact"), F.lit(0).cast("decimal(28,2)")).alias("amount_exact"), F.sum("latency_digits").alias("latency_digits"))
    return failures.unionByName(_hourly(hours, "recomputed")).unionByName(_daily(counter_rows(minutes), "recomputed"))


def _hourly(hours: DataFrame, value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias(value)) for c in ("cnt", "money")])
    return hours.select(F.lit("hourly").alias("report"), F.col("hour").alias("bucket"), F.inline(pairs))


def _daily(hashes: DataFrame, value: str) -> DataFrame:
    number = F.when(F.col("value").rlike(_NUMBER), F.col("value").cast("double"))
    return hashes.select(F.lit("daily").alias("report"), F.col("hash_key").alias("bucket"), F.col("field").alias("item"), number.alias(value))


def stored_figures(fail_hour: DataFrame, hour_money: DataFrame, counters: DataFrame) -> DataFrame:
    """``(report, bucket, item, stored)`` of every stored row; text that is no number gives null."""
    failures = fail_hour.select(F.lit("failures").alias("report"), F.col("hour").alias("bucket"), F.col("province").alias("item"), F.col("cnt").cast("double").alias("stored"))
    return failures.unionByName(_hourly(hour_money, "stored")).unionByName(_daily(counters, "stored"))


def faulty_figures(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every figure that is missing, extra or different.

    Days before the first one recomputed for a report are left out: the log no
    longer holds them.  Stored rows that share a key are judged one by one.
    """
    first = recomputed.groupBy("report").agg(F.min(F.substring("bucket", 1, 8)).alias("_first"))
    kept = (stored.join(F.broadcast(first), "report", "left")        # one row per report
            .where(F.coalesce(F.substring("bucket", 1, 8) >= F.col("_first"), F.lit(True))).drop("_first"))
    both = kept.withColumn("_stored", F.lit(True)).join(recomputed.withColumn("_recomputed", F.lit(True)), _FIGURE, "full")
    same = F.coalesce(F.abs(F.col("stored") - F.col("recomputed")) <= TOLERANCE, F.lit(False))
    problem = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_recomputed").isNull(), "extra").when(~same, "different"))
    return both.select(*_FIGURE, problem.alias("problem"), "stored", "recomputed").where("problem is not null")


def _audit_sql() -> str:
    from topupwatch.operators.overview import _overview_sql_parts
    # The counter hashes repeat some of the names, so each report stands in its own subquery.
    daily = _overview_sql_parts() + """, d AS (
  SELECT day, count(*) AS orders, count_if(success) AS successes, coalesce(sum(fee), 0) AS amount, sum(latency_digits) AS latency
  FROM ov GROUP BY day
)
SELECT day AS bucket, unnest(['rechargeCount', 'rechargeTime']) AS item, unnest([orders::DOUBLE, latency::DOUBLE]) AS v FROM d
UNION ALL SELECT day, unnest(['successRechargeCount', 'rechargeMoney']), unnest([successes::DOUBLE, amount::DOUBLE]) FROM d WHERE successes > 0
UNION ALL SELECT day, minute_of_day, count(*)::DOUBLE FROM ov GROUP BY ALL"""
    return f"""WITH now AS (
  SELECT 'failures' AS report, hour AS bucket, province AS item, failures::DOUBLE AS v FROM ({PROVINCE_HOUR_FAILURES_SQL})
  UNION ALL SELECT 'hourly', hour, unnest(['cnt', 'money']), unnest([orders::DOUBLE, amount]) FROM ({HOURLY_SUCCESS_TOTALS_SQL})
  UNION ALL SELECT 'daily', * FROM ({daily})
),
kept AS (
  SELECT s.* FROM (
    SELECT 'failures' AS report, hour AS bucket, province AS item, cnt::DOUBLE AS v FROM fail_hour_store
    UNION ALL SELECT 'hourly', hour, unnest(['cnt', 'money']), unnest([cnt::DOUBLE, money]) FROM hour_money_store
    UNION ALL SELECT 'daily', hash_key, field, try_cast(value AS DOUBLE) FROM counter_store) s
  LEFT JOIN (SELECT report, min(substr(bucket, 1, 8)) AS day FROM now GROUP BY report) f ON f.report = s.report
  WHERE f.day IS NULL OR substr(s.bucket, 1, 8) >= f.day
)
SELECT report, bucket, item, 'missing' AS problem, NULL::DOUBLE AS stored, v AS recomputed FROM now n
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.report = n.report AND k.bucket = n.bucket AND k.item = n.item)
UNION ALL
SELECT k.report, k.bucket, k.item, CASE WHEN n.report IS NULL THEN 'extra' ELSE 'different' END, k.v, n.v
FROM kept k LEFT JOIN now n ON k.report = n.report AND k.bucket = n.bucket AND k.item = n.item
WHERE n.report IS NULL OR k.v IS NULL OR abs(k.v - n.v) > {TOLERANCE}"""


# DuckDB: each report as its own statement gives it, against its table.
AUDIT_STORED_REPORTS_SQL = _audit_sql()

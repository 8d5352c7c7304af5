"""Province, hourly and request reports.

Notification reports read broker records; request reports read archived log
lines.  Each report keeps only the records it can use (others are
quarantined by ``rejects``), narrows them, removes delivery copies and
aggregates.  Province names come from ``aggregate_by_province``, which joins
only per-code partial aggregates to the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.functions.money import fee_amount
from topupwatch.functions.outcomes import is_success
from topupwatch.functions.rates import format_rate
from topupwatch.functions.stamps import key_hour, key_minute, start_stamp_valid
from topupwatch.operators.filters import (
    notify, notify_failed, notify_success, request, request_success,
)
from topupwatch.operators.lookup import aggregate_by_province
from topupwatch.sources.messages import RECORD_KEY, distinct_records

TOP_N = 10


def failure_rows(decoded: DataFrame) -> DataFrame:
    """Distinct failed accepted notifications with a valid stamp."""
    rows = (decoded.where(notify_failed() & start_stamp_valid())
            .select(*RECORD_KEY, "timestamp", "provinceCode", key_hour().alias("hour")))
    return distinct_records(rows)


def province_hour_failures(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    """Failed accepted notifications per (hour, province name)."""
    counts = aggregate_by_province(failure_rows(decoded), ["hour"],
                                   {"failures": F.count(F.lit(1))}, dimension)
    return counts.select("hour", "province", F.col("failures").cast("long").alias("failures"))


def province_counts(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    """All-time accepted notifications and successes per province name."""
    rows = (decoded.where(notify() & F.col("bussinessRst").isNotNull())
            .select(*RECORD_KEY, "timestamp", "provinceCode",
                    is_success().cast("int").alias("success")))
    return aggregate_by_province(distinct_records(rows), [],
                                 {"orders": F.count(F.lit(1)), "successes": F.sum("success")},
                                 dimension)


def with_success_rate(counts: DataFrame) -> DataFrame:
    """Rate formatted from merged totals, never averaged over partials."""
    return counts.select("province", F.col("orders").cast("long").alias("orders"),
                         format_rate("successes", "orders").alias("success_rate"))


def province_success_rate(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    return with_success_rate(province_counts(decoded, dimension))


def rank_top(rates: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` busiest provinces; ties go to the smaller name (code point order)."""
    return rates.orderBy(F.desc("orders"), F.asc("province")).limit(n)


def top_provinces(decoded: DataFrame, dimension: DataFrame, n: int = TOP_N) -> DataFrame:
    return rank_top(province_success_rate(decoded, dimension), n)


def hourly_success_rows(decoded: DataFrame) -> DataFrame:
    """Distinct successful accepted notifications with a valid stamp and fee."""
    fee = fee_amount()
    rows = (decoded.where(notify_success() & start_stamp_valid() & fee.isNotNull())
            .select(*RECORD_KEY, "timestamp", key_hour().alias("hour"), fee.alias("fee")))
    return distinct_records(rows)


def hourly_totals(rows: DataFrame) -> DataFrame:
    """Count and exact fee sum per hour; no province lookup at all."""
    return rows.groupBy("hour").agg(F.count(F.lit(1)).alias("orders"),
                                    F.sum("fee").cast("double").alias("amount"))


def hourly_success_totals(decoded: DataFrame) -> DataFrame:
    return hourly_totals(hourly_success_rows(decoded))


# Request reports over archived lines.  Lines are unique per
# (file_name, line_no), and a repeated line is a second record, so there is
# no copy removal here.

def request_failure_rate(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Failed accepted requests and the failure rate per province name."""
    rows = (lines.where(request() & F.col("bussinessRst").isNotNull())
            .select("provinceCode", (~is_success()).cast("int").alias("failed")))
    totals = aggregate_by_province(rows, [], {"failures": F.sum("failed"),
                                              "lines": F.count(F.lit(1))}, dimension)
    return totals.select("province", F.col("failures").cast("long").alias("failures"),
                         format_rate("failures", "lines").alias("failure_rate"))


def request_success_rows(lines: DataFrame) -> DataFrame:
    fee = fee_amount()
    return (lines.where(request_success() & start_stamp_valid() & fee.isNotNull())
            .select("provinceCode", key_minute().alias("minute"), fee.alias("fee")))


def request_minute_totals(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Successful accepted requests: count and exact fees per (province, minute)."""
    totals = aggregate_by_province(request_success_rows(lines), ["minute"],
                                   {"orders": F.count(F.lit(1)), "amount": F.sum("fee")},
                                   dimension)
    return totals.select("province", "minute", F.col("orders").cast("long").alias("orders"),
                         F.col("amount").cast("double").alias("amount"))


def request_hour_totals(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """The lines of ``request_minute_totals`` per (province, hour)."""
    rows = request_success_rows(lines).withColumn("hour", F.substring("minute", 1, 10))
    totals = aggregate_by_province(rows, ["hour"],
                                   {"orders": F.count(F.lit(1)), "amount": F.sum("fee")},
                                   dimension)
    return totals.select("province", "hour", F.col("orders").cast("long").alias("orders"),
                         F.col("amount").cast("double").alias("amount"))


def request_code_minutes(lines: DataFrame) -> DataFrame:
    """One pass over accepted request lines, aggregated per (code, minute).

    ``lines_counted`` and ``failures`` cover every accepted request with a
    business code (the failure report); ``orders`` and ``amount`` cover the
    successful ones with a valid stamp and fee (the minute and hour
    reports), whose ``minute`` is set.  The result is small (codes x
    minutes) and feeds all three request reports.
    """
    fee = fee_amount()
    usable = request_success() & start_stamp_valid() & fee.isNotNull()
    rows = lines.where(request() & F.col("bussinessRst").isNotNull()).select(
        "provinceCode", F.when(usable, key_minute()).alias("minute"),
        (~is_success()).cast("int").alias("failed"), usable.cast("int").alias("ok"),
        F.when(usable, fee).alias("fee"))
    return rows.groupBy("provinceCode", "minute").agg(
        F.count(F.lit(1)).alias("lines_counted"), F.sum("failed").alias("failures"),
        F.sum("ok").alias("orders"), F.sum("fee").alias("amount"))


def request_reports_from_minutes(code_minutes: DataFrame, dimension: DataFrame):
    """The failure, per-minute and per-hour request reports from
    ``request_code_minutes`` (each sums the per-code partials by name)."""
    failure = aggregate_by_province(code_minutes, [], {
        "failures": F.sum("failures"), "lines": F.sum("lines_counted")}, dimension).select(
        "province", F.col("failures").cast("long").alias("failures"),
        format_rate("failures", "lines").alias("failure_rate"))
    usable = code_minutes.where(F.col("minute").isNotNull())
    minute = aggregate_by_province(usable, ["minute"], {
        "orders": F.sum("orders"), "amount": F.sum("amount")}, dimension).select(
        "province", "minute", F.col("orders").cast("long").alias("orders"),
        F.col("amount").cast("double").alias("amount"))
    hour = aggregate_by_province(usable.withColumn("hour", F.substring("minute", 1, 10)),
                                 ["hour"], {"orders": F.sum("orders"),
                                            "amount": F.sum("amount")}, dimension).select(
        "province", "hour", F.col("orders").cast("long").alias("orders"),
        F.col("amount").cast("double").alias("amount"))
    return failure, minute, hour


def _report_sql():
    from topupwatch.functions.money import FEE_AMOUNT_SQL
    from topupwatch.functions.outcomes import NOTIFY_SQL, REQUEST_SQL
    from topupwatch.functions.payload import DECODED_LINES_SQL, DECODED_RECORDS_SQL
    from topupwatch.functions.rates import format_rate_sql
    from topupwatch.functions.stamps import START_STAMP_VALID_SQL
    from topupwatch.sources.province import PROVINCE_DIMENSION_SQL

    recs = f"WITH {DECODED_RECORDS_SQL},\n{PROVINCE_DIMENSION_SQL}\n"
    lns = f"WITH {DECODED_LINES_SQL},\n{PROVINCE_DIMENSION_SQL}\n"
    rate = format_rate_sql("count_if(f.bussinessRst = '0000')", "count(*)")
    success_rate = f"""SELECT d.province, count(*)::BIGINT AS orders, {rate} AS success_rate
FROM fields f JOIN dim d ON f.provinceCode = d.code
WHERE {NOTIFY_SQL} AND f.bussinessRst IS NOT NULL
GROUP BY d.province"""
    req_success = f"""FROM lfields f JOIN dim d ON f.provinceCode = d.code
WHERE {REQUEST_SQL} AND f.bussinessRst = '0000' AND {START_STAMP_VALID_SQL}
  AND {FEE_AMOUNT_SQL} IS NOT NULL"""
    fail_rate = format_rate_sql("count_if(f.bussinessRst <> '0000')", "count(*)")
    return {
        "province_hour_failures": recs + f"""SELECT substr(f.requestId, 1, 10) AS hour, d.province,
  count(*)::BIGINT AS failures
FROM fields f JOIN dim d ON f.provinceCode = d.code
WHERE {NOTIFY_SQL} AND f.bussinessRst <> '0000' AND {START_STAMP_VALID_SQL}
GROUP BY 1, 2""",
        "province_success_rate": recs + success_rate,
        "top_provinces": recs + success_rate + "\nORDER BY orders DESC, province ASC LIMIT 10",
        "hourly_success_totals": f"""WITH {DECODED_RECORDS_SQL}
SELECT substr(requestId, 1, 10) AS hour, count(*)::BIGINT AS orders,
  sum({FEE_AMOUNT_SQL})::DOUBLE AS amount
FROM fields
WHERE {NOTIFY_SQL} AND bussinessRst = '0000' AND {START_STAMP_VALID_SQL}
  AND {FEE_AMOUNT_SQL} IS NOT NULL
GROUP BY 1""",
        "request_failure_rate": lns + f"""SELECT d.province,
  count_if(f.bussinessRst <> '0000')::BIGINT AS failures, {fail_rate} AS failure_rate
FROM lfields f JOIN dim d ON f.provinceCode = d.code
WHERE {REQUEST_SQL} AND f.bussinessRst IS NOT NULL
GROUP BY d.province""",
        "request_minute_totals": lns + f"""SELECT d.province, substr(f.requestId, 1, 12) AS minute,
  count(*)::BIGINT AS orders, sum({FEE_AMOUNT_SQL})::DOUBLE AS amount
{req_success}
GROUP BY 1, 2""",
        "request_hour_totals": lns + f"""SELECT d.province, substr(f.requestId, 1, 10) AS hour,
  count(*)::BIGINT AS orders, sum({FEE_AMOUNT_SQL})::DOUBLE AS amount
{req_success}
GROUP BY 1, 2""",
    }


_SQL = _report_sql()

# DuckDB statements of the reports.
PROVINCE_HOUR_FAILURES_SQL = _SQL["province_hour_failures"]
PROVINCE_SUCCESS_RATE_SQL = _SQL["province_success_rate"]
TOP_PROVINCES_SQL = _SQL["top_provinces"]
HOURLY_SUCCESS_TOTALS_SQL = _SQL["hourly_success_totals"]
REQUEST_FAILURE_RATE_SQL = _SQL["request_failure_rate"]
REQUEST_MINUTE_TOTALS_SQL = _SQL["request_minute_totals"]
REQUEST_HOUR_TOTALS_SQL = _SQL["request_hour_totals"]

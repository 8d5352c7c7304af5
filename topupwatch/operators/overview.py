"""The network-wide daily overview.

It reads accepted notifications whose service name matches exactly.  A
record counts in every overview figure or in none: it must carry a valid
start and end stamp, a business result code and, when it succeeded, a valid
fee.  Everything else is quarantined (see ``rejects``), never half-counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupwatch.functions.money import fee_amount
from topupwatch.functions.outcomes import is_success
from topupwatch.functions.stamps import (
    end_stamp_valid, key_day, key_minute_of_day, latency_digits, latency_ms,
    start_stamp_valid,
)
from topupwatch.operators.filters import notify_exact
from topupwatch.sources.messages import RECORD_KEY, distinct_records


def overview_record_valid() -> Column:
    """For rows of ``notify_exact``: usable by the overview."""
    has_code = F.col("bussinessRst").isNotNull()
    fee_ok = ~is_success() | fee_amount().isNotNull()
    return start_stamp_valid() & end_stamp_valid() & has_code & F.coalesce(fee_ok, F.lit(False))


def overview_records(decoded: DataFrame, *columns: str) -> DataFrame:
    """Distinct overview records, narrowed to ``columns`` (all by default)
    before copies are removed, so only those are shuffled."""
    success = is_success()
    narrow = (decoded.where(notify_exact() & overview_record_valid())
              .select(*RECORD_KEY, "timestamp",
                      key_day().alias("day"),
                      key_minute_of_day().alias("minute_of_day"),
                      success.cast("int").alias("success"),
                      F.when(success, fee_amount()).alias("fee"),
                      latency_ms().alias("latency_ms"),
                      latency_digits().alias("latency_digits")))
    return distinct_records(narrow.select(*RECORD_KEY, "timestamp", *columns) if columns else narrow)


def _overview_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("orders"),
        F.sum("success").cast("long").alias("successes"),
        F.coalesce(F.sum("fee"), F.lit(0).cast("decimal(28,2)")).alias("amount_exact"),
        F.sum("latency_ms").alias("latency_ms"),
        F.sum("latency_digits").alias("latency_digits"),
    ]


def minute_overview(records: DataFrame) -> DataFrame:
    """All overview figures per (day, minute_of_day), amounts exact."""
    return records.groupBy("day", "minute_of_day").agg(*_overview_aggs())


def daily_overview_exact(records: DataFrame) -> DataFrame:
    """All overview figures per day, amount as an exact decimal."""
    return records.groupBy("day").agg(*_overview_aggs())


def roll_up_days(minutes: DataFrame) -> DataFrame:
    """Per-day figures from per-minute figures (all of them are additive)."""
    return minutes.groupBy("day").agg(
        F.sum("orders").alias("orders"), F.sum("successes").alias("successes"),
        F.sum("amount_exact").alias("amount_exact"),
        F.sum("latency_ms").alias("latency_ms"),
        F.sum("latency_digits").alias("latency_digits"))


def publish_overview(exact: DataFrame) -> DataFrame:
    """Published schema: amounts summed exactly, shown as double."""
    return exact.select("day", "orders", "successes",
                        F.col("amount_exact").cast("double").alias("amount"),
                        "latency_ms", "latency_digits")


def daily_overview(decoded: DataFrame) -> DataFrame:
    return publish_overview(daily_overview_exact(overview_records(decoded)))


def daily_order_count(decoded: DataFrame) -> DataFrame:
    return overview_records(decoded, "day").groupBy("day").agg(F.count(F.lit(1)).alias("orders"))


def daily_success_count(decoded: DataFrame) -> DataFrame:
    return (overview_records(decoded, "day", "success").groupBy("day")
            .agg(F.sum("success").cast("long").alias("successes")))


def daily_success_amount(decoded: DataFrame) -> DataFrame:
    amount = F.coalesce(F.sum("fee"), F.lit(0).cast("decimal(28,2)")).cast("double")
    return overview_records(decoded, "day", "fee").groupBy("day").agg(amount.alias("amount"))


def daily_total_latency(decoded: DataFrame) -> DataFrame:
    return (overview_records(decoded, "day", "latency_ms", "latency_digits").groupBy("day")
            .agg(F.sum("latency_ms").alias("latency_ms"),
                 F.sum("latency_digits").alias("latency_digits")))


def minute_order_count(decoded: DataFrame) -> DataFrame:
    return (overview_records(decoded, "day", "minute_of_day").groupBy("day", "minute_of_day")
            .agg(F.count(F.lit(1)).alias("orders")))


# Rank accuracy of the latency percentiles: the returned value's rank is off
# by at most (records of the day) / LATENCY_ACCURACY.
LATENCY_ACCURACY = 10_000


def daily_latency_profile(decoded: DataFrame, accuracy: int = LATENCY_ACCURACY) -> DataFrame:
    """Per day: overview records, how many end before they start (clock
    skew), and the median, 95th percentile and maximum true latency.

    The percentiles come from a mergeable quantile sketch, so each day's
    memory stays bounded however many records it holds, and partial sketches
    combine before the shuffle.
    """
    records = overview_records(decoded, "day", "latency_ms")
    pct = F.percentile_approx("latency_ms", [0.5, 0.95], accuracy)
    return (records.groupBy("day")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(F.col("latency_ms") < 0).alias("negative_latency"),
                 pct.alias("_pct"), F.max("latency_ms").alias("max_latency_ms"))
            .select("day", "orders", "negative_latency",
                    F.col("_pct")[0].alias("p50_latency_ms"),
                    F.col("_pct")[1].alias("p95_latency_ms"), "max_latency_ms"))


def _overview_sql_parts():
    from topupwatch.functions.money import FEE_AMOUNT_SQL
    from topupwatch.functions.outcomes import NOTIFY_EXACT_SQL
    from topupwatch.functions.payload import DECODED_RECORDS_SQL
    from topupwatch.functions.stamps import (
        END_STAMP_VALID_SQL, LATENCY_DIGITS_SQL, LATENCY_MS_SQL, START_STAMP_VALID_SQL,
    )
    return f"""WITH {DECODED_RECORDS_SQL},
ov AS (
  SELECT substr(requestId, 1, 8) AS day, substr(requestId, 9, 4) AS minute_of_day,
         bussinessRst = '0000' AS success,
         CASE WHEN bussinessRst = '0000' THEN {FEE_AMOUNT_SQL} END AS fee,
         {LATENCY_MS_SQL} AS latency_ms,
         {LATENCY_DIGITS_SQL} AS latency_digits
  FROM fields
  WHERE {NOTIFY_EXACT_SQL} AND {START_STAMP_VALID_SQL} AND {END_STAMP_VALID_SQL}
    AND bussinessRst IS NOT NULL
    AND (bussinessRst <> '0000' OR {FEE_AMOUNT_SQL} IS NOT NULL)
)
"""


_OV = _overview_sql_parts()

# DuckDB statements of the overview reports.
DAILY_OVERVIEW_SQL = _OV + """SELECT day, count(*)::BIGINT AS orders,
  count_if(success)::BIGINT AS successes, coalesce(sum(fee), 0)::DOUBLE AS amount,
  sum(latency_ms)::BIGINT AS latency_ms, sum(latency_digits)::BIGINT AS latency_digits
FROM ov GROUP BY day"""
DAILY_ORDER_COUNT_SQL = _OV + "SELECT day, count(*)::BIGINT AS orders FROM ov GROUP BY day"
DAILY_SUCCESS_COUNT_SQL = _OV + (
    "SELECT day, count_if(success)::BIGINT AS successes FROM ov GROUP BY day")
DAILY_SUCCESS_AMOUNT_SQL = _OV + (
    "SELECT day, coalesce(sum(fee), 0)::DOUBLE AS amount FROM ov GROUP BY day")
DAILY_TOTAL_LATENCY_SQL = _OV + """SELECT day, sum(latency_ms)::BIGINT AS latency_ms,
  sum(latency_digits)::BIGINT AS latency_digits FROM ov GROUP BY day"""
MINUTE_ORDER_COUNT_SQL = _OV + """SELECT day, minute_of_day, count(*)::BIGINT AS orders
FROM ov GROUP BY day, minute_of_day"""

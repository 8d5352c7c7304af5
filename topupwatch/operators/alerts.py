"""Alerts: hours in which a province fares much worse than it usually does.

Records are counted per province and hour first.  Only these counts are then
compared over time, on a scale of whole hours that has no gaps, so an hour
without records stands between its neighbours like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topupwatch.functions.outcomes import NOTIFY_SQL, is_success
from topupwatch.functions.payload import DECODED_RECORDS_SQL
from topupwatch.functions.stamps import START_STAMP_VALID_SQL, key_hour, start_stamp_valid
from topupwatch.operators.filters import notify
from topupwatch.operators.lookup import aggregate_by_province
from topupwatch.sources.messages import RECORD_KEY, distinct_records
from topupwatch.sources.province import PROVINCE_DIMENSION_SQL

BASELINE_HOURS = 24
SPIKE = 2


def hour_number(hour: str | Column = "hour") -> Column:
    """Hours since 1970 of a ``yyyyMMddHH`` key, the same in every session time zone."""
    key = F.col(hour) if isinstance(hour, str) else hour
    return F.unix_date(F.to_date(F.substring(key, 1, 8), "yyyyMMdd")) * 24 + F.substring(key, 9, 2).cast("int")


def province_hours(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    """Accepted notifications and failures per (province name, hour)."""
    rows = (decoded.where(notify() & F.col("bussinessRst").isNotNull() & start_stamp_valid())
            .select(*RECORD_KEY, "timestamp", "provinceCode", key_hour().alias("hour"),
                    (~is_success()).cast("long").alias("failed")))
    return aggregate_by_province(distinct_records(rows), ["hour"],
                                 {"orders": F.count(F.lit(1)), "failures": F.sum("failed")}, dimension)


def failure_spikes(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    """Hours in which a province's failure rate is more than double that of the 24 hours before.

    An hour without any record in those 24 is no alert.  Rates are compared as
    whole numbers, so an exactly doubled one is no alert either.
    """
    before = Window.partitionBy("province").orderBy(hour_number()).rangeBetween(-BASELINE_HOURS, -1)
    hours = province_hours(decoded, dimension).select(
        "province", "hour", "orders", "failures",
        F.sum("orders").over(before).alias("baseline_orders"), F.sum("failures").over(before).alias("baseline_failures"))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    return hours.where(exact("failures") * exact("baseline_orders") > exact("baseline_failures") * exact("orders") * SPIKE)


def volume_drops(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    """Hours in which a province has less than half its usual number of top-ups.

    Usual is the mean of the same hour over the seven days before.  Each hour
    adds its number to those of the next seven days, so hours without any record
    are found as well, up to the latest hour that has one.
    """
    hours = province_hours(decoded, dimension).select("province", hour_number().alias("at"), "orders")
    days = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("day")
    compared = (hours.select("province", "at", "orders", days)
                .groupBy("province", (F.col("at") + 24 * F.col("day")).alias("at"))
                .agg(F.sum(F.when(F.col("day") == 0, F.col("orders")).otherwise(0)).alias("orders"),
                     F.sum(F.when(F.col("day") > 0, F.col("orders")).otherwise(0)).alias("week_orders")))
    latest = hours.agg(F.max("at")).scalar()
    hour = F.concat(F.date_format(F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int")), "yyyyMMdd"),
                    F.lpad(F.pmod("at", F.lit(24)).cast("string"), 2, "0"))
    return (compared.where((14 * F.col("orders") < F.col("week_orders")) & (F.col("at") <= latest))
            .select("province", hour.alias("hour"), "orders", "week_orders"))


# DuckDB: each hour looks up the 24 before it.
FAILURE_SPIKES_SQL = f"""WITH {DECODED_RECORDS_SQL},
{PROVINCE_DIMENSION_SQL},
h AS (
  SELECT d.province, substr(requestId, 1, 10) AS hour, strptime(substr(requestId, 1, 10), '%Y%m%d%H') AS at,
    count(*) AS orders, count_if(bussinessRst <> '0000') AS failures
  FROM fields f JOIN dim d ON f.provinceCode = d.code
  WHERE {NOTIFY_SQL} AND bussinessRst IS NOT NULL AND {START_STAMP_VALID_SQL}
  GROUP BY ALL
)
SELECT h.province, h.hour, h.orders, h.failures::BIGINT AS failures,
  sum(b.orders)::BIGINT AS baseline_orders, sum(b.failures)::BIGINT AS baseline_failures
FROM h JOIN h b ON b.province = h.province AND b.at < h.at AND b.at >= h.at - INTERVAL 24 HOUR
GROUP BY ALL
HAVING h.failures * sum(b.orders) > 2 * sum(b.failures) * h.orders"""

# DuckDB: every hour up to the latest, for each province, with its week looked up.
VOLUME_DROPS_SQL = f"""WITH {DECODED_RECORDS_SQL},
{PROVINCE_DIMENSION_SQL},
h AS (
  SELECT d.province, strptime(substr(requestId, 1, 10), '%Y%m%d%H') AS hour_at, count(*) AS orders
  FROM fields f JOIN dim d ON f.provinceCode = d.code
  WHERE {NOTIFY_SQL} AND bussinessRst IS NOT NULL AND {START_STAMP_VALID_SQL}
  GROUP BY ALL
),
hours AS (
  SELECT DISTINCT province, hour_at + to_days(day::INT) AS hour_at FROM h, range(8) r(day)
  WHERE hour_at + to_days(day::INT) <= (SELECT max(hour_at) FROM h)
)
SELECT x.province, strftime(x.hour_at, '%Y%m%d%H') AS hour, coalesce(max(h.orders), 0)::BIGINT AS orders, sum(w.orders)::BIGINT AS week_orders
FROM hours x LEFT JOIN h ON h.province = x.province AND h.hour_at = x.hour_at
JOIN h w ON w.province = x.province AND w.hour_at < x.hour_at AND w.hour_at >= x.hour_at - INTERVAL 7 DAY AND hour(w.hour_at) = hour(x.hour_at)
GROUP BY x.province, x.hour_at
HAVING 14 * coalesce(max(h.orders), 0) < sum(w.orders)"""

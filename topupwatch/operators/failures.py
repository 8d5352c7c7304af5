"""Where failures come from, and why top-ups fail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupwatch.functions.outcomes import NOTIFY_SQL, is_success
from topupwatch.functions.payload import DECODED_RECORDS_SQL, corrupt_sql
from topupwatch.functions.stamps import START_STAMP_VALID_SQL, key_day, start_stamp_valid
from topupwatch.operators.filters import notify, notify_failed
from topupwatch.operators.lookup import broadcast_if_small
from topupwatch.sources.messages import RECORD_KEY, decoded_messages, distinct_records
from topupwatch.sources.province import PROVINCE_DIMENSION_SQL

REASON_FIELDS = ("serviceName", "interFacRst", "bussinessRst", "requestId", "retMsg")
WORST = 10
_SOURCES = ["province", "channel", "system"]


def failure_reasons(messages: DataFrame) -> DataFrame:
    """Failures per result code and error message, with the first and last start stamp.

    Numbers in a message are masked, so an order number does not make a reason new.
    """
    message = F.regexp_replace(F.coalesce("retMsg", F.lit("")), "[0-9]+", "#")
    rows = (decoded_messages(messages, fields=REASON_FIELDS).where(notify_failed() & start_stamp_valid())
            .select(*RECORD_KEY, "timestamp", F.col("bussinessRst").alias("code"), message.alias("message"),
                    F.substring("requestId", 1, 17).alias("stamp")))
    return distinct_records(rows).groupBy("code", "message").agg(
        F.count(F.lit(1)).alias("failures"), F.min("stamp").alias("first_seen"), F.max("stamp").alias("last_seen"))


def failure_hotspots(decoded: DataFrame, dimension: DataFrame, worst: int = WORST) -> DataFrame:
    """The combinations of province, channel and system that failed most each day
    beyond the day's overall rate; null stands for any.

    Records are counted per code, channel and system first.  Only these counts
    are then summed for every combination.
    """
    rows = (decoded.where(notify() & start_stamp_valid() & F.col("bussinessRst").isNotNull())
            .select(*RECORD_KEY, "timestamp", key_day().alias("day"), "provinceCode", F.col("channelCode").alias("channel"),
                    F.col("sysId").alias("system"), (~is_success()).cast("long").alias("failed")))
    counts = distinct_records(rows).groupBy("day", "provinceCode", "channel", "system").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("failed").alias("failures"))
    names = broadcast_if_small(dimension.select(F.col("code").alias("provinceCode"), "province"))
    sums = [F.sum(c).cast("decimal(19,0)").alias(c) for c in ("orders", "failures")]
    every = (counts.join(names, "provinceCode", "left").withColumn("_day", F.col("day")).cube("_day", *_SOURCES)
             .agg(*sums, *[F.grouping(c).alias(f"any_{c}") for c in _SOURCES]).where("_day is not null"))
    whole = F.col("any_province") + F.col("any_channel") + F.col("any_system") == len(_SOURCES)
    day = Window.partitionBy("_day")
    excess = F.col("failures") * F.max(F.when(whole, F.col("orders"))).over(day) - F.col("orders") * F.max(F.when(whole, F.col("failures"))).over(day)
    # A value that a record lacks belongs to no combination that fixes it.
    fixed = [(F.col(f"any_{c}") == 1) | F.col(c).isNotNull() for c in _SOURCES]
    ranked = (every.withColumn("_excess", excess).where(~whole & fixed[0] & fixed[1] & fixed[2] & (F.col("_excess") > 0))
              .withColumn("place", F.rank().over(day.orderBy(F.desc("_excess")))))
    return ranked.where(F.col("place") <= worst).select(
        F.col("_day").alias("day"), *_SOURCES, F.col("orders").cast("long"), F.col("failures").cast("long"), F.col("place").cast("long"))


# DuckDB statements of the same.
FAILURE_REASONS_SQL = f"""WITH {DECODED_RECORDS_SQL},
said AS (
  SELECT DISTINCT topic, "partition", "offset", CASE WHEN NOT {corrupt_sql('value')} THEN json_extract_string(value, '$.retMsg') END AS retMsg
  FROM topup_messages
)
SELECT bussinessRst AS code, regexp_replace(coalesce(retMsg, ''), '[0-9]+', '#', 'g') AS message, count(*) AS failures,
  min(substr(requestId, 1, 17)) AS first_seen, max(substr(requestId, 1, 17)) AS last_seen
FROM fields JOIN said USING (topic, "partition", "offset")
WHERE {NOTIFY_SQL} AND bussinessRst <> '0000' AND {START_STAMP_VALID_SQL}
GROUP BY ALL"""

FAILURE_HOTSPOTS_SQL = f"""WITH {DECODED_RECORDS_SQL},
{PROVINCE_DIMENSION_SQL},
r AS (
  SELECT substr(requestId, 1, 8) AS day, d.province, channelCode AS channel, sysId AS system, (bussinessRst <> '0000')::INT AS failed
  FROM fields f LEFT JOIN dim d ON f.provinceCode = d.code
  WHERE {NOTIFY_SQL} AND bussinessRst IS NOT NULL AND {START_STAMP_VALID_SQL}
),
days AS (SELECT day, count(*) AS orders, sum(failed) AS failures FROM r GROUP BY day),
c AS (
  SELECT r.day, CASE WHEN m & 1 > 0 THEN province END AS province, CASE WHEN m & 2 > 0 THEN channel END AS channel,
    CASE WHEN m & 4 > 0 THEN system END AS system, count(*) AS orders, sum(failed) AS failures
  FROM r, range(1, 8) masks(m)
  WHERE (m & 1 = 0 OR province IS NOT NULL) AND (m & 2 = 0 OR channel IS NOT NULL) AND (m & 4 = 0 OR system IS NOT NULL)
  GROUP BY ALL
),
e AS (SELECT c.*, c.failures * d.orders - c.orders * d.failures AS excess FROM c JOIN days d ON c.day = d.day)
SELECT day, province, channel, system, orders::BIGINT, failures::BIGINT, place FROM (
  SELECT *, rank() OVER (PARTITION BY day ORDER BY excess DESC) AS place FROM e WHERE excess > 0) WHERE place <= {WORST}"""

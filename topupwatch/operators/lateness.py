"""What the hourly totals lose at each lateness limit.

A report with bounded state has to close its hours at some point.  This report
gives the price of every limit: the records that arrive later than it allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topupwatch.functions.money import FEE_AMOUNT_SQL, fee_amount
from topupwatch.functions.outcomes import NOTIFY_SQL
from topupwatch.functions.payload import DECODED_RECORDS_SQL
from topupwatch.functions.stamps import STAMP_FORMAT_SQL, START_STAMP_VALID_SQL, start_stamp_valid, start_time
from topupwatch.operators.filters import notify_success
from topupwatch.sources.messages import RECORD_KEY, distinct_records

_MICROS_PER_HOUR = 3_600_000_000


def late_arrival_loss(decoded: DataFrame) -> DataFrame:
    """Orders and fees per full hour of delay, and those of all longer delays.

    The delay runs from the start stamp to the broker's time; clocks that differ
    can make it negative.
    """
    fee = fee_amount()
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("_started")) / F.lit(_MICROS_PER_HOUR).cast("decimal(12,0)"))
    rows = (decoded.where(notify_success() & start_stamp_valid() & fee.isNotNull())
            .select(*RECORD_KEY, "timestamp", start_time().alias("_started"), fee.alias("fee")))
    delays = (distinct_records(rows).groupBy(delay.cast("long").alias("delay_hours"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("fee").alias("fees")))
    # One row per hour of delay is left here, so a single ordering is cheap.
    later = Window.orderBy(F.desc("delay_hours")).rowsBetween(Window.unboundedPreceding, -1)
    return delays.select("delay_hours", "orders", F.col("fees").cast("double").alias("amount"),
                         F.coalesce(F.sum("orders").over(later), F.lit(0)).alias("later_orders"),
                         F.coalesce(F.sum("fees").over(later).cast("double"), F.lit(0.0)).alias("later_amount"))


# DuckDB: the later ones are looked up for each delay.
LATE_ARRIVAL_LOSS_SQL = f"""WITH {DECODED_RECORDS_SQL},
arrived AS (SELECT DISTINCT topic, "partition", "offset", timestamp::TIMESTAMP AS arrived_at FROM topup_messages),
late AS (
  SELECT floor((epoch_us(arrived_at) - epoch_us(try_strptime(substr(requestId, 1, 17), {STAMP_FORMAT_SQL})))::DECIMAL(38,0) / 3600000000)::BIGINT AS delay_hours,
    {FEE_AMOUNT_SQL} AS fee
  FROM fields JOIN arrived USING (topic, "partition", "offset")
  WHERE {NOTIFY_SQL} AND bussinessRst = '0000' AND {START_STAMP_VALID_SQL} AND {FEE_AMOUNT_SQL} IS NOT NULL
),
d AS (SELECT delay_hours, count(*) AS orders, sum(fee) AS fees FROM late GROUP BY delay_hours)
SELECT delay_hours, orders, fees::DOUBLE AS amount,
  coalesce((SELECT sum(orders) FROM d l WHERE l.delay_hours > d.delay_hours), 0)::BIGINT AS later_orders,
  coalesce((SELECT sum(fees) FROM d l WHERE l.delay_hours > d.delay_hours), 0)::DOUBLE AS later_amount
FROM d"""

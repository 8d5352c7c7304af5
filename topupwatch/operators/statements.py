"""Daily statements per sales channel.

A gateway can send the result of one order several times, and a later result can
withdraw an earlier one.  So an order counts once, with its latest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.functions.money import FEE_AMOUNT_SQL, fee_amount, fee_amount_sql
from topupwatch.functions.outcomes import NOTIFY_SQL, is_success
from topupwatch.functions.payload import DECODED_RECORDS_SQL
from topupwatch.functions.stamps import START_STAMP_VALID_SQL, key_day
from topupwatch.operators.filters import notify
from topupwatch.sources.messages import RECORD_KEY

_BILLED = ["channelCode", "requestId", "chargefee", "shouldfee"]


def sold_orders(decoded: DataFrame) -> DataFrame:
    """The latest record of each order, if it is a success, with what a bill needs.

    ``billable`` is false if the channel, the start stamp or the fee is missing or
    invalid.  Delivery copies of a record are equally late, so they need no removal.
    """
    rows = decoded.where(notify() & F.col("orderId").isNotNull() & F.col("bussinessRst").isNotNull())
    latest = F.max(F.struct("timestamp", *RECORD_KEY, "bussinessRst", *_BILLED)).alias("last")
    orders = rows.groupBy("orderId").agg(latest).select("orderId", "last.*").where(is_success())
    day, fee = key_day(), fee_amount()
    return orders.select("orderId", F.col("channelCode").alias("channel"), day.alias("day"), fee.alias("charged"),
                         F.coalesce(fee_amount("shouldfee"), F.lit(0)).alias("face_value"),
                         (F.col("channelCode").isNotNull() & day.isNotNull() & fee.isNotNull()).alias("billable"))


def channel_statements(sold: DataFrame) -> DataFrame:
    """Orders, face value and charges per (channel, day), from ``sold_orders``."""
    return sold.where("billable").groupBy("channel", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("face_value").cast("double").alias("face_value"), F.sum("charged").cast("double").alias("charged"))


# DuckDB: number each order's records from the latest on.
CHANNEL_STATEMENTS_SQL = f"""WITH {DECODED_RECORDS_SQL},
arrived AS (SELECT DISTINCT topic, "partition", "offset", timestamp AS arrived_at FROM topup_messages),
o AS (
  SELECT *, row_number() OVER (PARTITION BY orderId ORDER BY arrived_at DESC, topic DESC, "partition" DESC, "offset" DESC) AS n
  FROM fields JOIN arrived USING (topic, "partition", "offset")
  WHERE {NOTIFY_SQL} AND orderId IS NOT NULL AND bussinessRst IS NOT NULL
)
SELECT channelCode AS channel, substr(requestId, 1, 8) AS day, count(*) AS orders,
  sum(coalesce({fee_amount_sql('shouldfee')}, 0))::DOUBLE AS face_value, sum({FEE_AMOUNT_SQL})::DOUBLE AS charged
FROM o WHERE n = 1 AND bussinessRst = '0000' AND channelCode IS NOT NULL AND {START_STAMP_VALID_SQL} AND {FEE_AMOUNT_SQL} IS NOT NULL
GROUP BY ALL"""

"""How far resent results inflate the daily overview.

The overview counts every broker record, and a gateway that resends a result
puts it at a new offset.  Records that agree in all log fields are one result
sent several times; all but one of them are surplus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.functions.money import FEE_AMOUNT_SQL, fee_amount
from topupwatch.functions.outcomes import NOTIFY_EXACT_SQL, is_success
from topupwatch.functions.payload import DECODED_RECORDS_SQL, LOG_FIELDS
from topupwatch.functions.stamps import END_STAMP_VALID_SQL, START_STAMP_VALID_SQL, key_day
from topupwatch.operators.filters import notify_exact
from topupwatch.operators.overview import overview_record_valid
from topupwatch.sources.messages import RECORD_KEY, distinct_records

# The overview's selection leaves one value of these.
_FIXED = ("serviceName", "interFacRst")


def double_counted_topups(decoded: DataFrame) -> DataFrame:
    """Per day: the overview's orders and amount, and how much of each is surplus."""
    compared = [f for f in LOG_FIELDS if f not in _FIXED]
    rows = decoded.where(notify_exact() & overview_record_valid()).select(*RECORD_KEY, "timestamp", *compared)
    # Grouping treats nulls as equal, as the comparison needs; copies in one task meet before the shuffle.
    results = distinct_records(rows).groupBy(*compared).agg(F.count(F.lit(1)).alias("n"))
    fee = F.when(is_success(), fee_amount())
    per_result = results.select(key_day().alias("day"), "n", (fee * F.col("n")).alias("fees"),
                                (fee * (F.col("n") - 1)).alias("surplus_fees"))

    def amount(fees: str):
        return F.coalesce(F.sum(fees).cast("double"), F.lit(0.0))

    return per_result.groupBy("day").agg(
        F.sum("n").alias("orders"), amount("fees").alias("amount"),
        F.sum(F.col("n") - 1).alias("surplus_orders"), amount("surplus_fees").alias("surplus_amount"))


# DuckDB: number the records of each result; those after the first are surplus.
DOUBLE_COUNTED_TOPUPS_SQL = f"""WITH {DECODED_RECORDS_SQL},
numbered AS (
  SELECT substr(requestId, 1, 8) AS day, CASE WHEN bussinessRst = '0000' THEN {FEE_AMOUNT_SQL} END AS fee,
    row_number() OVER (PARTITION BY {', '.join(LOG_FIELDS)}) AS copy
  FROM fields
  WHERE {NOTIFY_EXACT_SQL} AND {START_STAMP_VALID_SQL} AND {END_STAMP_VALID_SQL} AND bussinessRst IS NOT NULL
    AND (bussinessRst <> '0000' OR {FEE_AMOUNT_SQL} IS NOT NULL)
)
SELECT day, count(*) AS orders, coalesce(sum(fee), 0)::DOUBLE AS amount, count_if(copy > 1)::BIGINT AS surplus_orders,
  coalesce(sum(fee) FILTER (copy > 1), 0)::DOUBLE AS surplus_amount
FROM numbered GROUP BY day"""

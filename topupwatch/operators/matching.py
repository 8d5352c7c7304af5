"""Matching top-up requests with their result notifications.

A customer is left waiting when an accepted request never gets a result.  Both
kinds of record carry the same ``requestId``, so counting each kind per id
finds the unmatched ones in one pass, however often a side was resent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topupwatch.functions.outcomes import NOTIFY_SQL, REQUEST_SQL
from topupwatch.functions.payload import DECODED_RECORDS_SQL
from topupwatch.functions.stamps import START_STAMP_VALID_SQL, start_stamp_valid
from topupwatch.operators.filters import notify, request
from topupwatch.sources.messages import RECORD_KEY, distinct_records


def unanswered_topups(decoded: DataFrame) -> DataFrame:
    """Request ids seen only among requests or only among notifications.

    ``missing`` names the side that never came; ``records`` counts the records
    of the other, resent ones included.
    """
    rows = (decoded.where((request() | notify()) & start_stamp_valid())
            .select(*RECORD_KEY, "timestamp", "requestId", request().cast("long").alias("request")))
    counts = distinct_records(rows).groupBy("requestId").agg(
        F.count(F.lit(1)).alias("records"), F.sum("request").alias("requests"))
    return (counts.where((F.col("requests") == 0) | (F.col("requests") == F.col("records")))
            .select(F.col("requestId").alias("request_id"),
                    F.when(F.col("requests") == 0, "request").otherwise("notification").alias("missing"), "records"))


# DuckDB: the same by a full outer match of the two sides.
UNANSWERED_TOPUPS_SQL = f"""WITH {DECODED_RECORDS_SQL},
req AS (SELECT requestId, count(*) AS n FROM fields WHERE {REQUEST_SQL} AND {START_STAMP_VALID_SQL} GROUP BY requestId),
res AS (SELECT requestId, count(*) AS n FROM fields WHERE {NOTIFY_SQL} AND {START_STAMP_VALID_SQL} GROUP BY requestId)
SELECT coalesce(req.requestId, res.requestId) AS request_id,
  CASE WHEN res.n IS NULL THEN 'notification' ELSE 'request' END AS missing, coalesce(req.n, res.n) AS records
FROM req FULL JOIN res ON req.requestId = res.requestId WHERE req.n IS NULL OR res.n IS NULL"""

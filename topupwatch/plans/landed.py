"""Reports over the landed table instead of the raw broker records.

The ingest job (``plans.live.ingest_messages``) writes each record once,
decoded and partitioned by day.  Reading that table gives the same rows the
reports build from raw records, already free of copies, so no report
shuffles to remove copies again, and a filter on ``day`` prunes whole
partitions.  Every report function in ``topupwatch.operators`` accepts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topupwatch.functions.payload import LOG_FIELDS
from topupwatch.operators import overview, reports
from topupwatch.plans import inputs
from topupwatch.sources.messages import LANDED_SCHEMA, RECORD_KEY, mark_distinct


def landed_records(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The landed table in the decoded-record layout, marked as distinct."""
    rows = spark.read.schema(LANDED_SCHEMA).parquet(landed_dir)
    return mark_distinct(rows.select(*RECORD_KEY, "timestamp", "corrupt", *LOG_FIELDS))


def daily_overview(spark: SparkSession, landed_dir: str) -> DataFrame:
    return overview.daily_overview(landed_records(spark, landed_dir))


def province_success_rate(spark: SparkSession, landed_dir: str, data_dir: str) -> DataFrame:
    return reports.province_success_rate(landed_records(spark, landed_dir),
                                         inputs.dimension(spark, data_dir))


def hourly_success_totals(spark: SparkSession, landed_dir: str) -> DataFrame:
    return reports.hourly_success_totals(landed_records(spark, landed_dir))

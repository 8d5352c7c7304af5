"""Shared input steps of the jobs: decoded broker records, decoded archive
lines and the province dimension, read from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topupwatch.sources.json_lines import source_json_lines
from topupwatch.sources.messages import decoded_messages
from topupwatch.sources.province import source_province_tsv
from topupwatch.sources.tables import read_table

MESSAGES = "topup_messages"
ARCHIVE = "archive_lines"
PROVINCES = "province_lines"
COMMITS = "offset_commits"
FAIL_HOUR_STORE = "fail_hour_store"
PROVINCE_RATE_STORE = "province_rate_store"
HOUR_MONEY_STORE = "hour_money_store"
COUNTER_STORE = "counter_store"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MESSAGES)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broker rows decoded into log fields (delivery copies still present)."""
    return decoded_messages(messages(spark, data_dir))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_json_lines(read_table(spark, data_dir, ARCHIVE))


def dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_province_tsv(read_table(spark, data_dir, PROVINCES))

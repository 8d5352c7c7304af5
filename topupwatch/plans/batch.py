"""Batch jobs over a folder of input tables."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from topupwatch.operators import alerts, failures, lateness, matching, outages, overview, records, reports, resends
from topupwatch.plans import inputs
from topupwatch.sources import messages as msg
from topupwatch.sources import offsets, province
from topupwatch.sources.tables import read_table
from topupwatch.sinks import snapshots
from topupwatch.session import new_run_dir

log = logging.getLogger(__name__)

MONITOR_GROUP = "topup-monitor"


# Decoding and per-record views -------------------------------------------

def parse_log_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct broker record decoded into the sixteen log fields."""
    return msg.parse_log_json(inputs.messages(spark, data_dir))


def source_json_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived log line decoded into the sixteen log fields."""
    return inputs.lines(spark, data_dir)


def source_province_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The province dimension, last line per code."""
    return inputs.dimension(spark, data_dir)


def typed_log_record(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.typed_log_record(inputs.decoded(spark, data_dir))


def key_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.key_day_view(inputs.decoded(spark, data_dir))


def key_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.key_hour_view(inputs.decoded(spark, data_dir))


def key_minute_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.key_minute_of_day_view(inputs.decoded(spark, data_dir))


def key_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.key_minute_view(inputs.lines(spark, data_dir))


def notify_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.notify_latency_view(inputs.decoded(spark, data_dir))


def outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.outcome_flags_view(inputs.decoded(spark, data_dir))


def fee_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.fee_amount_view(inputs.decoded(spark, data_dir))


def filter_notify_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.filter_notify_exact(inputs.decoded(spark, data_dir))


def filter_notify(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.filter_notify(inputs.decoded(spark, data_dir))


def filter_notify_failed(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.filter_notify_failed(inputs.decoded(spark, data_dir))


def filter_notify_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.filter_notify_success(inputs.decoded(spark, data_dir))


def filter_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.filter_request(inputs.lines(spark, data_dir))


def filter_request_success(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.filter_request_success(inputs.lines(spark, data_dir))


def join_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.join_province(inputs.decoded(spark, data_dir),
                                 inputs.dimension(spark, data_dir))


# Daily overview -----------------------------------------------------------

def daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.daily_overview(inputs.decoded(spark, data_dir))


def daily_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.daily_order_count(inputs.decoded(spark, data_dir))


def daily_success_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.daily_success_count(inputs.decoded(spark, data_dir))


def daily_success_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.daily_success_amount(inputs.decoded(spark, data_dir))


def daily_total_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.daily_total_latency(inputs.decoded(spark, data_dir))


def minute_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return overview.minute_order_count(inputs.decoded(spark, data_dir))


def daily_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day latency profile of the overview records (median, p95, max, skew)."""
    return overview.daily_latency_profile(inputs.decoded(spark, data_dir))


def double_counted_topups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each day's orders and amount comes from resent results."""
    return resends.double_counted_topups(inputs.decoded(spark, data_dir))


# Province and hourly reports ------------------------------------------------

def province_hour_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_hour_failures(inputs.decoded(spark, data_dir),
                                          inputs.dimension(spark, data_dir))


def province_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.province_success_rate(inputs.decoded(spark, data_dir),
                                         inputs.dimension(spark, data_dir))


def province_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that share a province name, and names that a later line replaced."""
    return province.province_code_conflicts(read_table(spark, data_dir, inputs.PROVINCES))


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_provinces(inputs.decoded(spark, data_dir),
                                 inputs.dimension(spark, data_dir))


def hourly_success_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_success_totals(inputs.decoded(spark, data_dir))


def failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a province fails more than twice as often as in the day before."""
    return alerts.failure_spikes(inputs.decoded(spark, data_dir), inputs.dimension(spark, data_dir))


def channel_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which a sales channel's top-ups keep failing."""
    return outages.channel_outages(inputs.decoded(spark, data_dir))


def volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a province has less than half its usual number of top-ups."""
    return alerts.volume_drops(inputs.decoded(spark, data_dir), inputs.dimension(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why top-ups fail: result codes and error messages, numbers masked."""
    return failures.failure_reasons(inputs.messages(spark, data_dir))


def failure_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each day's failures come from."""
    return failures.failure_hotspots(inputs.decoded(spark, data_dir), inputs.dimension(spark, data_dir))


def late_arrival_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the hourly totals would lose at each lateness limit."""
    return lateness.late_arrival_loss(inputs.decoded(spark, data_dir))


def unanswered_topups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests without a result, and results without a request."""
    return matching.unanswered_topups(inputs.decoded(spark, data_dir))


# Request reports over archived lines, appended to their tables ------------------

def _appended(report: DataFrame, target: str) -> DataFrame:
    """Append the report's rows to its table and return what the table holds."""
    snapshots.append(report, target)
    return report.sparkSession.read.parquet(target)


def request_failure_rate(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _appended(reports.request_failure_rate(inputs.lines(spark, data_dir), inputs.dimension(spark, data_dir)),
                     target or new_run_dir(spark, "request_failures"))


def request_minute_totals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _appended(reports.request_minute_totals(inputs.lines(spark, data_dir), inputs.dimension(spark, data_dir)),
                     target or new_run_dir(spark, "request_minutes"))


def request_hour_totals(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    return _appended(reports.request_hour_totals(inputs.lines(spark, data_dir), inputs.dimension(spark, data_dir)),
                     target or new_run_dir(spark, "request_hours"))


# Consumer positions -----------------------------------------------------------

def offset_ledger_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return offsets.offset_ledger_current(read_table(spark, data_dir, inputs.COMMITS))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group is behind on every topic partition."""
    return offsets.consumer_group_lag(inputs.messages(spark, data_dir), read_table(spark, data_dir, inputs.COMMITS))


def source_resume_offsets(spark: SparkSession, data_dir: str,
                          group_id: str = MONITOR_GROUP) -> DataFrame:
    """Records a restart of ``group_id`` reads: at or after its saved positions."""
    try:
        # One row per topic partition; a damaged file shows only when its rows are read.
        saved = offsets.saved_positions(read_table(spark, data_dir, inputs.COMMITS), group_id).toArrow()
        positions = spark.createDataFrame(saved)
    except (PySparkException, Py4JJavaError) as unreadable:
        log.warning("saved positions cannot be read, starting at the earliest offset: %s", unreadable)
        positions = None
    return offsets.records_from_saved_positions(inputs.messages(spark, data_dir), positions)

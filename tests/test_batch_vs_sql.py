"""Every batch report equals an independent DuckDB statement of its rules."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duckdb_rows
from topupwatch.operators import alerts, audit, failures, lateness, matching, outages, overview, records, reports, resends, statements
from topupwatch.plans import batch, nightly, publish
from topupwatch.sources import json_lines, messages, offsets, province

CASES = [
    (batch.parse_log_json, messages.PARSE_LOG_JSON_SQL),
    (batch.source_json_lines, json_lines.SOURCE_JSON_LINES_SQL),
    (batch.source_province_tsv, province.SOURCE_PROVINCE_TSV_SQL),
    (batch.typed_log_record, records.TYPED_LOG_RECORD_SQL),
    (batch.key_day, records.KEY_DAY_SQL),
    (batch.key_hour, records.KEY_HOUR_SQL),
    (batch.key_minute_of_day, records.KEY_MINUTE_OF_DAY_SQL),
    (batch.key_minute, records.KEY_MINUTE_SQL),
    (batch.notify_latency, records.NOTIFY_LATENCY_SQL),
    (batch.outcome_flags, records.OUTCOME_FLAGS_SQL),
    (batch.fee_amount, records.FEE_AMOUNT_VIEW_SQL),
    (batch.filter_notify_exact, records.FILTER_NOTIFY_EXACT_SQL),
    (batch.filter_notify, records.FILTER_NOTIFY_SQL),
    (batch.filter_notify_failed, records.FILTER_NOTIFY_FAILED_SQL),
    (batch.filter_notify_success, records.FILTER_NOTIFY_SUCCESS_SQL),
    (batch.filter_request, records.FILTER_REQUEST_SQL),
    (batch.filter_request_success, records.FILTER_REQUEST_SUCCESS_SQL),
    (batch.join_province, records.JOIN_PROVINCE_SQL),
    (batch.daily_order_count, overview.DAILY_ORDER_COUNT_SQL),
    (batch.daily_success_count, overview.DAILY_SUCCESS_COUNT_SQL),
    (batch.daily_success_amount, overview.DAILY_SUCCESS_AMOUNT_SQL),
    (batch.daily_total_latency, overview.DAILY_TOTAL_LATENCY_SQL),
    (batch.daily_overview, overview.DAILY_OVERVIEW_SQL),
    (batch.minute_order_count, overview.MINUTE_ORDER_COUNT_SQL),
    (batch.province_hour_failures, reports.PROVINCE_HOUR_FAILURES_SQL),
    (batch.province_success_rate, reports.PROVINCE_SUCCESS_RATE_SQL),
    (batch.top_provinces, reports.TOP_PROVINCES_SQL),
    (batch.hourly_success_totals, reports.HOURLY_SUCCESS_TOTALS_SQL),
    (batch.request_failure_rate, reports.REQUEST_FAILURE_RATE_SQL),
    (batch.request_minute_totals, reports.REQUEST_MINUTE_TOTALS_SQL),
    (batch.request_hour_totals, reports.REQUEST_HOUR_TOTALS_SQL),
    (batch.unanswered_topups, matching.UNANSWERED_TOPUPS_SQL),
    (batch.double_counted_topups, resends.DOUBLE_COUNTED_TOPUPS_SQL),
    (batch.late_arrival_loss, lateness.LATE_ARRIVAL_LOSS_SQL),
    (batch.failure_spikes, alerts.FAILURE_SPIKES_SQL),
    (batch.consumer_group_lag, offsets.CONSUMER_GROUP_LAG_SQL),
    (batch.channel_outages, outages.CHANNEL_OUTAGES_SQL),
    (batch.volume_drops, alerts.VOLUME_DROPS_SQL),
    (batch.failure_reasons, failures.FAILURE_REASONS_SQL),
    (batch.failure_hotspots, failures.FAILURE_HOTSPOTS_SQL),
    (nightly.nightly_archive_load, nightly.NIGHTLY_ARCHIVE_LOAD_SQL),
    (publish.channel_statements, statements.CHANNEL_STATEMENTS_SQL),
    (publish.audit_stored_reports, audit.AUDIT_STORED_REPORTS_SQL),
    (batch.offset_ledger_current, offsets.OFFSET_LEDGER_CURRENT_SQL),
    (batch.source_resume_offsets, offsets.SOURCE_RESUME_OFFSETS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    got = job(spark, data_dir).collect()
    assert_same_rows(got, duckdb_rows(data_dir, sql))

"""Reports over the landed table equal reports over raw broker records."""

from __future__ import annotations

import datetime

from tests.compare import assert_same_rows
from topupwatch.operators import overview, reports
from topupwatch.plans import inputs, landed, live
from topupwatch.sources.messages import decoded_messages, distinct_records, is_marked_distinct


def test_landed_reports_equal_raw_reports_without_copy_shuffle(spark, odd, tmp_path):
    target, checkpoint = str(tmp_path / "landed"), str(tmp_path / "checkpoint")
    live.ingest_messages(spark, odd, target, checkpoint)
    rows = landed.landed_records(spark, target)
    assert is_marked_distinct(rows.where("serviceName IS NOT NULL").select("offset"))
    raw = inputs.decoded(spark, odd)
    dim = inputs.dimension(spark, odd)
    assert_same_rows(overview.daily_overview(rows).collect(),
                     overview.daily_overview(raw).collect())
    assert_same_rows(reports.province_hour_failures(rows, dim).collect(),
                     reports.province_hour_failures(raw, dim).collect())
    assert_same_rows(reports.hourly_success_totals(rows).collect(),
                     reports.hourly_success_totals(raw).collect())
    plan = overview.daily_overview(rows)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1          # only the per-day aggregation shuffles
    assert distinct_records(rows) is rows


def test_report_streams_over_landed_table_keep_no_copy_state(spark, odd, tmp_path):
    from topupwatch.plans import batch
    from topupwatch.sinks import snapshots
    from topupwatch.streaming.sources import landed_stream

    root = str(tmp_path)
    counts = {r.report: r.rows for r in live.stream_ingested_reports(spark, odd, root).collect()}
    expected = {"hourly": batch.hourly_success_totals(spark, odd),
                "failures": batch.province_hour_failures(spark, odd),
                "days": batch.daily_overview(spark, odd)}
    for name, want in expected.items():
        got = snapshots.read_current(spark, f"{root}/{name}").select(*want.columns)
        assert_same_rows(got.collect(), want.collect())
        assert counts[name] == len(want.collect())
    plan_df = overview.daily_overview_exact(overview.overview_records(
        landed_stream(spark, f"{root}/landed")))
    assert "Deduplicate" not in plan_df._jdf.queryExecution().analyzed().toString()


def test_landing_keeps_a_lagging_partition(spark, tmp_path):
    from topupwatch.streaming import live as live_jobs
    from topupwatch.streaming.sources import BROKER_RECORD_SCHEMA, broker_records, file_stream
    # Made-up records: partition 1 lags three days behind partition 0.
    for n, day in enumerate((9, 6)):
        rows = [("topup-log", n, i, datetime.datetime(2024, 5, day, i), None, "{}") for i in range(3)]
        spark.createDataFrame(rows, BROKER_RECORD_SCHEMA).write.parquet(str(tmp_path / f"in/{n}"))
    stream = broker_records(file_stream(spark, str(tmp_path / "in/*"), files_per_trigger=1))
    assert "Deduplicate" not in overview.overview_records(
        decoded_messages(stream))._jdf.queryExecution().analyzed().toString()
    live_jobs.land(spark, stream, str(tmp_path / "landed"), str(tmp_path / "c"), "available_now")
    assert landed.landed_records(spark, str(tmp_path / "landed")).count() == 6

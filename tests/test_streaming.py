"""Streams equal batch: any split into micro-batches, restarts, replays."""

from __future__ import annotations

import inspect
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from topupwatch.operators import overview, rejects, reports
from topupwatch.plans import batch, inputs, live as live_plans, publish
from topupwatch.sinks import snapshots
from topupwatch.sources.messages import decoded_messages
from topupwatch.sources.tables import read_table
from topupwatch.streaming import live
from topupwatch.streaming.running import AVAILABLE_NOW
from topupwatch.streaming.sources import file_stream


def stage_arrivals(spark, data_dir, folder, parts=4):
    """Write the broker table as ``parts`` files that arrive in a scrambled order.

    Rows go to files by a hash of their offset, so copies of one record and
    late records land in different micro-batches.  Returns the file folders
    in arrival order (one folder per arrival).
    """
    msgs = read_table(spark, data_dir, inputs.MESSAGES)
    bucket = F.pmod(F.hash("offset", "topic"), F.lit(parts))
    folders = []
    for i in range(parts):
        path = os.path.join(folder, f"arrival-{i}")
        msgs.where(bucket == i).coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


@pytest.fixture(scope="module")
def arrivals(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("arrivals"))
    return stage_arrivals(spark, sf001, root)


def _landing(tmp_path, arrivals, upto):
    """A landing folder holding the first ``upto`` arrivals (as symlinked files)."""
    land = tmp_path / "landing"
    land.mkdir(exist_ok=True)
    for i, folder in enumerate(arrivals[:upto]):
        for name in os.listdir(folder):
            if name.endswith(".parquet") and not (land / f"{i}-{name}").exists():
                os.symlink(os.path.join(folder, name), land / f"{i}-{name}")
    return str(land)


def test_running_reports_equal_batch_over_many_batches(spark, sf001, arrivals, tmp_path):
    land = _landing(tmp_path, arrivals, len(arrivals))
    stream = file_stream(spark, land, files_per_trigger=1)
    dim = inputs.dimension(spark, sf001)
    decoded = inputs.decoded(spark, sf001)
    cases = [
        ("hourly", lambda t, c: live.hourly_success_totals(spark, stream, t, c, trigger=AVAILABLE_NOW),
         reports.hourly_success_totals(decoded)),
        ("failures", lambda t, c: live.province_hour_failures(spark, stream, dim, t, c, trigger=AVAILABLE_NOW),
         reports.province_hour_failures(decoded, dim)),
        ("rates", lambda t, c: live.province_success_rate(spark, stream, dim, t, c, trigger=AVAILABLE_NOW),
         reports.province_success_rate(decoded, dim)),
        ("days", lambda t, c: live.daily_overview(spark, stream, t, c, trigger=AVAILABLE_NOW),
         overview.daily_overview(decoded)),
        ("minutes", lambda t, c: live.minute_order_count(spark, stream, t, c, trigger=AVAILABLE_NOW),
         overview.minute_order_count(decoded)),
        ("top", lambda t, c: live.top_provinces(spark, stream, dim, t, c, trigger=AVAILABLE_NOW),
         reports.top_provinces(decoded, dim).select(
             "province", "success_rate", F.col("orders").alias("cnt"))),
    ]
    for name, job, expected in cases:
        target, checkpoint = str(tmp_path / name / "t"), str(tmp_path / name / "c")
        query = job(target, checkpoint)
        assert len(query.recentProgress) >= len(arrivals), name
        got = snapshots.read_current(spark, target)
        assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_restart_after_each_arrival_equals_uninterrupted(spark, sf001, arrivals, tmp_path):
    target, checkpoint = str(tmp_path / "t"), str(tmp_path / "c")
    seed = snapshots.with_types(read_table(spark, sf001, inputs.HOUR_MONEY_STORE),
                                live.HOUR_MONEY_TYPES)
    for upto in range(1, len(arrivals) + 1):
        land = _landing(tmp_path, arrivals, upto)
        live.hourly_success_totals(spark, file_stream(spark, land), target, checkpoint,
                                   seed=seed, as_store=True, trigger=AVAILABLE_NOW)
    expected = duckdb_rows(sf001, publish.SINK_UPSERT_SQL)
    assert_same_rows(snapshots.read_current(spark, target).collect(), expected)


def test_replayed_batch_is_not_double_counted(spark, sf001, arrivals, tmp_path):
    target, checkpoint = str(tmp_path / "t"), str(tmp_path / "c")
    land = _landing(tmp_path, arrivals, len(arrivals))
    live.hourly_success_totals(spark, file_stream(spark, land, 1), target, checkpoint, trigger=AVAILABLE_NOW)
    before = snapshots.read_current(spark, target).collect()
    # Forget that the last batch committed, as after a crash inside the sink.
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    query = live.hourly_success_totals(spark, file_stream(spark, land, 1), target, checkpoint, trigger=AVAILABLE_NOW)
    assert any(p["numInputRows"] > 0 for p in query.recentProgress)
    assert_same_rows(snapshots.read_current(spark, target).collect(), before)


def test_fan_out_tables_equal_batch(spark, sf001, arrivals, tmp_path):
    root = str(tmp_path / "fan")
    tables = live_plans._fan_out_tables(spark, sf001, root, reports=True)
    land = _landing(tmp_path, arrivals, len(arrivals))
    live.fan_out(spark, file_stream(spark, land, 1), tables, f"{root}/checkpoint",
                 "topup-monitor", inputs.dimension(spark, sf001), trigger=AVAILABLE_NOW)
    counters_expected = duckdb_rows(sf001, """
        WITH s AS (""" + publish.SINK_DAILY_COUNTERS_SQL + """)
        SELECT hash_key, field, value FROM counter_store c
        WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.hash_key = c.hash_key AND s.field = c.field)
        UNION ALL SELECT * FROM s""")
    assert_same_rows(snapshots.read_current(spark, tables.counters).collect(), counters_expected)
    assert_same_rows(snapshots.read_current(spark, f"{tables.hour_money}/table").collect(),
                     duckdb_rows(sf001, publish.SINK_UPSERT_SQL))
    assert_same_rows(snapshots.read_current(spark, tables.ledger).collect(),
                     duckdb_rows(sf001, publish.SINK_OFFSET_LEDGER_SQL))
    top = snapshots.read_current(spark, tables.top_provinces).collect()
    assert_same_rows(top, duckdb_rows(sf001, """SELECT province, success_rate, cnt FROM (""" +
                                      publish.UPSERT_TOP_PROVINCES_SQL + """)
        WHERE province IN (SELECT province FROM (""" + reports.TOP_PROVINCES_SQL + "))"))


def test_registered_stream_jobs_equal_batch(spark, odd):
    pairs = [
        (live_plans.stream_hourly_totals, batch.hourly_success_totals),
        (live_plans.stream_late_events, batch.hourly_success_totals),
        (live_plans.stream_province_hour_failures, batch.province_hour_failures),
        (live_plans.stream_province_success_rate, batch.province_success_rate),
        (live_plans.stream_daily_overview, batch.daily_overview),
    ]
    for streamed, batched in pairs:
        want = batched(spark, odd)
        assert_same_rows(streamed(spark, odd).select(*want.columns).collect(), want.collect())
    landed = live_plans.source_log_stream(spark, odd)
    assert landed.count() == read_table(spark, odd, inputs.MESSAGES).dropDuplicates(
        ["topic", "partition", "offset"]).count()
    ingested = live_plans.ingest_messages(spark, odd).drop("timestamp", "day")
    assert_same_rows(ingested.collect(), batch.parse_log_json(spark, odd).collect())


def test_live_store_jobs_match_upserts(spark, odd):
    assert_same_rows(live_plans.live_hourly_success_totals(spark, odd).collect(),
                     duckdb_rows(odd, publish.SINK_UPSERT_SQL))
    got = live_plans.live_province_hour_failures(spark, odd).collect()
    expected = duckdb_rows(odd, """WITH r AS (""" + reports.PROVINCE_HOUR_FAILURES_SQL + """)
        SELECT hour, province, cnt::BIGINT FROM fail_hour_store s
        WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.hour = s.hour AND r.province = s.province)
        UNION ALL SELECT hour, province, failures FROM r""")
    assert_same_rows(got, expected)


def test_live_rejects_keep_unknown_provinces(spark, odd, tmp_path):
    stream = live_plans.broker_stream(spark, odd)
    dimension = inputs.dimension(spark, odd).where("code <> '100'")   # a code that the table then no longer knows
    live.keep_rejects(spark, stream, "province_hour_failures", str(tmp_path / "t"), str(tmp_path / "c"), dimension, trigger=AVAILABLE_NOW)
    expected = rejects.message_rejects(inputs.decoded(spark, odd), "province_hour_failures", dimension)
    got = spark.read.parquet(str(tmp_path / "t"))
    assert got.where("reason = 'unknown province'").count() > 0
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect())


def test_watermarked_variant_drops_only_late_hours(spark, odd):
    bounded = {r.hour: r.orders for r in live_plans.stream_watermarked_hourly_totals(
        spark, odd).collect()}
    full = {r.hour: r.orders for r in batch.hourly_success_totals(spark, odd).collect()}
    assert set(bounded) <= set(full)
    assert all(bounded[h] <= full[h] for h in bounded)


def test_new_checkpoint_on_an_old_table_is_refused(spark, odd, tmp_path):
    stream, dimension = live_plans.broker_stream(spark, odd), inputs.dimension(spark, odd)
    tables = live.FanOutTables(*(str(tmp_path / name) for name in ("counters", "minutes", "rejects", "ledger")))
    jobs = [lambda checkpoint: live.top_provinces(spark, stream, dimension, str(tmp_path / "top"), checkpoint, AVAILABLE_NOW),
            lambda checkpoint: live.fan_out(spark, stream, tables, checkpoint, "made-up-group", trigger=AVAILABLE_NOW)]
    for i, job in enumerate(jobs):
        job(str(tmp_path / f"first{i}"))
        job(str(tmp_path / f"first{i}"))             # going on is fine
        with pytest.raises(ValueError, match="another checkpoint"):
            job(str(tmp_path / f"second{i}"))


def test_running_job_takes_up_what_arrives(spark, arrivals, tmp_path):
    land, target = _landing(tmp_path, arrivals, 1), str(tmp_path / "t")
    query = live.hourly_success_totals(spark, file_stream(spark, land), target, str(tmp_path / "c"), "1 second")

    def wait_for(expected):
        end = time.monotonic() + 180
        while time.monotonic() < end:
            assert query.isActive, query.exception()
            if snapshots.latest_version(spark, target):
                got = snapshots.read_current(spark, target).collect()
                if sorted(got) == sorted(expected):
                    return
            time.sleep(0.5)
        raise AssertionError("the table did not follow the stream")

    try:
        for upto in (1, 2):
            _landing(tmp_path, arrivals, upto)
            log = decoded_messages(spark.read.parquet(*arrivals[:upto]))
            wait_for(reports.hourly_success_totals(log).collect())
    finally:
        query.stop()


def test_live_jobs_start_a_batch_every_ten_seconds():
    jobs = [f for name, f in vars(live).items() if inspect.isfunction(f) and "trigger" in inspect.signature(f).parameters and not name.startswith("_")]
    own = [f for f in jobs if f.__module__ == live.__name__]
    assert len(own) > 8 and {inspect.signature(f).parameters["trigger"].default for f in own} == {"10 seconds"}

"""Published tables: merge-by-key, append, counter hashes, offset ledger, rejects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duckdb_rows
from topupwatch.operators import rejects
from topupwatch.plans import publish
from topupwatch.sinks import snapshots

CASES = [
    (publish.sink_upsert, publish.SINK_UPSERT_SQL),
    (publish.upsert_top_provinces, publish.UPSERT_TOP_PROVINCES_SQL),
    (publish.sink_append, publish.SINK_APPEND_SQL),
    (publish.sink_daily_counters, publish.SINK_DAILY_COUNTERS_SQL),
    (publish.sink_offset_ledger, publish.SINK_OFFSET_LEDGER_SQL),
    (publish.quarantine_overview_rejects, rejects.QUARANTINE_OVERVIEW_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir).collect(), duckdb_rows(data_dir, sql))


def test_upsert_replay_changes_nothing(spark, odd):
    once = publish.sink_upsert(spark, odd, times=1).collect()
    thrice = publish.sink_upsert(spark, odd, times=3).collect()
    assert_same_rows(once, thrice)


def test_merge_keeps_other_rows_and_replaces_all_repeats(spark):
    base = spark.createDataFrame([("h1", 1), ("h1", 2), ("h2", 3), ("h3", 4), ("h3", 4)],
                                 "hour string, cnt long")
    changes = spark.createDataFrame([("h1", 10), ("h4", 40)], "hour string, cnt long")
    got = snapshots.merge_by_key(base, changes, ["hour"]).collect()
    assert sorted(map(tuple, got)) == [("h1", 10), ("h2", 3), ("h3", 4), ("h3", 4), ("h4", 40)]


def test_snapshot_replay_of_a_version_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "table")
    snapshots.create_table(spark.createDataFrame([("a", 1)], "k string, v long"), root)
    change = spark.createDataFrame([("b", 2)], "k string, v long")
    snapshots.upsert_version(spark, root, change, ["k"], 1)
    snapshots.upsert_version(spark, root, change, ["k"], 1)   # the same batch again
    assert sorted(map(tuple, snapshots.read_current(spark, root).collect())) == [
        ("a", 1), ("b", 2)]
    assert snapshots.finished_versions(spark, root) == [0, 1]


def test_overview_fail_mode_raises(spark, odd):
    with pytest.raises(Exception, match="rejected record"):
        publish.quarantine_overview_rejects(spark, odd, on_bad_record="fail").collect()


def test_all_rejects_cover_every_report(spark, odd):
    got = publish.reject_bad_records(spark, odd)
    reports = {r.report for r in got.select("report").distinct().collect()}
    assert reports == set(rejects.MESSAGE_REPORTS + rejects.LINE_REPORTS)
    assert got.where(F.col("reason").isNull()).count() == 0


def test_archive_reports_append_three_tables(spark, sf0001):
    counts = {r.table: r.rows for r in publish.archive_request_reports(spark, sf0001).collect()}
    assert set(counts) == {"fail_recharge_req", "province_req_minute", "province_req_hour"}
    assert all(n > 0 for n in counts.values())


def test_all_rejects_equal_per_report_rejects(spark, odd):
    from topupwatch.plans import inputs
    decoded, lines = inputs.decoded(spark, odd), inputs.lines(spark, odd)
    dim = inputs.dimension(spark, odd)
    together = rejects.all_rejects(decoded, lines, dim)
    for report in rejects.MESSAGE_REPORTS:
        alone = rejects.message_rejects(decoded, report, dim)
        got = together.where(F.col("report") == report).select("topic", "partition", "offset",
                                                                "reason")
        assert_same_rows(got.collect(), alone.collect())
    for report in rejects.LINE_REPORTS:
        alone = rejects.line_rejects(lines, report, dim)
        got = together.where(F.col("report") == report).select("file_name", "line_no", "reason")
        assert_same_rows(got.collect(), alone.collect())


def test_counter_client_receives_absolute_hashes_and_rerun_is_identical(spark, sf0001, tmp_path):
    import json
    import os
    import uuid

    from topupwatch.sinks.counters import write_counters_to_client

    rows = publish.sink_daily_counters(spark, sf0001)
    folder = str(tmp_path / "kv")
    os.makedirs(folder)

    def run(tag):
        def factory():
            class FileClient:
                """A stand-in key-value client made up for the test: one file per task."""

                def __init__(self):
                    self.path = os.path.join(folder, f"{tag}-{uuid.uuid4().hex}.jsonl")

                def hset(self, key, mapping):
                    with open(self.path, "a") as out:
                        out.write(json.dumps({"key": key, "mapping": mapping}) + "\n")
            return FileClient()
        write_counters_to_client(rows, factory)
        hashes = {}
        for name in os.listdir(folder):
            if name.startswith(tag):
                with open(os.path.join(folder, name)) as f:
                    for line in f:
                        item = json.loads(line)
                        hashes.setdefault(item["key"], {}).update(item["mapping"])
        return hashes

    first, second = run("a"), run("b")
    expected = {}
    for r in rows.collect():
        expected.setdefault(r.hash_key, {})[r.field] = r.value
    assert first == expected and second == first


def test_archive_reports_equal_the_single_reports(spark, odd, tmp_path):
    from topupwatch.operators import reports
    target = str(tmp_path / "archive")
    publish.archive_request_reports(spark, odd, target).collect()
    checks = {"fail_recharge_req": reports.REQUEST_FAILURE_RATE_SQL,
              "province_req_minute": reports.REQUEST_MINUTE_TOTALS_SQL,
              "province_req_hour": reports.REQUEST_HOUR_TOTALS_SQL}
    for name, sql in checks.items():
        got = spark.read.parquet(f"{target}/{name}").collect()
        assert_same_rows(got, duckdb_rows(odd, sql))


def test_prune_keeps_recent_and_foreign_versions(spark, tmp_path):
    root = str(tmp_path / "table")
    snapshots.create_table(spark.createDataFrame([("a", 1)], "k string, v long"), root)
    for version in range(1, 6):
        change = spark.createDataFrame([("a", version)], "k string, v long")
        snapshots.upsert_version(spark, root, change, ["k"], version)
    snapshots._WRITTEN[root].discard(0)          # as if the seed came from another run
    snapshots.prune(spark, root, keep=3)
    assert snapshots.finished_versions(spark, root) == [0, 3, 4, 5]
    assert snapshots.latest_version(spark, root, before=4) == 3
    assert [tuple(r) for r in snapshots.read_current(spark, root).collect()] == [("a", 5)]

"""The nightly load takes every archived file once.  All lines are made up for the test."""

from __future__ import annotations

import pytest

from tests.test_incidents import S, dimension, payload, rows
from topupwatch.plans.nightly import NightlyTables, load_new_files, recorded_changes
from topupwatch.sinks import snapshots

MAY_1, MAY_2 = "logs/a/topup-20240501.log", "logs/a/topup-20240502.log"


def archive(spark, *files):
    lines = [(name, i, line) for name, own in files for i, line in enumerate(own)]
    return spark.createDataFrame(lines, "file_name string, line_no long, line string")


def test_each_file_counts_once(spark, tmp_path, monkeypatch):
    tables = NightlyTables.below(str(tmp_path))
    first, late = payload("20240501100000", S), payload("20240501105900", S, fee="0.50", province="101")
    night_1 = (MAY_1, [first, first, payload("20240501100000", S, code="1"), "", payload("20240501100000", S, province="999")])
    night_2 = (MAY_2, [late, payload("20240502100000", S)])
    undated = ("logs/a/topup-2024.log", [first])
    load_new_files(spark, archive(spark, night_1, undated), dimension(spark), tables)
    want = [("20240501", "Alpha", "2024050110", 2, 2, 20.0)]
    assert rows(recorded_changes(spark, tables)) == want
    # Stopped before the list of files: nothing of the second night counts yet.
    write = snapshots.write_version

    def stop(df, root, *args):
        if root == tables.files:
            raise OSError("made-up stop")
        write(df, root, *args)

    monkeypatch.setattr(snapshots, "write_version", stop)
    with pytest.raises(OSError):
        load_new_files(spark, archive(spark, night_1, night_2, undated), dimension(spark), tables)
    monkeypatch.undo()
    assert rows(recorded_changes(spark, tables)) == want
    want += [("20240502", "Alpha", "2024050110", 1, 3, 20.5), ("20240502", "Alpha", "2024050210", 1, 1, 10.0)]
    for _ in range(2):                               # a repeated load changes nothing
        load_new_files(spark, archive(spark, night_1, night_2, undated), dimension(spark), tables)
        assert rows(recorded_changes(spark, tables)) == want
    assert [(r.hour, r.orders) for r in snapshots.read_current(spark, tables.totals).orderBy("hour").collect()] == [("2024050110", 3), ("2024050210", 1)]
    assert snapshots.read_current(spark, tables.files).where("load_day = ''").count() == 1

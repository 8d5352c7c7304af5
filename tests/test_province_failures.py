"""The live failure table counts records kept aside once their province is known.

All records are made up for the test.
"""

from __future__ import annotations

import os

import pytest

from tests.test_incidents import dimension, messages, payload
from topupwatch.sinks import snapshots
from topupwatch.streaming import province_failures
from topupwatch.streaming.province_failures import FailureTables, keep_failures, replay_known, still_aside
from topupwatch.streaming.running import AVAILABLE_NOW
from topupwatch.streaming.sources import file_stream

OLD = ["100\tAlpha"]
NEW = ["100\tAlpha", "998\tAlpha", "000\tBeta"]


class Job:
    """The job over a folder of records, stopped after each run."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.tables = FailureTables.below(self.folder)
        self.sent = 0

    def send(self, *codes):
        log = messages(self.spark, [payload("20240101100000", code="1", province=c) for c in codes])
        log.withColumn("offset", log["offset"] + self.sent).coalesce(1).write.mode("append").parquet(f"{self.folder}/log")
        self.sent += len(codes)

    def count(self, lines):
        seed = self.spark.createDataFrame([("2024010110", "Beta", 50), ("2024010109", "Old", 3)], "hour string, province string, cnt long")
        keep_failures(self.spark, file_stream(self.spark, f"{self.folder}/log"), lambda: dimension(self.spark, *lines),
                      self.tables, f"{self.folder}/checkpoint", AVAILABLE_NOW, seed)
        return {(r.hour, r.province): r.cnt for r in snapshots.read_current(self.spark, self.tables.table).collect()}

    def replay(self, lines):
        replay_known(self.spark, self.tables, dimension(self.spark, *lines))

    def aside(self):
        return sorted(str(r.provinceCode) for r in still_aside(self.spark, self.tables).collect())


def test_replayed_records_add_to_the_totals_once(spark, tmp_path):
    job = Job(spark, tmp_path)
    job.send("100", "998", "998", "000", "777", None)
    assert job.count(OLD) == {("2024010110", "Alpha"): 1, ("2024010110", "Beta"): 50, ("2024010109", "Old"): 3}
    assert job.aside() == ["000", "777", "998", "998", "None"]
    job.replay(OLD)
    assert len(job.aside()) == 5                       # nothing is known yet
    for _ in range(2):                                 # repeated replays change nothing
        job.replay(NEW)
        assert job.count(NEW) == {("2024010110", "Alpha"): 3, ("2024010110", "Beta"): 1, ("2024010109", "Old"): 3}
        assert job.aside() == ["777", "None"]
    job.send("998", "100")
    assert job.count(NEW)["2024010110", "Alpha"] == 5


def test_batch_stopped_before_its_commit_is_not_done_again(spark, tmp_path):
    job = Job(spark, tmp_path)
    job.send("998", "100")
    job.count(OLD)
    job.replay(NEW)
    os.remove(tmp_path / "checkpoint/commits/0")       # as after a crash at the end of the batch
    os.remove(tmp_path / "checkpoint/commits/.0.crc")
    assert job.count(NEW)["2024010110", "Alpha"] == 2


def test_batch_stopped_between_its_tables_is_redone(spark, tmp_path, monkeypatch):
    job = Job(spark, tmp_path)
    job.send("998", "100")
    write = snapshots.write_version

    def fail(df, root, *args):
        if root == job.tables.totals:
            raise OSError("made-up failure before the totals")
        write(df, root, *args)

    monkeypatch.setattr(province_failures.snapshots, "write_version", fail)
    with pytest.raises(Exception, match="made-up failure"):
        job.count(OLD)
    monkeypatch.undo()
    assert job.aside() == []                           # the batch is not final
    assert job.count(NEW) == {("2024010110", "Alpha"): 2, ("2024010110", "Beta"): 50, ("2024010109", "Old"): 3}


def test_new_checkpoint_is_refused(spark, tmp_path):
    job = Job(spark, tmp_path)
    job.send("100")
    job.count(OLD)
    with pytest.raises(ValueError, match="another checkpoint"):
        keep_failures(spark, file_stream(spark, f"{tmp_path}/log"), lambda: dimension(spark), job.tables, f"{tmp_path}/other", AVAILABLE_NOW)

"""Stretches of failing top-ups, in batch and as a live table.

All records are made up for the test.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tests.test_incidents import decoded, messages, payload, rows
from topupwatch.operators.outages import channel_outages
from topupwatch.sinks import snapshots
from topupwatch.streaming.channel_outages import OutageTables, keep_outages
from topupwatch.streaming.running import AVAILABLE_NOW
from topupwatch.streaming.sources import file_stream


def result(stamp, code="1", channel="web"):
    return payload(stamp, code=code, channelCode=channel)


def test_stretches(spark):
    log = [result(t) for t in ("20231231230000", "20231231235959", "20240101005959")]                  # over midnight, a full hour's pause
    log += [result(t) for t in ("20240101020000", "20240101030001", "20240101040001", "20240101040001")]   # one second too long, then three
    log += [result("20240101050000"), result("20240101050000", "0000"), result("20240101050000")]       # a success comes before its equals
    log += [result(t, channel="Web") for t in ("20240101050000", "20240101050001")] + [payload("20240101050002", code="1")] * 3
    assert rows(channel_outages(decoded(spark, log))) == [
        ("web", "20231231230000000", "20240101005959000", 3), ("web", "20240101030001000", "20240101040001000", 3)]


def by_hand(results):
    """Stretches of (channel, time, failed) in order."""
    found, open_runs = [], {}
    for channel, time, failed in sorted(results):
        run = open_runs.get(channel)
        if not failed or (run and time - run[-1] > timedelta(hours=1)):
            found += [(channel, open_runs.pop(channel))] if run else []
            run = None
        if failed:
            open_runs[channel] = [*(run or []), time]
    return sorted((c, f"{r[0]:%Y%m%d%H%M%S}000", f"{r[-1]:%Y%m%d%H%M%S}000", len(r)) for c, r in [*found, *open_runs.items()] if len(r) > 2)


def test_live_table_equals_batch_in_any_order(spark, tmp_path):
    rng = random.Random(6)
    start = datetime(2024, 2, 28)
    results = [(rng.choice("ab"), start + timedelta(minutes=rng.randrange(60 * 72), seconds=rng.randrange(3)), rng.random() < 0.93) for _ in range(700)]
    want, tables = by_hand(results), OutageTables.below(str(tmp_path))
    assert len(want) > 10
    log = messages(spark, [result(f"{t:%Y%m%d%H%M%S}", "1" if failed else "0000", c) for c, t, failed in results])
    assert rows(channel_outages(decoded(spark, [r.value for r in log.collect()]))) == want
    for part in range(3):                            # the job stops and goes on after each part
        log.where(f"offset % 3 = {part}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        keep_outages(spark, file_stream(spark, f"{tmp_path}/log"), tables, f"{tmp_path}/checkpoint", AVAILABLE_NOW)
    assert rows(snapshots.read_current(spark, tables.table)) == want


def test_late_records_join_and_split_stretches(spark, tmp_path):
    tables = OutageTables.below(str(tmp_path))

    def after(name, *log):
        messages(spark, log).withColumnRenamed("topic", "_").selectExpr(f"'{name}' topic", "partition", "offset", "timestamp", "key", "value").write.mode("append").parquet(f"{tmp_path}/log")
        keep_outages(spark, file_stream(spark, f"{tmp_path}/log"), tables, f"{tmp_path}/checkpoint", AVAILABLE_NOW)
        return [r[1:] for r in rows(snapshots.read_current(spark, tables.table))]

    early, late = ["20240101220000", "20240101221000", "20240101222000"], ["20240102000000", "20240102000100", "20240102000200"]
    two = [(early[0] + "000", early[2] + "000", 3), (late[0] + "000", late[2] + "000", 3)]
    assert after("first", *map(result, early + late)) == two
    assert after("joins", result("20240101231000")) == [(early[0] + "000", late[2] + "000", 7)]
    assert after("splits", result("20240101233000", "0000")) == [(early[0] + "000", "20240101231000000", 4), two[1]]

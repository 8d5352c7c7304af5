"""Tables that streams keep current: checkpoints, exact money, damaged positions."""

from __future__ import annotations

import pytest

from topupwatch.plans import batch
from topupwatch.sinks import snapshots
from topupwatch.streaming import live, running


def test_a_new_checkpoint_on_a_written_table_is_refused(spark, tmp_path):
    target, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    rows = spark.createDataFrame([("a", 1)], "k string, n int")
    running.refuse_foreign_table(spark, target, checkpoint)            # no table yet
    snapshots.create_table(rows, target)
    running.refuse_foreign_table(spark, target, checkpoint)            # only the seed
    snapshots.upsert_version(spark, target, rows, ["k"], 1)
    with pytest.raises(ValueError, match="another checkpoint"):
        running.refuse_foreign_table(spark, target, checkpoint)
    (tmp_path / "checkpoint" / "offsets").mkdir(parents=True)          # a crash before the first commit
    running.refuse_foreign_table(spark, target, checkpoint)


def test_running_money_adds_up_exactly(spark, tmp_path):
    root, types = str(tmp_path / "money"), {"money": "double"}
    for version, fee in enumerate(("0.10", "0.20"), 1):
        part = spark.sql(f"SELECT '2024050112' AS hour, CAST({fee} AS decimal(38,2)) AS money")
        live._add_then_upsert(spark, root, part, ["hour"], ["money"], version, types)
    assert snapshots.read_current(spark, f"{root}/table").first().money == 0.3


def test_damaged_positions_start_at_the_earliest_offset(spark, odd, tmp_path):
    (tmp_path / "offset_commits.parquet").write_bytes(b"made-up damaged file")
    (tmp_path / "topup_messages.parquet").symlink_to(f"{odd}/topup_messages.parquet")
    every = spark.read.parquet(f"{odd}/topup_messages.parquet").select("topic", "partition", "offset").distinct()
    assert batch.source_resume_offsets(spark, str(tmp_path)).count() == every.count()

"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F

from topupwatch.sinks import snapshots
from topupwatch.sources.offsets import saved_positions
from topupwatch.sources.tables import read_table
from topupwatch.plans import batch, landed, publish
from topupwatch.streaming import running


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()     # let AQE settle the plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_parses_once_and_dedups_by_hash(spark, sf001):
    plan = _plan(batch.daily_overview(spark, sf001))
    assert plan.count("from_json") == 1
    assert "SortAggregate" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_province_report_broadcasts_dimension_after_partial_aggregation(spark, sf001):
    plan = _plan(batch.province_success_rate(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # the record side is aggregated per code before the join
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]


def test_scan_reads_only_needed_columns_and_pushes_group_filter(spark, sf001):
    plan = _plan(saved_positions(read_table(spark, sf001, "offset_commits"), "topup-monitor"))
    assert "EqualTo(group_id,topup-monitor)" in plan.split("PushedFilters")[-1]
    overview_plan = _plan(batch.daily_overview(spark, sf001))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in overview_plan


def test_counter_hashes_decode_once(spark, sf001):
    plan = _plan(publish.sink_daily_counters(spark, sf001))
    assert plan.count("from_json") == 1


def test_landed_reports_have_a_single_shuffle(spark, odd, tmp_path):
    from topupwatch.plans import live
    target = str(tmp_path / "landed")
    live.ingest_messages(spark, odd, target, str(tmp_path / "checkpoint"))
    plan = _plan(landed.daily_overview(spark, target))
    assert plan.count("Exchange") == 1


def test_all_rejects_decode_each_input_once(spark, sf001):
    from topupwatch.operators import rejects
    from topupwatch.plans import inputs
    found = rejects.all_rejects(inputs.decoded(spark, sf001), inputs.lines(spark, sf001),
                                inputs.dimension(spark, sf001))
    assert _plan(found).count("from_json") == 2      # broker records, archive lines


def test_archive_reports_aggregate_lines_in_one_pass(spark, sf001):
    from topupwatch.operators import reports
    from topupwatch.plans import inputs
    minutes = reports.request_code_minutes(inputs.lines(spark, sf001))
    plan = _plan(minutes)
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") <= 2                 # spread (if any) + one aggregation


def _rows_with_their_task(spark):
    """Four rows, each from a partition of its own, with the task that worked it out."""
    task = F.udf(lambda: TaskContext.get().taskAttemptId(), "long").asNondeterministic()
    return spark.range(4, numPartitions=4).select("id", task().alias("task"))


def _tasks_behind(spark, root):
    table = snapshots.read_current(spark, root)
    assert len(table.inputFiles()) == 1
    return table.where("task >= 0").select("task").distinct().count()


def test_a_snapshot_in_one_file_is_worked_out_by_many_tasks(spark, tmp_path):
    root = str(tmp_path / "table")
    snapshots.write_version(_rows_with_their_task(spark), root, 1)
    assert _tasks_behind(spark, root) == 4


def test_an_upsert_is_worked_out_by_many_tasks(spark, tmp_path):
    root = str(tmp_path / "table")
    snapshots.create_table(spark.createDataFrame([(0, -1), (9, -1)], "id long, task long"), root)
    snapshots.upsert_version(spark, root, _rows_with_their_task(spark), ["id"], 1)
    assert snapshots.read_current(spark, root).count() == 5
    assert _tasks_behind(spark, root) == 4


def test_changed_rows_of_a_micro_batch_are_worked_out_by_many_tasks(spark, tmp_path):
    root = str(tmp_path / "table")
    shape = lambda rows: _rows_with_their_task(spark).join(F.broadcast(rows), "id")
    running.upsert_each_batch(spark, root, ["id"], shape)(spark.range(4), 0)
    assert _tasks_behind(spark, root) == 4


def test_running_totals_are_worked_out_by_many_tasks(spark, tmp_path):
    root = str(tmp_path / "totals")
    running.add_into(spark, root, _rows_with_their_task(spark), ["id"], ["task"], 1)
    assert _tasks_behind(spark, root) == 4

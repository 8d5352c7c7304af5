"""Stream source options, saved positions and the province dimension size check."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from topupwatch.operators.lookup import broadcast_if_small
from topupwatch.sources.offsets import (
    offset_ledger_current, records_from_saved_positions, saved_positions,
)
from topupwatch.streaming.sources import kafka_options, starting_offsets_json


def test_kafka_options_cap_each_trigger_per_partition():
    opts = kafka_options("broker-1:9092,broker-2:9092", ["topup-log", "topup-log-b2b"],
                         partitions=6)
    assert opts["subscribe"] == "topup-log,topup-log-b2b"
    assert opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == str(1200 * 6)


def test_starting_offsets_keep_hyphenated_topics_apart(spark):
    positions = spark.createDataFrame([("topup-log", 0, 10), ("topup-log", 1, 7),
                                       ("topup-log-b2b", 0, 3)],
                                      "topic string, partition int, next_offset long")
    assert json.loads(starting_offsets_json(positions)) == {
        "topup-log": {"0": 10, "1": 7}, "topup-log-b2b": {"0": 3}}


def test_latest_commit_wins_even_when_it_resets(spark):
    commits = spark.createDataFrame([
        ("g", "t-1", 0, 50, "2024-05-01 10:00:00"),
        ("g", "t-1", 0, 50, "2024-05-01 10:00:00"),      # identical repeat
        ("g", "t-1", 0, 0, "2024-05-02 10:00:00"),       # later reset to 0
        ("g", "t-1", 1, 5, "2024-05-01 10:00:00"),
        ("g", "t-1", 1, 9, "2024-05-01 10:00:00"),       # tie on the stamp
    ], "group_id string, topic string, partition int, next_offset long, committed_at string")
    commits = commits.withColumn("committed_at", F.to_timestamp("committed_at"))
    got = {(r.partition): r.next_offset for r in offset_ledger_current(commits).collect()}
    assert got == {0: 0, 1: 9}


def test_resume_reads_from_saved_position_or_from_zero(spark):
    messages = spark.createDataFrame(
        [("a-b", 0, o) for o in range(5)] + [("a-b", 0, 3)] + [("a-b", 1, o) for o in range(3)],
        "topic string, partition int, offset long")
    commits = spark.createDataFrame([("g", "a-b", 0, 3, "2024-05-01 10:00:00"),
                                     ("other", "a-b", 1, 2, "2024-05-01 10:00:00")],
                                    "group_id string, topic string, partition int, "
                                    "next_offset long, committed_at string")
    got = sorted(tuple(r) for r in records_from_saved_positions(messages, saved_positions(commits, "g")).collect())
    assert got == [("a-b", 0, 3), ("a-b", 0, 4), ("a-b", 1, 0), ("a-b", 1, 1), ("a-b", 1, 2)]
    assert records_from_saved_positions(messages, None).count() == 8


def test_broadcast_only_after_size_check(spark):
    small = spark.createDataFrame([("1", "A")], "code string, province string")
    hinted = broadcast_if_small(small)
    plan = hinted.join(spark.range(10).selectExpr("cast(id as string) as code"), "code")
    assert "BroadcastHashJoin" in plan._jdf.queryExecution().executedPlan().toString()
    assert broadcast_if_small(small, max_rows=0) is small


def test_jdbc_merge_statements_name_every_column():
    from topupwatch.sinks.jdbc import merge_statement, mysql_upsert_statement
    mysql = mysql_upsert_statement("failprovince", "stage", ["hour", "province", "cnt"],
                                   ["hour", "province"])
    assert mysql == ("INSERT INTO failprovince (`hour`, `province`, `cnt`) SELECT `hour`, "
                     "`province`, `cnt` FROM stage ON DUPLICATE KEY UPDATE `cnt` = VALUES(`cnt`)")
    merge = merge_statement("recharge_hour", "stage", ["hour", "cnt", "money"], ["hour"])
    assert 'ON t."hour" = s."hour"' in merge
    assert 'UPDATE SET "cnt" = s."cnt", "money" = s."money"' in merge


def test_read_log_files_numbers_lines_exactly_across_blocks(spark, tmp_path):
    from topupwatch.sources.json_lines import read_log_files, source_json_lines
    folder = tmp_path / "logs"
    folder.mkdir()
    expected = {}
    for name, count, end in (("a.log", 300, "\n"), ("b.log", 7, "\r\n"), ("c.log", 1, "\n")):
        lines = [f'{{"serviceName":"sendRechargeReq","n":{i}}}' for i in range(count)]
        lines[count // 2] = "   "                      # a whitespace-only line
        (folder / name).write_text("".join(line + end for line in lines))
        for i, line in enumerate(lines):
            expected[(name, i + 1)] = line + ("\r" if end == "\r\n" else "")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")   # many blocks per file
    try:
        got = read_log_files(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert {(r.file_name.rsplit("/", 1)[-1], r.line_no): r.line for r in got} == expected
    decoded = source_json_lines(read_log_files(spark, str(folder)))
    assert decoded.where("corrupt").count() == 3


def test_province_file_last_line_wins(spark, tmp_path):
    from topupwatch.sources.province import read_province_file
    path = tmp_path / "province.txt"
    path.write_text("100\tAlpha\n200\tBeta\textra\n300\tOld\n300\tGamma\n")
    got = {r.code: r.province for r in read_province_file(spark, str(path)).collect()}
    assert got == {"100": "Alpha", "200": "Beta", "300": "Gamma"}


def test_resume_falls_back_to_earliest_when_positions_are_unreadable(spark, odd, tmp_path):
    import os

    from topupwatch.plans import batch
    folder = str(tmp_path / "no_commits")
    spark.read.parquet(os.path.join(odd, "topup_messages.parquet")).write.parquet(
        os.path.join(folder, "topup_messages.parquet"))
    got = batch.source_resume_offsets(spark, folder)
    every = spark.read.parquet(os.path.join(odd, "topup_messages.parquet")).select(
        "topic", "partition", "offset").distinct()
    assert got.count() == every.count()


def test_dimension_size_proof_is_carried_and_respected(spark):
    from topupwatch.operators.lookup import _is_checked, size_checked
    from topupwatch.sources.province import source_province_tsv
    lines = spark.createDataFrame([(1, "100\tAlpha"), (2, "200\tBeta")], "line_no long, line string")
    dim = source_province_tsv(lines)
    assert _is_checked(dim.select("code", "province"))
    assert not _is_checked(size_checked(dim.drop("province"), evidence=lines, max_rows=1))

"""Hand-built log records with results worked out by hand from the rules.

All rows are made up for the test.  N is a result notification, S an
outgoing request.  Rows 1-9 arrive in the first micro-batch, 10-13 in the
second; row 11 is a late record for an earlier hour.
"""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from topupwatch.operators import overview, reports
from topupwatch.sinks import snapshots
from topupwatch.sources.json_lines import source_json_lines
from topupwatch.sources.messages import decoded_messages
from topupwatch.sources.province import source_province_tsv
from topupwatch.streaming import live
from topupwatch.streaming.running import AVAILABLE_NOW
from topupwatch.streaming.sources import BROKER_RECORD_SCHEMA, file_stream

N, S = "reChargeNotifyReq", "sendRechargeReq"
ROWS = [
    # batch, service, interface, business, province, requestId, notify time, fee
    (0, N, "0000", "0000", "100", "20240101095958000", "20240101095959500", "10.00"),
    (0, N, "0000", "0000", "100", "20240101095959900", "20240101100000100", "20.50"),
    (0, N, "0000", "1001", "200", "20240101100005000", "20240101100006000", "30.00"),
    (0, N, "0001", "0000", "200", "20240101100007000", "20240101100008000", "77.00"),
    (0, "RECHARGENOTIFYREQ", "0000", "0000", "300", "20240101100010000",
     "20240101100010250", "5.00"),
    (0, S, "0000", "0000", "100", "20240101100100000", None, "50.00"),
    (0, S, "0000", "0000", "100", "20240101100130000", None, "25.00"),
    (0, S, "0000", "0000", "100", "20240101100200000", None, "10.00"),
    (0, S, "0000", "2002", "100", "20240101100230000", None, "99.00"),
    (1, N, "0000", "1001", "200", "20240101105959000", "20240101110001000", "40.00"),
    (1, N, "0000", "0000", "100", "20240101093000000", "20240101093000400", "1.25"),
    (1, N, "0000", "0000", "200", "20240102000000000", "20240102000000100", "100.00"),
    (1, "otherService", "0000", "0000", "100", "20240102000001000", None, "3.00"),
]
DIMENSION = [(1, "100\tAlpha"), (2, "200\tBeta"), (3, "300\tOld"), (4, "300\tGamma")]


def _payload(row):
    _, service, interface, business, province, request_id, notify, fee = row
    obj = {"serviceName": service, "interFacRst": interface, "bussinessRst": business,
           "provinceCode": province, "requestId": request_id, "chargefee": fee}
    if notify is not None:
        obj["receiveNotifyTime"] = notify
    return json.dumps(obj)


def _messages(spark, batch=None):
    rows = [("top-ups", i % 3, i, None, None, _payload(r))
            for i, r in enumerate(ROWS) if batch is None or r[0] == batch]
    return spark.createDataFrame(rows, BROKER_RECORD_SCHEMA).withColumn(
        "timestamp", F.to_timestamp(F.lit("2024-01-02 00:00:00")))


def _dimension(spark):
    return source_province_tsv(spark.createDataFrame(DIMENSION, "line_no long, line string"))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_overview(spark):
    got = _rows(overview.daily_overview(decoded_messages(_messages(spark))))
    assert got == [("20240101", 5, 3, 31.75, 5100, 8085100), ("20240102", 1, 1, 100.0, 100, 100)]
    minutes = _rows(overview.minute_order_count(decoded_messages(_messages(spark))))
    assert minutes == [("20240101", "0930", 1), ("20240101", "0959", 2),
                       ("20240101", "1000", 1), ("20240101", "1059", 1),
                       ("20240102", "0000", 1)]


def test_province_and_hourly_reports(spark):
    decoded = decoded_messages(_messages(spark))
    dim = _dimension(spark)
    assert _rows(reports.province_hour_failures(decoded, dim)) == [("2024010110", "Beta", 2)]
    assert _rows(reports.top_provinces(decoded, dim)) == [
        ("Alpha", 3, "1.0"), ("Beta", 3, "0.3"), ("Gamma", 1, "1.0")]
    assert _rows(reports.hourly_success_totals(decoded)) == [
        ("2024010109", 3, 31.75), ("2024010110", 1, 5.0), ("2024010200", 1, 100.0)]


def test_request_reports(spark):
    lines = spark.createDataFrame(
        [("logs/gw/topup-20240101.log", i + 1, _payload(r)) for i, r in enumerate(ROWS)],
        "file_name string, line_no long, line string")
    decoded = source_json_lines(lines)
    dim = _dimension(spark)
    assert _rows(reports.request_failure_rate(decoded, dim)) == [("Alpha", 1, "0.2")]
    assert _rows(reports.request_minute_totals(decoded, dim)) == [
        ("Alpha", "202401011001", 2, 75.0), ("Alpha", "202401011002", 1, 10.0)]
    assert _rows(reports.request_hour_totals(decoded, dim)) == [("Alpha", "2024010110", 3, 85.0)]


def test_copies_count_once_and_resends_count_again(spark):
    first = _messages(spark, 0).where(F.col("offset") == 0)
    copy = first                                             # same record delivered twice
    resend = first.withColumn("offset", F.lit(100).cast("long"))   # same payload, new offset
    decoded = decoded_messages(first.unionByName(copy).unionByName(resend))
    assert _rows(overview.daily_order_count(decoded)) == [("20240101", 2)]


def test_stream_state_carries_over_a_restart(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / n) for n in ("in", "t", "c"))
    _messages(spark, 0).write.parquet(landing + "/b0")
    live.hourly_success_totals(spark, file_stream(spark, landing + "/*"), target, checkpoint, trigger=AVAILABLE_NOW)
    assert _rows(snapshots.read_current(spark, target)) == [
        ("2024010109", 2, 30.5), ("2024010110", 1, 5.0)]
    _messages(spark, 1).write.parquet(landing + "/b1")
    live.hourly_success_totals(spark, file_stream(spark, landing + "/*"), target, checkpoint, trigger=AVAILABLE_NOW)
    assert _rows(snapshots.read_current(spark, target)) == [
        ("2024010109", 3, 31.75), ("2024010110", 1, 5.0), ("2024010200", 1, 100.0)]


def test_legacy_ranking_only_touches_active_provinces(spark, tmp_path):
    landing, target, checkpoint = (str(tmp_path / n) for n in ("in", "t", "c"))
    dim = _dimension(spark)
    _messages(spark, 0).write.parquet(landing + "/b0")
    live.top_active_provinces(spark, file_stream(spark, landing + "/*"), dim, target, checkpoint, trigger=AVAILABLE_NOW)
    _messages(spark, 1).write.parquet(landing + "/b1")
    query = live.top_active_provinces(spark, file_stream(spark, landing + "/*"), dim, target,
                                      checkpoint, trigger=AVAILABLE_NOW)
    assert query.lastProgress["numInputRows"] > 0
    versions = snapshots.finished_versions(spark, target)
    second = snapshots.read_version(spark, target, versions[-1])
    first = snapshots.read_version(spark, target, versions[-2])
    assert _rows(first) == [("Alpha", "1.0", 2), ("Beta", "0.0", 1), ("Gamma", "1.0", 1)]
    # Gamma is idle in the second batch: its row is not refreshed, only kept.
    assert _rows(second) == [("Alpha", "1.0", 3), ("Beta", "0.3", 3), ("Gamma", "1.0", 1)]


# Deliberately broken payloads, made up for the test.
ODD_PAYLOADS = [
    ('{"serviceName":"reChargeNotifyReq","interFacRst":"0000","bussinessRst":"0000",'
     '"provinceCode":"100","requestId":"20240101100000000","receiveNotifyTime":'
     '"20240101100000100","chargefee":"5"}', None),                              # clean
    ('{"serviceName":"reChargeNotifyReq","interFacRst":"0000"', "corrupt"),        # truncated
    ("[]", "corrupt"),
    (None, "corrupt"),
    ('{"interFacRst":"0000"}', "missing serviceName"),
    ('{"serviceName":"reChargeNotifyReq"}', "missing interFacRst"),
    ('{"serviceName":"reChargeNotifyReq","interFacRst":"0000","requestId":"2024",'
     '"receiveNotifyTime":"20240101100000100","bussinessRst":"0000","chargefee":"5"}',
     "invalid start stamp"),
    ('{"serviceName":"reChargeNotifyReq","interFacRst":"0000","requestId":"20240101100000000",'
     '"receiveNotifyTime":"2024010110000010","bussinessRst":"0000","chargefee":"5"}',
     "invalid end stamp"),
    ('{"serviceName":"reChargeNotifyReq","interFacRst":"0000","requestId":"20240101100000000",'
     '"receiveNotifyTime":"20240101100000100","chargefee":"5"}', "missing bussinessRst"),
    ('{"serviceName":"reChargeNotifyReq","interFacRst":"0000","requestId":"20240101100000000",'
     '"receiveNotifyTime":"20240101100000100","bussinessRst":"0000","chargefee":"x"}',
     "invalid fee"),
    ('{"serviceName":"reChargeNotifyReq","interFacRst":"0000","requestId":"20240101100000000",'
     '"receiveNotifyTime":"20240101100000100","bussinessRst":"1001","chargefee":"x"}', None),
    ('{"serviceName":"sendRechargeReq"}', None),                                 # not selected
    ('{"serviceName":"RECHARGENOTIFYREQ"}', None),                               # other reports
]


def test_overview_quarantine_reasons(spark):
    from topupwatch.operators import rejects
    rows = [("t-1", 0, i, None, None, text) for i, (text, _) in enumerate(ODD_PAYLOADS)]
    messages = spark.createDataFrame(rows, BROKER_RECORD_SCHEMA).withColumn(
        "timestamp", F.to_timestamp(F.lit("2024-01-02 00:00:00")))
    decoded = decoded_messages(messages)
    got = {r.offset: r.reason for r in rejects.message_rejects(decoded, "daily_overview").collect()}
    want = {i: reason for i, (_, reason) in enumerate(ODD_PAYLOADS) if reason}
    assert got == want
    days = _rows(overview.daily_overview(decoded))
    assert days == [("20240101", 2, 1, 5.0, 200, 200)]


def test_latency_profile_matches_brute_force(spark, sf001):
    from topupwatch.plans import batch, inputs
    profile = {r.day: r for r in batch.daily_latency_profile(spark, sf001).collect()}
    records = overview.overview_records(inputs.decoded(spark, sf001)).select(
        "day", "latency_ms").collect()
    by_day: dict[str, list[int]] = {}
    for r in records:
        by_day.setdefault(r.day, []).append(r.latency_ms)
    assert set(profile) == set(by_day)
    for day, values in by_day.items():
        values.sort()
        got = profile[day]
        assert got.orders == len(values)
        assert got.negative_latency == sum(v < 0 for v in values)
        assert got.max_latency_ms == values[-1]
        for p, v in ((0.5, got.p50_latency_ms), (0.95, got.p95_latency_ms)):
            # v is a value of the day whose rank is the p-quantile rank
            at_most = sum(x <= v for x in values)
            below = sum(x < v for x in values)
            assert v in values and below < p * len(values) + 1 and at_most >= p * len(values) - 1


def _success(offset, request_id, fee="10.00"):
    payload = json.dumps({"serviceName": N, "interFacRst": "0000", "bussinessRst": "0000",
                          "provinceCode": "100", "requestId": request_id,
                          "receiveNotifyTime": request_id, "chargefee": fee})
    return ("top-ups", 0, offset, None, None, payload)


def test_watermark_variant_drops_only_records_later_than_the_bound(spark, tmp_path):
    """A record is dropped once a watermark from an earlier batch has passed it
    (Spark filters late rows against the previous batch's watermark when
    stateful operators are chained), so the late record comes third."""
    landing = str(tmp_path / "in")
    arrivals = [
        [_success(0, "20240101120000000"), _success(1, "20240101130500000")],
        [_success(2, "20240101131000000")],
        [_success(3, "20240101113000000"),     # 1 h 40 behind the newest: kept
         _success(4, "20240101080000000")],    # 5 h behind: past the 2 h bound
    ]
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, BROKER_RECORD_SCHEMA).withColumn(
            "timestamp", F.to_timestamp(F.lit("2024-01-02 00:00:00"))).coalesce(1).write.parquet(
            f"{landing}/b{i}")
    bounded, always = str(tmp_path / "bounded"), str(tmp_path / "always")
    live.watermarked_hourly_totals(spark, file_stream(spark, landing + "/*", 1), bounded,
                                   str(tmp_path / "c1"), lateness="2 hours", trigger=AVAILABLE_NOW)
    live.hourly_success_totals(spark, file_stream(spark, landing + "/*", 1), always,
                               str(tmp_path / "c2"), trigger=AVAILABLE_NOW)
    assert _rows(snapshots.read_current(spark, bounded)) == [
        ("2024010111", 1, 10.0), ("2024010112", 1, 10.0), ("2024010113", 2, 20.0)]
    assert _rows(snapshots.read_current(spark, always)) == [
        ("2024010108", 1, 10.0), ("2024010111", 1, 10.0), ("2024010112", 1, 10.0),
        ("2024010113", 2, 20.0)]

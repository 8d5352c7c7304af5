"""Reports on lost, late, repeated and failing top-ups, on hand-worked rows.

All records are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from topupwatch.operators import alerts, audit, failures, lateness, matching, resends, statements
from topupwatch.sources.messages import decoded_messages
from topupwatch.sources.offsets import consumer_group_lag
from topupwatch.sources.province import source_province_tsv
from topupwatch.streaming.sources import BROKER_RECORD_SCHEMA

N, S = "reChargeNotifyReq", "sendRechargeReq"


def at(stamp):
    return datetime.strptime(stamp, "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)


def payload(stamp, service=N, code="0000", fee="10.00", province="100", **more):
    return json.dumps({"serviceName": service, "interFacRst": "0000", "bussinessRst": code, "provinceCode": province,
                       "requestId": f"{stamp}000", "receiveNotifyTime": f"{stamp}500", "chargefee": fee} | more)


def messages(spark, payloads, arrived="20240102000000"):
    """Broker records; a payload may come with its own time of arrival."""
    pairs = [p if isinstance(p, tuple) else (p, arrived) for p in payloads]
    return spark.createDataFrame([("logs", 0, i, at(t), None, p) for i, (p, t) in enumerate(pairs)], BROKER_RECORD_SCHEMA)


def decoded(spark, payloads, copies=True):
    rows = messages(spark, payloads)
    return decoded_messages(rows.union(rows) if copies else rows)       # every record delivered twice


def dimension(spark, *lines):
    return source_province_tsv(spark.createDataFrame(list(enumerate(lines or ["100\tAlpha", "101\tAlpha", "200\tBeta"])), "line_no long, line string"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_unanswered_topups(spark):
    got = matching.unanswered_topups(decoded(spark, [
        payload("20240101100000", S), payload("20240101100000", N.upper(), code=None),     # answered, the result code does not matter
        payload("20240101110000", S), payload("20240101110000", S),                        # waiting, sent twice
        payload("20240101120000"),                                                         # a result without a request
        payload("20240101130000", S, interFacRst="0001"), payload("20240101130000", S, requestId="short"),
        payload("20240101140000", S, requestId="20240101140000000a"), payload("20240101140000", requestId="20240101140000000A")]))
    assert rows(got) == [("20240101110000000", "notification", 2), ("20240101120000000", "request", 1),
                         ("20240101140000000A", "request", 1), ("20240101140000000a", "notification", 1)]


def test_double_counted_topups(spark):
    first = payload("20240101100000", fee="10.005")
    got = resends.double_counted_topups(decoded(spark, [
        first, first, json.dumps(dict(reversed(json.loads(first).items())) | {"retMsg": "again"}),   # one result, sent three times
        payload("20240101100000", fee="10.01"),                                  # another fee text is another result
        payload("20240101100000", code="1"), payload("20240101100000", code="1"),
        payload("20240102100000", orderId=None), payload("20240103100000", code="1")]))
    assert rows(got) == [("20240101", 6, 40.04, 3, 20.02), ("20240102", 1, 10.0, 0, 0.0), ("20240103", 1, 0.0, 0, 0.0)]


def test_late_arrival_loss(spark):
    got = lateness.late_arrival_loss(decoded(spark, [
        (payload("20240101100000"), "20240101100000"), (payload("20240101100000", fee="0.1"), "20240101105959"),
        (payload("20240101100000"), "20240101095900"), (payload("20240101100000", fee="5"), "20240102100000"),
        (payload("20240101100000", code="1"), "20240105000000")]))
    assert rows(got) == [(-1, 1, 10.0, 3, 15.1), (0, 2, 10.1, 1, 5.0), (24, 1, 5.0, 0, 0.0)]


def test_failure_spikes(spark):
    def hour(stamp, orders, failures, province="100"):
        return [payload(f"{stamp}0000", code="1" if i < failures else "0000", province=province) for i in range(orders)]

    got = alerts.failure_spikes(decoded(spark, [
        *hour("2023123123", 8, 1), *hour("2024010100", 4, 1, "101"),       # 1 of 4 is just double 1 of 8
        *hour("2024010122", 2, 1),                                        # 1 of 2 after 2 of 12
        *hour("2024010123", 1, 0), *hour("2024010124", 3, 3),              # no such hour: invalid stamps
        *hour("2024010322", 2, 2),                                        # nothing in the 24 hours before
        *hour("2024010101", 5, 0, "200"), *hour("2024010201", 4, 1, "200"), *hour("2024010302", 1, 1, "200"),
        *hour("2024010101", 5, 5, "999")]), dimension(spark))
    assert rows(got) == [("Alpha", "2024010122", 2, 1, 12, 2), ("Beta", "2024010201", 4, 1, 5, 0)]


def test_consumer_group_lag(spark):
    records = [("a-b", p, o, at(f"202401010000{o:02}"), None, None) for p, o in [(0, 0), (0, 1), (0, 1), (0, 4), (1, 2), (1, 3)]]
    commits = [("one", "a-b", 0, 4, at("20240101000000")), ("one", "a-b", 0, 1, at("20240102000000")), ("two", "a-b", 0, 2, at("20240101000000")),
               ("two", "a-b", 1, 9, at("20240101000000")), ("two", "gone", 0, 7, at("20240101000000")), ("new", "a-b", 2, 0, at("20240101000000"))]
    got = consumer_group_lag(spark.createDataFrame([*records, ("other", 0, 0, at("20240101000000"), None, None)], BROKER_RECORD_SCHEMA),
                             spark.createDataFrame(commits, "group_id string, topic string, partition int, next_offset long, committed_at timestamp"))
    waiting = [(*r[:5], r[5] and f"{r[5]:%S}") for r in got.collect()]
    assert sorted(waiting, key=str) == [
        ("new", "a-b", 0, 0, 3, "00"), ("new", "a-b", 1, 0, 2, "02"), ("new", "a-b", 2, 0, 0, None),
        ("one", "a-b", 0, 1, 2, "01"), ("one", "a-b", 1, 0, 2, "02"), ("one", "a-b", 2, 0, 0, None),
        ("two", "a-b", 0, 2, 1, "04"), ("two", "a-b", 1, 9, 0, None), ("two", "a-b", 2, 0, 0, None), ("two", "gone", 0, 7, 0, None)]


def test_faulty_stored_figures(spark):
    log = decoded(spark, [payload("20240102100000"), payload("20240102100000", code="1"), payload("20240103110000", code="1", province="200")])
    figures = audit.recomputed_figures(audit.code_minute_totals(log), dimension(spark))
    stored = audit.stored_figures(
        spark.createDataFrame([("2024010110", "Alpha", 7),       # before the log begins
                               ("2024010210", "Alpha", 1), ("2024010210", "Alpha", 2), ("2024010210", "Old", 1)], "hour string, province string, cnt int"),
        spark.createDataFrame([("2024010210", 1, 10.004), ("2024010310", 1, 1.0)], "hour string, cnt int, money double"),
        spark.createDataFrame([("20240102", "rechargeCount", "two"), ("20240102", "successRechargeCount", "1"), ("20240102", "rechargeMoney", "1.0E1"),
                               ("20240102", "rechargeTime", "1000"), ("20240102", "1000", "2"), ("20240103", "rechargeCount", "1"),
                               ("20240103", "rechargeTime", "501"), ("20240103", "rechargeMoney", "none")], "hash_key string, field string, value string"))
    assert rows(audit.faulty_figures(stored, figures)) == [
        ("daily", "20240102", "rechargeCount", "different", None, 2.0),
        ("daily", "20240103", "1100", "missing", None, 1.0),
        ("daily", "20240103", "rechargeMoney", "extra", None, None),
        ("daily", "20240103", "rechargeTime", "different", 501.0, 500.0),
        ("failures", "2024010210", "Alpha", "different", 2.0, 1.0),
        ("failures", "2024010210", "Old", "extra", 1.0, None),
        ("failures", "2024010311", "Beta", "missing", None, 1.0),
        ("hourly", "2024010310", "cnt", "extra", 1.0, None),
        ("hourly", "2024010310", "money", "extra", 1.0, None)]


def test_empty_log(spark):
    log = decoded(spark, [])
    empty = [matching.unanswered_topups(log), resends.double_counted_topups(log), lateness.late_arrival_loss(log),
             alerts.failure_spikes(log, dimension(spark))]
    assert all(df.count() == 0 for df in empty)


def test_volume_drops(spark):
    log = [payload(f"202401{day:02}100{i}00") for day in range(1, 8) for i in range(2)]           # two each day at ten
    log += [payload("20240108100000"), payload("20240108110000", province="200"), payload("20240109093000", province="101"), payload("20240110110000", province="200")]
    got = alerts.volume_drops(decoded(spark, log), dimension(spark))
    # One of fourteen on the 8th is just half; the 9th has none at ten; the 10th ends at eleven.
    assert rows(got) == [("Alpha", "2024010910", 0, 13), ("Alpha", "2024011009", 0, 1), ("Alpha", "2024011010", 0, 11), ("Beta", "2024010911", 0, 1)]


def test_channel_statements(spark):
    def order(number, stamp, **more):
        return payload(stamp, **{"orderId": number, "channelCode": "web", "shouldfee": "12"} | more)

    sold = statements.sold_orders(decoded(spark, [
        (order("1", "20240101100000"), "20240101100001"), (order("1", "20240101100000", fee="9.995"), "20240101100002"),     # the later one counts
        (order("2", "20240101100000"), "20240101100001"), (order("2", "20240101100000", code="1"), "20240101100002"),       # withdrawn
        order("3", "20240101235959", shouldfee=None), order("3", "20240101235959", shouldfee="x"),
        order("4", "20240101100000", fee="free"), payload("20240101100000", orderId="5"), order(None, "20240101100000")]))
    assert rows(statements.channel_statements(sold)) == [("web", "20240101", 2, 12.0, 20.0)]
    assert sorted(r.orderId for r in sold.where("not billable").collect()) == ["4", "5"]


def test_failure_reasons(spark):
    log = [payload(f"2024010{day}100000", code=code, retMsg=message) for day, code, message in [
        (2, "1", "order 12 of 345 failed"), (1, "1", "order 7 of 8 failed"), (1, "2", "order 7 of 8 failed"), (1, "1", None), (3, "1", ""), (1, "1", "Order ٣"), (1, "0000", "fine")]]
    got = failures.failure_reasons(messages(spark, log).union(messages(spark, log)))
    day = [f"2024010{i}100000000" for i in range(4)]
    assert rows(got) == [("1", "", 2, day[1], day[3]), ("1", "Order ٣", 1, day[1], day[1]), ("1", "order # of # failed", 2, day[1], day[2]), ("2", "order # of # failed", 1, day[1], day[1])]


def test_failure_hotspots(spark):
    log = [payload("20240101100000", code=code, province=province, channelCode=channel, sysId="a") for code, province, channel in [
        ("1", "100", "web"), ("1", "101", "web"), ("0000", "200", "web"), ("0000", "200", "app"), ("1", "999", None), ("0000", "999", None)]]
    got = failures.failure_hotspots(decoded(spark, log), dimension(spark))
    # Half of all fail.  Alpha fails one beyond that, the web half a one; the system alone is no excess.
    assert sorted(((r.province, r.channel, r.system, r.orders, r.failures, r.place) for r in got.collect()), key=str) == sorted([
        ("Alpha", None, None, 2, 2, 1), ("Alpha", "web", None, 2, 2, 1), ("Alpha", None, "a", 2, 2, 1), ("Alpha", "web", "a", 2, 2, 1),
        (None, "web", None, 3, 2, 5), (None, "web", "a", 3, 2, 5)], key=str)

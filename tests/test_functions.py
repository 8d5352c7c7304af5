"""Edge cases of the column expressions on small hand-built rows."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from topupwatch.functions import (
    end_stamp_valid, fee_amount, format_rate, int32_or_null, key_day, key_hour,
    key_minute, key_minute_of_day, latency_digits, latency_ms, service_is_ignoring_case,
    start_stamp_valid,
)
from topupwatch.functions.payload import LOG_FIELDS, decode_payload
from topupwatch.sources.province import source_province_tsv


def test_start_stamp_rules(spark):
    rows = [("20240501092238074" + "1234567890123", True),
            ("20240230120000000", False),   # February 30th
            ("20240229235959999", True),    # leap day
            ("20240501246000000", False),   # hour 24
            ("20240501235960000", False),   # second 60
            ("2024050109223807", False),    # 16 digits
            ("A0240501092238074", False),
            ("", False), (None, False)]
    df = spark.createDataFrame(rows, "rid string, expect boolean")
    got = df.select(start_stamp_valid("rid").alias("v"), "expect").collect()
    assert [r.v for r in got] == [r.expect for r in got]


def test_time_keys_are_prefixes(spark):
    df = spark.createDataFrame([("202405010922380741234",), ("2024",)], "requestId string")
    got = df.select(key_day(), key_hour(), key_minute(), key_minute_of_day()).collect()
    assert tuple(got[0]) == ("20240501", "2024050109", "202405010922", "0922")
    assert tuple(got[1]) == (None, None, None, None)


def test_latency_legacy_digits_and_true_ms(spark):
    df = spark.createDataFrame([
        ("20240101095959900" + "0" * 13, "20240101100000100"),
        ("20240101100000000", "20240101095959000"),    # end before start
        ("20240310015959000", "20240310030000000"),    # across a DST change elsewhere
        ("20240101100000000", "2024010110000010"),     # truncated end stamp
    ], "requestId string, receiveNotifyTime string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(latency_digits(), latency_ms(),
                        end_stamp_valid()).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got[0])[:2] == (4040200, 200)
    assert tuple(got[1])[:2] == (-4041000, -1000)
    assert tuple(got[2])[:2] == (14041000, 3601000)
    assert tuple(got[3]) == (None, None, False)


@pytest.mark.parametrize("text,expect", [
    ("19.605", Decimal("19.61")), ("-19.605", Decimal("-19.61")), ("50", Decimal("50.00")),
    ("49.0", Decimal("49.00")), ("9.8", Decimal("9.80")), ("19.6049", Decimal("19.60")),
    ("x", None), ("", None), (None, None), ("1e2", None), (" 5", None), ("5.", None),
    (".5", None), ("12345678901234567890", None),
])
def test_fee_amount(spark, text, expect):
    df = spark.createDataFrame([(text,)], "chargefee string")
    assert df.select(fee_amount().alias("a")).first().a == expect


def test_int32_or_null(spark):
    df = spark.createDataFrame([("1",), ("-7",), ("2147483648",), ("1.0",), (None,)], "p string")
    assert [r.v for r in df.select(int32_or_null("p").alias("v")).collect()] == [
        1, -7, None, None, None]


def test_format_rate_rounds_half_even_on_float(spark):
    pairs = [(1, 4, "0.2"), (7, 20, "0.3"), (19, 20, "0.9"), (1, 20, "0.1"), (5, 20, "0.2"),
             (15, 20, "0.8"), (96, 100, "1.0"), (0, 3, "0.0"), (3, 3, "1.0"), (3, 8, "0.4")]
    df = spark.createDataFrame(pairs, "a long, n long, expect string")
    got = df.select(format_rate("a", "n").alias("r"), "expect").collect()
    assert [r.r for r in got] == [r.expect for r in got]


def test_service_match_folds_ascii_only(spark):
    names = ["reChargeNotifyReq", "RECHARGENOTIFYREQ", "rechargenotifyreq",
             "reChargeNotifyReq ", "reChargeNotİfyReq", None]
    df = spark.createDataFrame([(n,) for n in names], "serviceName string")
    got = [r.m for r in df.select(service_is_ignoring_case("reChargeNotifyReq").alias("m")).collect()]
    assert got == [True, True, True, False, False, None]


def _strict_fields(text):
    """Python's strict JSON reading of one payload, as the decoder should see it."""
    if text is None:
        return True, {}
    try:
        obj = json.loads(text)
    except ValueError:
        return True, {}
    if not isinstance(obj, dict):
        return True, {}

    def show(v):
        if v is None:
            return None
        if isinstance(v, str):
            return v
        if isinstance(v, bool):
            return "true" if v else "false"
        if isinstance(v, (dict, list)):
            return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
        return repr(v) if isinstance(v, float) else str(v)
    return False, {k: show(obj.get(k)) for k in LOG_FIELDS}


EDGE_PAYLOADS = [
    '{"serviceName":"a","chargefee":49.0,"prodCnt":1}', '{"serviceName":"x\\u00e9"}',
    '  {"serviceName":"b"}\r', '{"serviceName":"b"}\t\n', '{"ServiceName":"case"}',
    '{"serviceName":{"n":[1,2]}}', '{"serviceName":true}', '{"serviceName":null}', '{}',
    '{"a":1} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}]', '[]', '[{"a":1}]',
    'null', '"text"', '5', '', '   ', 'junk', '{"a":', None,
]


def test_decoder_agrees_with_strict_json_on_edge_rows(spark):
    df = spark.createDataFrame(list(enumerate(EDGE_PAYLOADS)), "i int, value string")
    got = {r.i: r for r in decode_payload(df, "value", ["i"]).collect()}
    for i, text in enumerate(EDGE_PAYLOADS):
        corrupt, fields = _strict_fields(text)
        assert got[i].corrupt == corrupt, text
        for name in LOG_FIELDS:
            assert got[i][name] == fields.get(name), (text, name)


def test_decoder_agrees_with_strict_json_on_tables(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "topup_messages.parquet")
        raw = spark.read.parquet(path).select("topic", "partition", "offset", "value")
        rows = decode_payload(raw, "value", ["topic", "partition", "offset", "value"]).collect()
        for r in rows:
            corrupt, fields = _strict_fields(r.value)
            assert r.corrupt == corrupt, r.value
            if not corrupt:
                for name in LOG_FIELDS:
                    assert r[name] == fields[name], (r.value, name)


def test_province_dimension_last_line_wins_and_keeps_text(spark):
    lines = spark.createDataFrame([
        (1, "100\tAlpha"), (2, "200\tBeta\textra"), (3, "300\tOld"), (4, "300\tGamma"),
        (5, "400\t Spaced Név "), (6, "500\tAlpha"),
    ], "line_no long, line string")
    got = {r.code: r.province for r in source_province_tsv(lines).collect()}
    assert got == {"100": "Alpha", "200": "Beta", "300": "Gamma", "400": " Spaced Név ",
                   "500": "Alpha"}


def test_province_line_without_name_fails(spark):
    lines = spark.createDataFrame([(1, "100\tAlpha"), (2, "200")], "line_no long, line string")
    with pytest.raises(Exception, match="without a name"):
        source_province_tsv(lines).collect()


def test_decode_keeps_single_parse_in_plan(spark):
    df = spark.createDataFrame([(1, '{"serviceName":"a","interFacRst":"0000"}')],
                               "i int, value string")
    out = decode_payload(df, "value", ["i"]).where(
        (F.col("serviceName") == "a") & (F.col("interFacRst") == "0000") & ~F.col("corrupt"))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_decoder_keeps_number_text_and_refuses_what_is_not_json(spark):
    from topupwatch.functions.payload import decode_payload
    # Made-up payloads.
    cases = [('{"chargefee": 50.10}', "50.10"), ('{"chargefee":12345678.90 , "prodCnt":1}', "12345678.90"),
             ('{"retMsg": "\\"chargefee\\": 5}", "chargefee": "7"}', "7"), ("{'chargefee': '5'}", None),
             ('{"chargefee": NaN}', None), ('{"chargefee": 5}] {"chargefee": 6}', None),
             ('{"x": [{"a": 1}], "chargefee": 8}', "8"), ('{"chargefee": 05}', None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")
    got = {r.i: (r.corrupt, r.chargefee) for r in decode_payload(df, "text", ["i"]).collect()}
    assert got == {i: (want is None, want) for i, (_, want) in enumerate(cases)}


def test_a_trailing_newline_is_no_numeral_and_no_stamp(spark):
    from topupwatch.functions.money import fee_amount, int32_or_null
    from topupwatch.functions.stamps import end_stamp_valid
    df = spark.createDataFrame([("50\n", "20240501120000000\n")], "fee string, stamp string")
    row = df.select(fee_amount("fee").alias("fee"), int32_or_null("fee").alias("n"),
                    end_stamp_valid("stamp").alias("end")).first()
    assert (row.fee, row.n, row.end) == (None, None, False)


def test_province_code_conflicts(spark):
    from topupwatch.sources.province import province_code_conflicts
    lines = spark.createDataFrame(
        [(1, "1\tNorth"), (2, "2\tSouth"), (3, "3\tOld"), (4, "3\tNorth"), (5, "2\tSouth\textra")], "line_no long, line string")
    assert {tuple(r) for r in province_code_conflicts(lines).collect()} == {
        ("shared", "1", "North", "North"), ("shared", "3", "North", "North"), ("renamed", "3", "Old", "North")}


def test_decoder_keeps_the_text_of_nested_values(spark):
    # Made-up payloads: the text of orderId, or None for one that is no JSON object.
    nested = ['{"chargefee":5, "x" : [1.50, -0, "a\\\\\\"]}{", 1E5]}', '[ ]', '[\n\t{"a":null}\r\n]', '{"orderId":{"orderId":1.0}}',
              '["' + 'a\\n' * 20_000 + '"]']
    cases = [(f'{{"prodCnt":-0,"orderId": {value} ,"shouldfee":1.50, "sysId":"say \\"x\\": {{"}}', value) for value in nested]
    broken = ["{'a':1}", '[1,]', '[01]', '{"a" 1}', '[1.]', '[-Infinity]', '["\n"]', '[NaN]', '[1}']
    cases += [(f'{{"orderId":{value},"shouldfee":1.50}}', None) for value in broken]
    cases += [('{"orderId":{}},{"orderId":{}}', None), ('{"orderId":{}} {"orderId":{}}', None), ('[{"orderId":{}}]', None)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, text string")
    got = {r.i: r for r in decode_payload(df, "text", ["i"]).collect()}
    for i, (text, want) in enumerate(cases):
        assert (got[i].corrupt, got[i].orderId) == (want is None, want), text
        if want:
            assert (got[i].prodCnt, got[i].shouldfee, got[i].sysId) == ("-0", "1.50", 'say "x": {'), text

"""Comparing Spark results with DuckDB statements of the same query."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["topup_messages", "archive_lines", "province_lines", "offset_commits",
          "fail_hour_store", "province_rate_store", "hour_money_store", "counter_store"]


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con.execute(sql).fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def assert_same_rows(spark_rows, sql_rows, rel=1e-9):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} sql {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)

"""Per-record views: time keys, latency, outcome flags, fees, typed record,
record filters and the province attachment.

Each view keeps one row per distinct record; copies are removed after the
view is narrowed so the de-duplication shuffle carries only its columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupwatch.functions.money import fee_amount, int32_or_null
from topupwatch.functions.outcomes import failure_flag, success_flag
from topupwatch.functions.stamps import (
    key_day, key_hour, key_minute, key_minute_of_day, latency_digits, latency_ms,
)
from topupwatch.operators import filters
from topupwatch.operators.lookup import join_province as _join_province
from topupwatch.sources.json_lines import LINE_KEY
from topupwatch.sources.messages import RECORD_KEY, distinct_records


def _per_record(decoded: DataFrame, columns: list[Column], where: Column | None = None,
                only_objects: bool = True) -> DataFrame:
    cond = ~F.col("corrupt") if only_objects else F.lit(True)
    if where is not None:
        cond = cond & where
    narrow = decoded.where(cond).select(*RECORD_KEY, "timestamp", *columns)
    return distinct_records(narrow).drop("timestamp")


def key_day_view(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [key_day().alias("day")])


def key_hour_view(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [key_hour().alias("hour")])


def key_minute_of_day_view(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [key_minute_of_day().alias("minute_of_day")])


def key_minute_view(lines: DataFrame) -> DataFrame:
    """Minute bucket of each archived line that is a JSON object."""
    return lines.where(~F.col("corrupt")).select(*LINE_KEY, key_minute().alias("minute"))


def notify_latency_view(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [latency_digits().alias("latency_digits"),
                                 latency_ms().alias("latency_ms")])


def outcome_flags_view(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [success_flag().alias("success"),
                                 failure_flag().alias("failure")])


def fee_amount_view(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [fee_amount().alias("amount")])


TYPED_COLUMNS = ["bussinessRst", "channelCode", "chargefee", "clientIp", "endReqTime",
                 "orderId", "prodCnt", "provinceCode", "requestId", "viceName",
                 "shouldfee", "startReqTime", "sysId"]


def typed_log_record(decoded: DataFrame) -> DataFrame:
    """The thirteen-field typed record; a bad value nulls only its column."""
    typed = {"chargefee": fee_amount("chargefee"), "shouldfee": fee_amount("shouldfee"),
             "prodCnt": int32_or_null("prodCnt")}
    return _per_record(decoded, [typed.get(c, F.col(c)).alias(c) for c in TYPED_COLUMNS])


def filter_notify_exact(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [F.col("serviceName"), F.col("bussinessRst")],
                       filters.notify_exact())


def filter_notify(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [F.col("serviceName"), F.col("bussinessRst")],
                       filters.notify())


def filter_notify_failed(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [F.col("bussinessRst")], filters.notify_failed())


def filter_notify_success(decoded: DataFrame) -> DataFrame:
    return _per_record(decoded, [F.col("bussinessRst")], filters.notify_success())


def filter_request(lines: DataFrame) -> DataFrame:
    return lines.where(filters.request()).select(*LINE_KEY, "serviceName", "bussinessRst")


def filter_request_success(lines: DataFrame) -> DataFrame:
    return lines.where(filters.request_success()).select(*LINE_KEY, "bussinessRst")


def join_province(decoded: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each record whose province code is known, with the province name."""
    rows = decoded.where(F.col("provinceCode").isNotNull()).select(
        *RECORD_KEY, "timestamp", F.col("provinceCode"))
    named = _join_province(distinct_records(rows), dimension)
    return named.select(*RECORD_KEY, F.col("provinceCode").alias("province_code"), "province")


def _record_sql():
    from topupwatch.functions.money import FEE_AMOUNT_SQL, fee_amount_sql
    from topupwatch.functions.outcomes import NOTIFY_EXACT_SQL, NOTIFY_SQL, REQUEST_SQL
    from topupwatch.functions.payload import DECODED_LINES_SQL, DECODED_RECORDS_SQL
    from topupwatch.functions.stamps import (
        LATENCY_DIGITS_SQL, LATENCY_MS_SQL, START_STAMP_VALID_SQL,
    )
    from topupwatch.sources.province import PROVINCE_DIMENSION_SQL

    head = f"WITH {DECODED_RECORDS_SQL}\nSELECT topic, \"partition\", \"offset\", "
    objects = " FROM fields WHERE NOT corrupt"

    def prefix(start, length):
        return (f"CASE WHEN {START_STAMP_VALID_SQL} "
                f"THEN substr(requestId, {start}, {length}) END")

    typed = {"chargefee": FEE_AMOUNT_SQL, "shouldfee": fee_amount_sql("shouldfee"),
             "prodCnt": ("CASE WHEN regexp_full_match(prodCnt, '-?[0-9]+') "
                         "THEN TRY_CAST(prodCnt AS INTEGER) END")}
    typed_cols = ", ".join(f"{typed.get(c, c)} AS {c}" for c in TYPED_COLUMNS)
    return {
        "key_day": head + prefix(1, 8) + " AS day" + objects,
        "key_hour": head + prefix(1, 10) + " AS hour" + objects,
        "key_minute_of_day": head + prefix(9, 4) + " AS minute_of_day" + objects,
        "key_minute": (f"WITH {DECODED_LINES_SQL}\nSELECT file_name, line_no, "
                       + prefix(1, 12) + " AS minute FROM lfields WHERE NOT corrupt"),
        "notify_latency": head + f"{LATENCY_DIGITS_SQL} AS latency_digits, "
                          f"{LATENCY_MS_SQL} AS latency_ms" + objects,
        "outcome_flags": head + "CASE WHEN bussinessRst IS NOT NULL THEN "
                         "(bussinessRst = '0000')::INTEGER END AS success, "
                         "CASE WHEN bussinessRst IS NOT NULL THEN "
                         "1 - (bussinessRst = '0000')::INTEGER END AS failure" + objects,
        "fee_amount": head + f"{FEE_AMOUNT_SQL} AS amount" + objects,
        "typed_log_record": head + typed_cols + objects,
        "filter_notify_exact": head + "serviceName, bussinessRst FROM fields WHERE "
                               + NOTIFY_EXACT_SQL,
        "filter_notify": head + "serviceName, bussinessRst FROM fields WHERE " + NOTIFY_SQL,
        "filter_notify_failed": head + "bussinessRst FROM fields WHERE " + NOTIFY_SQL
                                + " AND bussinessRst <> '0000'",
        "filter_notify_success": head + "bussinessRst FROM fields WHERE " + NOTIFY_SQL
                                 + " AND bussinessRst = '0000'",
        "filter_request": (f"WITH {DECODED_LINES_SQL}\nSELECT file_name, line_no, "
                           f"serviceName, bussinessRst FROM lfields WHERE {REQUEST_SQL}"),
        "filter_request_success": (f"WITH {DECODED_LINES_SQL}\nSELECT file_name, line_no, "
                                   f"bussinessRst FROM lfields WHERE {REQUEST_SQL} "
                                   "AND bussinessRst = '0000'"),
        "join_province": (f"WITH {DECODED_RECORDS_SQL},\n{PROVINCE_DIMENSION_SQL}\n"
                          "SELECT f.topic, f.\"partition\", f.\"offset\", "
                          "f.provinceCode AS province_code, d.province "
                          "FROM fields f JOIN dim d ON f.provinceCode = d.code"),
    }


_SQL = _record_sql()

# DuckDB statements of the per-record views.
KEY_DAY_SQL = _SQL["key_day"]
KEY_HOUR_SQL = _SQL["key_hour"]
KEY_MINUTE_OF_DAY_SQL = _SQL["key_minute_of_day"]
KEY_MINUTE_SQL = _SQL["key_minute"]
NOTIFY_LATENCY_SQL = _SQL["notify_latency"]
OUTCOME_FLAGS_SQL = _SQL["outcome_flags"]
FEE_AMOUNT_VIEW_SQL = _SQL["fee_amount"]
TYPED_LOG_RECORD_SQL = _SQL["typed_log_record"]
FILTER_NOTIFY_EXACT_SQL = _SQL["filter_notify_exact"]
FILTER_NOTIFY_SQL = _SQL["filter_notify"]
FILTER_NOTIFY_FAILED_SQL = _SQL["filter_notify_failed"]
FILTER_NOTIFY_SUCCESS_SQL = _SQL["filter_notify_success"]
FILTER_REQUEST_SQL = _SQL["filter_request"]
FILTER_REQUEST_SUCCESS_SQL = _SQL["filter_request_success"]
JOIN_PROVINCE_SQL = _SQL["join_province"]

"""Quarantine of records a report cannot use.

A report never silently drops or half-counts a malformed record: it keeps
it aside with the first problem found.  Reasons, in checking order:
``corrupt`` (not one JSON object), ``missing serviceName``, ``missing
interFacRst``, ``invalid start stamp``, ``invalid end stamp``, ``missing
bussinessRst``, ``invalid fee`` and ``unknown province``.  Records a report
simply does not select (other services, not accepted) are not rejects.

With ``on_bad_record='fail'`` the job raises on the first reject instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupwatch.functions.money import fee_amount
from topupwatch.functions.outcomes import (
    NOTIFY_SERVICE, REQUEST_SERVICE, is_success, service_is, service_is_ignoring_case,
)
from topupwatch.functions.stamps import end_stamp_valid, start_stamp_valid
from topupwatch.operators import filters
from topupwatch.operators.lookup import broadcast_if_small
from topupwatch.sources.json_lines import LINE_KEY
from topupwatch.sources.messages import RECORD_KEY, distinct_records

REJECT_COLUMNS = ["report", "topic", "partition", "offset", "file_name", "line_no", "reason"]


def _first(*checks: tuple[Column, str]) -> Column:
    expr = None
    for cond, label in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _common(selected_service: Column) -> list[tuple[Column, str]]:
    return [
        (F.col("corrupt"), "corrupt"),
        (F.col("serviceName").isNull(), "missing serviceName"),
        (selected_service & F.col("interFacRst").isNull(), "missing interFacRst"),
    ]


def _with_known_province(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    # Reading the name makes a dimension line without one fail here too.
    names = broadcast_if_small(dimension.select(F.col("code").alias("_code"), F.col("province").alias("_name")))
    joined = rows.join(names, rows["provinceCode"] == names["_code"], "left")
    return joined.withColumn("_known", F.col("_name").isNotNull()).drop("_code", "_name")


def overview_reason() -> Column:
    """First problem of a broker record for the daily overview, else NULL."""
    chosen = filters.notify_exact()
    return _first(
        *_common(service_is(NOTIFY_SERVICE)),
        (chosen & ~start_stamp_valid(), "invalid start stamp"),
        (chosen & ~end_stamp_valid(), "invalid end stamp"),
        (chosen & F.col("bussinessRst").isNull(), "missing bussinessRst"),
        (chosen & is_success() & fee_amount().isNull(), "invalid fee"),
    )


def _reasons_for(report: str) -> tuple[Column, bool]:
    """(reason expression, needs province) for one report over its input."""
    notify_like = service_is_ignoring_case(NOTIFY_SERVICE)
    request_like = service_is_ignoring_case(REQUEST_SERVICE)
    known = F.col("_known")
    if report == "daily_overview":
        return overview_reason(), False
    if report == "province_hour_failures":
        chosen = filters.notify()
        failed = filters.notify_failed()
        return _first(*_common(notify_like),
                      (chosen & F.col("bussinessRst").isNull(), "missing bussinessRst"),
                      (failed & ~start_stamp_valid(), "invalid start stamp"),
                      (failed & ~known, "unknown province")), True
    if report == "province_success_rate":
        chosen = filters.notify()
        return _first(*_common(notify_like),
                      (chosen & F.col("bussinessRst").isNull(), "missing bussinessRst"),
                      (chosen & ~known, "unknown province")), True
    if report == "hourly_success_totals":
        chosen = filters.notify()
        ok = filters.notify_success()
        return _first(*_common(notify_like),
                      (chosen & F.col("bussinessRst").isNull(), "missing bussinessRst"),
                      (ok & ~start_stamp_valid(), "invalid start stamp"),
                      (ok & fee_amount().isNull(), "invalid fee")), False
    if report == "request_failure_rate":
        chosen = filters.request()
        return _first(*_common(request_like),
                      (chosen & F.col("bussinessRst").isNull(), "missing bussinessRst"),
                      (chosen & ~known, "unknown province")), True
    if report in ("request_minute_totals", "request_hour_totals"):
        chosen = filters.request()
        ok = filters.request_success()
        return _first(*_common(request_like),
                      (chosen & F.col("bussinessRst").isNull(), "missing bussinessRst"),
                      (ok & ~start_stamp_valid(), "invalid start stamp"),
                      (ok & fee_amount().isNull(), "invalid fee"),
                      (ok & ~known, "unknown province")), True
    raise ValueError(f"no reject rules for report {report!r}")


MESSAGE_REPORTS = ["daily_overview", "province_hour_failures", "province_success_rate",
                   "hourly_success_totals"]
LINE_REPORTS = ["request_failure_rate", "request_minute_totals", "request_hour_totals"]


def message_rejects(decoded: DataFrame, report: str,
                    dimension: DataFrame | None = None) -> DataFrame:
    """Distinct broker records ``report`` rejects, with the reason."""
    reason, needs_province = _reasons_for(report)
    rows = decoded
    if needs_province:
        rows = _with_known_province(rows, dimension)
    narrow = (rows.select(*RECORD_KEY, "timestamp", reason.alias("reason"))
              .where(F.col("reason").isNotNull()))
    return distinct_records(narrow).drop("timestamp")


def line_rejects(lines: DataFrame, report: str, dimension: DataFrame) -> DataFrame:
    """Archived lines ``report`` rejects, with the reason."""
    reason, needs_province = _reasons_for(report)
    rows = _with_known_province(lines, dimension) if needs_province else lines
    return (rows.select(*LINE_KEY, reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def _unpivot_reasons(wide: DataFrame, keys: list[str], reports: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(r).alias("report"), F.col(f"_r_{r}").alias("reason"))
                      for r in reports])
    return (wide.select(*keys, F.inline(pairs))
            .where(F.col("reason").isNotNull()))


def all_rejects(decoded: DataFrame, lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Every report's rejects in one table (``REJECT_COLUMNS``).

    Each input is decoded and looked up once: every report's reason is a
    column of the same pass, then the reasons are unpivoted to rows.
    """
    msg_rows = _with_known_province(decoded, dimension)
    wide = msg_rows.select(*RECORD_KEY, "timestamp",
                           *[_reasons_for(r)[0].alias(f"_r_{r}") for r in MESSAGE_REPORTS])
    from_messages = distinct_records(
        _unpivot_reasons(wide, RECORD_KEY + ["timestamp"], MESSAGE_REPORTS)).select(
        "report", *RECORD_KEY, F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"), "reason")
    line_rows = _with_known_province(lines, dimension)
    lwide = line_rows.select(*LINE_KEY,
                             *[_reasons_for(r)[0].alias(f"_r_{r}") for r in LINE_REPORTS])
    from_lines = _unpivot_reasons(lwide, LINE_KEY, LINE_REPORTS).select(
        "report", F.lit(None).cast("string").alias("topic"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"),
        *LINE_KEY, "reason")
    return from_messages.unionByName(from_lines)


def fail_on_first(rejects: DataFrame, report: str) -> DataFrame:
    """Pass-through that raises as soon as any reject row is evaluated."""
    boom = F.raise_error(F.concat(F.lit(f"{report}: rejected record, reason="),
                                  F.col("reason")))
    return rejects.where(F.when(F.col("reason").isNotNull(), boom).otherwise(F.lit(True)))


def _overview_rejects_sql() -> str:
    from topupwatch.functions.money import FEE_AMOUNT_SQL
    from topupwatch.functions.outcomes import NOTIFY_EXACT_SQL
    from topupwatch.functions.payload import DECODED_RECORDS_SQL
    from topupwatch.functions.stamps import END_STAMP_VALID_SQL, START_STAMP_VALID_SQL
    return f"""WITH {DECODED_RECORDS_SQL},
r AS (
  SELECT topic, "partition", "offset",
    CASE WHEN corrupt THEN 'corrupt'
         WHEN serviceName IS NULL THEN 'missing serviceName'
         WHEN serviceName = 'reChargeNotifyReq' AND interFacRst IS NULL
           THEN 'missing interFacRst'
         WHEN {NOTIFY_EXACT_SQL} AND NOT {START_STAMP_VALID_SQL} THEN 'invalid start stamp'
         WHEN {NOTIFY_EXACT_SQL} AND NOT {END_STAMP_VALID_SQL} THEN 'invalid end stamp'
         WHEN {NOTIFY_EXACT_SQL} AND bussinessRst IS NULL THEN 'missing bussinessRst'
         WHEN {NOTIFY_EXACT_SQL} AND bussinessRst = '0000' AND {FEE_AMOUNT_SQL} IS NULL
           THEN 'invalid fee'
    END AS reason
  FROM fields
)
SELECT topic, "partition", "offset", reason FROM r WHERE reason IS NOT NULL"""


# DuckDB: records the daily overview rejects, with the first problem found.
QUARANTINE_OVERVIEW_REJECTS_SQL = _overview_rejects_sql()

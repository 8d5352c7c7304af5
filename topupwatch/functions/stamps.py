"""Request and notification stamps.

Stamps are ``yyyyMMddHHmmssSSS`` wall-clock strings without a zone.  The
first 17 characters of ``requestId`` are the start stamp; ``receiveNotifyTime``
is the end stamp.  A stamp is valid when those 17 characters are ASCII digits
forming a real calendar time.  Time keys are prefixes of the valid start
stamp, so they stay plain strings and never depend on a session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STAMP_FORMAT = "yyyyMMddHHmmss.SSSX"


def _instant(stamp17: Column) -> Column:
    """Parse 17 digits as a UTC instant, NULL when not a real time.

    The pattern reads the milliseconds after an inserted dot and a literal
    ``Z`` offset, so the result is the same in every session time zone.
    """
    text = F.concat(F.substring(stamp17, 1, 14), F.lit("."),
                    F.substring(stamp17, 15, 3), F.lit("Z"))
    return F.try_to_timestamp(text, F.lit(_STAMP_FORMAT))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def start_stamp_valid(request_id: str | Column = "requestId") -> Column:
    rid = _col(request_id)
    return F.coalesce(
        rid.rlike("^[0-9]{17}") & _instant(F.substring(rid, 1, 17)).isNotNull(),
        F.lit(False))


def end_stamp_valid(notify_time: str | Column = "receiveNotifyTime") -> Column:
    end = _col(notify_time)
    return F.coalesce(end.rlike(r"^[0-9]{17}\z") & _instant(end).isNotNull(), F.lit(False))


def _start_prefix(request_id: str | Column, start: int, length: int) -> Column:
    rid = _col(request_id)
    return F.when(start_stamp_valid(rid), F.substring(rid, start, length))


def key_day(request_id: str | Column = "requestId") -> Column:
    """``yyyyMMdd`` of a valid start stamp, else NULL."""
    return _start_prefix(request_id, 1, 8)


def key_hour(request_id: str | Column = "requestId") -> Column:
    """``yyyyMMddHH`` of a valid start stamp, else NULL."""
    return _start_prefix(request_id, 1, 10)


def key_minute(request_id: str | Column = "requestId") -> Column:
    """``yyyyMMddHHmm`` of a valid start stamp, else NULL."""
    return _start_prefix(request_id, 1, 12)


def key_minute_of_day(request_id: str | Column = "requestId") -> Column:
    """``HHmm`` of a valid start stamp, else NULL."""
    return _start_prefix(request_id, 9, 4)


def start_time(request_id: str | Column = "requestId") -> Column:
    """The start stamp as a timestamp (a UTC instant), NULL when invalid."""
    rid = _col(request_id)
    return F.when(start_stamp_valid(rid), _instant(F.substring(rid, 1, 17)))


def _both_valid(request_id: str | Column, notify_time: str | Column) -> Column:
    return start_stamp_valid(request_id) & end_stamp_valid(notify_time)


def latency_digits(request_id: str | Column = "requestId",
                   notify_time: str | Column = "receiveNotifyTime") -> Column:
    """Legacy latency: both stamps read as integers and subtracted.

    Only equal to milliseconds inside one clock minute (09:59:59.900 to
    10:00:00.100 gives 4040200); kept because published counters use it.
    """
    rid, end = _col(request_id), _col(notify_time)
    return F.when(_both_valid(rid, end),
                  end.cast("long") - F.substring(rid, 1, 17).cast("long"))


def latency_ms(request_id: str | Column = "requestId",
               notify_time: str | Column = "receiveNotifyTime") -> Column:
    """True milliseconds between the start and end stamps (may be negative)."""
    rid, end = _col(request_id), _col(notify_time)
    return F.when(_both_valid(rid, end),
                  F.unix_millis(_instant(end)) - F.unix_millis(_instant(F.substring(rid, 1, 17))))


# DuckDB statements of the same rules, used to check the reports.
STAMP_FORMAT_SQL = "'%Y%m%d%H%M%S%g'"
START_STAMP_VALID_SQL = (
    "coalesce(regexp_matches(requestId, '^[0-9]{17}') AND "
    f"try_strptime(substr(requestId, 1, 17), {STAMP_FORMAT_SQL}) IS NOT NULL, false)")
END_STAMP_VALID_SQL = (
    "coalesce(regexp_full_match(receiveNotifyTime, '[0-9]{17}') AND "
    f"try_strptime(receiveNotifyTime, {STAMP_FORMAT_SQL}) IS NOT NULL, false)")
LATENCY_DIGITS_SQL = (
    f"CASE WHEN {START_STAMP_VALID_SQL} AND {END_STAMP_VALID_SQL} THEN "
    "CAST(receiveNotifyTime AS BIGINT) - CAST(substr(requestId, 1, 17) AS BIGINT) END")
LATENCY_MS_SQL = (
    f"CASE WHEN {START_STAMP_VALID_SQL} AND {END_STAMP_VALID_SQL} THEN "
    f"epoch_ms(try_strptime(receiveNotifyTime, {STAMP_FORMAT_SQL})) - "
    f"epoch_ms(try_strptime(substr(requestId, 1, 17), {STAMP_FORMAT_SQL})) END")

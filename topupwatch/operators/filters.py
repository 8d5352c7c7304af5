"""Record selection shared by the reports.

The daily overview matches the notification service name exactly; every
other report ignores the case of ASCII letters.  Both require the interface
result ``0000`` (accepted).  Corrupt records have only NULL fields, so no
filter keeps them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from topupwatch.functions.outcomes import (
    ACCEPTED, NOTIFY_SERVICE, REQUEST_SERVICE, SUCCESS, service_is,
    service_is_ignoring_case,
)


def _accepted() -> Column:
    return F.col("interFacRst") == F.lit(ACCEPTED)


def notify_exact() -> Column:
    """Accepted notifications, service name matched exactly."""
    return F.coalesce(service_is(NOTIFY_SERVICE) & _accepted(), F.lit(False))


def notify() -> Column:
    """Accepted notifications, service name matched ignoring ASCII case."""
    return F.coalesce(service_is_ignoring_case(NOTIFY_SERVICE) & _accepted(), F.lit(False))


def _failed() -> Column:
    return F.col("bussinessRst").isNotNull() & (F.col("bussinessRst") != F.lit(SUCCESS))


def _succeeded() -> Column:
    return F.col("bussinessRst") == F.lit(SUCCESS)


def notify_failed() -> Column:
    return notify() & F.coalesce(_failed(), F.lit(False))


def notify_success() -> Column:
    return notify() & F.coalesce(_succeeded(), F.lit(False))


def request() -> Column:
    """Accepted outgoing requests, service name matched ignoring ASCII case."""
    return F.coalesce(service_is_ignoring_case(REQUEST_SERVICE) & _accepted(), F.lit(False))


def request_success() -> Column:
    return request() & F.coalesce(_succeeded(), F.lit(False))

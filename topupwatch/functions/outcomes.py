"""Service selection and business outcome flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NOTIFY_SERVICE = "reChargeNotifyReq"
REQUEST_SERVICE = "sendRechargeReq"
ACCEPTED = "0000"
SUCCESS = "0000"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def service_is(name: str, column: str = "serviceName") -> Column:
    """Exact, case- and space-sensitive service match."""
    return F.col(column) == F.lit(name)


def service_is_ignoring_case(name: str, column: str = "serviceName") -> Column:
    """Match ignoring the case of ASCII letters only; white space counts."""
    folded = F.translate(F.col(column), _UPPER, _LOWER)
    return folded == F.lit(name.lower())


def is_success(code: str = "bussinessRst") -> Column:
    return F.col(code) == F.lit(SUCCESS)


def success_flag(code: str = "bussinessRst") -> Column:
    """1 for success, 0 for any other code, NULL when the code is missing."""
    return F.when(F.col(code).isNotNull(), is_success(code).cast("int"))


def failure_flag(code: str = "bussinessRst") -> Column:
    return F.lit(1) - success_flag(code)


def ignoring_case_sql(name: str, column: str = "serviceName") -> str:
    """DuckDB statement of ``service_is_ignoring_case``."""
    return f"translate({column}, '{_UPPER}', '{_LOWER}') = '{name.lower()}'"


NOTIFY_SQL = f"({ignoring_case_sql(NOTIFY_SERVICE)} AND interFacRst = '{ACCEPTED}')"
NOTIFY_EXACT_SQL = f"(serviceName = '{NOTIFY_SERVICE}' AND interFacRst = '{ACCEPTED}')"
REQUEST_SQL = f"({ignoring_case_sql(REQUEST_SERVICE)} AND interFacRst = '{ACCEPTED}')"

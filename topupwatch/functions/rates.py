"""Ratios published as one-decimal fraction strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_rate(part: str | Column, total: str | Column) -> Column:
    """``part / total`` as a fraction with one decimal, e.g. ``'0.7'``.

    The ratio is a 32-bit float, widened to double and formatted with the
    ``#0.0`` decimal pattern, which rounds half-even on the exact binary value:
    1/4 gives ``0.2``, 7/20 gives ``0.3`` and 96/100 gives ``1.0``.
    """
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    ratio = (p.cast("float") / t.cast("float")).cast("float").cast("double")
    return F.call_function("format_number", ratio, F.lit("#0.0"))


def format_rate_sql(part: str, total: str) -> str:
    """DuckDB statement of ``format_rate``: printf rounds the exact binary value half-even."""
    return f"printf('%.1f', (({part})::FLOAT / ({total})::FLOAT)::DOUBLE)"

"""Fee amounts and other numeric log fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is exact: two decimals, summed as decimals, turned into a double last.
FEE_TYPE = "decimal(18,2)"

_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_PLAIN_INTEGER = r"^-?[0-9]+\z"


def fee_amount(text: str | Column = "chargefee") -> Column:
    """A plain decimal numeral rounded half away from zero to two decimals.

    Anything else (empty, letters, exponent forms, NULL) gives NULL.  The
    string-to-decimal cast rounds half up on the magnitude, i.e. away from
    zero, and ``try_cast`` turns an overflow into NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast(FEE_TYPE))


def int32_or_null(text: str | Column) -> Column:
    """An integer numeral that fits in 32 bits, else NULL."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_PLAIN_INTEGER), t.try_cast("int"))


def fee_amount_sql(field: str = "chargefee") -> str:
    """DuckDB statement of ``fee_amount`` for checking reports."""
    return (f"CASE WHEN regexp_full_match({field}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({field} AS DECIMAL(18,2)) END")


FEE_AMOUNT_SQL = fee_amount_sql("chargefee")

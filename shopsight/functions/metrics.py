"""Exact, null-safe rates and result-type helpers.

Rates are computed in decimal arithmetic and rounded half up, so 57/800 gives
0.0713 (binary floating point would give 0.0712). A zero divisor gives NULL
instead of an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopsight.functions.columns import as_column

RATE_SCALE = 4
MONEY_SCALE = 6


def ratio(num, den, scale: int = RATE_SCALE) -> Column:
    """num / den rounded half up to ``scale`` decimals; NULL when den is 0 or NULL.

    ``num`` may be a count or a money amount (up to two decimals), ``den`` a count.
    The result is a DOUBLE holding the exactly rounded decimal value.
    """
    n = as_column(num).cast("decimal(22,2)")
    d = as_column(den).cast("decimal(18,0)")
    return F.round(F.try_divide(n, d), scale).cast("double")


def money_ratio(num, den) -> Column:
    """Money over a count, rounded half up to six decimals."""
    return ratio(num, den, MONEY_SCALE)


def flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (a NULL predicate gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def count_where(predicate: Column) -> Column:
    """Number of rows where the predicate holds, as BIGINT (0 when none)."""
    return F.coalesce(F.sum(flag(predicate)), F.lit(0)).cast("bigint")


def money(col) -> Column:
    """A decimal money amount as the DOUBLE the reports return."""
    return as_column(col).cast("double")

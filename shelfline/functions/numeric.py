"""Exact decimal arithmetic and the rounding rules of the reports.

Money and case counts stay decimals end to end so that limits compared
against sums of two-place numbers never meet binary-float error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dec(c: Column, precision: int = 18, scale: int = 2) -> Column:
    return c.cast(f"decimal({precision},{scale})")


def half_up(c: Column, scale: int = 0, precision: int = 18) -> Column:
    """Round half away from zero (SQL ``round``) and type the result."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


def half_even(c: Column, scale: int = 0, precision: int = 18) -> Column:
    """Round half to even (banker's rounding) and type the result."""
    return F.bround(c, scale).cast(f"decimal({precision},{scale})")


def safe_ratio(num: Column, den: Column, scale: int = 18) -> Column:
    """num / den as an exact decimal; NULL when den is 0 or NULL."""
    n = num.cast("decimal(38,6)") if scale else num
    return F.when(den != 0, F.try_divide(n, den.cast("decimal(38,6)")))


def change_ratio(a: Column, b: Column) -> Column:
    """Relative change round((a - b) / b, 2), half up.

    NULL when a < 0, b <= 0 or either is NULL.
    """
    a2 = a.cast("decimal(18,2)")
    b2 = b.cast("decimal(18,2)")
    return F.when((a2 >= 0) & (b2 > 0),
                  half_up(F.try_divide(a2 - b2, b2), 2))

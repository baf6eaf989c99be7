"""Arithmetic helpers that keep non-ANSI results under any session setting.

Spark 4 runs in ANSI mode by default, where division by zero raises. The
monthly statistics want NULL instead, so division goes through ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def divide(a: Column | str, b: Column | str) -> Column:
    """a / b as a double; NULL when b is zero or either side is NULL."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def square_root(c: Column | str) -> Column:
    """Square root; NaN for a negative input, NULL for NULL."""
    return F.sqrt(_col(c))


def abs_difference(a: Column | str, b: Column | str) -> Column:
    """|a - b|; NULL if either side is NULL, NaN if either is NaN."""
    return F.abs(_col(a) - _col(b))


def round_half_up(c: Column | str) -> Column:
    """Round a double to a whole number, halves away from zero; stays a double.

    Computed on the double itself, so 8.2 - 3.7 (just under 4.5) gives 4.0.
    """
    return F.round(_col(c), 0)

"""Orderings of monthly results.

Sorting runs once, after aggregation, over the small summary rather than the
raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_by_month(df: DataFrame, by: Sequence[str] = ("name",), month_col: str = "month") -> DataFrame:
    """Ascending by series then month, NULLs first (text order is time order)."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in (*by, month_col)])


def sort_nulls_last(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Ascending by month with the NULL month last."""
    return df.orderBy(F.asc_nulls_last(month_col))

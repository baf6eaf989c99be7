"""Grouped aggregates over month and year keys.

Every aggregate skips NULLs: a group with only NULLs gives NULL (0 for counts).
All of them are built-in, so Spark runs a partial aggregate before the shuffle
and a hot series costs one partial row per task, not a hot partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import divide, is_month_key, month_key, month_of_year, year_of_month_key


def group_by_month(
    df: DataFrame,
    aggregates: Mapping[str, Column],
    by: Sequence[str] = ("name",),
    date_col: str = "datetime",
) -> DataFrame:
    """One row per (``by``, month) with the named aggregates."""
    return df.groupBy(*by, month_key(date_col).alias("month")).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )


def agg_avg(c: str) -> Column:
    """Unweighted mean of the non-NULL values."""
    return F.avg(c)


def agg_sum(c: str) -> Column:
    """Sum of the non-NULL values."""
    return F.sum(c)


def agg_count(c: str) -> Column:
    """Number of non-NULL values (not rows)."""
    return F.count(c)


def agg_min(c: str) -> Column:
    """Smallest non-NULL value; NaN ranks above every number."""
    return F.min(c)


def agg_max(c: str) -> Column:
    """Largest non-NULL value; NaN ranks above every number."""
    return F.max(c)


def mean_of(sum_col: Column, count_col: Column) -> Column:
    """Sum over count, NULL for an empty group."""
    return divide(sum_col, count_col)


def group_by_year(
    df: DataFrame,
    value: str = "max_difference",
    month_col: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """Split a monthly series into one month-ordered list per calendar year.

    Only well-formed month keys are kept, so a list holds at most twelve
    elements per (``by``, year) and the collected group is bounded.
    """
    kept = df.where(is_month_key(month_col))
    return kept.groupBy(*by, year_of_month_key(month_col).alias("year")).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    month_of_year(month_col).alias("month_of_year"),
                    F.col(value).alias(value),
                )
            )
        ).alias("months")
    )

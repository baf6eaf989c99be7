"""Same-date temperature gaps between two station series.

Every right line is compared with every left line of identical date text. The
right side is kept whole: a right line without a left match yields a row with
NULL month and NULL difference. The month comes from the left side's date.

``daily_gap`` returns the compared lines themselves, so repeated dates multiply
as the definition demands. ``monthly_max_gap`` never builds that product: it
first reduces each side to one row per date (lowest and highest value plus NaN,
infinity and presence flags), joins those one-to-one, and derives the largest
gap of each date from the extremes, because
``max |r - l| = max(r_max - l_min, l_max - r_min)`` and rounding is monotone.
A date repeated a million times on both sides therefore costs two partial
aggregates, not a million-squared join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import abs_difference, month_key, round_half_up
from meteoflow.operators import group_by_year, join_on_date, select_columns
from meteoflow.plans.monthly import DEFAULT_YEARS, year_over_year


def daily_gap(left: DataFrame, right: DataFrame, keys: Sequence[str] = (), how: str = "right") -> DataFrame:
    """Rounded absolute temperature difference of every same-date line pair.

    ``left`` and ``right`` hold typed lines (``datetime``, ``temp``) of one
    series each, or of many series told apart by ``keys`` (e.g. ``pair_id``),
    in which case lines only meet lines with the same keys.
    Columns: ``keys``, left_temp, right_temp, month, difference.
    """
    lcols = {k: k for k in keys} | {"datetime": "left_datetime", "temp": "left_temp"}
    rcols = {k: f"_r_{k}" for k in keys} | {"datetime": "right_datetime", "temp": "right_temp"}
    lsel = select_columns(left, lcols)
    rsel = select_columns(right, rcols)
    if keys:
        cond = [F.col(f"_r_{k}") == F.col(k) for k in keys] + [F.col("left_datetime") == F.col("right_datetime")]
        joined = lsel.join(rsel, cond, how)
        joined = joined.withColumns({k: F.col(f"_r_{k}") for k in keys})
    else:
        joined = join_on_date(lsel, rsel, how=how)
    return joined.select(
        *keys,
        "left_temp",
        "right_temp",
        month_key("left_datetime").alias("month"),
        round_half_up(abs_difference("right_temp", "left_temp")).alias("difference"),
    )


def _date_extremes(lines: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """One row per (keys, datetime): what the gap bound needs about the temps."""
    t = F.col("temp")
    finite_or_inf = F.when(~F.isnan(t), t)
    return lines.groupBy(*keys, "datetime").agg(
        F.min(finite_or_inf).alias(f"{prefix}lo"),
        F.max(finite_or_inf).alias(f"{prefix}hi"),
        (F.count(t) > 0).alias(f"{prefix}has"),
        F.bool_or(F.isnan(t)).alias(f"{prefix}nan"),
        F.bool_or(t == F.lit(float("inf"))).alias(f"{prefix}pinf"),
        F.bool_or(t == F.lit(float("-inf"))).alias(f"{prefix}ninf"),
    )


def largest_gap(l_seen: Column) -> Column:
    """Largest rounded |r - l| over the line pairs of one date, from extremes."""
    both = F.col("r_has") & F.col("l_has")
    nan = F.col("r_nan") | F.col("l_nan") | (F.col("r_pinf") & F.col("l_pinf")) | (F.col("r_ninf") & F.col("l_ninf"))
    bound = F.greatest(F.col("r_hi") - F.col("l_lo"), F.col("l_hi") - F.col("r_lo"))
    return (
        F.when(~F.coalesce(l_seen, F.lit(False)), F.lit(None).cast("double"))
        .when(~both, F.lit(None).cast("double"))
        .when(nan, F.lit(float("nan")))
        .otherwise(round_half_up(bound))
    )


def date_extremes(lines: DataFrame, keys: Sequence[str] = (), prefix: str = "") -> DataFrame:
    """Per (``keys``, datetime): the temperature facts a gap bound needs."""
    return _date_extremes(lines, keys, prefix)


def gap_from_extremes(
    r: DataFrame, l_: DataFrame, keys: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Join right (``r_``) and left (``l_``) date extremes one-to-one into gaps.

    One row per right (keys, datetime); month and gap are NULL when no left
    line has that date. ``carry`` names further right-side columns to keep.
    """
    l_ = l_.where(F.col("datetime").isNotNull()).withColumn("l_seen", F.lit(True))
    joined = r.join(l_, [*keys, "datetime"], "left")
    seen = F.coalesce(F.col("l_seen"), F.lit(False))
    return joined.select(
        *carry,
        *keys,
        "datetime",
        F.when(seen, month_key("datetime")).alias("month"),
        largest_gap(F.col("l_seen")).alias("max_difference"),
    )


def date_max_gap(left: DataFrame, right: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Largest rounded gap per right date (and ``keys``), with the left month."""
    r = _date_extremes(right, keys, "r_")
    l_ = _date_extremes(left.where(F.col("datetime").isNotNull()), keys, "l_")
    return gap_from_extremes(r, l_, keys)


def monthly_max_gap(left: DataFrame, right: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Largest rounded same-date temperature gap per month (and ``keys``).

    Includes one row with NULL month gathering every unmatched right line.
    NaN ranks above every number, so a NaN gap makes its month NaN. Row order is
    not specified. Equals ``daily_gap(...).groupBy(*keys, "month").max("difference")``.
    """
    per_date = date_max_gap(left, right, keys)
    return per_date.groupBy(*keys, "month").agg(F.max("max_difference").alias("max_difference"))


def gap_year_over_year(
    gaps: DataFrame, years: Iterable[int] = DEFAULT_YEARS, keys: Sequence[str] = ()
) -> DataFrame:
    """Monthly maximum gap, one row per month of year, one column per chosen year."""
    return year_over_year(gaps, "max_difference", years, by=keys)


def gap_by_year(gaps: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The monthly maximum gap as one month-ordered list per calendar year."""
    return group_by_year(gaps, "max_difference", "month", by=keys)


def series_lines(obs: DataFrame, name: str) -> DataFrame:
    """Typed lines (datetime, temp) of one series, matched by exact name text."""
    return obs.where(F.col("name") == F.lit(name)).select("datetime", "temp")


__all__ = [
    "daily_gap",
    "date_extremes",
    "date_max_gap",
    "gap_from_extremes",
    "gap_by_year",
    "gap_year_over_year",
    "largest_gap",
    "monthly_max_gap",
    "series_lines",
]

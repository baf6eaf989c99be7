"""Two station series side by side on one month axis, for charting.

Each side keeps its own values on its own month: the tables are built with a
fixed-value pivot (conditional aggregates keyed by month), never by position.
Only non-NULL months appear, in month order, with a short ``yy-MM`` label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import short_month_label
from meteoflow.operators import side_by_side

TEMPERATURE_VALUES = ("avg_temp",)
WIND_VALUES = ("wind_avg", "wind_sqrt_avg")
EXTREME_VALUES = ("temp_min", "temp_max")
CHART_VALUES = ("avg_temp", "wind_avg", "wind_sqrt_avg", "temp_min", "temp_max")


def compare_series(
    monthly: DataFrame,
    left,
    right,
    values: Sequence[str],
    series_col: str = "name",
    keys: Sequence[str] = (),
    order: bool = True,
) -> DataFrame:
    """Spread the monthly ``values`` of two series into left_/right_ columns.

    ``monthly`` holds one row per (``keys``, ``series_col``, month). Rows whose
    series is neither side, or whose month is NULL, are ignored; the filter on
    the series column reaches the scan below the aggregate.
    """
    kept = monthly.where(F.col("month").isNotNull() & F.col(series_col).isin(left, right))
    wide = side_by_side(kept, [*keys, "month"], series_col, {"left_": left, "right_": right}, values)
    out = wide.select(
        *keys,
        "month",
        short_month_label("month").alias("label"),
        *[f"{side}{v}" for side in ("left_", "right_") for v in values],
    )
    return out.orderBy(*keys, "month") if order else out


def compare_temperature(monthly: DataFrame, left, right, **kw) -> DataFrame:
    """Monthly mean temperature of two series side by side (humidity left out)."""
    return compare_series(monthly, left, right, TEMPERATURE_VALUES, **kw)


def compare_wind(monthly: DataFrame, left, right, **kw) -> DataFrame:
    """Both monthly wind measures of two series side by side."""
    return compare_series(monthly, left, right, WIND_VALUES, **kw)


def compare_extremes(monthly: DataFrame, left, right, **kw) -> DataFrame:
    """Monthly lowest and highest temperature of two series side by side."""
    return compare_series(monthly, left, right, EXTREME_VALUES, **kw)

"""Monthly and daily statistics per station series.

All statistics come from one grouped aggregate per grain, so a job that needs
averages, wind and extremes scans the lines once. Series are identified by
``by`` (the written station name by default, or ``station_id``); NULL keys form
their own group. Means are not rounded; NaN enters means, and ranks above
every number in min and max.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import day_key, is_month_key, month_of_year, square_root, year_of_month_key
from meteoflow.operators import group_by_month, sort_by_month

DEFAULT_YEARS = (2020, 2021, 2022)

SUMMARY_COLUMNS = (
    "avg_temp",
    "avg_humidity",
    "wind_avg",
    "wind_sqrt_avg",
    "temp_min",
    "temp_max",
)


def monthly_stats(obs: DataFrame, by: Sequence[str] = ("name",), date_col: str = "datetime") -> DataFrame:
    """Every monthly statistic of every series in one aggregate.

    Columns: ``by``, month, lines, temp_count, humidity_count, windspeed_count,
    avg_temp, avg_humidity, wind_avg, wind_sqrt_avg, temp_min, temp_max.
    Unused columns are pruned by the optimizer, aggregates included.
    """
    out = group_by_month(
        obs,
        {
            "lines": F.count(F.lit(1)),
            "temp_count": F.count("temp"),
            "humidity_count": F.count("humidity"),
            "windspeed_count": F.count("windspeed"),
            "avg_temp": F.avg("temp"),
            "avg_humidity": F.avg("humidity"),
            "wind_avg": F.avg("windspeed"),
            "temp_min": F.min("temp"),
            "temp_max": F.max("temp"),
        },
        by=by,
        date_col=date_col,
    )
    return out.withColumn("wind_sqrt_avg", square_root("wind_avg"))


def monthly_summary(obs: DataFrame, by: Sequence[str] = ("name",)) -> DataFrame:
    """Averages, wind and extremes side by side, one row per (series, month)."""
    return monthly_stats(obs, by).select(*by, "month", *SUMMARY_COLUMNS)


def monthly_averages(obs: DataFrame, by: Sequence[str] = ("name",)) -> DataFrame:
    """Mean temperature and humidity per series and month, sorted."""
    return sort_by_month(monthly_stats(obs, by).select(*by, "month", "avg_temp", "avg_humidity"), by)


def monthly_wind(obs: DataFrame, by: Sequence[str] = ("name",)) -> DataFrame:
    """Mean wind speed per series and month and its square root, sorted.

    The second measure is the square root of the mean speed; it uses no
    wind direction.
    """
    return sort_by_month(monthly_stats(obs, by).select(*by, "month", "wind_avg", "wind_sqrt_avg"), by)


def monthly_extremes(obs: DataFrame, by: Sequence[str] = ("name",)) -> DataFrame:
    """Lowest and highest temperature per series and month, sorted."""
    return sort_by_month(monthly_stats(obs, by).select(*by, "month", "temp_min", "temp_max"), by)


def monthly_counts(obs: DataFrame, by: Sequence[str] = ("name",)) -> DataFrame:
    """Lines and readable values of each measure behind every series' month."""
    return monthly_stats(obs, by).select(
        *by, "month", "lines", "temp_count", "humidity_count", "windspeed_count"
    )


def daily_means(obs: DataFrame, by: Sequence[str] = ("name",), date_col: str = "datetime") -> DataFrame:
    """Per series and calendar day (first ten characters of the date), line count and means.

    Sub-daily and daily stations share this grain.
    """
    return obs.groupBy(*by, day_key(date_col).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("temp").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("windspeed").alias("wind_avg"),
    )


def year_over_year(
    monthly: DataFrame,
    value: str,
    years: Iterable[int] = DEFAULT_YEARS,
    by: Sequence[str] = (),
    month_col: str = "month",
) -> DataFrame:
    """One row per (``by``, month of year), one column ``y<year>`` per chosen year.

    Rows with a malformed or NULL month are left out, as are years not chosen; a
    chosen year without data gives a column of NULLs. ``monthly`` must hold at
    most one row per (``by``, month).
    """
    years = [int(y) for y in years]
    kept = monthly.where(is_month_key(month_col)).withColumns(
        {"_year": year_of_month_key(month_col), "month_of_year": month_of_year(month_col)}
    )
    kept = kept.where(F.col("_year").isin(years))
    return kept.groupBy(*by, "month_of_year").agg(
        *[F.max(F.when(F.col("_year") == F.lit(y), F.col(value))).alias(f"y{y}") for y in years]
    )


def monthly_temp_year_over_year(
    obs: DataFrame, years: Iterable[int] = DEFAULT_YEARS, by: Sequence[str] = ("name",)
) -> DataFrame:
    """Mean monthly temperature of every series, one column per chosen year."""
    averages = monthly_stats(obs, by).select(*by, "month", "avg_temp")
    return year_over_year(averages, "avg_temp", years, by)

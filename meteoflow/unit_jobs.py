"""One job per building block, each over the whole landing tables.

These jobs run a single operator or function of the library on the typed
observations of every delivered line (or on results derived from them), so
each block can be checked and timed on its own at full scale. ``gaps`` are the monthly
maximum gaps of all registered pairs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import functions as fn
from meteoflow import jobs, operators, sources
from meteoflow.plans import monthly, pairs

DEFAULT_YEARS = monthly.DEFAULT_YEARS


def _obs(spark, root):
    return jobs.observations(spark, root)


def _gaps(spark, root):
    return pairs.pair_monthly_max_gap(jobs.typed(spark, root), sources.station_pairs(spark, root))


# --- sources and sinks ------------------------------------------------------------------


def csv_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Write all observations as CSV, overwrite them with the same, read back.

    Every line must come back once: overwrite replaces the folder.
    """
    obs = _obs(spark, root)
    path = sources.fresh_dir(spark, "csv_sink")
    sources.csv_sink(obs, path)
    sources.csv_sink(obs, path)
    return sources.result_scan(
        spark, path, "name string, datetime string, temp double, humidity double, windspeed double"
    )


def result_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """Store monthly extremes as CSV and read them back with an explicit schema."""
    path = sources.fresh_dir(spark, "result_scan")
    sources.csv_sink(monthly.monthly_extremes(_obs(spark, root)), path)
    return sources.result_scan(spark, path, "name string, month string, temp_min double, temp_max double")


# --- projections ------------------------------------------------------------------------


def select_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Pick name, datetime and temp."""
    return operators.select_columns(_obs(spark, root), ["name", "datetime", "temp"])


def cast_measures_job(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines (name, datetime, four measures as text) with the measures typed."""
    raw = sources.readings(spark, root, ("name", "datetime", "temp", "humidity", "windspeed", "precip"))
    return operators.cast_measures(raw, ("temp", "humidity", "windspeed", "precip"))


def derive_column_job(spark: SparkSession, root: str) -> DataFrame:
    """Observations with their month key added."""
    return operators.derive_column(_obs(spark, root), {"month": fn.month_key("datetime")})


def drop_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Observations without temp and humidity."""
    return operators.drop_columns(_obs(spark, root), ["temp", "humidity"])


def rename_columns_job(spark: SparkSession, root: str) -> DataFrame:
    """Observations with their date and temperature renamed for a join."""
    return operators.rename_columns(_obs(spark, root), {"datetime": "left_datetime", "temp": "left_temp"})


def filter_years_job(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Monthly maximum gaps of the chosen years."""
    return operators.filter_years(_gaps(spark, root), years)


# --- joins ------------------------------------------------------------------------------


def join_on_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Right outer join of both stations' lines on their date text, for every registered pair."""
    lines = jobs.typed(spark, root)
    stations = sources.station_pairs(spark, root, ("pair_id", "left_station_id", "right_station_id"))
    left = operators.select_columns(lines, {"station_id": "left_station_id", "datetime": "left_datetime", "temp": "left_temp"})
    right = operators.select_columns(lines, {"station_id": "right_station_id", "datetime": "right_datetime", "temp": "right_temp"})
    joined = operators.join_on_date(left, right.join(stations, "right_station_id"), by=("left_station_id",))
    return joined.select("pair_id", "left_datetime", "left_temp", "right_datetime", "right_temp")


def align_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean temperatures of both stations on one month axis (full join), for every registered pair."""
    means = pairs.pair_monthly(jobs.typed(spark, root), sources.station_pairs(spark, root)).where("month is not null")

    def side(key, prefix):
        return means.where(F.col("side") == key).select("pair_id", "month", F.col("avg_temp").alias(f"{prefix}_avg_temp"))

    return operators.align_series(side(pairs.LEFT, "left"), side(pairs.RIGHT, "right"), on=("pair_id", "month"))


# --- aggregates -------------------------------------------------------------------------


def group_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """All six monthly measures per series in one grouped aggregate."""
    return monthly.monthly_summary(_obs(spark, root))


def _by_month(spark, root, aggregates):
    return operators.group_by_month(_obs(spark, root), aggregates)


def agg_avg_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly means of temperature, humidity and wind speed."""
    return _by_month(
        spark,
        root,
        {
            "avg_temp": operators.agg_avg("temp"),
            "avg_humidity": operators.agg_avg("humidity"),
            "wind_avg": operators.agg_avg("windspeed"),
        },
    )


def agg_sum_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sum of wind speed."""
    return _by_month(spark, root, {"wind_sum": operators.agg_sum("windspeed")})


def agg_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count of readable temperatures."""
    return _by_month(spark, root, {"temp_count": operators.agg_count("temp")})


def agg_min_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lowest temperature."""
    return _by_month(spark, root, {"temp_min": operators.agg_min("temp")})


def agg_max_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly highest temperature."""
    return _by_month(spark, root, {"temp_max": operators.agg_max("temp")})


def group_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Months with a gap, per pair and calendar year, as an ordered comma-joined list."""
    per_year = operators.group_by_year(_gaps(spark, root), by=("pair_id",))
    return per_year.select("pair_id", "year", F.array_join(F.col("months.month_of_year"), ",").alias("months"))


# --- sorts ------------------------------------------------------------------------------


def sort_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly maximum gaps in month order within each pair, NULL month first."""
    return operators.sort_by_month(_gaps(spark, root), by=("pair_id",))


def sort_nulls_last_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly maximum gaps in month order, NULL month last."""
    return operators.sort_nulls_last(_gaps(spark, root))


# --- scalar functions ---------------------------------------------------------------------


def month_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Month key of every observation."""
    return _obs(spark, root).select("name", "datetime", fn.month_key("datetime").alias("month"))


def short_month_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Short label of every gap month."""
    return _gaps(spark, root).select("pair_id", "month", fn.short_month_label("month").alias("label"))


def month_of_year_job(spark: SparkSession, root: str) -> DataFrame:
    """Month of year of every gap month."""
    return _gaps(spark, root).select("pair_id", "month", fn.month_of_year("month").alias("month_of_year"))


def parse_month_job(spark: SparkSession, root: str) -> DataFrame:
    """First day of every gap month."""
    return _gaps(spark, root).select("pair_id", "month", fn.parse_month("month").alias("month_start"))


def year_of_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar year of every gap month."""
    return _gaps(spark, root).select("pair_id", "month", fn.year_of(fn.parse_month("month")).alias("year"))


def divide_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean wind speed as sum over count."""
    stats = _by_month(spark, root, {"s": F.sum("windspeed"), "n": F.count("windspeed")})
    return stats.select("name", "month", fn.divide("s", "n").alias("wind_avg"))


def sqrt_job(spark: SparkSession, root: str) -> DataFrame:
    """Square root of every wind speed (NaN when negative)."""
    return _obs(spark, root).select("name", "datetime", fn.square_root("windspeed").alias("wind_sqrt"))


def abs_difference_job(spark: SparkSession, root: str) -> DataFrame:
    """Absolute same-date temperature difference of both stations of every registered pair."""
    joined = join_on_date_job(spark, root)
    return joined.select("pair_id", "right_datetime", fn.abs_difference("right_temp", "left_temp").alias("abs_difference"))


def round_half_up_job(spark: SparkSession, root: str) -> DataFrame:
    """Every temperature rounded to a whole number, halves away from zero."""
    return _obs(spark, root).select("name", "datetime", fn.round_half_up("temp").alias("temp_rounded"))

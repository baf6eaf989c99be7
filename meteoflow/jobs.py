"""Ready-to-run jobs over a landing-zone folder.

Every job takes a ``SparkSession`` and the folder holding the landing tables
(``readings``, ``uploads``, ``stations``, ``regions``, ``station_pairs`` as
Parquet) and returns a lazy ``DataFrame``. Jobs that must write (exports, the
batch job, incremental tables) write below the shared folder named by
``spark.checkpoint.dir`` and return what they wrote, read back.

Series parameters default to the first registered station pair: its two
stations' registered names for the name-based jobs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow import sources
from meteoflow.functions import read_measure
from meteoflow.plans import batch, climate, compare, forecast, gaps, history, landing, maintained, monthly, network, pairs, regional, twins
from meteoflow.plans import current as current_plan
from meteoflow.plans.observations import clean_observations

DEFAULT_YEARS = monthly.DEFAULT_YEARS


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed observations of every delivered line (name, datetime, measures)."""
    raw = sources.readings(spark, root, ("name", "datetime", "temp", "humidity", "windspeed"))
    return clean_observations(raw)


def default_pair(spark: SparkSession, root: str) -> tuple[str, str]:
    """Registered names of the first registered pair's left and right stations.

    Looks up one pair row and two station rows; nothing else reaches the driver.
    """
    pair = (
        sources.station_pairs(spark, root, ("pair_id", "left_station_id", "right_station_id"))
        .orderBy("pair_id")
        .limit(1)
    )
    st = sources.stations(spark, root, ("station_id", "name"))
    row = (
        pair.join(st.select(F.col("station_id").alias("left_station_id"), F.col("name").alias("left_name")), "left_station_id")
        .join(st.select(F.col("station_id").alias("right_station_id"), F.col("name").alias("right_name")), "right_station_id")
        .select("left_name", "right_name")
        .first()
    )
    if row is None:
        raise ValueError("no registered station pair to take default series from")
    return row["left_name"], row["right_name"]


def _pair(spark, root, left_name, right_name):
    if left_name is None or right_name is None:
        dl, dr = default_pair(spark, root)
        left_name = dl if left_name is None else left_name
        right_name = dr if right_name is None else right_name
    return left_name, right_name


# --- typed export and monthly statistics ---------------------------------------------

OBSERVATIONS_SCHEMA = "name string, datetime string, temp double, humidity double, windspeed double"
AVERAGES_SCHEMA = "name string, month string, avg_temp double, avg_humidity double"
WIND_SCHEMA = "name string, month string, wind_avg double, wind_sqrt_avg double"
EXTREMES_SCHEMA = "name string, month string, temp_min double, temp_max double"
GAP_SCHEMA = "month string, max_difference double"


def _stored_csv(spark, df, schema, label, output, sort_by=()):
    """Write ``df`` as a CSV folder (replacing it) and return it read back.

    The read-back is re-sorted by ``sort_by``: the folder holds sorted files,
    but a multi-file read has no defined order.
    """
    output = output or sources.fresh_dir(spark, label)
    sources.csv_sink(df, output)
    back = sources.result_scan(spark, output, schema)
    return back.orderBy(*[F.asc_nulls_first(c) for c in sort_by]) if sort_by else back


def clean_observations_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Export the typed five-column observations of every line as CSV; return them."""
    return _stored_csv(spark, observations(spark, root), OBSERVATIONS_SCHEMA, "observations", output)


def monthly_averages_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store mean temperature and humidity per station name and month, sorted."""
    df = monthly.monthly_averages(observations(spark, root))
    return _stored_csv(spark, df, AVERAGES_SCHEMA, "monthly_averages", output, ("name", "month"))


def monthly_wind_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store mean wind speed and its square root per station name and month, sorted."""
    df = monthly.monthly_wind(observations(spark, root))
    return _stored_csv(spark, df, WIND_SCHEMA, "monthly_wind", output, ("name", "month"))


def monthly_extremes_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store lowest and highest temperature per station name and month, sorted."""
    df = monthly.monthly_extremes(observations(spark, root))
    return _stored_csv(spark, df, EXTREMES_SCHEMA, "monthly_extremes", output, ("name", "month"))


def monthly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines and readable measure values behind each station name and month."""
    return monthly.monthly_counts(observations(spark, root))


def daily_means_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily line count and means per station name and calendar day."""
    return monthly.daily_means(observations(spark, root))


def monthly_temp_year_over_year_job(
    spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS
) -> DataFrame:
    """Mean monthly temperature per station name, one column per chosen year."""
    return monthly.monthly_temp_year_over_year(observations(spark, root), years)


# --- two-series gap and comparison -------------------------------------------------------


def daily_gap_job(spark: SparkSession, root: str, left_name: str | None = None, right_name: str | None = None) -> DataFrame:
    """Rounded same-date temperature gaps of two named series."""
    left_name, right_name = _pair(spark, root, left_name, right_name)
    obs = observations(spark, root)
    return gaps.daily_gap(gaps.series_lines(obs, left_name), gaps.series_lines(obs, right_name))


def monthly_max_gap(spark: SparkSession, root: str, left_name: str | None = None, right_name: str | None = None) -> DataFrame:
    """Largest rounded same-date temperature gap per month of two named series (lazy)."""
    left_name, right_name = _pair(spark, root, left_name, right_name)
    obs = observations(spark, root)
    return gaps.monthly_max_gap(gaps.series_lines(obs, left_name), gaps.series_lines(obs, right_name))


def monthly_max_gap_job(
    spark: SparkSession,
    root: str,
    left_name: str | None = None,
    right_name: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store the largest same-date temperature gap per month of two named series as CSV."""
    return _stored_csv(spark, monthly_max_gap(spark, root, left_name, right_name), GAP_SCHEMA, "monthly_max_gap", output)


def gap_year_over_year_job(
    spark: SparkSession,
    root: str,
    left_name: str | None = None,
    right_name: str | None = None,
    years: Iterable[int] = DEFAULT_YEARS,
) -> DataFrame:
    """Monthly maximum gap of two named series, one column per chosen year."""
    g = monthly_max_gap(spark, root, left_name, right_name)
    return gaps.gap_year_over_year(g, years).orderBy("month_of_year")


def gap_by_year_job(spark: SparkSession, root: str, left_name: str | None = None, right_name: str | None = None) -> DataFrame:
    """Monthly maximum gap of two named series, one month-ordered list per year."""
    return gaps.gap_by_year(monthly_max_gap(spark, root, left_name, right_name))


def _compare_job(fn, spark, root, left_name, right_name):
    left_name, right_name = _pair(spark, root, left_name, right_name)
    stats = monthly.monthly_stats(observations(spark, root))
    return fn(stats, left_name, right_name)


def compare_temperature_job(spark: SparkSession, root: str, left_name: str | None = None, right_name: str | None = None) -> DataFrame:
    """Monthly mean temperature of two named series side by side."""
    return _compare_job(compare.compare_temperature, spark, root, left_name, right_name)


def compare_wind_job(spark: SparkSession, root: str, left_name: str | None = None, right_name: str | None = None) -> DataFrame:
    """Both monthly wind measures of two named series side by side."""
    return _compare_job(compare.compare_wind, spark, root, left_name, right_name)


def compare_extremes_job(spark: SparkSession, root: str, left_name: str | None = None, right_name: str | None = None) -> DataFrame:
    """Monthly lowest and highest temperature of two named series side by side."""
    return _compare_job(compare.compare_extremes, spark, root, left_name, right_name)


# --- landing zone: typing, checks, current readings --------------------------------------

# Arrival-period size of one incremental batch.
BATCH_PERIOD = "year"


def typed(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines with the registered station of their file."""
    return landing.typed_lines(sources.readings(spark, root), sources.uploads(spark, root))


def ingest_readings_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Type every delivered line, attach its file's station, write it by month.

    Writes to ``target`` (a fresh folder below the shared work folder when not
    given) and returns the written table.
    """
    target = target or sources.fresh_dir(spark, "ingest_readings")
    landing.write_by_month(typed(spark, root), target)
    return landing.read_by_month(spark, target)


def incremental_ingest_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingest files batch by batch in arrival order; resumable; returns the table."""
    target = target or sources.fresh_dir(spark, "incremental_ingest")
    maintained.ingest_incrementally(
        spark, sources.readings(spark, root), sources.uploads(spark, root, ("upload_id", "station_id")), target, BATCH_PERIOD
    )
    return maintained.read_ingested(spark, target)


def validate_uploads_job(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: line counts and failures per basic check."""
    return landing.validate_uploads(
        sources.readings(spark, root), sources.uploads(spark, root), sources.stations(spark, root, ("station_id", "name"))
    )


def quarantine_readings_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Set failing lines aside with reasons; returns the quarantined lines as written.

    Failing lines go below ``passed=false`` and the others, unchanged but for an empty ``reasons``,
    below ``passed=true``. Each kind is written by itself, because a task that writes both must
    first sort all its lines.
    """
    target = target or sources.fresh_dir(spark, "quarantine")
    checked = landing.checked_lines(sources.readings(spark, root))
    for passed in ("false", "true"):
        checked.where(F.col("passed") == (passed == "true")).drop("passed").write.mode("overwrite").parquet(f"{target}/passed={passed}")
    return spark.read.schema(checked.schema).parquet(target).where("not passed").drop("passed")


def drop_repeated_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered lines with lines repeated inside a file kept once."""
    return landing.drop_repeated_lines(sources.readings(spark, root))


def upsert_current_readings_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Current reading per station and date, merged batch by batch; returns the table."""
    target = target or sources.fresh_dir(spark, "current_readings")
    maintained.upsert_incrementally(
        spark, sources.readings(spark, root), sources.uploads(spark, root, ("upload_id", "station_id")), target, BATCH_PERIOD
    )
    return maintained.read_current(spark, target)


def monthly_summary_current_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statistics per registered station over current readings."""
    return current_plan.monthly_summary_current(current_plan.current_readings(typed(spark, root)))


def refresh_monthly_summary_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Monthly station summary kept up to date batch by batch; returns the table."""
    target = target or sources.fresh_dir(spark, "monthly_summary")
    maintained.refresh_incrementally(
        spark, sources.readings(spark, root), sources.uploads(spark, root, ("upload_id", "station_id")), target, BATCH_PERIOD
    )
    return maintained.read_summary(spark, target)


def monthly_summary_history_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Every state of the monthly station summary, extended batch by batch; returns the table."""
    target = target or sources.fresh_dir(spark, "summary_history")
    history.extend_history(
        spark, sources.readings(spark, root), sources.uploads(spark, root, ("upload_id", "station_id")), target, BATCH_PERIOD
    )
    return history.read_history(spark, target)


def late_files_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file, its latest reading date and days until it landed."""
    return landing.late_files_report(
        sources.readings(spark, root, ("upload_id", "datetime")), sources.uploads(spark, root)
    )


def unregistered_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Written station names matching no registered name, with lines and files."""
    return landing.unregistered_names(
        sources.readings(spark, root, ("name", "upload_id")), sources.stations(spark, root, ("name",))
    )


def regional_monthly_averages_job(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature and humidity per region and month."""
    return regional.regional_monthly_averages(
        sources.readings(spark, root, ("upload_id", "datetime", "temp", "humidity")),
        sources.uploads(spark, root, ("upload_id", "station_id")),
        sources.stations(spark, root, ("station_id", "region_code")),
    )


def station_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """Reported and missing days per registered station and month."""
    return regional.station_coverage(
        sources.readings(spark, root, ("upload_id", "datetime")),
        sources.uploads(spark, root, ("upload_id", "station_id")),
    )


# --- every registered pair -------------------------------------------------------------


def _pairs(spark, root):
    return sources.station_pairs(spark, root, ("pair_id", "left_station_id", "right_station_id"))


def pair_daily_gap_job(spark: SparkSession, root: str) -> DataFrame:
    """Same-date temperature gaps for every registered pair."""
    return pairs.pair_daily_gap(typed(spark, root), _pairs(spark, root))


def pair_monthly_max_gap_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Store the largest same-date temperature gap per registered pair and month (Parquet)."""
    output = output or sources.fresh_dir(spark, "pair_monthly_max_gap")
    pairs.pair_monthly_max_gap(typed(spark, root), _pairs(spark, root)).write.mode("overwrite").parquet(output)
    return spark.read.schema("pair_id bigint, month string, max_difference double").parquet(output)


def pair_gap_year_over_year_job(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Monthly maximum gap per pair and month of year, one column per chosen year."""
    gap = pairs.pair_monthly_max_gap(typed(spark, root), _pairs(spark, root))
    return pairs.pair_gap_year_over_year(gap, years)


def pair_compare_temperature_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean temperatures of both stations of every pair."""
    return pairs.pair_compare_temperature(typed(spark, root), _pairs(spark, root))


def pair_compare_wind_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly wind measures of both stations of every pair."""
    return pairs.pair_compare_wind(typed(spark, root), _pairs(spark, root))


def pair_compare_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly lowest and highest temperatures of both stations of every pair."""
    return pairs.pair_compare_extremes(typed(spark, root), _pairs(spark, root))


# --- the whole batch job and its chart tables -------------------------------------------


def weather_batch_job(
    spark: SparkSession,
    root: str,
    output_root: str | None = None,
    left_name: str | None = None,
    right_name: str | None = None,
) -> DataFrame:
    """Run the whole batch job over the delivered lines of ``root``.

    Writes the cleaned export, monthly averages, wind, extremes and the pair's
    monthly maximum gap below ``output_root`` (a fresh folder below the shared
    work folder when not given) and returns the combined monthly summary.
    """
    left_name, right_name = _pair(spark, root, left_name, right_name)
    output_root = output_root or sources.fresh_dir(spark, "weather_batch")
    raw = sources.readings(spark, root, ("name", "datetime", "temp", "humidity", "windspeed"))
    return batch.run_weather_batch(spark, raw, output_root, left_name, right_name)


def weather_batch_from_csv(
    spark: SparkSession, layouts: Mapping[str, Iterable[str] | str], output_root: str, left_name: str, right_name: str
) -> DataFrame:
    """The batch job over CSV station files of several column orders.

    ``layouts`` maps each header line to the files or folders written with it.
    """
    raw = sources.csv_scan(spark, layouts, columns=("name", "datetime", "temp", "humidity", "windspeed"))
    return batch.run_weather_batch(spark, raw, output_root, left_name, right_name)


def chart_series_job(
    spark: SparkSession,
    root: str,
    left_name: str | None = None,
    right_name: str | None = None,
    years: Iterable[int] = DEFAULT_YEARS,
    results: str | None = None,
) -> DataFrame:
    """Read the batch job's stored results back and align two series for charting.

    ``results`` is the output root of an earlier batch run; without it the job runs
    first. All chart tables are written below the ``charts`` folder there, one folder
    each, and the combined one is returned.
    """
    left_name, right_name = _pair(spark, root, left_name, right_name)
    if results is None:
        results = sources.fresh_dir(spark, "weather_batch")
        weather_batch_job(spark, root, results, left_name, right_name)
    tables = batch.chart_tables(spark, results, left_name, right_name, years)
    for name, table in tables.items():
        sources.csv_sink(table, f"{results}/charts/{name}")
    return tables["chart"]


def station_quality_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines and failed checks per registered station and month."""
    return landing.station_quality_monthly(
        sources.readings(spark, root, ("name", "datetime", "temp", "humidity", "windspeed", "upload_id")),
        sources.uploads(spark, root, ("upload_id", "station_id")),
        sources.stations(spark, root, ("station_id", "name")),
    )


def pair_match_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Right lines with and without a same-date left line, per registered pair and month."""
    return pairs.pair_match_counts(typed(spark, root), _pairs(spark, root))


def resend_corrections_job(spark: SparkSession, root: str) -> DataFrame:
    """Per resent file: re-delivered station dates and temperatures changed or filled."""
    return current_plan.resend_corrections(typed(spark, root), sources.uploads(spark, root, ("upload_id", "station_id", "file_path")))


# --- climate of stations and of the network -----------------------------------------------


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    """One current reading per registered station and date."""
    return current_plan.current_readings(typed(spark, root))


def monthly_anomalies_job(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Difference of each station's month from its usual temperature in that month of the year."""
    return climate.monthly_anomalies(current_readings(spark, root), years)


def _stored(spark, frame, label):
    """``frame`` written to the shared folder, for jobs that read it more than once."""
    path = sources.fresh_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def neighbour_check_job(spark: SparkSession, root: str, k: int = 5, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Each station's monthly temperature anomaly beside that of its nearest stations."""
    stations = sources.stations(spark, root, ("station_id", "latitude", "longitude"))
    return network.neighbour_check(_stored(spark, monthly_anomalies_job(spark, root, years), "monthly_anomalies"), stations, k)


def anomaly_map_job(spark: SparkSession, root: str, radius_km: float = 250.0, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Monthly temperature anomalies on a grid of one-degree cells."""
    stations = sources.stations(spark, root, ("station_id", "latitude", "longitude"))
    return network.anomaly_map(monthly_anomalies_job(spark, root, years), stations, radius_km)


def pair_breaks_job(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each registered pair's temperature difference shifted most."""
    return climate.pair_breaks(current_readings(spark, root), _pairs(spark, root))


def station_yearbook_job(spark: SparkSession, root: str, hot: float = 30.0, wet: float = 1.0) -> DataFrame:
    """Yearly climate report of every registered station."""
    precip = read_measure("precip")
    lines = sources.readings(spark, root).withColumn("precip", F.when(climate.is_finite(precip) & (precip >= 0), precip))
    lines = landing.typed_lines(lines, sources.uploads(spark, root, ("upload_id", "station_id")), ("precip",))
    return climate.station_yearbook(current_plan.current_readings(lines, ("precip",)), hot, wet)


def climate_twins_job(spark: SparkSession, root: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """For every station the one in another region with the most similar year."""
    stations = sources.stations(spark, root, ("station_id", "region_code"))
    profiles = twins.yearly_profiles(monthly_anomalies_job(spark, root, years), stations)
    return twins.climate_twins(_stored(spark, profiles, "yearly_profiles"))


def temperature_forecast_job(
    spark: SparkSession, root: str, cut_off: dt.datetime = dt.datetime(2022, 12, 5, tzinfo=dt.timezone.utc), days: int = 28
) -> DataFrame:
    """Daily temperature of every station for ``days`` days from ``cut_off`` on."""
    return forecast.temperature_forecast(typed(spark, root), cut_off, days)


def heat_waves_job(spark: SparkSession, root: str, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Every heat wave of every registered station."""
    return climate.heat_waves(current_readings(spark, root), threshold, min_days)


def coast_inland_gap_job(spark: SparkSession, root: str) -> DataFrame:
    """Same-day temperature gap between coastal and inland stations per climate zone and month."""
    return climate.coast_inland_gap(
        current_readings(spark, root), sources.stations(spark, root, ("station_id", "kind", "region_code")), sources.regions(spark, root)
    )


def monthly_wind_vector_job(spark: SparkSession, root: str) -> DataFrame:
    """Prevailing wind direction, resultant speed and steadiness per series and month."""
    return climate.monthly_wind_vector(sources.readings(spark, root, ("name", "datetime", "windspeed", "winddir")))


def identify_unregistered_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Files of unregistered senders with the station that their lines name."""
    return landing.identify_unregistered_files(
        sources.readings(spark, root, ("upload_id", "name")),
        sources.uploads(spark, root, ("upload_id", "station_id")),
        sources.stations(spark, root, ("station_id", "name")),
    )

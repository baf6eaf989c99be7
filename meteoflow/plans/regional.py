"""Per-region and per-station views that need the station registry.

Lines are reduced per (file, month) or per (file, day) before meeting the
manifest and the registry, so those joins see a few rows per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import leading_date, month_key, read_measure


def regional_monthly_averages(readings: DataFrame, uploads: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean temperature and humidity per region and month.

    A line belongs to the region of the station registered for its file; lines
    of unregistered or unknown stations, or of stations without a region, form
    one NULL region.
    """
    t = read_measure("temp")
    h = read_measure("humidity")
    per_file = readings.groupBy("upload_id", month_key("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(t).alias("t_sum"),
        F.count(t).alias("t_n"),
        F.sum(h).alias("h_sum"),
        F.count(h).alias("h_n"),
    )
    station_of = uploads.select("upload_id", "station_id")
    region_of = stations.select("station_id", "region_code")
    located = per_file.join(station_of, "upload_id", "left").join(region_of, "station_id", "left")
    out = located.groupBy("region_code", "month").agg(
        F.sum("n").alias("lines"),
        F.count_distinct("station_id").alias("stations"),
        F.try_divide(F.sum("t_sum"), F.sum("t_n").cast("double")).alias("avg_temp"),
        F.try_divide(F.sum("h_sum"), F.sum("h_n").cast("double")).alias("avg_humidity"),
    )
    return out


def station_coverage(readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Days with at least one dated reading per registered station and month."""
    days = (
        readings.select("upload_id", leading_date("datetime").alias("day"))
        .where(F.col("day").isNotNull())
        # Most lines have a day of their own: dealt out first, no task holds a whole input split.
        .repartition("upload_id", "day")
        .distinct()
    )
    station_of = uploads.select("upload_id", "station_id").where(F.col("station_id").isNotNull())
    station_days = days.join(station_of, "upload_id", "inner").select("station_id", "day").distinct()
    per_month = station_days.groupBy("station_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days_reported"),
        F.dayofmonth(F.last_day(F.min("day"))).alias("days_in_month"),
    )
    return per_month.select(
        "station_id",
        "month",
        "days_reported",
        "days_in_month",
        (F.col("days_in_month") - F.col("days_reported")).alias("missing_days"),
    )

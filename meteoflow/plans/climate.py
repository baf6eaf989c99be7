"""Climate views of single stations and of the whole network.

Temperatures come from current readings, so corrected files count once. Lines are reduced
per station and day or month before anything is compared; windows and joins see only those
rows, however often a station reports.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import leading_date, month_key, read_measure

# Temperature that stations write for a missing value.
PLACEHOLDER = -999.0
# Differences below this are rounding noise of sums.
NOISE = 1e-9
# Wind vectors shorter than this have no direction.
CALM = 1e-9


def is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def dated_temperatures(current: DataFrame) -> DataFrame:
    """station_id, day, month and temp of current readings with a real date and temperature."""
    return current.select("station_id", leading_date("datetime").alias("day"), month_key("datetime").alias("month"), "temp").where(
        F.col("day").isNotNull() & is_finite(F.col("temp")) & (F.col("temp") != PLACEHOLDER)
    )


def daily_temperatures(current: DataFrame) -> DataFrame:
    """Mean temperature of every station's day: station_id, day, month and temp."""
    return dated_temperatures(current).groupBy("station_id", "day", "month").agg(F.avg("temp").alias("temp"))


def monthly_anomalies(current: DataFrame, years: Iterable[int]) -> DataFrame:
    """How far each station's month is from its usual temperature in that month of the year.

    The usual temperature is the mean of the monthly means in the base ``years``, and NULL
    when the station has fewer than two of them.
    """
    months = dated_temperatures(current).groupBy("station_id", "month").agg(F.avg("temp").alias("avg_temp"))
    in_base = F.substring("month", 1, 4).cast("int").isin(list(years))
    same_month = Window.partitionBy("station_id", F.substring("month", 6, 2))
    base = F.when(in_base, F.col("avg_temp"))
    usual = months.withColumns({"base_years": F.count(base).over(same_month), "mean": F.avg(base).over(same_month)})
    normal = F.when(F.col("base_years") >= 2, F.col("mean"))
    return usual.select(
        "station_id", "month", "avg_temp", "base_years", normal.alias("normal_temp"), (F.col("avg_temp") - normal).alias("anomaly")
    )


def heat_waves(current: DataFrame, threshold: float = 30.0, min_days: int = 3) -> DataFrame:
    """Longest runs of consecutive days that reach ``threshold``, of ``min_days`` or more."""
    days = dated_temperatures(current).groupBy("station_id", "day").agg(F.max("temp").alias("peak")).where(F.col("peak") >= threshold)
    # Day number minus rank stays the same for as long as no day is missing.
    rank = F.row_number().over(Window.partitionBy("station_id").orderBy("day"))
    runs = days.withColumn("run", F.unix_date("day") - rank).groupBy("station_id", "run")
    return (
        runs.agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("days"),
            F.max("peak").alias("peak_temp"),
        )
        .where(F.col("days") >= min_days)
        .drop("run")
    )


def coast_inland_gap(current: DataFrame, stations: DataFrame, regions: DataFrame) -> DataFrame:
    """Mean and largest same-day gap between coastal and inland stations, per zone and month.

    A station's day counts once, with its mean temperature. Days on which a zone lacks
    either kind of station are left out.
    """
    placed = (
        stations.where(F.col("kind").isin("coastal", "inland"))
        .join(regions.select("region_code", "climate_zone"), "region_code")
        .select("station_id", "kind", "climate_zone")
    )
    days = daily_temperatures(current)
    mean_of = lambda kind: F.avg(F.when(F.col("kind") == kind, F.col("temp")))
    gaps = days.join(placed, "station_id").groupBy("climate_zone", "month", "day").agg((mean_of("coastal") - mean_of("inland")).alias("gap"))
    return (
        gaps.where("gap is not null")
        .groupBy("climate_zone", "month")
        .agg(F.count("*").alias("days"), F.avg("gap").alias("avg_gap"), F.max(F.abs("gap")).alias("max_gap"))
    )


def pair_breaks(current: DataFrame, pairs: DataFrame) -> DataFrame:
    """The day on which each registered pair's temperature difference shifted most.

    Day means of the right minus the left station, less their mean for the month of the year,
    are split at every day; the split with the largest shift for its balance and for the spread
    of all values tells a swapped sensor or a moved station. ``score`` is the share of the
    variance that the shift explains times the number of days.
    """
    days = daily_temperatures(current).select("station_id", "day", "temp")
    side = lambda name: days.withColumnsRenamed({"station_id": f"{name}_station_id", "temp": f"{name}_temp"})
    ids = pairs.select("pair_id", "left_station_id", "right_station_id")
    both = ids.join(side("right"), "right_station_id").join(side("left"), ["left_station_id", "day"])
    gaps = both.select("pair_id", "day", (F.col("right_temp") - F.col("left_temp")).alias("gap"))
    usual = F.avg("gap").over(Window.partitionBy("pair_id", F.month("day")))
    values = gaps.select("pair_id", "day", (F.col("gap") - usual).alias("value"))

    whole = Window.partitionBy("pair_id")
    before = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        "earlier": F.count("*").over(before),
        "earlier_sum": F.sum("value").over(before),
        "days": F.count("*").over(whole),
        "sum": F.sum("value").over(whole),
        "spread": F.var_pop("value").over(whole),
    }
    later = F.col("days") - F.col("earlier")
    shift = (F.col("sum") - F.col("earlier_sum")) / later - F.try_divide("earlier_sum", "earlier")
    splits = values.withColumns(sums).withColumn("shift", shift)
    splits = splits.withColumn("score", F.try_divide(F.pow("shift", F.lit(2)) * F.col("earlier") * later / F.col("days"), F.col("spread")))
    # Of equal scores the earliest day.
    order = F.when(F.col("earlier") > 0, F.struct(F.round("score", 9), -F.unix_date("day")))
    best = splits.groupBy("pair_id").agg(
        F.count("*").alias("days"),
        F.when(F.max("value") - F.min("value") > NOISE, F.max_by(F.struct("day", "shift", "score"), order)).alias("best"),
    )
    found = ids.select("pair_id").join(best, "pair_id", "left")
    days = F.coalesce("days", F.lit(0).cast("long")).alias("days")
    return found.select("pair_id", days, F.col("best.day").alias("break_day"), "best.shift", "best.score")


def station_yearbook(current: DataFrame, hot: float = 30.0, wet: float = 1.0) -> DataFrame:
    """Frost days, hot days, rainfall, wet days and longest dry spell per station and year.

    ``current`` are current readings that keep their line's ``precip`` as a number, NULL where
    it is unknown. Days without known rain end a dry spell, as do days without readings.
    """
    temp = F.when(is_finite(F.col("temp")) & (F.col("temp") != PLACEHOLDER), F.col("temp"))
    days = current.select("station_id", leading_date("datetime").alias("day"), temp.alias("temp"), "precip").where("day is not null")
    days = days.groupBy("station_id", F.year("day").alias("year"), "day").agg(
        F.min("temp").alias("lowest"), F.max("temp").alias("highest"), F.sum("precip").alias("rain")
    )
    dry = F.coalesce(F.col("rain") < wet - NOISE, F.lit(False))
    # Day number minus dry days so far stays the same for as long as every day is dry.
    so_far = F.count(F.when(dry, True)).over(Window.partitionBy("station_id", "year").orderBy("day"))
    spells = days.withColumn("dry", dry).withColumn("spell", F.when(dry, F.unix_date("day") - so_far)).groupBy("station_id", "year", "spell")
    counts = {"frost_days": F.col("lowest") < 0, "hot_days": F.col("highest") >= hot, "wet_days": F.col("rain") >= wet - NOISE}
    parts = spells.agg(
        F.count("*").alias("days"),
        F.count(F.when(F.col("dry"), True)).alias("dry_days"),
        F.sum("rain").alias("rain_mm"),
        *[F.count(F.when(condition, True)).alias(name) for name, condition in counts.items()],
    )
    total = lambda name: F.sum(name).alias(name)
    return parts.groupBy("station_id", "year").agg(
        *map(total, ("days", "frost_days", "hot_days", "rain_mm", "wet_days")), F.max("dry_days").alias("longest_dry_spell")
    )


def monthly_wind_vector(readings: DataFrame) -> DataFrame:
    """Vector mean of the wind per series and month: speed, direction and steadiness.

    Directions are degrees clockwise from north. Lines without a readable speed of 0 or more
    and a direction from 0 to 360 are left out.
    """
    measures = {"speed": read_measure("windspeed"), "degrees": read_measure("winddir"), "month": month_key("datetime")}
    lines = readings.withColumns(measures).where(is_finite(F.col("speed")) & (F.col("speed") >= 0) & F.col("degrees").between(0, 360))
    angle = F.radians("degrees")
    means = lines.groupBy("name", "month").agg(
        F.count("*").alias("lines"),
        F.avg("speed").alias("mean_speed"),
        F.avg(F.col("speed") * F.sin(angle)).alias("east"),
        F.avg(F.col("speed") * F.cos(angle)).alias("north"),
    )
    speed = F.least(F.hypot("east", "north"), F.col("mean_speed"))
    return means.withColumn("vector_speed", speed).select(
        "name",
        "month",
        "lines",
        "mean_speed",
        "vector_speed",
        F.when(F.col("vector_speed") >= CALM, F.pmod(F.degrees(F.atan2("east", "north")), F.lit(360.0))).alias("vector_direction"),
        F.try_divide("vector_speed", "mean_speed").alias("steadiness"),
    )

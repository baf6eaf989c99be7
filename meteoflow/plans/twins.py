"""Stations of different regions with the same climate."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cells of level n are this many degrees wide, divided by 2^n; level 0 is one cell for all.
WIDEST = 128.0
FINEST = 11
# Mean, cosine and sine of a year of monthly values. Their differences between two stations
# never add up to more than the distance of the whole years.
YEAR = [2 * math.pi * month / 12 for month in range(12)]
AXES = {
    "mean": [1 / 12] * 12,
    "cosine": [math.cos(turn) / math.sqrt(72) for turn in YEAR],
    "sine": [math.sin(turn) / math.sqrt(72) for turn in YEAR],
}
CELL = ["level", *[f"{axis}_cell" for axis in AXES]]


def _cells(level: Column) -> dict[str, Column]:
    """Cell numbers of a station at ``level``."""
    number = lambda axis: F.when(level > 0, F.floor(F.col(axis) * F.pow(F.lit(2.0), level) / WIDEST)).otherwise(0)
    return {f"{axis}_cell": number(axis) for axis in AXES}


def _distance(one: str, other: str) -> Column:
    """Root of the mean squared difference of two lists of monthly values."""
    squares = F.zip_with(one, other, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square) / 12)


def yearly_profiles(anomalies: DataFrame, stations: DataFrame) -> DataFrame:
    """station_id, region_code, the twelve usual monthly temperatures and their wave.

    Stations without a region or without all twelve months are left out.
    """
    month = F.substring("month", 6, 2).alias("month")
    usual = anomalies.where("normal_temp is not null").groupBy("station_id", month).agg(F.max("normal_temp").alias("normal"))
    years = usual.groupBy("station_id").agg(F.sort_array(F.collect_list(F.struct("month", "normal")))["normal"].alias("profile"))
    placed = stations.where("region_code is not null").select("station_id", "region_code")
    # Beyond any real temperature the wave may be cut: it only gets closer to others.
    wave = lambda weights: F.greatest(F.least(sum(F.col("profile")[k] * weight for k, weight in enumerate(weights)), F.lit(1e6)), F.lit(-1e6))
    return years.where(F.size("profile") == 12).join(placed, "station_id").withColumns({axis: wave(weights) for axis, weights in AXES.items()})


def climate_twins(profiles: DataFrame) -> DataFrame:
    """For every station of :func:`yearly_profiles` the most similar one of another region.

    Similar stations have similar yearly waves, so the search runs through cells of the waves.
    The finest cell around a station that holds two regions gives a first twin. Any better
    one lies within that distance, so only stations of the cells around it, as wide as the
    distance, are compared. The result is exact; of equal distances the smaller id wins.
    """
    every = profiles.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST)))).withColumns(_cells(F.col("level")))
    one = F.struct("region_code", "station_id", "profile")
    mixed = every.groupBy(*CELL).agg(F.min(one).alias("low"), F.max(one).alias("high")).where("low.region_code != high.region_code")
    other = F.when(F.col("region_code") == F.col("low.region_code"), F.col("high.profile")).otherwise(F.col("low.profile"))
    first = every.join(mixed, CELL).withColumn("other", other).groupBy("station_id").agg(F.min(_distance("profile", "other")).alias("reach"))

    # The finest level whose cells are at least as wide as the distance; a little room for rounding.
    fitting = F.floor(F.log2(WIDEST / F.greatest(F.col("reach") * 1.000001, F.lit(WIDEST / 2**FINEST)))).cast("int")
    around = profiles.join(first, "station_id").withColumn("level", F.greatest(fitting, F.lit(0))).withColumns(_cells(F.col("level")))
    for cell in CELL[1:]:
        steps = F.when(F.col("level") > 0, F.sequence(F.col(cell) - 1, F.col(cell) + 1)).otherwise(F.array(F.col(cell)))
        around = around.withColumn(cell, F.explode(steps))
    others = every.select(*CELL, F.col("station_id").alias("twin_id"), F.col("region_code").alias("twin_region"), F.col("profile").alias("twin_profile"))
    compared = around.join(others, CELL).where("region_code != twin_region").withColumn("distance", _distance("profile", "twin_profile"))
    best = compared.groupBy("station_id").agg(F.min(F.struct("distance", "twin_id")).alias("best"))
    return best.select("station_id", "best.twin_id", "best.distance")

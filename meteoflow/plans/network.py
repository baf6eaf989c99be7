"""Stations seen as a network on the globe: nearest neighbours and maps between stations.

Distances are great-circle distances on a sphere. Positions become points in space for the
search, so neither the poles nor the date line need special care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_KM = 6371.0
# Cells of the finest grid are 4 / 2^20 earth radii wide, about 24 m.
FINEST = 20
AXES = ("x", "y", "z")


def angle(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Angle in radians between two positions in degrees, seen from the centre of the earth."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    share = half(latitude, other_latitude) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * half(longitude, other_longitude)
    return 2 * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def positions(stations: DataFrame) -> DataFrame:
    """station_id, latitude and longitude of the stations with a valid position."""
    return stations.select("station_id", "latitude", "longitude").where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def _cell(level: Column) -> dict[str, Column]:
    """Numbers of the cube that holds a position; cubes of level n are 4 / 2^n earth radii wide."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    point = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return {axis: F.floor((value + 1) * F.pow(F.lit(2.0), level) / 4).cast("int") for axis, value in zip(AXES, point)}


def _in_all_cells(places: DataFrame) -> DataFrame:
    every = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST))))
    return every.withColumns(_cell(F.col("level")))


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other stations of every station, as station_id and neighbour_id.

    Equal distances (to a millionth of a metre or so) go to the smaller station_id. Stations
    without a valid position have no neighbours and are nobody's. With ``k`` or fewer other
    stations all are neighbours.

    The search grows from cell to cell twice as wide until a station's own cell holds more
    than ``k`` stations. The nearest ones then lie within that cell's diagonal, so one look at
    the cells around it, one size up, finds them all. Dense regions use small cells and empty
    ones large cells, and only stations of neighbouring cells are ever compared. Stations at one
    place share one search.
    """
    placed = positions(stations)
    # More than k + 1 stations at one place can't all be neighbours of anyone.
    here = Window.partitionBy("latitude", "longitude").orderBy("station_id")
    candidates = placed.withColumn("rank", F.row_number().over(here)).where(F.col("rank") <= k + 1).drop("rank")
    places = _in_all_cells(candidates.groupBy("latitude", "longitude").agg(F.count("*").alias("n")))
    cell = ["level", *AXES]
    full = places.groupBy(*cell).agg(F.sum("n").alias("total")).where((F.col("total") > k) | (F.col("level") == 0)).select(*cell)
    own = places.join(full, cell).groupBy("latitude", "longitude").agg(F.greatest(F.max("level") - 1, F.lit(0)).alias("level"))
    around = own.withColumns(_cell(F.col("level")))
    for axis in AXES:
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    others = _in_all_cells(candidates).withColumnsRenamed({"station_id": "neighbour_id", "latitude": "other_latitude", "longitude": "other_longitude"})
    apart = angle(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    # Few bytes meet here but many pairs come of them, so their number of tasks is fixed.
    tasks = int(stations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = around.repartition(tasks, *cell).join(others, cell).select("latitude", "longitude", "neighbour_id", F.round(apart * 1e12).alias("distance"))
    nearest = Window.partitionBy("latitude", "longitude").orderBy("distance", "neighbour_id")
    found = pairs.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k + 1)
    lists = found.groupBy("latitude", "longitude").agg(F.sort_array(F.collect_list(F.struct("rank", "neighbour_id"))).alias("found"))
    other = F.filter("found.neighbour_id", lambda neighbour: neighbour != F.col("station_id"))
    return placed.join(lists, ["latitude", "longitude"]).select("station_id", F.explode(F.slice(other, 1, k)).alias("neighbour_id"))


def neighbour_check(anomalies: DataFrame, stations: DataFrame, k: int = 5) -> DataFrame:
    """Each station's monthly anomaly beside the mean anomaly of its ``k`` nearest stations.

    ``anomalies`` has one row per station_id and month. A difference that stays large or grows
    points to a sensor that drifts or fails, because weather moves neighbours alike.
    ``neighbours`` counts those with an anomaly in the month.
    """
    known = anomalies.where("anomaly is not null").select("station_id", "month", "anomaly")
    theirs = known.withColumnsRenamed({"station_id": "neighbour_id", "anomaly": "other"})
    around = nearest_stations(stations, k).join(theirs, "neighbour_id").groupBy("station_id", "month")
    around = around.agg(F.count("*").alias("neighbours"), F.avg("other").alias("neighbour_anomaly"))
    registered = known.join(stations.select("station_id"), "station_id", "left_semi")
    return registered.join(around, ["station_id", "month"], "left").select(
        "station_id",
        "month",
        "anomaly",
        F.coalesce("neighbours", F.lit(0).cast("long")).alias("neighbours"),
        "neighbour_anomaly",
        (F.col("anomaly") - F.col("neighbour_anomaly")).alias("difference"),
    )


def cells_in_reach(stations: DataFrame, radius_km: float) -> DataFrame:
    """One-degree cells whose centre lies within ``radius_km`` of a station: their centre and distance.

    Cells are listed from each station outwards, row by row, so none beyond its reach is looked at.
    """
    reach = min(radius_km / EARTH_KM, math.pi)
    degrees = math.degrees(reach)
    low, high = (F.floor(F.col("own_latitude") + step) for step in (-degrees, degrees))
    centres = F.transform(F.sequence(F.greatest(low, F.lit(-90)), F.least(high, F.lit(89))), lambda row: row + 0.5)
    rows = positions(stations).withColumnsRenamed({"latitude": "own_latitude", "longitude": "own_longitude"}).withColumn("latitude", F.explode(centres))
    own, centre = F.radians("own_latitude"), F.radians("latitude")
    # How far east and west the circle reaches on the row, as a cosine.
    cosine = (math.cos(reach) - F.sin(own) * F.sin(centre)) / F.greatest(F.cos(own) * F.cos(centre), F.lit(1e-12))
    width = F.degrees(F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))) + 1e-6
    first = F.floor(F.col("own_longitude") - width)
    column = F.explode(F.sequence(first, F.least(F.floor(F.col("own_longitude") + width), first + 359)))
    cells = rows.withColumn("column", column).withColumn("longitude", F.pmod(F.col("column") + 180, F.lit(360)) - 179.5)
    distance = EARTH_KM * angle(F.col("own_latitude"), F.col("own_longitude"), F.col("latitude"), F.col("longitude"))
    return cells.select("station_id", "latitude", "longitude", distance.alias("km")).where(F.col("km") <= radius_km)


def anomaly_map(anomalies: DataFrame, stations: DataFrame, radius_km: float = 250.0) -> DataFrame:
    """Anomalies of every month on a grid of one-degree cells, near stations counting more.

    A cell's value is the mean over all stations within ``radius_km`` of its centre, weighted by
    the inverse squared distance (1 km at least). Cells without such a station have no row.
    """
    weight = 1 / F.pow(F.greatest("km", F.lit(1.0)), F.lit(2))
    near = cells_in_reach(stations, radius_km).withColumn("weight", weight)
    found = anomalies.where("anomaly is not null").select("station_id", "month", "anomaly").join(near, "station_id")
    mean = F.sum(F.col("weight") * F.col("anomaly")) / F.sum("weight")
    return found.groupBy("latitude", "longitude", "month").agg(F.count("*").alias("stations"), mean.alias("anomaly"))

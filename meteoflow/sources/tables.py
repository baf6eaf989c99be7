"""Landing-zone tables.

Each table is a Parquet dataset under one root folder. Readers name the columns
they need so that column pruning reaches the scan (``ReadSchema`` lists only
those columns) and filters on them push down to the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns of each landing table, in stored order.
READINGS_COLUMNS = (
    "name",
    "datetime",
    "temp",
    "humidity",
    "windspeed",
    "precip",
    "winddir",
    "conditions",
    "remarks",
    "upload_id",
    "received_at",
)
UPLOADS_COLUMNS = ("upload_id", "station_id", "file_path", "header", "received_at", "claimed_rows")
STATIONS_COLUMNS = (
    "station_id",
    "name",
    "region_code",
    "kind",
    "latitude",
    "longitude",
    "elevation_m",
    "opened_on",
    "closed_on",
)
REGIONS_COLUMNS = ("region_code", "region_name", "climate_zone")
STATION_PAIRS_COLUMNS = ("pair_id", "left_station_id", "right_station_id", "label", "created_at")


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def load_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one table, optionally keeping only ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def readings(spark: SparkSession, root: str, columns=READINGS_COLUMNS) -> DataFrame:
    """Delivered lines, one row per line of a file; measures are text."""
    return load_table(spark, root, "readings", columns)


def uploads(spark: SparkSession, root: str, columns=UPLOADS_COLUMNS) -> DataFrame:
    """The upload manifest: one row per delivered file."""
    return load_table(spark, root, "uploads", columns)


def stations(spark: SparkSession, root: str, columns=STATIONS_COLUMNS) -> DataFrame:
    """Registered stations."""
    return load_table(spark, root, "stations", columns)


def regions(spark: SparkSession, root: str, columns=REGIONS_COLUMNS) -> DataFrame:
    """Regions that stations belong to."""
    return load_table(spark, root, "regions", columns)


def station_pairs(spark: SparkSession, root: str, columns=STATION_PAIRS_COLUMNS) -> DataFrame:
    """Registered station pairs whose same-day temperatures are compared."""
    return load_table(spark, root, "station_pairs", columns)

"""Landing-zone jobs: typing delivered lines with their file's metadata, checks
per file and per line, repeated lines, late files and unregistered names.

Joins with the upload manifest go by ``upload_id``, which is unique there; the
manifest is small next to the lines and Spark broadcasts it only when its
measured size is under the broadcast threshold, otherwise it shuffles both
sides. Where a result is per file or per name, lines are aggregated before they
meet another table, so joins see one row per (file, key) instead of one per
line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import MEASURES, is_unreadable, is_valid_datetime, leading_date, month_key, read_measure, utc_date
from meteoflow.operators import deal_out
from meteoflow.sources.tables import READINGS_COLUMNS

# Columns of the typed readings table.
TYPED_COLUMNS = ("upload_id", "station_id", "name", "datetime", *MEASURES, "received_at")
TYPED_SCHEMA = (
    "upload_id bigint, station_id bigint, name string, datetime string, "
    "temp double, humidity double, windspeed double, received_at timestamp"
)

# Line checks, in the order their names appear in a reason list.
CHECK_ORDER = ("name", "datetime", *MEASURES)


def typed_lines(readings: DataFrame, uploads: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Every delivered line, typed, with the registered station of its file.

    ``station_id`` is NULL for unregistered senders and for files missing from
    the manifest. One row per line, repeated lines included. ``more`` names further
    columns of ``readings`` to keep as they are.
    """
    files = uploads.select("upload_id", "station_id")
    return readings.join(files, "upload_id", "left").select(
        "upload_id",
        "station_id",
        "name",
        "datetime",
        *[read_measure(m).alias(m) for m in MEASURES],
        "received_at",
        *more,
    )


def write_by_month(typed: DataFrame, path: str) -> None:
    """Write typed lines partitioned by month (first seven characters of the date).

    Dynamic partition overwrite: writing a month replaces only that month's
    partition and leaves the others in place. The rebalance hint lets adaptive
    execution split a hot month over several tasks and pack small months
    together before writing.
    """
    (
        typed.withColumn("month", month_key("datetime"))
        .hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def read_by_month(spark, path: str) -> DataFrame:
    """Read a month-partitioned typed table back, month kept as text."""
    return spark.read.schema(TYPED_SCHEMA + ", month string").parquet(path).select(*TYPED_COLUMNS)


def line_checks(df: DataFrame) -> dict[str, Column]:
    """Per-line failure flags: NULL name, malformed date, unreadable measure text."""
    checks = {"name": F.col("name").isNull(), "datetime": ~is_valid_datetime("datetime")}
    checks.update({m: is_unreadable(m) for m in MEASURES})
    return checks


def failure_reasons(df: DataFrame) -> Column:
    """Names of the failed checks in fixed order, comma-joined; empty when none."""
    checks = line_checks(df)
    return F.concat_ws(",", *[F.when(checks[c], F.lit(c)) for c in CHECK_ORDER])


def checked_lines(readings: DataFrame) -> DataFrame:
    """Every line with ``reasons``, the checks it fails, and whether it ``passed`` them all."""
    return readings.withColumn("reasons", failure_reasons(readings)).withColumn("passed", F.col("reasons") == "")


def drop_repeated_lines(readings: DataFrame) -> DataFrame:
    """One row per distinct line; NULLs compare equal, text exactly."""
    return same_lines_together(readings).distinct()


def same_lines_together(readings: DataFrame) -> DataFrame:
    """Lines dealt out so that equal ones meet.

    Few lines are repeated, so looking for repeats where the lines are read would only hold
    a whole input split in memory; after dealing, a task holds its own share.
    """
    return deal_out(readings.select(*READINGS_COLUMNS), *READINGS_COLUMNS)


def validate_uploads(readings: DataFrame, uploads: DataFrame, stations: DataFrame) -> DataFrame:
    """Per delivered file: line counts, repeated lines and failures per check.

    Lines are reduced to distinct lines with their multiplicity (every check
    depends only on the line's text), then to one row per (file, written name)
    with the counts of each check, and only those rows meet the registered
    station names; a last aggregate gives one row per file, and the manifest is
    joined to that.
    """
    distinct_lines = same_lines_together(readings).groupBy(*READINGS_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    checks = line_checks(distinct_lines)
    n = F.col("n")
    per_name = distinct_lines.groupBy("upload_id", "name").agg(
        F.sum(n).alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
        *[F.sum(F.when(checks[c], n).otherwise(0)).alias(f"bad_{c}") for c in CHECK_ORDER[1:]],
    )
    registered = stations.select("station_id", F.col("name").alias("station_name"))
    file_names = uploads.select("upload_id", "station_id").join(registered, "station_id", "inner")
    named = per_name.join(file_names.select("upload_id", "station_name"), "upload_id", "left")
    name_bad = F.col("name").isNull() | (F.col("name") != F.col("station_name"))
    per_file = named.groupBy("upload_id").agg(
        F.sum("lines").alias("lines"),
        (F.sum("lines") - F.sum("distinct_lines")).alias("repeated_lines"),
        F.sum(F.when(name_bad, F.col("lines")).otherwise(0)).alias("_bad_name"),
        *[F.sum(f"bad_{c}").alias(f"bad_{c}") for c in CHECK_ORDER[1:]],
    )
    known = uploads.select("upload_id", "station_id", "claimed_rows").join(
        registered.select("station_id", F.lit(True).alias("_known")), "station_id", "left"
    )
    out = known.join(per_file, "upload_id", "left")
    zero = F.lit(0).cast("long")
    lines_c = F.coalesce(F.col("lines"), zero)
    repeated_c = F.coalesce(F.col("repeated_lines"), zero)
    return out.select(
        "upload_id",
        "station_id",
        lines_c.alias("lines"),
        repeated_c.alias("repeated_lines"),
        "claimed_rows",
        F.when(F.col("claimed_rows").isNotNull(), F.col("claimed_rows") != (lines_c - repeated_c)).alias(
            "count_mismatch"
        ),
        F.when(F.col("_known"), F.coalesce(F.col("_bad_name"), zero)).alias("bad_name"),
        *[F.coalesce(F.col(f"bad_{c}"), zero).alias(f"bad_{c}") for c in CHECK_ORDER[1:]],
    )


def late_files_report(readings: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per delivered file: latest reading date and days from it to landing (UTC)."""
    last = readings.groupBy("upload_id").agg(F.max(leading_date("datetime")).alias("last_reading_date"))
    out = uploads.select("upload_id", "station_id", "received_at").join(last, "upload_id", "left")
    return out.select(
        "upload_id",
        "station_id",
        "last_reading_date",
        "received_at",
        F.date_diff(utc_date("received_at"), F.col("last_reading_date")).alias("lag_days"),
    )


def unregistered_names(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Written names matching no registered name exactly, with lines and files.

    Lines are reduced to (name, file) counts before the anti-join, so a hot
    name costs one partial row per task.
    """
    per_file = (
        readings.where(F.col("name").isNotNull())
        .groupBy("name", "upload_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    registered = stations.select("name").distinct()
    unknown = per_file.join(registered, "name", "left_anti")
    return unknown.groupBy("name").agg(
        F.sum("n").alias("lines"),
        F.count("upload_id").alias("files"),
    )


def identify_unregistered_files(readings: DataFrame, uploads: DataFrame, stations: DataFrame) -> DataFrame:
    """The station behind each file of an unregistered sender, from the names in its lines.

    Letter case and outer spaces of names are ignored. ``station_id`` is given when the
    file's names lead to exactly one station. Only lines of such files are read into the
    aggregate, one row per file and name.
    """
    key = F.lower(F.trim("name"))
    unknown = uploads.join(stations.select("station_id"), "station_id", "left_anti").select("upload_id")
    names = readings.join(unknown, "upload_id", "left_semi").groupBy("upload_id", key.alias("key")).agg(F.count("*").alias("lines"))
    known = stations.groupBy(key.alias("key")).agg(F.count_distinct("station_id").alias("found"), F.min("station_id").alias("station_id"))
    files = names.join(known, "key", "left").groupBy("upload_id").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.when(F.col("found") > 0, F.col("lines"))).alias("matched_lines"),
        F.sum("found").alias("candidates"),
        F.min("station_id").alias("station_id"),
    )
    counts = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("lines", "matched_lines", "candidates")]
    return unknown.join(files, "upload_id", "left").select("upload_id", *counts, F.when(F.col("candidates") == 1, F.col("station_id")).alias("station_id"))


def station_quality_monthly(readings: DataFrame, uploads: DataFrame, stations: DataFrame) -> DataFrame:
    """Per registered station and month: lines and lines failing each check.

    A line belongs to the registered station of its file and to the month of
    its date text (first seven characters; NULL for a NULL date). ``bad_name``
    counts lines whose name is NULL or differs from the registered name;
    ``failing_lines`` counts lines failing at least one check. Lines are
    reduced per (file, name, month) before meeting the manifest and registry.
    """
    checks = line_checks(readings)
    per_file = readings.groupBy("upload_id", "name", month_key("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(checks[c], True)).alias(f"bad_{c}") for c in CHECK_ORDER[1:]],
        F.count(F.when(F.col("name").isNull() | checks["datetime"] | checks["temp"] | checks["humidity"] | checks["windspeed"], True)).alias("_failing"),
    )
    registered = stations.select("station_id", F.col("name").alias("station_name"))
    located = per_file.join(uploads.select("upload_id", "station_id"), "upload_id", "inner").join(
        registered, "station_id", "inner"
    )
    name_bad = F.col("name").isNull() | (F.col("name") != F.col("station_name"))
    # A line failing only the name check is counted as failing too.
    failing = F.when(name_bad, F.col("lines")).otherwise(F.col("_failing"))
    return located.groupBy("station_id", "month").agg(
        F.sum("lines").alias("lines"),
        F.sum(failing).alias("failing_lines"),
        F.sum(F.when(name_bad, F.col("lines")).otherwise(0)).alias("bad_name"),
        *[F.sum(f"bad_{c}").alias(f"bad_{c}") for c in CHECK_ORDER[1:]],
    )

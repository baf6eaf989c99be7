"""Current readings: one row per station and date, later deliveries winning.

The winner of a key is the line whose file landed last (``received_at``, then
the larger ``upload_id``); within that file the greatest line by temp,
humidity, windspeed and name wins, NULL lowest and NaN highest. That is one
``max`` over a struct in exactly that field order, because Spark orders structs
field by field with NULL first and NaN above every number. ``max`` is
associative, commutative and idempotent, so merging a batch into a stored table
is the same aggregate over (stored rows + new rows): replaying a batch changes
nothing and files may be merged in any grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoflow.functions import month_key
from meteoflow.operators import deal_out, shuffle_tasks
from meteoflow.plans.incremental import month_part
from meteoflow.plans.monthly import SUMMARY_COLUMNS, monthly_stats

# Columns of the current-readings table.
CURRENT_COLUMNS = ("station_id", "datetime", "name", "temp", "humidity", "windspeed", "upload_id", "received_at")
CURRENT_SCHEMA = (
    "station_id bigint, datetime string, name string, temp double, humidity double, "
    "windspeed double, upload_id bigint, received_at timestamp"
)
# Columns of the monthly summary of current readings.
SUMMARY_TABLE_COLUMNS = ("station_id", "month", "lines", *SUMMARY_COLUMNS)

# Fields deciding which line wins a key, most significant first.
_PRECEDENCE = ("received_at", "upload_id", "temp", "humidity", "windspeed", "name")


def current_readings(typed: DataFrame, more: Sequence[str] = ()) -> DataFrame:
    """Reduce typed lines (or stored current rows plus new lines) to the winners.

    Lines with NULL station or NULL date are not keyed and are left out. Columns named in
    ``more`` are kept; of lines that are equal otherwise the greatest values win.
    """
    keyed = typed.where(F.col("station_id").isNotNull() & F.col("datetime").isNotNull())
    # Most dates have one line, so lines meet by station and month before the winners are found:
    # finding them where the lines are read would sort every input split for nothing.
    monthly = deal_out(keyed.withColumn("_month", month_key("datetime")), "station_id", "_month")
    best = monthly.groupBy("station_id", "_month", "datetime").agg(F.max(F.struct(*_PRECEDENCE, *more)).alias("w"))
    return best.select(*_winner_columns(), *[F.col("w")[name].alias(name) for name in more])


def _winner_columns() -> list:
    return [name if name in ("station_id", "datetime") else F.col("w")[name].alias(name) for name in CURRENT_COLUMNS]


def merge_parts(stored: DataFrame, typed_batch: DataFrame, mark_touched: bool = False) -> DataFrame:
    """Current table after merging a batch of typed lines, with the month ``part`` of each row.

    Rows are dealt out by ranges of month part and station, as they will be written, so they
    move once: a big month is shared by several tasks and small months share one. Their number
    is the session's, so that a task sorts its rows in memory. With
    ``mark_touched`` the rows also tell whether the batch has lines of their station and month.
    """
    new = typed_batch.where(F.col("station_id").isNotNull() & F.col("datetime").isNotNull())
    both = stored.select(*CURRENT_COLUMNS, F.lit(False).alias("new")).unionByName(new.select(*CURRENT_COLUMNS, F.lit(True).alias("new")))
    dealt = both.withColumn("part", month_part(month_key("datetime"))).repartitionByRange(shuffle_tasks(both), "part", "station_id")
    facts = [F.max(F.struct(*_PRECEDENCE)).alias("w"), *([F.max("new").alias("new")] if mark_touched else [])]
    merged = dealt.groupBy("part", "station_id", "datetime").agg(*facts)
    if not mark_touched:
        return merged.select(*_winner_columns(), "part")
    of_group = Window.partitionBy("part", "station_id", month_key("datetime"))
    return merged.select(*_winner_columns(), "part", F.max("new").over(of_group).alias("touched"))


def merge_current(stored: DataFrame, typed_batch: DataFrame) -> DataFrame:
    """Current table after merging a batch of typed lines into ``stored``."""
    return merge_parts(stored, typed_batch).drop("part")


def monthly_summary_current(current: DataFrame) -> DataFrame:
    """Monthly statistics per station over current readings."""
    return monthly_stats(current, by=("station_id",)).select(*SUMMARY_TABLE_COLUMNS)


def resend_corrections(typed: DataFrame, uploads: DataFrame) -> DataFrame:
    """Per resent file: station dates it re-delivered and temperatures it changed or filled.

    A resent file is one whose path ends in ``.resend.csv``. Each file's line
    for a (station, date) key is the file's greatest line (as in current
    readings); the earlier version of a key is the line of the file delivered
    just before, by ``received_at`` then ``upload_id``. ``compared`` counts the
    file's keys that had an earlier version, ``temp_changed`` those whose
    temperature differs from it (both present), ``temp_filled`` those whose
    earlier temperature was missing and is now present. Versions are ordered
    within a key only, so the window never holds more than one key's files.
    """
    keyed = typed.where(F.col("station_id").isNotNull() & F.col("datetime").isNotNull())
    per_file = keyed.groupBy("station_id", "datetime", "upload_id").agg(
        F.max(F.struct(*_PRECEDENCE)).alias("w")
    )
    versions = per_file.select(
        "station_id", "datetime", "upload_id", F.col("w.received_at").alias("received_at"), F.col("w.temp").alias("temp")
    )
    order = Window.partitionBy("station_id", "datetime").orderBy("received_at", "upload_id")
    with_prev = versions.withColumns(
        {"prev_temp": F.lag("temp").over(order), "has_prev": F.lag("upload_id").over(order).isNotNull()}
    )
    resent = uploads.where(F.col("file_path").endswith(".resend.csv")).select("upload_id", "station_id")
    mine = with_prev.join(resent.select("upload_id"), "upload_id", "left_semi")
    counts = mine.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(F.col("has_prev"), True)).alias("compared"),
        F.count(
            F.when(F.col("has_prev") & F.col("temp").isNotNull() & F.col("prev_temp").isNotNull() & (F.col("temp") != F.col("prev_temp")), True)
        ).alias("temp_changed"),
        F.count(F.when(F.col("has_prev") & F.col("temp").isNotNull() & F.col("prev_temp").isNull(), True)).alias("temp_filled"),
    )
    zero = F.lit(0).cast("long")
    return resent.join(counts, "upload_id", "left").select(
        "upload_id",
        "station_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("keys", "compared", "temp_changed", "temp_filled")],
    )

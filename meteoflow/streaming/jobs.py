"""Stream jobs over arriving station lines.

Each ``start_*`` function takes a streaming DataFrame of delivered lines (see
:func:`meteoflow.streaming.sources.landing_stream`), an output folder and a
checkpoint folder, starts the query and returns it; ``read_*`` functions read
the output back as a batch DataFrame. Progress lives in the checkpoint alone, so
stopping a query and starting it again with the same folders continues where it
stopped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meteoflow.functions import MEASURES, divide, is_month_key, month_close_utc, month_key, read_measure
from meteoflow.plans import gaps as gap_plan
from meteoflow.plans import incremental as inc
from meteoflow.plans import maintained
from meteoflow.plans.current import CURRENT_COLUMNS, CURRENT_SCHEMA
from meteoflow.plans.landing import checked_lines
from meteoflow.plans.monthly import SUMMARY_COLUMNS
from meteoflow.plans.observations import clean_observations
from meteoflow.sources.csv_io import CSV_OPTIONS
from meteoflow.streaming import sources as ss

OBSERVATIONS_SCHEMA = "name string, datetime string, temp double, humidity double, windspeed double"
CHECKED_SCHEMA = ss.READINGS_SCHEMA + ", reasons string, passed boolean"
SUMMARY_SCHEMA = (
    "name string, month string, avg_temp double, avg_humidity double, wind_avg double, "
    "wind_sqrt_avg double, temp_min double, temp_max double"
)
DATE_GAP_SCHEMA = "datetime string, month string, max_difference double"


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# --- typed export -------------------------------------------------------------------------


def start_clean_observations(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Type arriving lines and append them to a CSV folder, each line exactly once.

    The file sink records committed files in its own log, so a restarted query
    neither loses nor repeats a line.
    """
    writer = clean_observations(lines).writeStream.format("csv").options(
        **{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}
    )
    return _start(writer.option("path", out).outputMode("append"), checkpoint, available_now)


def read_clean_observations(spark: SparkSession, out: str) -> DataFrame:
    """Rows committed by the streaming export (uncommitted files are ignored)."""
    return spark.read.options(**CSV_OPTIONS).schema(OBSERVATIONS_SCHEMA).csv(out)


# --- quarantine ---------------------------------------------------------------------------


def start_quarantine(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Split arriving lines into failing ones, with reasons, and passing ones, each exactly once.

    Both go to one file sink, in folders of their own.
    """
    writer = checked_lines(lines).writeStream.format("parquet").partitionBy("passed").option("path", out)
    return _start(writer.outputMode("append"), checkpoint, available_now)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines with their reasons."""
    return spark.read.schema(CHECKED_SCHEMA).parquet(out).where("not passed").drop("passed")


def read_passed(spark: SparkSession, out: str) -> DataFrame:
    """Lines that passed every check."""
    return spark.read.schema(CHECKED_SCHEMA).parquet(out).where("passed").drop("reasons", "passed")


def passed_stream(spark: SparkSession, out: str) -> DataFrame:
    """The passing lines as a stream for the next query, each line once."""
    return spark.readStream.schema(CHECKED_SCHEMA).parquet(out).where("passed").drop("reasons", "passed")


# --- monthly summary, no line dropped -------------------------------------------------------


def _summary_aggregates():
    return [
        F.avg("temp").alias("avg_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("windspeed").alias("wind_avg"),
        F.min("temp").alias("temp_min"),
        F.max("temp").alias("temp_max"),
    ]


def start_monthly_summary(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep monthly statistics per series up to date as lines arrive.

    A streaming aggregate keyed by (name, month) with no watermark, so no line
    is dropped however late its date is. Its state is one small row per group.
    Each trigger writes only the groups it changed.
    """
    obs = clean_observations(lines)
    agg = obs.groupBy("name", month_key("datetime").alias("month")).agg(*_summary_aggregates())
    changes = agg.withColumn("wind_sqrt_avg", F.sqrt("wind_avg")).select("name", "month", *SUMMARY_COLUMNS)
    writer = changes.writeStream.outputMode("update").foreachBatch(ss.write_changes(out))
    return _start(writer, checkpoint, available_now)


def read_monthly_summary(spark: SparkSession, out: str) -> DataFrame:
    """Current monthly statistics."""
    return ss.read_newest(spark, out, SUMMARY_SCHEMA, ("name", "month"))


# --- monthly summary closing each month after a fixed lateness ---------------------------------


# What a month's mean and extremes need of each measure.
SUMS = {"sum": F.sum, "n": F.count, "low": F.min, "high": F.max}
SUMS_SCHEMA = "name string, month string, batch long, " + ", ".join(
    f"{measure}_{fact} {'bigint' if fact == 'n' else 'double'}" for measure in MEASURES for fact in SUMS
)


def _clock(spark: SparkSession, out: str, number: int) -> tuple:
    """Latest arrival, in microseconds, before micro-batch ``number`` and with it."""
    seen = spark.read.schema("newest bigint, batch long").parquet(os.path.join(out, "clock")).where(F.col("batch") <= number)
    return tuple(seen.agg(F.max(F.when(F.col("batch") < number, F.col("newest"))), F.max("newest")).first())


def _closed_months(sums: DataFrame) -> DataFrame:
    """Statistics of each series and month from the sums of all micro-batches."""
    merged = sums.groupBy("name", "month").agg(
        *[(F.sum if fact == "n" else how)(f"{m}_{fact}").alias(f"{m}_{fact}") for m in MEASURES for fact, how in SUMS.items()]
    )
    means = {name: divide(f"{m}_sum", f"{m}_n") for name, m in zip(("avg_temp", "avg_humidity", "wind_avg"), MEASURES)}
    extremes = {"temp_min": F.col("temp_low"), "temp_max": F.col("temp_high")}
    return merged.withColumns(means | extremes).withColumn("wind_sqrt_avg", F.sqrt("wind_avg")).select("name", "month", *SUMMARY_COLUMNS)


def start_monthly_summary_bounded(
    lines: DataFrame, out: str, checkpoint: str, lateness_days: int = 35, disorder: str = "1 hour", available_now: bool = True
) -> StreamingQuery:
    """Monthly statistics per series, each month closed a fixed time after it ends.

    A line counts only if its month key is well formed and it arrived before
    the first instant of the following month plus ``lateness_days``; the rule
    depends on the line alone, so replays and restarts count the same lines.
    Each micro-batch adds its lines up per series and month, once. The clock is the latest
    arrival so far, and arrivals may be out of order by up to ``disorder``. When it passes a
    month's end, the sums of that month are merged and its rows written once. A replayed
    micro-batch replaces its own folders. :func:`end_input` closes what is still open when no
    more lines will come.
    """
    closes = month_close_utc("month", lateness_days)
    sums_dir = os.path.join(out, "sums")

    def each(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        typed = batch.select("name", month_key("datetime").alias("month"), *[read_measure(m).alias(m) for m in MEASURES], "received_at")
        counting = typed.where(is_month_key("month") & (F.col("received_at") < closes))
        sums = counting.groupBy("name", "month").agg(*[how(m).alias(f"{m}_{fact}") for m in MEASURES for fact, how in SUMS.items()])
        sums.hint("rebalance", "month").write.mode("overwrite").partitionBy("month").parquet(os.path.join(sums_dir, f"batch={number}"))
        newest = batch.agg(F.max(F.unix_micros("received_at")).alias("newest"))
        newest.write.mode("overwrite").parquet(os.path.join(out, "clock", f"batch={number}"))
        before, now = (F.timestamp_micros(F.lit(time).cast("long")) - F.expr(f"interval {disorder}") for time in _clock(spark, out, number))
        due = (closes <= now) & F.coalesce(closes > before, F.lit(True))
        known = spark.read.schema(SUMS_SCHEMA).parquet(sums_dir).where((F.col("batch") <= number) & due)
        _closed_months(known).write.mode("overwrite").parquet(os.path.join(out, "closed", f"batch={number}"))

    return _start(lines.writeStream.foreachBatch(each), checkpoint, available_now)


def end_input(spark: SparkSession, landing: str) -> None:
    """Deliver a last line that counts nowhere but closes all months. No later line counts after it."""
    last = {"datetime": F.lit("0001-01-01"), "received_at": F.lit("9999-01-01").cast("timestamp")}
    columns = [last.get(field.split()[0], F.lit(None)).cast(field.split()[1]).alias(field.split()[0]) for field in ss.READINGS_SCHEMA.split(", ")]
    spark.range(1).select(*columns).write.parquet(os.path.join(landing, "end-of-input"))


def read_monthly_summary_bounded(spark: SparkSession, out: str) -> DataFrame:
    """Months closed so far."""
    return spark.read.schema(SUMMARY_SCHEMA).parquet(os.path.join(out, "closed")).drop("batch")


# --- two-series monthly maximum gap ----------------------------------------------------------


def start_monthly_max_gap(
    lines: DataFrame, left_name: str, right_name: str, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain the monthly maximum gap of two series as their lines arrive.

    A streaming aggregate keeps, per date text, each side's temperature
    extremes and flags (one small state row per date of the two series). Each
    trigger writes the gaps of the dates it changed, so a right date first
    seen without a left line moves out of the NULL month as soon as its left
    line arrives.
    """
    typed = lines.where(F.col("name").isin(left_name, right_name)).select(
        "name", "datetime", read_measure("temp").alias("temp")
    )
    parts = []
    for side, name in (("l_", left_name), ("r_", right_name)):
        hit = F.col("name") == F.lit(name)
        t = F.when(hit, F.col("temp"))
        finite = F.when(hit & ~F.isnan("temp"), F.col("temp"))
        parts += [
            F.min(finite).alias(f"{side}lo"),
            F.max(finite).alias(f"{side}hi"),
            (F.count(t) > 0).alias(f"{side}has"),
            F.coalesce(F.bool_or(hit & F.isnan("temp")), F.lit(False)).alias(f"{side}nan"),
            F.coalesce(F.bool_or(hit & (F.col("temp") == F.lit(float("inf")))), F.lit(False)).alias(f"{side}pinf"),
            F.coalesce(F.bool_or(hit & (F.col("temp") == F.lit(float("-inf")))), F.lit(False)).alias(f"{side}ninf"),
            (F.count(F.when(hit, F.lit(1))) > 0).alias(f"{side}lines"),
        ]
    per_date = typed.groupBy("datetime").agg(*parts)

    matched = F.col("l_lines") & F.col("datetime").isNotNull()
    changes = per_date.where("r_lines").select(
        "datetime", F.when(matched, month_key("datetime")).alias("month"), gap_plan.largest_gap(matched).alias("max_difference")
    )
    return _start(changes.writeStream.outputMode("update").foreachBatch(ss.write_changes(out)), checkpoint, available_now)


def read_monthly_max_gap(spark: SparkSession, out: str) -> DataFrame:
    """Monthly maximum gap over all lines seen so far."""
    dates = ss.read_newest(spark, out, DATE_GAP_SCHEMA, ("datetime",))
    return dates.groupBy("month").agg(F.max("max_difference").alias("max_difference"))


# --- current readings ----------------------------------------------------------------------


def start_upsert_current(
    lines: DataFrame, uploads: DataFrame, table: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch of arriving lines into the current-readings table.

    Uses the batch-versioned table of :mod:`meteoflow.plans.maintained` with
    the micro-batch id as batch label: a replayed micro-batch finds itself
    committed and is skipped, or, if it stopped half way, rewrites its own
    folder from the same committed state.
    """
    upsert = maintained.upsert_step(uploads.sparkSession, uploads, table)

    def each(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        # Zero-padded, so that text order is batch order.
        label = f"{epoch_id:012d}"
        if label in inc.committed_batches(spark, table):
            return
        parts = upsert(batch, label)
        inc.commit(spark, table, label, parts, files=batch)

    return _start(lines.writeStream.foreachBatch(each), checkpoint, available_now)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """Live current readings."""
    return inc.read_live(spark, table, CURRENT_SCHEMA).select(*CURRENT_COLUMNS)

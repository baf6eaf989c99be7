"""Tables maintained batch by batch: ingested lines, current readings and the
monthly summary of current readings.

Each function runs every arrival period not yet committed in the target
table(s) and can be stopped and re-run at any point; see
:mod:`meteoflow.plans.incremental` for the layout and commit protocol. The
final tables equal the one-shot computations: ingest appends each file's lines
once, the current-readings merge is an idempotent ``max``, and a summary group
is recomputed from the live current readings whenever a batch touches it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.functions import month_key
from meteoflow.plans import incremental as inc
from meteoflow.plans.current import (
    CURRENT_COLUMNS,
    CURRENT_SCHEMA,
    SUMMARY_TABLE_COLUMNS,
    merge_parts,
    monthly_summary_current,
)
from meteoflow.plans.landing import TYPED_COLUMNS, TYPED_SCHEMA, typed_lines

SUMMARY_SCHEMA = (
    "station_id bigint, month string, lines bigint, avg_temp double, avg_humidity double, wind_avg double, "
    "wind_sqrt_avg double, temp_min double, temp_max double"
)


def ingest_incrementally(
    spark: SparkSession,
    readings: DataFrame,
    uploads: DataFrame,
    table: str,
    period: str = "quarter",
    max_batches: int | None = None,
) -> int:
    """Append the typed lines of files not yet ingested, one arrival period at a time."""

    def step(batch_lines: DataFrame, batch: str) -> list:
        typed = typed_lines(batch_lines, uploads).withColumn("part", inc.month_part(month_key("datetime")))
        inc.write_batch(typed, table, batch)
        return []

    return inc.run_batches(spark, readings, table, step, period, max_batches)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Ingested lines of every committed batch."""
    return inc.read_appended(spark, table, TYPED_SCHEMA).select(*TYPED_COLUMNS)


def upsert_step(spark: SparkSession, uploads: DataFrame, table: str, mark_touched: bool = False):
    """The merge of one batch of lines into the current-readings ``table``.

    Returns ``step(batch_lines, label)``, which writes the merged month parts
    below the batch's folder and returns the parts it wrote (to be committed).
    With ``mark_touched`` the rows tell whether the batch touched their station and month.
    """

    def step(batch_lines: DataFrame, batch: str) -> list:
        parts = inc.parts_of(batch_lines, uploads)
        stored = inc.read_live(spark, table, CURRENT_SCHEMA, parts, reload=False).select(*CURRENT_COLUMNS)
        merged = merge_parts(stored, typed_lines(batch_lines, uploads), mark_touched)
        inc.write_batch(merged, table, batch, dealt=True)
        return parts

    return step


def upsert_incrementally(
    spark: SparkSession,
    readings: DataFrame,
    uploads: DataFrame,
    table: str,
    period: str = "quarter",
    max_batches: int | None = None,
) -> int:
    """Merge each arrival period's files into the current-readings table."""
    return inc.run_batches(spark, readings, table, upsert_step(spark, uploads, table), period, max_batches)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """Live current readings."""
    return inc.read_live(spark, table, CURRENT_SCHEMA).select(*CURRENT_COLUMNS)


def refresh_incrementally(
    spark: SparkSession,
    readings: DataFrame,
    uploads: DataFrame,
    root: str,
    period: str = "quarter",
    max_batches: int | None = None,
) -> int:
    """Keep current readings and their monthly summary up to date per batch.

    ``root`` holds two tables, ``current`` and ``summary``. Only (station,
    month) groups touched by a batch are recomputed; the other rows of the
    touched months are carried over unchanged. A batch that stopped after its
    current readings were committed is summarised first, for exactly the files
    it had taken; files that landed since become batches of their own.
    """
    current_table = os.path.join(root, "current")
    summary_table = os.path.join(root, "summary")
    upsert = upsert_step(spark, uploads, current_table, mark_touched=True)

    def summarise(batch: str, months: list) -> list:
        if not months:
            return []
        live_current = inc.read_live(spark, current_table, CURRENT_SCHEMA + ", touched boolean", months, reload=False)
        # Tables written before rows were marked have no marks: all their groups count as touched.
        fresh = monthly_summary_current(live_current.where(F.coalesce("touched", F.lit(True)))).withColumn("fresh", F.lit(True))
        kept = inc.read_live(spark, summary_table, SUMMARY_SCHEMA, months, reload=False).withColumn("fresh", F.lit(False))
        # A group's fresh row replaces the kept one.
        rows = fresh.unionByName(kept).groupBy("station_id", "month").agg(F.max_by(F.struct(*SUMMARY_TABLE_COLUMNS[2:]), "fresh").alias("row"))
        out = rows.select("station_id", "month", "row.*")
        inc.write_batch(out.withColumn("part", inc.month_part("month")), summary_table, batch)
        return months

    def step(batch_lines: DataFrame, batch: str) -> list:
        months = upsert(batch_lines, batch)
        inc.commit(spark, current_table, batch, months, files=batch_lines)
        return summarise(batch, months)

    stopped = inc.committed_batches(spark, current_table) - inc.committed_batches(spark, summary_table)
    for batch in sorted(stopped):
        lines = readings.join(inc.files_of(spark, current_table, [batch]), "upload_id", "left_semi")
        months = [m for b, m, _ in inc.committed(spark, current_table, reload=False) if b == batch and m is not None]
        inc.commit(spark, summary_table, batch, summarise(batch, months), files=lines)
    return inc.run_batches(spark, readings, summary_table, step, period, max_batches)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    """Live monthly summary maintained by :func:`refresh_incrementally`."""
    return inc.read_live(spark, os.path.join(root, "summary"), SUMMARY_SCHEMA).select(*SUMMARY_TABLE_COLUMNS)

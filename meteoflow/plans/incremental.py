"""Incremental maintenance of landing tables as files arrive.

Files not yet handled are taken in arrival order, one arrival period (a
calendar year, quarter, month or day of ``received_at`` in UTC) per batch.
Lines of one file share one ``received_at``, so a file never straddles two
batches. The files of every committed batch are recorded (a Parquet list of
``upload_id`` written by Spark), so pending files are found with an anti-join
and a file landing later in an already handled period is picked up by the next
run as a new batch.

Every table is a folder with this layout::

    <table>/data/batch=<seq>-<period>/part=<yyyy-MM or other>/part-*.parquet
    <table>/_files/batch=<seq>-<period>/part-*.parquet   (upload_ids handled)
    <table>/_progress/batch=<seq>-<period>/part-*.json   (commit record)

``seq`` numbers batches in the order they are run, so text order of batch
labels is processing order. A batch writes only below its own folder,
replacing what an interrupted earlier attempt may have left there, then its
file list, then its commit record, which lists the month parts it wrote. A
month part is the month key when it is well formed and ``other`` for every odd
key, so folder names never depend on raw date text. Readers use committed
batches only; for tables that are replaced month by month (current readings,
summaries) the live version of a part is the one of the latest committed batch
that wrote it. A stop anywhere therefore loses nothing and doubles nothing: the
next run sees the same committed state, finds the same pending files and
redoes the interrupted batch under the same label. Older versions stay in place
until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from meteoflow.functions import is_month_key, month_key, utc_date

PERIOD_FORMATS = {"year": "yyyy", "quarter": "yyyy-'Q'Q", "month": "yyyy-MM", "day": "yyyy-MM-dd"}


def arrival_period(ts, period: str = "quarter"):
    """Batch label of an arrival instant: its UTC year, quarter, month or day."""
    return F.date_format(utc_date(ts), PERIOD_FORMATS[period])


OTHER_PART = "other"


def month_part(month) -> "F.Column":
    """Partition label of a month key: the key itself when well formed, else ``other``."""
    month = F.col(month) if isinstance(month, str) else month
    return F.when(is_month_key(month), month).otherwise(F.lit(OTHER_PART))


def period_bounds(label: str, period: str) -> tuple[dt.datetime, dt.datetime]:
    """First instant of an arrival period and of the next one, in UTC."""
    utc = dt.timezone.utc
    if period == "year":
        y = int(label)
        return dt.datetime(y, 1, 1, tzinfo=utc), dt.datetime(y + 1, 1, 1, tzinfo=utc)
    if period == "quarter":
        y, q = int(label[:4]), int(label[-1])
        start = dt.datetime(y, 3 * q - 2, 1, tzinfo=utc)
        end = dt.datetime(y + 1, 1, 1, tzinfo=utc) if q == 4 else dt.datetime(y, 3 * q + 1, 1, tzinfo=utc)
        return start, end
    if period == "month":
        y, m = int(label[:4]), int(label[5:7])
        end = dt.datetime(y + 1, 1, 1, tzinfo=utc) if m == 12 else dt.datetime(y, m + 1, 1, tzinfo=utc)
        return dt.datetime(y, m, 1, tzinfo=utc), end
    if period == "day":
        start = dt.datetime.strptime(label, "%Y-%m-%d").replace(tzinfo=utc)
        return start, start + dt.timedelta(days=1)
    raise ValueError(f"unknown period {period!r}")


def in_period(ts_col: str, label: str, period: str):
    """``ts_col`` lies in the arrival period: a range filter the scan can use."""
    start, end = period_bounds(label, period)
    return (F.col(ts_col) >= F.lit(start)) & (F.col(ts_col) < F.lit(end))


def _data_dir(table: str) -> str:
    return os.path.join(table, "data")


def _progress_dir(table: str) -> str:
    return os.path.join(table, "_progress")


def _files_dir(table: str) -> str:
    return os.path.join(table, "_files")


RECORD_SCHEMA = "batch string, month string, empty boolean"

# Commit records per table, loaded once per run and extended by each commit.
# They are a few rows per batch, so a run keeps them in memory instead of
# reading them back with a Spark job at every step.
_RECORDS: dict[str, list[tuple]] = {}


def _records(spark: SparkSession, table: str, reload: bool = False) -> list[tuple]:
    if reload or table not in _RECORDS:
        try:
            rows = spark.read.schema(RECORD_SCHEMA).json(_progress_dir(table)).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        _RECORDS[table] = [(r["batch"], r["month"], r["empty"]) for r in rows]
    return _RECORDS[table]


def committed(spark: SparkSession, table: str, reload: bool = True) -> list[tuple]:
    """Commit records: one (batch, month part, empty) per part a committed batch wrote."""
    return list(_records(spark, table, reload))


def committed_batches(spark: SparkSession, table: str, reload: bool = True) -> set[str]:
    """Labels of committed batches."""
    return {b for b, _, _ in _records(spark, table, reload)}


def commit(spark: SparkSession, table: str, batch: str, months: list, files: DataFrame | None = None) -> None:
    """Durably record that ``batch`` is complete and which month parts it wrote.

    ``files`` (a frame with ``upload_id``) is the batch's file list; it is
    written first, so it counts only once the commit record exists.
    """
    if files is not None:
        files.select("upload_id").distinct().write.mode("overwrite").parquet(
            os.path.join(_files_dir(table), f"batch={batch}")
        )
    rows = [(batch, m, False) for m in months] or [(batch, None, True)]
    (
        spark.createDataFrame(rows, RECORD_SCHEMA)
        .coalesce(1)
        .write.mode("overwrite")
        .json(os.path.join(_progress_dir(table), f"batch={batch}"))
    )
    known = [r for r in _records(spark, table) if r[0] != batch]
    _RECORDS[table] = known + rows


def write_batch(df: DataFrame, table: str, batch: str, dealt: bool = False) -> None:
    """Write a batch's rows (with a ``part`` column) below its own folder.

    The rebalance hint lets adaptive execution split a hot part over several
    tasks and merge small ones, so no task writes a whole big month alone and
    small months do not scatter into many tiny files. Rows that already lie that
    way (``dealt``) are written where they are.
    """
    (
        (df if dealt else df.hint("rebalance", "part"))
        .write.mode("overwrite")
        .partitionBy("part")
        .parquet(os.path.join(_data_dir(table), f"batch={batch}"))
    )


def read_batches(spark: SparkSession, table: str, schema: str, batches: list[str]) -> DataFrame:
    """All rows that ``batches`` wrote, with their ``batch`` and ``part``."""
    schema += ", batch string, part string"
    if not batches:
        return spark.createDataFrame([], schema)
    paths = [os.path.join(_data_dir(table), f"batch={b}") for b in batches]
    return spark.read.schema(schema).option("basePath", _data_dir(table)).parquet(*paths)


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows of every committed batch of an append-only table."""
    return read_batches(spark, table, schema, sorted(committed_batches(spark, table, reload=True))).drop("batch", "part")


def live_paths(spark: SparkSession, table: str, parts=None, reload: bool = True) -> list[str]:
    """Folders holding the live version of each month part (optionally only ``parts``)."""
    wanted = None if parts is None else set(parts)
    latest: dict[str, str] = {}
    for batch, part, empty in _records(spark, table, reload):
        if empty or part is None or (wanted is not None and part not in wanted):
            continue
        if part not in latest or batch > latest[part]:
            latest[part] = batch
    return [os.path.join(_data_dir(table), f"batch={b}", f"part={p}") for p, b in sorted(latest.items())]


def read_live(spark: SparkSession, table: str, schema: str, parts=None, reload: bool = True) -> DataFrame:
    """Live rows of a month-replaced table (optionally only ``parts``).

    Inside a run, steps pass ``reload=False`` and use the records in memory.
    """
    paths = live_paths(spark, table, parts, reload)
    if not paths:
        return spark.createDataFrame([], schema)
    # One scan over all live folders; batch and part come from the folder names.
    df = spark.read.schema(schema + ", batch string, part string").option("basePath", _data_dir(table)).parquet(*paths)
    return df.drop("batch", "part")


def files_of(spark: SparkSession, table: str, batches: list[str]) -> DataFrame:
    """``upload_id`` of every file that the committed ``batches`` took."""
    paths = [os.path.join(_files_dir(table), f"batch={b}") for b in batches]
    return spark.read.schema("upload_id bigint").parquet(*paths)


def handled_files(spark: SparkSession, table: str) -> DataFrame | None:
    """``upload_id`` of every file handled by a committed batch, or None."""
    done = sorted(committed_batches(spark, table, reload=False))
    return files_of(spark, table, done) if done else None


def run_batches(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    step: Callable[[DataFrame, str], list],
    period: str = "quarter",
    max_batches: int | None = None,
) -> int:
    """Run ``step(batch_lines, label)`` for each arrival period of pending files.

    Pending lines are those whose file is in no committed batch's file list.
    ``step`` writes the batch's output and returns the month parts it wrote;
    the batch's file list and commit record follow. ``max_batches`` stops early
    (for staged runs). Returns the number of batches run.
    """
    done = committed_batches(spark, table, reload=True)
    handled = handled_files(spark, table)
    pending = lines if handled is None else lines.join(handled, "upload_id", "left_anti")
    labels = pending.select(arrival_period(F.col("received_at"), period).alias("b")).distinct()
    periods = sorted(r["b"] for r in labels.collect())
    seq = len(done)
    ran = 0
    for p in periods:
        if max_batches is not None and ran >= max_batches:
            break
        label = f"{seq:06d}-{p}"
        # A range on received_at reaches the Parquet reader, so row groups of
        # other arrival periods are skipped instead of read and filtered.
        batch_lines = pending.where(in_period("received_at", p, period))
        months = step(batch_lines, label)
        commit(spark, table, label, months, files=batch_lines)
        seq += 1
        ran += 1
    return ran


def parts_of(lines: DataFrame, uploads: DataFrame) -> list:
    """Distinct month parts of the dates in registered stations' files (bounded by the calendar).

    Lines are reduced to one row per file and part before they meet the manifest.
    """
    dated = lines.where(F.col("datetime").isNotNull()).select("upload_id", month_part(month_key("datetime")).alias("p")).distinct()
    registered = uploads.where(F.col("station_id").isNotNull())
    return [r["p"] for r in dated.join(registered, "upload_id", "left_semi").select("p").distinct().collect()]

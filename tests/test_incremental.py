"""Batch-by-batch tables survive stops and equal the one-shot results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from meteoflow import sources
from meteoflow.plans import current, incremental, landing, maintained
from tests.compare import assert_frames_equal


def _inputs(spark, root):
    return sources.readings(spark, root), sources.uploads(spark, root, ("upload_id", "station_id"))


def test_ingest_stop_and_resume(spark, small, workdir):
    readings, uploads = _inputs(spark, small)
    table = os.path.join(workdir, "ingest")
    assert maintained.ingest_incrementally(spark, readings, uploads, table, "quarter", max_batches=3) == 3
    # An interrupted attempt of the next batch leaves files but no commit record.
    labelled = readings.withColumn("_b", incremental.arrival_period(F.col("received_at"), "quarter"))
    pending = sorted(r[0] for r in labelled.select("_b").distinct().collect())[3]
    half = landing.typed_lines(labelled.where(F.col("_b") == pending).drop("_b").limit(5), uploads)
    incremental.write_batch(half.withColumn("part", F.lit("other")), table, f"{3:06d}-{pending}")
    maintained.ingest_incrementally(spark, readings, uploads, table, "quarter")
    assert maintained.ingest_incrementally(spark, readings, uploads, table, "quarter") == 0
    assert_frames_equal(maintained.read_ingested(spark, table), landing.typed_lines(readings, uploads))


def test_upsert_batches_equal_one_shot_and_replay_is_harmless(spark, small, workdir):
    readings, uploads = _inputs(spark, small)
    table = os.path.join(workdir, "current")
    maintained.upsert_incrementally(spark, readings, uploads, table, "quarter", max_batches=2)
    maintained.upsert_incrementally(spark, readings, uploads, table, "quarter")
    want = current.current_readings(landing.typed_lines(readings, uploads))
    got = maintained.read_current(spark, table)
    assert_frames_equal(got, want)
    # Merging everything again changes nothing.
    again = current.merge_current(got, landing.typed_lines(readings, uploads))
    assert_frames_equal(again, want)


def test_refresh_summary_equals_one_shot(spark, small, workdir):
    readings, uploads = _inputs(spark, small)
    root = os.path.join(workdir, "summary")
    maintained.refresh_incrementally(spark, readings, uploads, root, "quarter", max_batches=2)
    maintained.refresh_incrementally(spark, readings, uploads, root, "quarter")
    want = current.monthly_summary_current(current.current_readings(landing.typed_lines(readings, uploads)))
    assert_frames_equal(maintained.read_summary(spark, root), want)


def test_merge_marks_only_months_with_new_lines(spark):
    def rows(*keys):
        values = [(station, date, "x", 1.0, None, None, upload, None) for station, date, upload in keys]
        return spark.createDataFrame(values, current.CURRENT_SCHEMA)

    stored = rows((1, "2020-01-01", 1), (1, "2020-02-01", 1), (2, "2020-01-01", 2), (1, "odd", 1), (1, "other", 1))
    merged = current.merge_parts(stored, rows((1, "2020-01-02", 3), (1, "odd", 3), (None, "2020-01-01", 4)), mark_touched=True)
    touched = {(row["station_id"], row["datetime"]) for row in merged.where("touched").collect()}
    assert touched == {(1, "2020-01-01"), (1, "2020-01-02"), (1, "odd")}
    assert merged.count() == 6


def test_files_landing_later_in_a_handled_period_are_picked_up(spark, small, workdir):
    readings, uploads = _inputs(spark, small)
    table = os.path.join(workdir, "late")
    # First run sees only the files with an even id, as if the others had not landed yet.
    maintained.ingest_incrementally(spark, readings.where(F.col("upload_id") % 2 == 0), uploads, table, "year")
    maintained.ingest_incrementally(spark, readings, uploads, table, "year")
    assert_frames_equal(maintained.read_ingested(spark, table), landing.typed_lines(readings, uploads))
    current_table = os.path.join(workdir, "late-current")
    maintained.upsert_incrementally(spark, readings.where(F.col("upload_id") % 2 == 0), uploads, current_table, "year")
    maintained.upsert_incrementally(spark, readings, uploads, current_table, "year")
    want = current.current_readings(landing.typed_lines(readings, uploads))
    assert_frames_equal(maintained.read_current(spark, current_table), want)


def test_refresh_stopped_between_its_tables_loses_no_files(spark, small, workdir, monkeypatch):
    readings, uploads = _inputs(spark, small)
    root = os.path.join(workdir, "stopped")
    # The first run sees a third of the files and stops before the second year's summary is recorded.
    first = readings.where((F.col("upload_id") % 3 == 0) & (F.year("received_at") <= 2021))
    record = incremental.commit

    def stop(spark, table, batch, *args, **kwargs):
        if table.endswith("summary") and batch.startswith("000001"):
            raise InterruptedError
        record(spark, table, batch, *args, **kwargs)

    monkeypatch.setattr(incremental, "commit", stop)
    with pytest.raises(InterruptedError):
        maintained.refresh_incrementally(spark, first, uploads, root, "year")
    monkeypatch.undo()
    maintained.refresh_incrementally(spark, readings, uploads, root, "year")
    want = current.monthly_summary_current(current.current_readings(landing.typed_lines(readings, uploads)))
    assert_frames_equal(maintained.read_summary(spark, root), want)

"""The history of the monthly summary, taken in batches, out of order and after a stop."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from meteoflow import reference_sql, sources
from meteoflow.plans import history
from tests.compare import assert_same_rows, duck


def test_blocks_cover_every_span_once(spark):
    spans = spark.range(40).selectExpr("id as start").join(spark.range(1, 41).selectExpr("id as end"), F.expr("start < end"))
    blocks = spans.select("start", "end", history.covering_blocks(F.col("start"), F.col("end")).alias("blocks"))
    for start, end, found in blocks.collect():
        held = sorted(n for level, block in found for n in range(block << level, (block + 1) << level))
        assert held == list(range(start, end))
    numbers = spark.range(40).select("id", history.holding_blocks(F.col("id"), F.lit(40)).alias("blocks"))
    assert all(block == row.id >> level for row in numbers.collect() for level, block in row.blocks)


def test_a_corrected_value_leaves_no_trace(spark):
    at = lambda hour: dt.datetime(2022, 1, 3, hour, tzinfo=dt.timezone.utc)
    lines = [(1, 5, "2022-01-01", float("nan"), at(1)), (2, 5, "2022-01-02", 1e17, at(2)), (3, 5, "2022-01-01", 4.0, at(3)), (4, 5, "2022-01-02", 1.0, at(4))]
    schema = "upload_id long, station_id long, datetime string, temp double, received_at timestamp"
    typed = spark.createDataFrame(lines, schema).selectExpr("*", "'a' as name", "0d as humidity", "-1d as windspeed")
    states = history.summary_states(history.reading_versions(typed)).orderBy("valid_from").collect()
    assert [row.lines for row in states] == [1, 2, 2, 2]
    assert [str(row.avg_temp) for row in states] == ["nan", "nan", "5e+16", "2.5"]
    assert (states[3].temp_min, states[3].temp_max) == (1.0, 4.0)


def test_batches_and_late_files_give_the_same_history(spark, small, workdir):
    readings, uploads = sources.readings(spark, small), sources.uploads(spark, small, ("upload_id", "station_id"))
    root = os.path.join(workdir, "history")
    # A first run sees two thirds of the files and stops early; the rest turn up afterwards.
    history.extend_history(spark, readings.where(F.col("upload_id") % 3 > 0), uploads, root, "year", max_batches=2)
    history.extend_history(spark, readings, uploads, root, "year")
    assert history.extend_history(spark, readings, uploads, root, "year") == 0
    assert_same_rows(history.read_history(spark, root), duck(small), reference_sql.load("monthly_summary_history"))


def test_fresh_versions_give_the_states_from_their_arrival_on(spark):
    at = lambda hour: dt.datetime(2022, 1, 3, hour, tzinfo=dt.timezone.utc)
    lines = [(1, 5, "2022-01-01", 1.0, at(1)), (3, 5, "2022-01-01", 4.0, at(3)), (2, 5, "2022-01-02", 2.0, at(2)), (4, 6, "2022-01-01", 1.0, at(4))]
    schema = "upload_id long, station_id long, datetime string, temp double, received_at timestamp"
    versions = spark.createDataFrame(lines, schema).selectExpr("*", "'a' as name", "0d as humidity", "1d as windspeed")
    states = history.summary_states(versions, fresh=F.col("upload_id") == 2).orderBy("valid_from").collect()
    assert [(row.station_id, row.lines, row.avg_temp) for row in states] == [(5, 2, 1.5), (5, 2, 3.0)]


def test_versions_of_a_month_move_once(spark):
    schema = "upload_id long, station_id long, datetime string, temp double, humidity double, windspeed double, name string, received_at timestamp"
    plan = history.summary_states(history.reading_versions(spark.createDataFrame([], schema)))._jdf.queryExecution().executedPlan().toString()
    # Windows and blocks work on the rows where they lie: no join brings readings and arrivals together.
    assert plan.count("SortMergeJoin") + plan.count("BroadcastHashJoin") == 1

"""Stream jobs on small made-up drops: lateness rules, emission timing, restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from meteoflow.streaming import jobs as stream
from meteoflow.streaming.sources import landing_stream

TEXT = ("humidity", "windspeed", "precip", "winddir", "conditions", "remarks")


def _drop(spark, landing, i, rows):
    """Write one arrival drop of made-up lines (name, datetime, temp, received_at)."""
    df = spark.createDataFrame(rows, "name string, datetime string, temp string, received_at string")
    df = df.withColumn("received_at", F.to_timestamp("received_at"))
    for c in TEXT:
        df = df.withColumn(c, F.lit("1.0" if c in ("humidity", "windspeed") else None).cast("string"))
    df.withColumn("upload_id", F.lit(i).cast("long")).write.parquet(os.path.join(landing, f"drop={i:03d}"))


def test_bounded_lateness_closes_months_once(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    # January 2020 closes at 2020-03-07 (one month plus 35 days after its first day).
    _drop(spark, landing, 0, [("A", "2020-01-05", "10.0", "2020-02-01 00:00:00")])
    _drop(spark, landing, 1, [("A", "2020-01-06", "20.0", "2020-03-06 23:00:00")])
    _drop(spark, landing, 2, [("A", "2020-01-07", "90.0", "2020-03-08 00:00:00"), ("A", "2020-03-01", "5.0", "2020-03-08 00:00:00")])
    stream.start_monthly_summary_bounded(landing_stream(spark, landing, 1), out, ckpt).awaitTermination()
    got = {r["month"]: r["avg_temp"] for r in stream.read_monthly_summary_bounded(spark, out).collect()}
    assert got == {"2020-01": 15.0}
    # A later drop of a closed month changes nothing; the end of input closes March.
    _drop(spark, landing, 3, [("A", "2020-01-08", "50.0", "2020-02-02 00:00:00")])
    stream.end_input(spark, landing)
    stream.start_monthly_summary_bounded(landing_stream(spark, landing, 1), out, ckpt).awaitTermination()
    got = {r["month"]: r["avg_temp"] for r in stream.read_monthly_summary_bounded(spark, out).collect()}
    assert got == {"2020-01": 15.0, "2020-03": 5.0}


def test_quarantine_restart_keeps_every_line_once(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    _drop(spark, landing, 0, [("A", "2020-01-05", "n/a", "2020-02-01 00:00:00"), (None, "2020-01-06", "1.0", "2020-02-01 00:00:00")])
    stream.start_quarantine(landing_stream(spark, landing, 1), out, ckpt).awaitTermination()
    _drop(spark, landing, 1, [("B", "31/01/2020", "2.0", "2020-02-02 00:00:00"), ("B", "2020-01-07", "3.0", "2020-02-02 00:00:00")])
    stream.start_quarantine(landing_stream(spark, landing, 1), out, ckpt).awaitTermination()
    bad = sorted((r["name"] or "", r["reasons"]) for r in stream.read_quarantine(spark, out).collect())
    assert bad == [("", "name"), ("A", "temp"), ("B", "datetime")]
    assert [r["datetime"] for r in stream.read_passed(spark, out).collect()] == ["2020-01-07"]


def test_passing_lines_feed_another_stream_once(spark, workdir):
    landing, out, ckpt, copy, copy_ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt", "copy", "copy_ckpt"))
    for day in (5, 6):
        _drop(spark, landing, day, [("A", f"2020-01-0{day}", "1.0", "2020-02-01 00:00:00"), ("A", "2020-01-05", "n/a", "2020-02-01 00:00:00")])
        stream.start_quarantine(landing_stream(spark, landing, 1), out, ckpt).awaitTermination()
        following = stream.passed_stream(spark, out).writeStream.option("checkpointLocation", copy_ckpt).trigger(availableNow=True)
        following.start(path=copy, format="parquet").awaitTermination()
    assert sorted(row.datetime for row in spark.read.parquet(copy).collect()) == ["2020-01-05", "2020-01-06"]


def test_nan_and_missing_values_stay_apart_in_closed_months(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    _drop(spark, landing, 0, [(None, "2020-01-05", "NaN", "2020-02-01 00:00:00"), (None, "2020-01-06", "2.0", "2020-02-01 00:00:00"), ("B", "2020-01-06", "--", "2020-02-01 00:00:00")])
    stream.end_input(spark, landing)
    stream.start_monthly_summary_bounded(landing_stream(spark, landing, 1), out, ckpt).awaitTermination()
    rows = {row.name: (str(row.avg_temp), row.temp_min, str(row.temp_max), row.wind_sqrt_avg) for row in stream.read_monthly_summary_bounded(spark, out).collect()}
    assert rows == {None: ("nan", 2.0, "nan", 1.0), "B": ("None", None, "None", 1.0)}


def test_lines_out_of_order_count_while_their_month_is_open(spark, workdir):
    landing, out, ckpt = (os.path.join(workdir, x) for x in ("landing", "out", "ckpt"))
    _drop(spark, landing, 0, [("A", "2020-01-05", "10.0", "2020-02-10 00:00:00")])
    stream.start_monthly_summary_bounded(landing_stream(spark, landing, 1), out, ckpt).awaitTermination()
    _drop(spark, landing, 1, [("A", "2020-01-06", "20.0", "2020-02-01 00:00:00")])
    stream.end_input(spark, landing)
    stream.start_monthly_summary_bounded(landing_stream(spark, landing, 1), out, ckpt).awaitTermination()
    closed = stream.read_monthly_summary_bounded(spark, out)
    assert [(row.month, row.avg_temp) for row in closed.collect()] == [("2020-01", 15.0)]
    assert closed.columns == ["name", "month", "avg_temp", "avg_humidity", "wind_avg", "wind_sqrt_avg", "temp_min", "temp_max"]

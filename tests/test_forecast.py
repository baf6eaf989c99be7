"""Forecasts follow a known yearly wave, ignore later lines and beat the usual monthly value."""

from __future__ import annotations

import datetime as dt
import math
import os
from statistics import mean, median

from pyspark.sql import functions as F

from meteoflow import jobs
from meteoflow.plans.climate import daily_temperatures
from meteoflow.plans.forecast import temperature_forecast
from tests.conftest import DATA_DIR

CUT_OFF = dt.datetime(2022, 12, 5, tzinfo=dt.timezone.utc)
SCHEMA = "station_id long, datetime string, name string, temp double, humidity double, windspeed double, upload_id long, received_at timestamp"


def line(station, day, temp, received):
    return station, day.isoformat(), "made up", temp, None, None, 1, received


def test_follows_a_wave_and_ignores_later_lines(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=k) for k in range(700)]
    course = lambda day: 10 - 12 * math.cos(2 * math.pi * day.timetuple().tm_yday / 365.25)
    lines = [line(1, day, course(day), CUT_OFF - dt.timedelta(hours=1)) for day in days]
    lines += [line(2, dt.date(2022, 12, 4), 3.5, CUT_OFF - dt.timedelta(hours=1))]
    late = [line(1, day, 99.0, CUT_OFF) for day in days] + [line(3, dt.date(2022, 12, 1), 1.0, CUT_OFF)]
    found = temperature_forecast(spark.createDataFrame(lines + late, SCHEMA), CUT_OFF, 5).collect()
    assert sorted((row.station_id, row.day) for row in found) == [(s, dt.date(2022, 12, 5 + k)) for s in (1, 2) for k in range(5)]
    for row in found:
        assert abs(row.forecast - (course(row.day) if row.station_id == 1 else 3.5)) < 0.5


def test_beats_the_usual_value_of_the_month(spark):
    root = os.path.join(DATA_DIR, "sf0.01")
    truth = {(r.station_id, r.day): r.temp for r in daily_temperatures(jobs.current_readings(spark, root)).where(F.col("day") >= "2022-12-05").collect()}
    lines = jobs.typed(spark, root)
    known = {}
    days = daily_temperatures(jobs.current_plan.current_readings(lines.where(F.col("received_at") < F.lit(CUT_OFF))))
    for row in days.where(F.col("day") < "2022-12-05").orderBy("day").collect():
        known.setdefault(row.station_id, []).append((row.day, row.temp))
    errors, usual_errors = [], []
    for row in temperature_forecast(lines, CUT_OFF).collect():
        if (row.station_id, row.day) in truth:
            same = [temp for day, temp in known[row.station_id] if day.month == row.day.month]
            usual = mean(same) if same else known[row.station_id][-1][1]
            errors.append(abs(truth[row.station_id, row.day] - row.forecast))
            usual_errors.append(abs(truth[row.station_id, row.day] - usual))
    assert len(errors) >= 1000 and median(errors) < median(usual_errors)

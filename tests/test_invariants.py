"""Laws that must hold on real tables whatever the values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from meteoflow import jobs, sources
from meteoflow.plans import gaps, landing, monthly, pairs
from tests.compare import assert_frames_equal


def _finite(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(F.col(c)) != F.lit(float("inf")))
    return cond


def test_mean_lies_between_extremes(spark, odd):
    s = monthly.monthly_summary(jobs.observations(spark, odd))
    bad = s.where(_finite("avg_temp", "temp_min", "temp_max")).where(
        (F.col("temp_min") > F.col("avg_temp") + 1e-9) | (F.col("avg_temp") > F.col("temp_max") + 1e-9)
    )
    assert bad.count() == 0
    assert s.where(_finite("temp_min", "temp_max") & (F.col("temp_min") > F.col("temp_max"))).count() == 0


def test_wind_root_squares_back(spark, odd):
    w = monthly.monthly_wind(jobs.observations(spark, odd)).where(_finite("wind_avg", "wind_sqrt_avg"))
    for r in w.collect():
        assert math.isclose(r["wind_sqrt_avg"] ** 2, r["wind_avg"], rel_tol=1e-9, abs_tol=1e-9)


def test_gaps_are_whole_and_non_negative(spark, odd):
    g = pairs.pair_monthly_max_gap(jobs.typed(spark, odd), sources.station_pairs(spark, odd))
    bad = g.where(_finite("max_difference")).where(
        (F.col("max_difference") < 0) | (F.col("max_difference") != F.floor("max_difference"))
    )
    assert bad.count() == 0


def test_grouped_run_equals_single_series_runs(spark, small):
    obs = jobs.observations(spark, small)
    names = [r["name"] for r in obs.select("name").distinct().where(F.col("name").isNotNull()).limit(3).collect()]
    grouped = monthly.monthly_summary(obs)
    for n in names:
        alone = monthly.monthly_summary(obs.where(F.col("name") == n), by=()).withColumn("name", F.lit(n))
        assert_frames_equal(grouped.where(F.col("name") == n), alone)


def test_pair_gap_equals_name_gap_for_single_name_stations(spark, small):
    """For a pair whose stations each write one name, pair and name results agree."""
    registered = sources.stations(spark, small, ("station_id", "name"))
    # Keep each station's lines written under its registered name, so every
    # station writes exactly one name.
    typed = jobs.typed(spark, small).join(registered, ["station_id", "name"], "left_semi")
    names = {r["station_id"]: r["name"] for r in registered.collect()}
    all_pairs = sources.station_pairs(spark, small)
    checked = 0
    for p in all_pairs.collect():
        left, right = names[p["left_station_id"]], names[p["right_station_id"]]
        if left == right:
            continue
        obs = typed.select("name", "datetime", "temp")
        want = gaps.monthly_max_gap(gaps.series_lines(obs, left), gaps.series_lines(obs, right))
        got = pairs.pair_monthly_max_gap(typed, all_pairs.where(F.col("pair_id") == p["pair_id"]))
        assert_frames_equal(got.drop("pair_id"), want)
        checked += 1
    assert checked > 0


def test_line_counts_add_up(spark, odd):
    readings = sources.readings(spark, odd)
    total = readings.count()
    counts = monthly.monthly_counts(jobs.observations(spark, odd))
    assert counts.agg(F.sum("lines")).first()[0] == total
    target = sources.fresh_dir(spark, "quarantine")
    failing = jobs.quarantine_readings_job(spark, odd, target)
    passing = spark.read.parquet(target).where("passed = 'true'").select(*readings.columns)
    assert_frames_equal(failing.drop("reasons").union(passing), readings)
    unreg = landing.unregistered_names(readings, sources.stations(spark, odd)).agg(F.sum("lines")).first()[0] or 0
    registered = readings.join(sources.stations(spark, odd, ("name",)).distinct(), "name", "left_semi").count()
    assert unreg + registered + readings.where(F.col("name").isNull()).count() == total

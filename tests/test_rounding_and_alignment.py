"""Rounding of gaps in doubles, and each series keeping its own wind values."""

from __future__ import annotations

from meteoflow.functions import abs_difference, round_half_up
from meteoflow.plans import compare, monthly


def test_round_half_up_in_doubles(spark):
    df = spark.createDataFrame([(8.2, 3.7), (2.5, 0.0), (-2.5, 0.0), (0.5, 0.0), (1.4999, 0.0)], "a double, b double")
    got = [r[0] for r in df.select(round_half_up(abs_difference("a", "b"))).collect()]
    # 8.2 - 3.7 is just under 4.5 in doubles, so it rounds down.
    assert got == [4.0, 3.0, 3.0, 1.0, 1.0]
    neg = [r[0] for r in df.select(round_half_up("a")).collect()]
    assert neg[2] == -3.0


def test_wind_columns_stay_with_their_series(spark):
    # Made-up series with different months, so matching by position would mix them.
    obs = spark.createDataFrame(
        [("L", "2020-01-01", 1.0, 50.0, 4.0), ("L", "2020-02-01", 1.0, 50.0, 9.0), ("R", "2020-02-01", 1.0, 50.0, 16.0)],
        "name string, datetime string, temp double, humidity double, windspeed double",
    )
    rows = compare.compare_wind(monthly.monthly_stats(obs), "L", "R").collect()
    got = [(r["month"], r["left_wind_avg"], r["left_wind_sqrt_avg"], r["right_wind_avg"], r["right_wind_sqrt_avg"]) for r in rows]
    assert got == [("2020-01", 4.0, 2.0, None, None), ("2020-02", 9.0, 3.0, 16.0, 4.0)]

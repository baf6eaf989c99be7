"""The extremes-based monthly maximum gap equals the brute-force one.

Random series with repeated dates, NULL and NaN temperatures, infinities,
NULL dates and dates on one side only; the brute force builds every line pair.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from meteoflow.plans import gaps

VALUES = [None, float("nan"), float("inf"), float("-inf"), -999.0, 0.0, 0.5, 2.5, 3.7, 8.2, 12.25, -4.5]
DATES = [None, "2020-01-01", "2020-01-02", "2020-02-01", "2020-02-02T10:00:00", "07/02/2020", "2021-12-31"]


def _lines(rng, n):
    return [(rng.choice(DATES), rng.choice(VALUES)) for _ in range(n)]


def _norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


@pytest.mark.parametrize("seed", range(6))
def test_random_series(spark, seed):
    rng = random.Random(seed)
    schema = "datetime string, temp double"
    left = spark.createDataFrame(_lines(rng, rng.randint(0, 25)), schema)
    right = spark.createDataFrame(_lines(rng, rng.randint(1, 25)), schema)
    brute = gaps.daily_gap(left, right).groupBy("month").agg(F.max("difference").alias("m"))
    want = {r["month"]: _norm(r["m"]) for r in brute.collect()}
    got = {r["month"]: _norm(r["max_difference"]) for r in gaps.monthly_max_gap(left, right).collect()}
    assert got == want


def test_keyed_series_do_not_mix(spark):
    schema = "pair_id long, datetime string, temp double"
    left = spark.createDataFrame([(1, "2020-01-01", 1.0), (2, "2020-01-01", 50.0)], schema)
    right = spark.createDataFrame([(1, "2020-01-01", 3.0), (2, "2020-01-01", 49.0)], schema)
    got = {(r["pair_id"], r["month"]): r["max_difference"] for r in gaps.monthly_max_gap(left, right, ("pair_id",)).collect()}
    assert got == {(1, "2020-01"): 2.0, (2, "2020-01"): 1.0}

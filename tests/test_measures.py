"""Typing of measure text."""

from __future__ import annotations

import math

from meteoflow.functions.measures import read_measure, read_measure_strict

# Made-up measure texts covering every rule of the typing.
CASES = {
    None: None,
    "": None,
    " ": None,
    "12.5": 12.5,
    " 12.5 ": 12.5,
    "\t12.5\n": 12.5,
    "12,5": None,
    "n/a": None,
    "NA": None,
    "--": None,
    "NaN": "nan",
    "nan": "nan",
    "-NaN": "nan",
    "NAN": "nan",
    "inf": math.inf,
    "-inf": -math.inf,
    "+inf": math.inf,
    "Infinity": math.inf,
    "-INFINITY": -math.inf,
    "1e5": 1e5,
    "1E-3": 1e-3,
    "1.5d": 1.5,
    "1.5F": 1.5,
    "-999.0": -999.0,
    "+3": 3.0,
    ".5": 0.5,
    "5.": 5.0,
    "-.5e2": -50.0,
    "0x1p3": None,
    "1.2.3": None,
    "e5": None,
    "1e": None,
    "12.5abc": None,
    "- 5": None,
    "1_000": None,
}


def _same(a, b):
    if b == "nan":
        return a is not None and math.isnan(a)
    return a == b


def test_read_measure_rules(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "v string")
    rows = df.select("v", read_measure("v").alias("fast"), read_measure_strict("v").alias("strict")).collect()
    for r in rows:
        want = CASES[r["v"]]
        assert _same(r["fast"], want), (r["v"], r["fast"], want)
        assert _same(r["strict"], want), (r["v"], r["strict"], want)

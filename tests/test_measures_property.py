"""The fast measure parser agrees with the typing rule on generated text."""

from __future__ import annotations

import math
import random
import re

from meteoflow.functions.measures import (
    NAN_WORDS,
    NEGATIVE_INFINITY_WORDS,
    NUMBER_PATTERN,
    POSITIVE_INFINITY_WORDS,
    read_measure,
)

ALPHABET = list("0123456789") * 3 + list("+-..eEdDfFxX ,\t") + ["nan", "inf", "inity", "NaN", "Inf", "n/a", "--"]


def rule(text):
    """The typing rule, stated in plain Python."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    low = t.lower()
    if low in NAN_WORDS:
        return float("nan")
    if low in POSITIVE_INFINITY_WORDS:
        return float("inf")
    if low in NEGATIVE_INFINITY_WORDS:
        return float("-inf")
    if re.match(NUMBER_PATTERN, t):
        return float(re.sub("[dDfF]$", "", t))
    return None


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(b):
        return math.isnan(a)
    return a == b


def test_generated_text(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 7))) for _ in range(4000)]
    texts += [f"{rng.choice(['', ' ', '+', '-'])}{rng.randint(0, 999)}.{rng.randint(0, 9)}{rng.choice(['', 'e3', 'E-2', 'd', 'F', ' '])}" for _ in range(1000)]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    for r in df.select("v", read_measure("v").alias("x")).collect():
        assert _same(r["x"], rule(r["v"])), (r["v"], r["x"], rule(r["v"]))

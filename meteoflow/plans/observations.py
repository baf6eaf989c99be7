"""Typing raw station lines into observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import MEASURES, read_measure

# Columns of a typed observation, in export order.
OBSERVATION_COLUMNS = ("name", "datetime", *MEASURES)


def clean_observations(raw: DataFrame) -> DataFrame:
    """Reduce raw lines to name, datetime and the three measures as doubles.

    Name and date text are copied unchanged; measures follow the typing rules of
    :func:`meteoflow.functions.read_measure`. No line is dropped, so the result
    has exactly as many rows as ``raw``. A pure projection: no shuffle.
    """
    return raw.select(
        F.col("name"),
        F.col("datetime"),
        *[read_measure(m).alias(m) for m in MEASURES],
    )

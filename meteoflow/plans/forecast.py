"""Daily temperatures of the coming weeks, from each station's own course through the year."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.plans.climate import daily_temperatures, is_finite
from meteoflow.plans.current import current_readings

# A station's yearly wave is damped as if it had so many more days without one, in squared
# units of sine and cosine. It matters only to stations with few days.
DAMPING = 3.0


def temperature_forecast(typed: DataFrame, cut_off: dt.datetime, days: int = 28) -> DataFrame:
    """Expected temperature of every station on ``cut_off``'s date and the days after it.

    Only lines received before ``cut_off`` (with its time zone) and days before its UTC date
    are used. A mean plus one yearly wave is fitted to the station's day values by least
    squares, from sums that one grouped aggregate gives. All known days of the year thus support
    the forecast, where a mean of the same month would see a few weeks only.
    """
    first = cut_off.astimezone(dt.timezone.utc).date()
    known = daily_temperatures(current_readings(typed.where(F.col("received_at") < F.lit(cut_off)))).where(F.col("day") < F.lit(first))
    sine, cosine = wave("day")
    fitted = known.withColumns({"sine": sine, "cosine": cosine}).groupBy("station_id")
    fitted = fitted.agg(
        *[F.avg(name).alias(f"mean_{name}") for name in ("temp", "sine", "cosine")],
        *[(F.var_pop(name) + DAMPING / F.count("*")).alias(f"var_{name}") for name in ("sine", "cosine")],
        *[F.covar_pop(name, "temp").alias(f"with_{name}") for name in ("sine", "cosine")],
        F.covar_pop("sine", "cosine").alias("both"),
        F.max_by("temp", "day").alias("latest"),
    )
    spread = F.col("var_sine") * F.col("var_cosine") - F.col("both") * F.col("both")
    slope = lambda one, other: (F.col(f"with_{one}") * F.col(f"var_{other}") - F.col(f"with_{other}") * F.col("both")) / spread
    coming = F.explode(F.sequence(F.lit(first), F.lit(first + dt.timedelta(days=days - 1))))
    expected = F.col("mean_temp") + slope("sine", "cosine") * (sine - F.col("mean_sine")) + slope("cosine", "sine") * (cosine - F.col("mean_cosine"))
    forecast = F.when(is_finite(expected), expected).otherwise(F.col("latest"))
    return fitted.withColumn("day", coming).select("station_id", "day", forecast.alias("forecast"))


def wave(day: str) -> tuple[Column, Column]:
    """Sine and cosine of a date's place in the year."""
    turn = F.dayofyear(day) * (2 * math.pi / 365.25)
    return F.sin(turn), F.cos(turn)

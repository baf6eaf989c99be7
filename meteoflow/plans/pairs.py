"""Gaps and comparisons for every registered station pair at once.

A pair's series are the typed lines of its two registered stations, whatever
names the lines carry. For daily gaps, only the right side is tied to pair ids (each
right line yields at least one output row per pair anyway); the left side is
matched on (left station, date), so a station's left lines are read once
however many pairs use it. For monthly results the lines of both sides meet in one
aggregate per pair and date. Comparisons join pair sides to
per-(station, month) statistics. Pairs registered twice appear under each id.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import abs_difference, month_key, round_half_up
from meteoflow.operators import deal_out
from meteoflow.plans import compare, gaps
from meteoflow.plans.monthly import DEFAULT_YEARS, monthly_stats, year_over_year

LEFT, RIGHT = "L", "R"


def pair_sides(pairs: DataFrame) -> DataFrame:
    """Two rows per pair: (pair_id, side, station_id) for its left and right station."""
    left = pairs.select("pair_id", F.lit(LEFT).alias("side"), F.col("left_station_id").alias("station_id"))
    right = pairs.select("pair_id", F.lit(RIGHT).alias("side"), F.col("right_station_id").alias("station_id"))
    return left.unionByName(right)


def _right_of_pairs(df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Right-side rows tagged with (pair_id, left_station_id) of every pair they serve."""
    rights = pairs.select("pair_id", "left_station_id", F.col("right_station_id").alias("station_id"))
    return df.join(rights, "station_id", "inner").drop("station_id")


def pair_daily_gap(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rounded same-date temperature differences for every pair."""
    lines = typed.select("station_id", "datetime", "temp")
    right = _right_of_pairs(lines, pairs).select(
        "pair_id", "left_station_id", F.col("datetime").alias("right_datetime"), F.col("temp").alias("right_temp")
    )
    left = lines.select(
        F.col("station_id").alias("left_station_id"),
        F.col("datetime").alias("left_datetime"),
        F.col("temp").alias("left_temp"),
    )
    cond = (right["left_station_id"] == left["left_station_id"]) & (F.col("right_datetime") == F.col("left_datetime"))
    joined = right.join(left, cond, "left")
    return joined.select(
        "pair_id",
        "left_temp",
        "right_temp",
        month_key("left_datetime").alias("month"),
        round_half_up(abs_difference("right_temp", "left_temp")).alias("difference"),
    )


def _pair_dates(lines: DataFrame, pairs: DataFrame, facts: Mapping[str, Column]) -> DataFrame:
    """One row per pair and date on which its right station has lines, with ``facts`` of both sides.

    Lines are read once and meet by pair and month before they are aggregated: most dates
    have one line, so aggregating where they are read would only hold them all in memory.
    ``left_lines`` and ``right_lines`` count each side's lines; a NULL date has no left lines.
    """
    left_dated = (F.col("side") == LEFT) & F.col("datetime").isNotNull()
    counts = {"left_lines": F.count(F.when(left_dated, 1)), "right_lines": F.count(F.when(F.col("side") == RIGHT, 1))}
    sided = lines.join(pair_sides(pairs), "station_id").drop("station_id").withColumn("month", month_key("datetime"))
    dates = deal_out(sided, "pair_id", "month").groupBy("pair_id", "month", "datetime")
    return dates.agg(*[fact.alias(name) for name, fact in (counts | dict(facts)).items()]).where("right_lines > 0")


def pair_monthly_max_gap(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Largest rounded same-date temperature difference per pair and month."""
    facts, flags = {}, {}
    for prefix, side in (("l_", LEFT), ("r_", RIGHT)):
        temp = F.when(F.col("side") == side, F.col("temp"))
        low, high = F.col(f"{prefix}lo"), F.col(f"{prefix}hi")
        facts |= {f"{prefix}lo": F.min(temp), f"{prefix}hi": F.max(temp)}
        # NaN is the greatest value, so the two extremes tell all that a gap depends on.
        flags |= {f"{prefix}has": high.isNotNull(), f"{prefix}nan": F.isnan(high)}
        flags |= {f"{prefix}pinf": high == float("inf"), f"{prefix}ninf": low == float("-inf")}
    dates = _pair_dates(typed.select("station_id", "datetime", "temp"), pairs, facts).withColumns(flags)
    matched = F.col("left_lines") > 0
    gap = dates.select("pair_id", F.when(matched, F.col("month")).alias("month"), gaps.largest_gap(matched).alias("gap"))
    return gap.groupBy("pair_id", "month").agg(F.max("gap").alias("max_difference"))


def pair_gap_year_over_year(pair_gaps: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Per pair and month of year, the monthly maximum gap of each chosen year."""
    return year_over_year(pair_gaps, "max_difference", years, by=("pair_id",))


def pair_monthly(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Monthly station statistics attached to each pair side: (pair_id, side, month, ...)."""
    stats = monthly_stats(typed, by=("station_id",))
    return stats.join(pair_sides(pairs), "station_id", "inner")


def _pair_compare(fn, typed: DataFrame, pairs: DataFrame) -> DataFrame:
    return fn(pair_monthly(typed, pairs), LEFT, RIGHT, series_col="side", keys=("pair_id",), order=False)


def pair_compare_temperature(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Monthly mean temperatures of both stations of every pair side by side."""
    return _pair_compare(compare.compare_temperature, typed, pairs)


def pair_compare_wind(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both monthly wind measures of both stations of every pair side by side."""
    return _pair_compare(compare.compare_wind, typed, pairs)


def pair_compare_extremes(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Monthly lowest and highest temperature of both stations of every pair."""
    return _pair_compare(compare.compare_extremes, typed, pairs)


def pair_match_counts(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair and month of the right side's date: right lines with and without a left match.

    A right line is matched when a line of the pair's left station has the
    same date text. month is the first seven characters of the right date (NULL
    for a NULL date).
    """
    dates = _pair_dates(typed.select("station_id", "datetime"), pairs, {})
    lines, matched = F.col("right_lines"), F.col("left_lines") > 0
    return dates.groupBy("pair_id", "month").agg(
        F.sum(lines).alias("right_lines"),
        F.sum(F.when(matched, lines).otherwise(0)).alias("matched_lines"),
        F.sum(F.when(matched, 0).otherwise(lines)).alias("unmatched_lines"),
    )

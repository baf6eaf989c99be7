"""Row and column operators: pick, type, derive, drop, rename, filter by year, deal out by key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoflow.functions import MEASURES, read_measure, year_of_month_key


def select_columns(df: DataFrame, columns: Iterable[str] | Mapping[str, str]) -> DataFrame:
    """Keep columns by name; a mapping renames source -> alias while picking."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def cast_measures(df: DataFrame, measures: Iterable[str] = MEASURES) -> DataFrame:
    """Read measure text as doubles in place; unreadable text becomes NULL."""
    return df.withColumns({m: read_measure(m) for m in measures})


def derive_column(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns from expressions."""
    return df.withColumns(dict(columns))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns by name; unknown names are ignored."""
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, e.g. to keep the two sides of a join apart."""
    return df.withColumnsRenamed(dict(mapping))


def filter_years(df: DataFrame, years: Iterable[int], month_col: str = "month") -> DataFrame:
    """Keep rows whose month key lies in one of ``years``."""
    return df.where(year_of_month_key(month_col).isin([int(y) for y in years]))


def shuffle_tasks(df: DataFrame) -> int:
    """Number of tasks that the session sets for shuffles."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Rows with equal keys in one task, over all tasks that the session sets for shuffles.

    Without their number adaptive execution merges tasks by compressed size. Lines of weather
    stations compress to a few bytes, so one task would get more of them than its memory holds.
    """
    return df.repartition(shuffle_tasks(df), *keys)

"""Column expressions shared by every job: measure typing, date keys, arithmetic."""

from meteoflow.functions.arithmetic import abs_difference, divide, round_half_up, square_root
from meteoflow.functions.dates import (
    day_key,
    is_month_key,
    is_valid_datetime,
    leading_date,
    month_close_utc,
    month_key,
    month_of_year,
    month_start_utc,
    parse_month,
    short_month_label,
    utc_date,
    year_of,
    year_of_month_key,
)
from meteoflow.functions.measures import MEASURES, is_unreadable, read_measure

__all__ = [
    "MEASURES",
    "abs_difference",
    "day_key",
    "divide",
    "is_month_key",
    "is_unreadable",
    "is_valid_datetime",
    "leading_date",
    "month_close_utc",
    "month_key",
    "month_of_year",
    "month_start_utc",
    "parse_month",
    "read_measure",
    "round_half_up",
    "short_month_label",
    "square_root",
    "utc_date",
    "year_of",
    "year_of_month_key",
]

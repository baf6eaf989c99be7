"""Reusable DataFrame operators: projections, joins, aggregates and sorts."""

from meteoflow.operators.aggregates import (
    agg_avg,
    agg_count,
    agg_max,
    agg_min,
    agg_sum,
    group_by_month,
    group_by_year,
    mean_of,
)
from meteoflow.operators.projection import (
    cast_measures,
    deal_out,
    derive_column,
    drop_columns,
    filter_years,
    rename_columns,
    select_columns,
    shuffle_tasks,
)
from meteoflow.operators.sorting import sort_by_month, sort_nulls_last

__all__ = [
    "agg_avg",
    "agg_count",
    "agg_max",
    "agg_min",
    "agg_sum",
    "cast_measures",
    "deal_out",
    "derive_column",
    "drop_columns",
    "filter_years",
    "group_by_month",
    "group_by_year",
    "mean_of",
    "rename_columns",
    "select_columns",
    "shuffle_tasks",
    "sort_by_month",
    "sort_nulls_last",
]

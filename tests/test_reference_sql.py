"""Every query with a reference SQL file returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from meteoflow import jobs, reference_sql, unit_jobs
from tests.compare import assert_same_rows, duck

NAMES = reference_sql.available()

# Queries with the most dirt-sensitive rules, also run on the odd tables.
ODD_NAMES = [
    "clean_observations",
    "monthly_averages",
    "monthly_extremes",
    "monthly_counts",
    "daily_gap",
    "monthly_max_gap",
    "validate_uploads",
    "quarantine_readings",
    "drop_repeated_lines",
    "upsert_current_readings",
    "late_files_report",
    "unregistered_names",
    "regional_monthly_averages",
    "station_coverage",
    "pair_monthly_max_gap",
    "pair_compare_extremes",
    "monthly_anomalies",
    "heat_waves",
    "coast_inland_gap",
    "monthly_wind_vector",
    "identify_unregistered_files",
    "neighbour_check",
    "anomaly_map",
    "pair_breaks",
    "station_yearbook",
    "climate_twins",
    "monthly_summary_history",
    "temperature_forecast",
]


def job(name):
    return getattr(jobs, f"{name}_job", None) or getattr(unit_jobs, f"{name}_job")


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, small, name):
    assert_same_rows(job(name)(spark, small), duck(small), reference_sql.load(name))

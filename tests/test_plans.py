"""Physical plans: pruned scans, pushed filters, no Python and no cross product."""

from __future__ import annotations

import pytest

from meteoflow import jobs, sources
from meteoflow.plans import current, landing, monthly, pairs, regional


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _typed(spark, root):
    return jobs.typed(spark, root)


PLANS = {
    "monthly_averages": lambda s, r: monthly.monthly_averages(jobs.observations(s, r)),
    "monthly_max_gap": lambda s, r: jobs.monthly_max_gap(s, r),
    "daily_gap": jobs.daily_gap_job,
    "validate_uploads": jobs.validate_uploads_job,
    "pair_monthly_max_gap": lambda s, r: pairs.pair_monthly_max_gap(_typed(s, r), sources.station_pairs(s, r)),
    "pair_compare_wind": jobs.pair_compare_wind_job,
    "regional_monthly_averages": jobs.regional_monthly_averages_job,
    "current_readings": lambda s, r: current.current_readings(_typed(s, r)),
    "monthly_summary_current": jobs.monthly_summary_current_job,
    "station_coverage": jobs.station_coverage_job,
    "unregistered_names": jobs.unregistered_names_job,
    "quarantine": lambda s, r: landing.checked_lines(sources.readings(s, r)),
    "regional": lambda s, r: regional.regional_monthly_averages(
        sources.readings(s, r), sources.uploads(s, r), sources.stations(s, r)
    ),
}


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_and_no_cartesian(spark, small, name):
    plan = _plan(PLANS[name](spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_gap_scan_is_pruned_and_filtered(spark, small):
    plan = _plan(jobs.monthly_max_gap(spark, small))
    assert "PushedFilters: [IsNotNull(name), EqualTo(name," in plan
    assert "remarks" not in plan and "precip" not in plan


def test_monthly_scan_reads_only_needed_columns(spark, small):
    plan = _plan(monthly.monthly_wind(jobs.observations(spark, small)))
    assert "ReadSchema: struct<name:string,datetime:string,windspeed:string>" in plan


def test_partial_aggregation_before_shuffle(spark, small):
    plan = _plan(monthly.monthly_summary(jobs.observations(spark, small)))
    assert "partial_avg" in plan and "partial_max" in plan


@pytest.mark.parametrize("plan_of", [pairs.pair_monthly_max_gap, pairs.pair_match_counts])
def test_monthly_pair_results_read_the_lines_once(spark, small, plan_of):
    plan = _plan(plan_of(_typed(spark, small), sources.station_pairs(spark, small)))
    assert plan.count("/readings.parquet") == 1


@pytest.mark.parametrize("name", ["drop_repeated_lines", "validate_uploads", "station_coverage", "monthly_summary_current"])
def test_lines_are_dealt_out_before_nearly_unique_keys_are_aggregated(spark, small, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, small)).splitlines()
    scan = next(i for i, line in enumerate(plan) if "/readings.parquet" in line)
    above = [line for line in reversed(plan[:scan]) if "Exchange hashpartitioning" in line or "Aggregate" in line]
    assert "Exchange" in above[0]


def test_merged_current_readings_move_once(spark, small):
    typed = _typed(spark, small)
    plan = _plan(current.merge_parts(current.current_readings(typed), typed)).splitlines()
    union = next(i for i, line in enumerate(plan) if "Union" in line)
    assert ["rangepartitioning" in line for line in plan[:union] if "Exchange" in line] == [True]


def test_no_sort_before_quarantined_lines_are_written(spark, small, workdir):
    bad = jobs.quarantine_readings_job(spark, small, workdir)
    assert {path.rsplit("/", 2)[1] for path in bad.inputFiles()} == {"passed=false", "passed=true"}
    written = spark.read.parquet(f"{workdir}/passed=true")
    assert written.count() + bad.count() == sources.readings(spark, small).count()
    assert written.where("reasons <> ''").count() == 0 and bad.where("reasons = ''").count() == 0


SHARED_OUT = {
    "pair_gaps": PLANS["pair_monthly_max_gap"],
    "pair_match_counts": jobs.pair_match_counts_job,
    "repeated_lines": jobs.drop_repeated_lines_job,
    "current_readings": PLANS["current_readings"],
    "merged_readings": lambda s, r: current.merge_current(_typed(s, r), _typed(s, r)),
}


@pytest.mark.parametrize("name", sorted(SHARED_OUT))
def test_lines_are_dealt_out_to_all_shuffle_tasks(spark, small, name):
    """Tasks merged by compressed size would hold more lines than fit in memory."""
    assert "REPARTITION_BY_NUM" in _plan(SHARED_OUT[name](spark, small))

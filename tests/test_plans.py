"""Physical plans: no Python in the row path, filters and columns reach the scan,
and per-site work reuses one shuffle."""

from __future__ import annotations

import pytest

from sitepulse.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["site_day_core", "weekly_scorecard", "incident_windows", "rollout_attribution", "weekly_duration_p95",
     "rule_incident_shift", "calendar_gap_report", "approx_duration_quantiles"],
)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.batch_reliability(spark, f"{data_dir}/sf0.001"))
    assert "error_message" not in plan and "loaded_at" not in plan
    assert "PushedFilters: [IsNotNull(site_id)]" in plan


def test_period_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(jobs.fixed_period_baselines(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThanOrEqual(event_date,2026-01-05)" in plan


def test_weekly_rollup_adds_no_shuffle_after_the_core(spark, data_dir):
    core_plan = _plan(jobs.site_day_core(spark, f"{data_dir}/sf0.001"))
    weekly_plan = _plan(jobs.weekly_scorecard(spark, f"{data_dir}/sf0.001"))
    assert weekly_plan.count("Exchange hashpartitioning") <= core_plan.count("Exchange hashpartitioning")


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specifications in a plan string that have no partitioning expression."""
    import re

    found = []
    for spec in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan):
        first = spec.split(",")[0].strip()
        if not first or re.search(r"(ASC|DESC) NULLS (FIRST|LAST)$", first):
            found.append(spec)
    return found


def test_unpartitioned_window_detection(spark, data_dir):
    # The reliability ranking ranks the distinct (flagged days, incidents) pairs in one window.
    plan = _plan(jobs.site_reliability_ranking(spark, f"{data_dir}/sf0.001"))
    assert unpartitioned_windows(plan)


@pytest.mark.parametrize(
    "name",
    ["site_day_core", "weekly_scorecard", "incident_windows", "incident_narratives", "latest_week_scorecard",
     "volume_shortfall", "rule_incident_shift", "reconciliation_monitor", "weekly_duration_p95", "threshold_sensitivity"],
)
def test_windows_are_partitioned(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "windowspecdefinition" in plan
    assert not unpartitioned_windows(plan)


@pytest.mark.parametrize(
    "name,scans", [("rule_day_summary", 1), ("event_source_checks", 2), ("site_week_latency_profile", 2), ("site_day_core", 3)]
)
def test_each_source_is_scanned_once(spark, data_dir, name, scans):
    assert _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).count("FileScan") == scans


def test_rule_summary_shuffles_once_and_sorts_nothing_before_it(spark, data_dir):
    plan = _plan(jobs.rule_day_summary(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange") == 1 and "Sort " not in plan and "SortAggregate" not in plan

"""Jobs: every query of the library as a function of (spark, path).

``path`` is the folder that holds the source tables (``transfer_daily``,
``batch_events``, ``rule_results``, ``change_log``, ``daily_restatements``
as Parquet).  Each job reads what it needs with the declared schemas and
returns a lazy DataFrame; jobs that publish tables write them under the
session's shared folder (``spark.checkpoint.dir``) or a folder passed in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.operators import analyses, checks, hygiene, incidents, incremental, investigations, level_shifts, marts, profiles, reviews, scorecard
from sitepulse.sources import load_catalog, read_source


def _core(spark: SparkSession, path: str) -> DataFrame:
    s = load_catalog(spark, path)
    return marts.site_day_core(s.daily, s.events, s.rules)


def _core_and_weekly(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    core = _core(spark, path)
    return core, marts.weekly_scorecard(core)


def _incidents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    core = _core(spark, path)
    return core, incidents.incident_windows(core)


# --- Marts ------------------------------------------------------------------------


def batch_reliability(spark: SparkSession, path: str) -> DataFrame:
    """Batch mart per site and UTC day."""
    return marts.batch_reliability(read_source(spark, path, "batch_events"))


def rule_failure_rates(spark: SparkSession, path: str) -> DataFrame:
    """Rule mart: every rule result with its failure rate."""
    return marts.rule_failure_rates(read_source(spark, path, "rule_results"))


def rule_day_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per site-day rule summary."""
    return marts.rule_day_summary(read_source(spark, path, "rule_results"))


def site_baselines(spark: SparkSession, path: str) -> DataFrame:
    """Per-site medians over the whole window."""
    return marts.site_baselines(read_source(spark, path, "transfer_daily"))


def site_day_core(spark: SparkSession, path: str) -> DataFrame:
    """The core model."""
    return _core(spark, path)


def flagged_days(spark: SparkSession, path: str) -> DataFrame:
    """Site-days that break from their baseline: the engine's entry-point query."""
    return marts.flagged_days(_core(spark, path))


def weekly_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Per site and week rollup."""
    return marts.weekly_scorecard(_core(spark, path))


def kpi_trends(spark: SparkSession, path: str) -> DataFrame:
    """Long daily KPI series with incident marker."""
    return marts.kpi_trends(_core(spark, path))


# --- Incidents and scorecard ----------------------------------------------------------


def incident_windows(spark: SparkSession, path: str) -> DataFrame:
    """Runs of consecutive flagged days per site."""
    return _incidents(spark, path)[1]


def persistent_incidents(spark: SparkSession, path: str) -> DataFrame:
    """Incidents of at least two days."""
    return incidents.persistent_incidents(_incidents(spark, path)[1])


def incident_narratives(spark: SparkSession, path: str) -> DataFrame:
    """Readable lines per incident."""
    return incidents.incident_narratives(_incidents(spark, path)[1])


def threshold_sensitivity(spark: SparkSession, path: str) -> DataFrame:
    """Flagged days and incidents with and without rule breaches as a flag."""
    return incidents.threshold_sensitivity(_core(spark, path))


def site_reliability_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Sites ranked by flagged days and incidents."""
    core, inc = _incidents(spark, path)
    return incidents.site_reliability_ranking(core, inc)


def latest_week_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Latest week per site with baselines and status."""
    core, weekly = _core_and_weekly(spark, path)
    return scorecard.latest_week_scorecard(weekly, core)


def latest_complete_week_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Scorecard of the latest week the data wholly covers."""
    core, weekly = _core_and_weekly(spark, path)
    return scorecard.latest_complete_week_scorecard(weekly, core)


def fleet_summary(spark: SparkSession, path: str) -> DataFrame:
    """Fleet line of the latest week."""
    return scorecard.fleet_summary(latest_week_scorecard(spark, path))


def scorecard_display(spark: SparkSession, path: str) -> DataFrame:
    """Formatted scorecard cells."""
    return scorecard.scorecard_display(latest_week_scorecard(spark, path))


def stakeholder_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """The whole scorecard page as ordered Markdown lines."""
    core, weekly = _core_and_weekly(spark, path)
    latest = scorecard.latest_week_scorecard(weekly, core)
    return scorecard.stakeholder_scorecard(latest, incidents.incident_windows(core))


# --- Analyses ---------------------------------------------------------------------------


def batch_rates(spark: SparkSession, path: str) -> DataFrame:
    """Per site-week share of batches that retried and that failed."""
    return analyses.batch_rates(_core(spark, path))


def fleet_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Whole-window fleet volume and rates with a per-site breakdown and volume shares."""
    return analyses.fleet_breakdown(_core(spark, path))


def weekday_profile(spark: SparkSession, path: str) -> DataFrame:
    """Mean fleet daily received volume per weekday, relative to Monday."""
    return analyses.weekday_profile(read_source(spark, path, "transfer_daily"))


def source_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Per site: batch records and rule populations against received volume."""
    s = load_catalog(spark, path)
    return analyses.source_reconciliation(s.daily, s.events, s.rules)


def noise_profile(spark: SparkSession, path: str) -> DataFrame:
    """Spread and worst deviation from baseline on unflagged days, per site and fleet."""
    return analyses.noise_profile(_core(spark, path))


def sigma_deviations(spark: SparkSession, path: str) -> DataFrame:
    """Each site-day's deviation from baseline in units of the site's noise."""
    core = _core(spark, path)
    return analyses.sigma_deviations(core, analyses.noise_profile(core))


def dispersion_flags(spark: SparkSession, path: str) -> DataFrame:
    """Flags scaled to each site's noise beside the fixed-point flags."""
    core = _core(spark, path)
    return analyses.dispersion_flags(core, analyses.noise_profile(core))


def volume_shortfall(spark: SparkSession, path: str) -> DataFrame:
    """Records missing during each incident against the usual volume of the same weekdays."""
    return analyses.volume_shortfall(_core(spark, path))


def incident_change_context(spark: SparkSession, path: str) -> DataFrame:
    """Changes in scope during each incident and their offset from the first failed batch."""
    s = load_catalog(spark, path)
    core = marts.site_day_core(s.daily, s.events, s.rules)
    return analyses.incident_change_context(incidents.incident_windows(core), s.changes, s.events)


def rollout_attribution(spark: SparkSession, path: str) -> DataFrame:
    """The latest in-scope change before each incident's first day ended, with lead time."""
    s = load_catalog(spark, path)
    core = marts.site_day_core(s.daily, s.events, s.rules)
    return analyses.rollout_attribution(incidents.incident_windows(core), s.changes)


def steady_state_loss(spark: SparkSession, path: str) -> DataFrame:
    """Funnel loss by stage on unflagged days."""
    return analyses.steady_state_loss(_core(spark, path))


def rate_method_gap(spark: SparkSession, path: str) -> DataFrame:
    """Per site-week: ratio of sums against the mean of daily rates."""
    return analyses.rate_method_gap(_core(spark, path))


def rule_incident_shift(spark: SparkSession, path: str) -> DataFrame:
    """Each rule's failure rate inside incidents against outside them."""
    s = load_catalog(spark, path)
    core = marts.site_day_core(s.daily, s.events, s.rules)
    return analyses.rule_incident_shift(s.rules, core)


def retry_storm_days(spark: SparkSession, path: str) -> DataFrame:
    """Site-days on which every batch retried at least twice."""
    return analyses.retry_storm_days(read_source(spark, path, "batch_events"))


def slot_failure_streaks(spark: SparkSession, path: str) -> DataFrame:
    """Runs of consecutive days with a failed batch in the same site and hour slot."""
    return analyses.slot_failure_streaks(read_source(spark, path, "batch_events"))


def batch_slot_profile(spark: SparkSession, path: str) -> DataFrame:
    """Failures and retries by site and UTC hour of batch start."""
    return analyses.batch_slot_profile(read_source(spark, path, "batch_events"))


def incident_kpi_ranges(spark: SparkSession, path: str) -> DataFrame:
    """Each KPI's range inside each incident against the site's normal range."""
    return analyses.incident_kpi_ranges(_core(spark, path))


def rule_breach_days(spark: SparkSession, path: str) -> DataFrame:
    """Rule results above the breach line, marked by whether the site-day was flagged."""
    s = load_catalog(spark, path)
    core = marts.site_day_core(s.daily, s.events, s.rules)
    return analyses.rule_breach_days(marts.rule_failure_rates(s.rules), core)


def fleet_daily_trend(spark: SparkSession, path: str) -> DataFrame:
    """Fleet totals and rates per day with reporting and flagged site counts."""
    return analyses.fleet_daily_trend(_core(spark, path))


def workflow_weekly(spark: SparkSession, path: str) -> DataFrame:
    """Weekly volumes and rates per transfer workflow."""
    return analyses.workflow_weekly(read_source(spark, path, "transfer_daily"))


def calendar_gap_report(spark: SparkSession, path: str) -> DataFrame:
    """Site-days missing from the daily extract against the full calendar."""
    return analyses.calendar_gap_report(read_source(spark, path, "transfer_daily"))


def freshness_check(spark: SparkSession, path: str) -> DataFrame:
    """How far each site's latest daily row and batch lag the fleet."""
    return analyses.freshness_check(read_source(spark, path, "transfer_daily"), read_source(spark, path, "batch_events"))


def reconciliation_monitor(spark: SparkSession, path: str) -> DataFrame:
    """Batch records over received volume per site-day against the site's median ratio."""
    return analyses.reconciliation_monitor(
        read_source(spark, path, "batch_events"), read_source(spark, path, "transfer_daily")
    )


def fixed_period_baselines(spark: SparkSession, path: str) -> DataFrame:
    """Per-site baselines over the fixed reference period."""
    return analyses.fixed_period_baselines(read_source(spark, path, "transfer_daily"))


def change_log_clean(spark: SparkSession, path: str) -> DataFrame:
    """One row per change with a normalised scope and fleet-wide marker."""
    return analyses.clean_changes(read_source(spark, path, "change_log"))


# --- Batch-log hygiene and profiles ---------------------------------------------------------


def _events(spark: SparkSession, path: str) -> DataFrame:
    return read_source(spark, path, "batch_events")


def dedup_batch_events(spark: SparkSession, path: str) -> DataFrame:
    """The batch log with one row per transfer id."""
    return hygiene.dedup_batch_events(_events(spark, path))


def duplicate_event_report(spark: SparkSession, path: str) -> DataFrame:
    """Transfers logged more than once, with copy counts."""
    return hygiene.duplicate_event_report(_events(spark, path))


def failed_batch_log(spark: SparkSession, path: str) -> DataFrame:
    """Every failed or timed-out transfer with its message."""
    return hygiene.failed_batch_log(_events(spark, path))


def late_arrival_report(spark: SparkSession, path: str) -> DataFrame:
    """Per UTC event day: rows beyond the lateness allowance and the worst delay."""
    return hygiene.late_arrival_report(_events(spark, path))


def approx_distinct_transfers(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct transfers per site-day beside the row count."""
    return hygiene.approx_distinct_transfers(_events(spark, path))


def approx_duration_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate p50, p95 and p99 batch duration per site and fleet."""
    return hygiene.approx_duration_quantiles(_events(spark, path))


def weekly_duration_p95(spark: SparkSession, path: str) -> DataFrame:
    """Exact weekly p95 of batch duration per site."""
    return hygiene.weekly_duration_p95(_events(spark, path))


def fleet_weekly_duration_p95(spark: SparkSession, path: str) -> DataFrame:
    """Exact weekly p95 of batch duration for the whole fleet."""
    return hygiene.fleet_weekly_duration_p95(_events(spark, path))


def site_week_latency_profile(spark: SparkSession, path: str) -> DataFrame:
    """True weekly p95 of batch duration beside weekly summaries of daily p95 values."""
    return profiles.site_week_latency_profile(read_source(spark, path, "transfer_daily"), _events(spark, path))


def workflow_batch_profile(spark: SparkSession, path: str) -> DataFrame:
    """Weekly batch failures, retries and durations per transfer workflow."""
    return profiles.workflow_batch_profile(read_source(spark, path, "transfer_daily"), _events(spark, path))


def incident_rule_attribution(spark: SparkSession, path: str) -> DataFrame:
    """Rules that breached in each data-quality incident, against their normal failure rate."""
    return profiles.incident_rule_attribution(_incidents(spark, path)[1], read_source(spark, path, "rule_results"))


def baseline_drift(spark: SparkSession, path: str) -> DataFrame:
    """Four-week medians per site against its fixed baselines, with the bad days that flags miss."""
    return profiles.baseline_drift(read_source(spark, path, "transfer_daily"))


# --- Checks ----------------------------------------------------------------------------------


def daily_source_checks(spark: SparkSession, path: str) -> DataFrame:
    """Checks C1-C6 on the daily funnel."""
    return checks.daily_source_checks(read_source(spark, path, "transfer_daily"))


def event_source_checks(spark: SparkSession, path: str) -> DataFrame:
    """Checks C7-C9 on the batch log."""
    return checks.event_source_checks(_events(spark, path), read_source(spark, path, "transfer_daily"))


def rule_source_checks(spark: SparkSession, path: str) -> DataFrame:
    """Checks C10-C11 on the rule results."""
    return checks.rule_source_checks(read_source(spark, path, "rule_results"), read_source(spark, path, "transfer_daily"))


def model_checks(spark: SparkSession, path: str) -> DataFrame:
    """Checks C12-C13 on the built core."""
    s = load_catalog(spark, path)
    return checks.model_checks(marts.site_day_core(s.daily, s.events, s.rules), s.daily)


def weekly_checks(spark: SparkSession, path: str) -> DataFrame:
    """Checks C14-C16 of the weekly rollup against the core."""
    core, weekly = _core_and_weekly(spark, path)
    return checks.weekly_checks(weekly, core, spark)


# --- Incremental -------------------------------------------------------------------------------


def incremental_daily_upsert(spark: SparkSession, path: str) -> DataFrame:
    """The daily table with the latest restated version of each key."""
    return incremental.incremental_daily_upsert(
        read_source(spark, path, "transfer_daily"), read_source(spark, path, "daily_restatements")
    )


def restatement_impact(spark: SparkSession, path: str) -> DataFrame:
    """Restated site-days whose any_flag changes once restatements apply."""
    s = load_catalog(spark, path)
    return incremental.restatement_impact(s.daily, read_source(spark, path, "daily_restatements"), s.events, s.rules)


def late_event_partition_reload(spark: SparkSession, path: str) -> DataFrame:
    """Batch-mart rows of the days that received rows after the previous load mark."""
    return incremental.late_event_partition_reload(_events(spark, path))


def load_sources(spark: SparkSession, path: str) -> DataFrame:
    """Row and column counts of the four sources, read with declared schemas."""
    s = load_catalog(spark, path)
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("source"), "row_count", F.lit(len(df.columns)).cast("long").alias("column_count")
        )
        for name, df in [
            ("transfer_daily", s.daily),
            ("batch_events", s.events),
            ("rule_results", s.rules),
            ("change_log", s.changes),
        ]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB SQL for load_sources over the sources registered as views.
LOAD_SOURCES_SQL = """
SELECT t.source, t.row_count, (SELECT count(*) FROM duckdb_columns() c WHERE c.table_name = t.source) AS column_count
FROM (
  SELECT 'transfer_daily' AS source, count(*) AS row_count FROM transfer_daily
  UNION ALL SELECT 'batch_events', count(*) FROM batch_events
  UNION ALL SELECT 'rule_results', count(*) FROM rule_results
  UNION ALL SELECT 'change_log', count(*) FROM change_log
) t
"""


# --- Looking back -------------------------------------------------------------------------


def scorecard_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Weekly figures as first published beside what late rows and corrections make of them."""
    return reviews.scorecard_revisions(read_source(spark, path, "transfer_daily"), read_source(spark, path, "daily_restatements"))


def change_impact(spark: SparkSession, path: str) -> DataFrame:
    """The week before each change against the week after, at the sites it covers and at all others."""
    return reviews.change_impact(_core(spark, path), load_catalog(spark, path).changes)


def incident_findings(spark: SparkSession, path: str) -> DataFrame:
    """One investigation file per incident."""
    s = load_catalog(spark, path)
    core, found = _incidents(spark, path)
    return reviews.incident_findings(core, found, s.events, s.changes)


def failure_signatures(spark: SparkSession, path: str) -> DataFrame:
    """Error messages grouped into recurring causes, with the batches, sites and incidents they touch."""
    return investigations.failure_signatures(_events(spark, path), _incidents(spark, path)[1])


def rollback_links(spark: SparkSession, path: str) -> DataFrame:
    """Each rollback with the change it undid and the incidents around both."""
    return investigations.rollback_links(_incidents(spark, path)[1], load_catalog(spark, path).changes)


def volume_dip_windows(spark: SparkSession, path: str) -> DataFrame:
    """Runs of days with far fewer records than usual, flagged or not."""
    return investigations.volume_dip_windows(_core(spark, path))


def site_level_shifts(spark: SparkSession, path: str) -> DataFrame:
    """Lasting shifts in each site's delivery rate, valid rate and latency."""
    return level_shifts.site_level_shifts(read_source(spark, path, "transfer_daily"))

"""Diagnostic analyses over the core model, the incidents and the raw sources.

Every analysis is a composition of aggregates, equi-joins and windows
partitioned by site.  Range conditions ("dated within the incident") are
turned into equi-joins on (site_id, event_date) against the incident's
dates, which are few per incident; scalars such as the fleet total or the
latest date are one-row aggregates joined as broadcasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import (
    FLEET_SCOPE,
    RECONCILIATION_BAND,
    REFERENCE_PERIOD,
    SIGMA_K,
    STALE_AFTER_DAYS,
)
from sitepulse.functions import (
    day_start_ts,
    flag,
    iso_weekday,
    pct,
    rnd,
    sum0,
    utc_date,
    utc_hour,
    week_start,
)
from sitepulse.operators.incidents import INCIDENTS_SQL, run_anchor
from sitepulse.operators.marts import CORE_SQL, KEY, named_columns, baseline_columns, rule_fail_pct, with_daily_rates


def _zero() -> Column:
    return F.lit(0).cast("long")


def _rate2(numerator: str, denominator: str) -> Column:
    return rnd(pct(numerator, denominator), 2)


# --- Weekly and fleet rollups -------------------------------------------------


def batch_rates(core: DataFrame) -> DataFrame:
    """Per site-week: share of batches that retried and that failed (batch-weighted)."""
    weeks = core.groupBy("site_id", week_start("event_date").alias("week_start")).agg(
        sum0("batches_total").alias("batches_total"),
        sum0("batches_retried").alias("batches_retried"),
        sum0("batches_failed").alias("batches_failed"),
    )
    return weeks.select(
        "*",
        _rate2("batches_retried", "batches_total").alias("retry_rate_pct"),
        _rate2("batches_failed", "batches_total").alias("fail_rate_pct"),
    )


def _funnel_sums() -> list[Column]:
    return [
        sum0("records_received").alias("records_received"),
        sum0("records_delivered").alias("records_delivered"),
        sum0("records_valid").alias("records_valid"),
    ]


def _funnel_rates() -> list[Column]:
    return [
        _rate2("records_delivered", "records_received").alias("delivery_rate_pct"),
        _rate2("records_valid", "records_delivered").alias("valid_rate_pct"),
    ]


def fleet_breakdown(core: DataFrame) -> DataFrame:
    """Whole-window volume and rates per site plus a fleet row (site_id null), with volume share."""
    per_site = core.groupBy("site_id").agg(*_funnel_sums())
    fleet = per_site.agg(
        F.lit(None).cast("string").alias("site_id"),
        *[F.sum(c).alias(c) for c in ["records_received", "records_delivered", "records_valid"]],
    ).select("site_id", *[F.coalesce(c, _zero()).alias(c) for c in ["records_received", "records_delivered", "records_valid"]])
    rows = per_site.unionByName(fleet)
    total = fleet.select(F.col("records_received").alias("_fleet_received"))
    return rows.crossJoin(F.broadcast(total)).select(
        "site_id",
        "records_received",
        "records_delivered",
        "records_valid",
        *_funnel_rates(),
        rnd(pct("records_received", "_fleet_received"), 1).alias("volume_share_pct"),
    )


def weekday_profile(daily: DataFrame) -> DataFrame:
    """Mean fleet daily received volume per weekday, relative to Monday."""
    per_date = daily.groupBy("event_date").agg(sum0("records_received").alias("_total"))
    per_day = per_date.groupBy(iso_weekday("event_date").alias("weekday")).agg(
        F.max(F.date_format("event_date", "EEEE")).alias("weekday_name"),
        F.count(F.lit(1)).alias("dates"),
        F.avg("_total").alias("mean_daily_received"),
    )
    monday = per_day.where(F.col("weekday") == 1).select(F.col("mean_daily_received").alias("_monday"))
    return per_day.join(F.broadcast(monday), how="left").select(
        "weekday",
        "weekday_name",
        "dates",
        "mean_daily_received",
        F.try_divide(F.col("mean_daily_received"), F.col("_monday")).alias("relative_to_monday"),
    )


def workflow_weekly(daily: DataFrame) -> DataFrame:
    """Weekly volumes and ratio-of-sums rates per transfer workflow across sites."""
    weeks = daily.groupBy("workflow", week_start("event_date").alias("week_start")).agg(
        F.count_distinct("site_id").alias("sites"), *_funnel_sums()
    )
    return weeks.select("*", *_funnel_rates())


def fleet_daily_trend(core: DataFrame) -> DataFrame:
    """Fleet totals per day with reporting and flagged site counts."""
    days = core.groupBy("event_date").agg(
        *_funnel_sums(),
        F.count_distinct("site_id").alias("sites_reporting"),
        F.count_distinct(F.when(F.col("any_flag"), F.col("site_id"))).alias("sites_flagged"),
    )
    return days.select(
        "event_date",
        "records_received",
        "records_delivered",
        "records_valid",
        *_funnel_rates(),
        "sites_reporting",
        "sites_flagged",
    )


def _mean_of_rates(rate: str) -> Column:
    """Mean of 2-decimal rates, rounded half to even at 2 decimals, exactly.

    The rates are summed as whole hundredths (longs), so the mean does not
    depend on summation order and a mean that falls exactly on a midpoint is
    recognised as one.
    """
    hundredths = F.sum(F.rint(F.col(rate) * 100.0).cast("long"))
    return F.rint(hundredths / F.count(rate)) / 100.0


def rate_method_gap(core: DataFrame) -> DataFrame:
    """Per site-week: ratio-of-sums rate against the mean of daily rates."""
    weeks = core.groupBy("site_id", week_start("event_date").alias("week_start")).agg(
        *_funnel_sums(),
        _mean_of_rates("delivery_rate_pct").alias("delivery_mean_rate"),
        _mean_of_rates("valid_rate_pct").alias("valid_mean_rate"),
    )
    sums = weeks.select(
        "site_id",
        "week_start",
        _rate2("records_delivered", "records_received").alias("delivery_sum_rate"),
        "delivery_mean_rate",
        _rate2("records_valid", "records_delivered").alias("valid_sum_rate"),
        "valid_mean_rate",
    )
    gaps = sums.withColumns(
        {
            "delivery_gap": rnd(F.col("delivery_sum_rate") - F.col("delivery_mean_rate"), 2),
            "valid_gap": rnd(F.col("valid_sum_rate") - F.col("valid_mean_rate"), 2),
        }
    )
    differs = flag(F.col("delivery_gap") != 0) | flag(F.col("valid_gap") != 0)
    return gaps.select(
        "site_id",
        "week_start",
        "delivery_sum_rate",
        "delivery_mean_rate",
        "delivery_gap",
        "valid_sum_rate",
        "valid_mean_rate",
        "valid_gap",
        differs.alias("differs"),
    )


def steady_state_loss(core: DataFrame) -> DataFrame:
    """Funnel loss by stage on unflagged days with all three counts present."""
    c = F.col
    normal = core.where(
        ~c("any_flag")
        & c("records_received").isNotNull()
        & c("records_delivered").isNotNull()
        & c("records_valid").isNotNull()
    )
    totals = normal.agg(*_funnel_sums())
    return totals.select(
        "records_received",
        "records_delivered",
        "records_valid",
        (c("records_received") - c("records_delivered")).alias("lost_in_transfer"),
        (c("records_delivered") - c("records_valid")).alias("lost_in_validation"),
        pct(c("records_received") - c("records_valid"), "records_received").alias("total_loss_pct"),
        pct(c("records_received") - c("records_delivered"), "records_received").alias("transfer_loss_pct"),
        pct(c("records_delivered") - c("records_valid"), "records_received").alias("validation_loss_pct"),
    )


# --- Noise and dispersion -------------------------------------------------------


def _deviation(rate: str, base: str) -> Column:
    return F.when(F.col(base) != 0, F.col(rate) - F.col(base))


def noise_profile(core: DataFrame) -> DataFrame:
    """Spread and worst deviation from baseline on unflagged days, per site and for the fleet.

    One ``rollup`` computes the per-site rows and the pooled fleet row
    (site_id null) in a single aggregation.  Sites without unflagged days
    have no row; the fleet row stays even if every day of the core is flagged.
    """
    normal = lambda value: F.when(~F.col("any_flag"), value)
    rows = core.select(
        "site_id",
        normal(F.lit(1)).alias("_day"),
        normal(_deviation("delivery_rate_pct", "baseline_delivery_pct")).alias("_ddev"),
        normal(_deviation("valid_rate_pct", "baseline_valid_pct")).alias("_vdev"),
        normal(F.try_divide(F.col("p95_latency_seconds").cast("double"), F.col("baseline_p95_s"))).alias("_ratio"),
    )
    profile = rows.rollup("site_id").agg(
        F.count("_day").alias("days"),
        F.stddev_samp("_ddev").alias("delivery_sigma"),
        F.stddev_samp("_vdev").alias("valid_sigma"),
        F.max(F.abs("_ddev")).alias("worst_delivery_dev"),
        F.max(F.abs("_vdev")).alias("worst_valid_dev"),
        F.max("_ratio").alias("worst_p95_ratio"),
    )
    return profile.where("days > 0 OR site_id IS NULL")


def _with_site_noise(core: DataFrame, noise: DataFrame) -> DataFrame:
    sigmas = noise.where(F.col("site_id").isNotNull()).select("site_id", "delivery_sigma", "valid_sigma")
    return core.join(sigmas, "site_id", "left")


def sigma_deviations(core: DataFrame, noise: DataFrame) -> DataFrame:
    """Each site-day's deviation from baseline in units of the site's normal noise."""
    c = F.col
    joined = _with_site_noise(core, noise)
    ddev = c("delivery_rate_pct") - c("baseline_delivery_pct")
    vdev = c("valid_rate_pct") - c("baseline_valid_pct")
    return joined.select(
        "site_id",
        "event_date",
        ddev.alias("delivery_dev"),
        F.try_divide(ddev, c("delivery_sigma")).alias("delivery_sigmas"),
        vdev.alias("valid_dev"),
        F.try_divide(vdev, c("valid_sigma")).alias("valid_sigmas"),
        "any_flag",
    )


def dispersion_flags(core: DataFrame, noise: DataFrame, k: float = SIGMA_K) -> DataFrame:
    """Flags scaled to each site's noise: a rate more than k sigmas below baseline."""
    c = F.col
    joined = _with_site_noise(core, noise)
    fd = flag(c("delivery_rate_pct") < c("baseline_delivery_pct") - F.lit(k) * c("delivery_sigma"))
    fv = flag(c("valid_rate_pct") < c("baseline_valid_pct") - F.lit(k) * c("valid_sigma"))
    return joined.select(
        "site_id",
        "event_date",
        fd.alias("flag_delivery_sigma"),
        fv.alias("flag_valid_sigma"),
        (fd | fv).alias("any_sigma_flag"),
        "any_flag",
    )


# --- Incident-centred analyses ----------------------------------------------------


def incident_days(core: DataFrame) -> DataFrame:
    """Distinct (site_id, event_date) of flagged days with the start and end of their incident."""
    flagged = core.where(F.col("any_flag")).select("site_id", "event_date").distinct()
    anchored = flagged.withColumn("_anchor", run_anchor())
    run = Window.partitionBy("site_id", "_anchor")
    return anchored.select(
        "site_id",
        "event_date",
        F.min("event_date").over(run).alias("start_date"),
        F.max("event_date").over(run).alias("end_date"),
    )


def volume_shortfall(core: DataFrame) -> DataFrame:
    """Records missing during each incident against the site's usual volume on the same weekdays.

    The reference is the mean received volume per (site, ISO weekday) over the
    site's unflagged days.
    """
    c = F.col
    reference = (
        core.where(~c("any_flag"))
        .groupBy("site_id", iso_weekday("event_date").alias("_weekday"))
        .agg(F.avg("records_received").alias("_reference"))
    )
    days = incident_days(core)
    rows = (
        core.where(c("any_flag"))
        .select("site_id", "event_date", "records_received", iso_weekday("event_date").alias("_weekday"))
        .join(days, ["site_id", "event_date"])
        .join(reference, ["site_id", "_weekday"], "left")
    )
    per_incident = rows.groupBy("site_id", "start_date", "end_date").agg(
        sum0("records_received").alias("actual_received"),
        F.sum("_reference").alias("_expected"),
        F.count_if(c("_reference").isNull()).alias("_missing"),
    )
    expected = F.when(c("_missing") == 0, c("_expected"))
    return per_incident.select(
        "site_id",
        "start_date",
        "end_date",
        "actual_received",
        expected.alias("expected_received"),
        (c("actual_received") - expected).alias("shortfall"),
        rnd((F.try_divide(c("actual_received").cast("double"), expected) - 1.0) * 100.0, 1).alias("shortfall_pct"),
    )


def incident_kpi_ranges(core: DataFrame) -> DataFrame:
    """Each KPI's range inside each incident against the site's range on unflagged days."""
    metrics = ["delivery_rate_pct", "valid_rate_pct", "p95_latency_seconds"]
    longform = core.select(
        "site_id", "event_date", "any_flag", *[F.col(m).cast("double").alias(m) for m in metrics]
    ).unpivot(["site_id", "event_date", "any_flag"], metrics, "metric", "value")
    dates = incident_days(core).select("site_id", "event_date", "start_date")
    inside = (
        longform.join(dates, ["site_id", "event_date"])
        .groupBy("site_id", "start_date", "metric")
        .agg(F.min("value").alias("incident_min"), F.max("value").alias("incident_max"))
    )
    normal = (
        longform.where(~F.col("any_flag"))
        .groupBy("site_id", "metric")
        .agg(F.min("value").alias("normal_min"), F.max("value").alias("normal_max"))
    )
    return inside.join(normal, ["site_id", "metric"], "left").select(
        "site_id", "start_date", "metric", "incident_min", "incident_max", "normal_min", "normal_max"
    )


def rule_incident_shift(rules: DataFrame, core: DataFrame) -> DataFrame:
    """For sites with incidents: each rule's failure rate inside incident days against outside."""
    c = F.col
    inside_days = incident_days(core).select("site_id", "event_date", F.lit(True).alias("_inside"))
    sites = inside_days.select("site_id").distinct()
    rows = (
        rules.where(c("records_evaluated").isNotNull() & c("records_failed").isNotNull())
        .join(sites, "site_id", "left_semi")
        .join(inside_days, ["site_id", "event_date"], "left")
        .withColumn("_inside", F.coalesce("_inside", F.lit(False)))
    )
    inside, outside = c("_inside"), ~c("_inside")
    per_rule = rows.groupBy("site_id", "rule_id").agg(
        F.sum(F.when(inside, c("records_failed"))).alias("_in_failed"),
        F.sum(F.when(inside, c("records_evaluated"))).alias("_in_evaluated"),
        F.sum(F.when(outside, c("records_failed"))).alias("_out_failed"),
        F.sum(F.when(outside, c("records_evaluated"))).alias("_out_evaluated"),
        F.max(F.when(inside, rule_fail_pct())).alias("max_inside_daily_pct"),
    )
    return per_rule.select(
        "site_id",
        "rule_id",
        rnd(pct("_in_failed", "_in_evaluated"), 3).alias("inside_fail_pct"),
        rnd(pct("_out_failed", "_out_evaluated"), 3).alias("outside_fail_pct"),
        "max_inside_daily_pct",
    )


def rule_breach_days(rule_rates: DataFrame, core: DataFrame, breach_pct: float = 1.0) -> DataFrame:
    """Rule results above the breach line, marked by whether their site-day was flagged."""
    flagged = core.where(F.col("any_flag")).select(*KEY).distinct().withColumn("_flagged", F.lit(True))
    return (
        rule_rates.where(F.col("rule_fail_pct") > F.lit(breach_pct))
        .join(flagged, KEY, "left")
        .select(
            "event_date",
            "site_id",
            "rule_id",
            "rule_fail_pct",
            F.coalesce("_flagged", F.lit(False)).alias("on_flagged_day"),
        )
    )


# --- Change context -----------------------------------------------------------------


def clean_changes(changes: DataFrame, fleet_scope: str = FLEET_SCOPE) -> DataFrame:
    """One row per change id with a normalised scope, a fleet-wide marker and its UTC date."""
    scope_norm = F.upper(F.regexp_replace("scope", r"(?U)^\s+|\s+$", ""))
    return changes.dropDuplicates(["change_id"]).select(
        "change_id",
        "change_ts_utc",
        utc_date("change_ts_utc").alias("change_date"),
        scope_norm.alias("scope_norm"),
        (scope_norm == F.lit(fleet_scope)).alias("fleet_wide"),
        "change_type",
        "description",
        "environment",
    )


def _incident_dates(incidents: DataFrame) -> DataFrame:
    """One row per incident and date."""
    return incidents.select(
        "site_id", "start_date", "end_date", F.explode(F.sequence("start_date", "end_date")).alias("_day")
    )


def changes_during(incidents: DataFrame, changes: DataFrame, fleet_scope: str = FLEET_SCOPE) -> DataFrame:
    """Changes in scope during each incident.

    Incidents are expanded to their dates, so matching a change by day is an
    equi-join: site changes on (site, day), fleet-wide changes on day.
    """
    c = F.col
    clean = clean_changes(changes, fleet_scope).select(
        "change_id", "change_ts_utc", "change_type", "change_date", "scope_norm", "fleet_wide"
    )
    dates = _incident_dates(incidents)
    site_match = dates.join(
        clean.where(~c("fleet_wide")),
        (dates["site_id"] == clean["scope_norm"]) & (dates["_day"] == clean["change_date"]),
    )
    fleet_match = dates.join(clean.where(c("fleet_wide")), dates["_day"] == clean["change_date"])
    cols = ["site_id", "start_date", "change_id", "change_ts_utc", "change_type", "fleet_wide"]
    return site_match.select(*cols).unionByName(fleet_match.select(*cols))


def incident_change_context(
    incidents: DataFrame, changes: DataFrame, events: DataFrame, fleet_scope: str = FLEET_SCOPE
) -> DataFrame:
    """Changes in scope during each incident and their offset from its first failed batch."""
    c = F.col
    dates = _incident_dates(incidents)
    matches = changes_during(incidents, changes, fleet_scope)
    failed = (
        events.where((c("status") == "failed") & c("site_id").isNotNull())
        .groupBy("site_id", utc_date("event_ts_utc").alias("_day"))
        .agg(F.min("event_ts_utc").alias("_first"))
    )
    first_failed = (
        dates.join(failed, ["site_id", "_day"])
        .groupBy("site_id", "start_date")
        .agg(F.min("_first").alias("first_failed_ts"))
    )
    offset = (F.unix_micros("change_ts_utc") - F.unix_micros("first_failed_ts")) / F.lit(60_000_000.0)
    return (
        incidents.select("site_id", "start_date", "end_date")
        .join(matches, ["site_id", "start_date"], "left")
        .join(first_failed, ["site_id", "start_date"], "left")
        .select(
            "site_id",
            "start_date",
            "end_date",
            "change_id",
            "change_ts_utc",
            "change_type",
            "fleet_wide",
            "first_failed_ts",
            offset.alias("offset_minutes"),
        )
    )


def _as_of_latest(probes: DataFrame, candidates: DataFrame, key: str) -> DataFrame:
    """For each probe (key, _t), the latest candidate (key, _t) strictly before it.

    Probes and candidates are merged into one stream per key and ordered by
    time; a running ``last(ignorenulls)`` carries the latest candidate to each
    probe.  At equal times the probe sorts first, so only strictly earlier
    candidates count, and among candidates at one instant the smallest
    change_id is carried.  Each key's partition holds its own probes and
    candidates only.
    """
    change = F.struct("change_ts_utc", "change_id", "change_type")
    merged = probes.select(
        key, "_t", F.lit(0).alias("_kind"), F.lit(None).cast("string").alias("_cid"), "_probe",
        F.lit(None).cast(change_schema()).alias("_change"),
    ).unionByName(
        candidates.select(
            key, F.col("change_ts_utc").alias("_t"), F.lit(1).alias("_kind"), F.col("change_id").alias("_cid"),
            F.lit(None).cast(probes.schema["_probe"].dataType).alias("_probe"), change.alias("_change"),
        )
    )
    w = (
        Window.partitionBy(key)
        .orderBy("_t", "_kind", F.desc("_cid"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return merged.withColumn("_latest", F.last("_change", ignorenulls=True).over(w)).where(F.col("_kind") == 0)


def change_schema() -> str:
    return "struct<change_ts_utc:timestamp,change_id:string,change_type:string>"


def rollout_attribution(incidents: DataFrame, changes: DataFrame, fleet_scope: str = FLEET_SCOPE) -> DataFrame:
    """Per incident: the latest in-scope change that landed before the end of its first day.

    Site changes are found by an as-of merge partitioned by site.  Fleet-wide
    changes are matched to the distinct incident start dates (bounded by the
    calendar) and joined back by date.  The later of the two wins; at equal
    times the site-specific change does.
    """
    c = F.col
    clean = clean_changes(changes, fleet_scope)
    probe_t = day_start_ts("start_date", 1)
    site_probes = incidents.select(
        c("site_id").alias("_key"), probe_t.alias("_t"), F.struct("site_id", "start_date").alias("_probe")
    )
    site_changes = clean.where(~c("fleet_wide")).select(c("scope_norm").alias("_key"), "change_ts_utc", "change_id", "change_type")
    site_latest = _as_of_latest(site_probes, site_changes, "_key").select(
        c("_probe.site_id").alias("site_id"), c("_probe.start_date").alias("start_date"), c("_latest").alias("_site")
    )
    starts = incidents.select("start_date").distinct()
    fleet_probes = starts.select(F.lit(fleet_scope).alias("_key"), probe_t.alias("_t"), F.struct("start_date").alias("_probe"))
    fleet_changes = clean.where(c("fleet_wide")).select(
        F.lit(fleet_scope).alias("_key"), "change_ts_utc", "change_id", "change_type"
    )
    fleet_latest = _as_of_latest(fleet_probes, fleet_changes, "_key").select(
        c("_probe.start_date").alias("start_date"), c("_latest").alias("_fleet")
    )
    both = (
        incidents.select("site_id", "start_date")
        .join(site_latest, ["site_id", "start_date"], "left")
        .join(F.broadcast(fleet_latest), "start_date", "left")
    )
    use_fleet = c("_fleet").isNotNull() & (
        c("_site").isNull() | (c("_fleet.change_ts_utc") > c("_site.change_ts_utc"))
    )
    chosen = F.when(use_fleet, c("_fleet")).otherwise(c("_site"))
    fleet_wide = F.when(chosen.isNotNull(), use_fleet)
    return both.select(
        "site_id",
        "start_date",
        chosen.getField("change_id").alias("change_id"),
        chosen.getField("change_ts_utc").alias("change_ts_utc"),
        chosen.getField("change_type").alias("change_type"),
        fleet_wide.alias("fleet_wide"),
        (
            (F.unix_micros(day_start_ts("start_date")) - F.unix_micros(chosen.getField("change_ts_utc")))
            / F.lit(3_600_000_000.0)
        ).alias("lead_hours"),
    )


# --- Source reconciliation and freshness ------------------------------------------------


def _daily_received(daily: DataFrame) -> DataFrame:
    """Largest received count per site-day, keeping keys with a positive count."""
    return (
        daily.groupBy(*KEY)
        .agg(F.max("records_received").alias("records_received"))
        .where(F.col("records_received") > 0)
    )


def _batch_records(events: DataFrame) -> DataFrame:
    return (
        events.where(F.col("site_id").isNotNull())
        .groupBy(utc_date("event_ts_utc").alias("event_date"), "site_id")
        .agg(F.sum("record_count").alias("batch_records"))
    )


def source_reconciliation(daily: DataFrame, events: DataFrame, rules: DataFrame) -> DataFrame:
    """Per site: range and mean of batch-record and rule-population ratios to received volume."""
    c = F.col
    received = _daily_received(daily)
    batch = (
        _batch_records(events)
        .join(received, KEY)
        .select("site_id", (c("batch_records") / c("records_received")).alias("_ratio"))
        .where(c("_ratio").isNotNull())
        .groupBy("site_id")
        .agg(
            F.min("_ratio").alias("batch_ratio_min"),
            F.max("_ratio").alias("batch_ratio_max"),
            F.avg("_ratio").alias("batch_ratio_mean"),
        )
    )
    rule = (
        rules.where(c("records_evaluated").isNotNull())
        .select(*KEY, "records_evaluated")
        .join(received, KEY)
        .select("site_id", (c("records_evaluated") / c("records_received")).alias("_ratio"))
        .groupBy("site_id")
        .agg(
            F.min("_ratio").alias("rule_ratio_min"),
            F.max("_ratio").alias("rule_ratio_max"),
            F.avg("_ratio").alias("rule_ratio_mean"),
        )
    )
    return batch.join(rule, "site_id", "full")


def reconciliation_monitor(
    events: DataFrame, daily: DataFrame, band: tuple[float, float] = RECONCILIATION_BAND
) -> DataFrame:
    """Per site-day: batch records over received volume against the site's median ratio."""
    c = F.col
    low, high = band
    rows = (
        _batch_records(events)
        .where(c("batch_records").isNotNull())
        .join(_daily_received(daily), KEY)
        .withColumn("ratio", c("batch_records") / c("records_received"))
    )
    median = F.median("ratio").over(Window.partitionBy("site_id"))
    deviation = F.try_divide(c("ratio"), c("site_median_ratio"))
    return rows.withColumn("site_median_ratio", median).select(
        "event_date",
        "site_id",
        "batch_records",
        "records_received",
        "ratio",
        "site_median_ratio",
        deviation.alias("deviation"),
        flag((deviation < F.lit(low)) | (deviation > F.lit(high))).alias("out_of_band"),
    )


def freshness_check(daily: DataFrame, events: DataFrame, stale_after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per site: lag of its latest daily row behind the fleet's newest date, and its latest batch."""
    c = F.col
    per_site = daily.groupBy("site_id").agg(F.max("event_date").alias("last_daily_date"))
    newest = per_site.agg(F.max("last_daily_date").alias("_newest"))
    last_event = events.where(c("site_id").isNotNull()).groupBy("site_id").agg(
        F.max("event_ts_utc").alias("last_event_ts")
    )
    days_behind = F.datediff("_newest", "last_daily_date").cast("long")
    return (
        per_site.join(last_event, "site_id", "left")
        .crossJoin(F.broadcast(newest))
        .select(
            "site_id",
            "last_daily_date",
            "last_event_ts",
            days_behind.alias("days_behind"),
            (days_behind > F.lit(stale_after_days)).alias("stale"),
        )
    )


def calendar_gap_report(daily: DataFrame) -> DataFrame:
    """Every site-day missing from the daily extract, against the full calendar of the table.

    Each site row expands to the calendar (sites x days, the size of a
    complete daily table), and an anti join against the present keys leaves
    the gaps.  The dates present anywhere form a set bounded by the calendar.
    """
    c = F.col
    spans = daily.groupBy("site_id").agg(F.min("event_date").alias("_first"), F.max("event_date").alias("_last"))
    bounds = spans.agg(F.min("_first").alias("_start"), F.max("_last").alias("_end"))
    grid = spans.crossJoin(F.broadcast(bounds)).select(
        "site_id", "_first", "_last", F.explode(F.sequence("_start", "_end")).alias("event_date")
    )
    present = daily.select(*KEY).distinct()
    dates_present = daily.select("event_date").distinct().withColumn("_somewhere", F.lit(True))
    return (
        grid.join(present, KEY, "left_anti")
        .join(dates_present, "event_date", "left")
        .select(
            "site_id",
            "event_date",
            c("event_date").between(c("_first"), c("_last")).alias("inside_site_span"),
            c("_somewhere").isNull().alias("date_missing_everywhere"),
        )
    )


def fixed_period_baselines(
    daily: DataFrame, start: dt.date = REFERENCE_PERIOD[0], end: dt.date = REFERENCE_PERIOD[1]
) -> DataFrame:
    """Per-site baselines over a fixed reference period, so slow drift cannot move them.

    The period filter is on the partition-friendly event_date column and
    reaches the scan as a pushed filter.
    """
    period = daily.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    return (
        with_daily_rates(period)
        .groupBy("site_id")
        .agg(F.count(F.lit(1)).alias("days"), *baseline_columns())
    )


# --- Batch log profiles -------------------------------------------------------------------


def batch_slot_profile(events: DataFrame) -> DataFrame:
    """Failures and retries by site and UTC hour of batch start."""
    c = F.col
    failed = c("status") == "failed"
    return (
        events.where(c("site_id").isNotNull())
        .select("site_id", utc_hour("event_ts_utc").alias("hour"), utc_date("event_ts_utc").alias("_day"), "status", "retry_count")
        .groupBy("site_id", "hour")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count_if(failed).alias("failed"),
            F.count_if(c("retry_count") > 0).alias("retried"),
            F.count_distinct(F.when(failed, c("_day"))).alias("days_with_failure"),
            F.max("retry_count").alias("max_retry_count"),
        )
    )



def retry_storm_days(events: DataFrame, min_retries: int = 2) -> DataFrame:
    """Site-days on which every batch retried at least ``min_retries`` times.

    A whole day of retried batches points at the site's endpoint or
    credentials rather than at single bad batches.  A day with a batch whose
    retry count is unknown does not qualify.  Rows without a site are left
    out; repeats count each time.
    """
    c = F.col
    return (
        events.where(c("site_id").isNotNull())
        .groupBy(utc_date("event_ts_utc").alias("event_date"), "site_id")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count("retry_count").alias("_known"),
            F.min("retry_count").alias("min_retry_count"),
            F.max("retry_count").alias("max_retry_count"),
            F.count_if(c("status") == "failed").alias("failed"),
        )
        .where((c("min_retry_count") >= F.lit(min_retries)) & (c("_known") == c("batches")))
        .drop("_known")
    )


def slot_failure_streaks(events: DataFrame) -> DataFrame:
    """Per site and UTC hour slot: runs of consecutive days with a failed batch in that slot.

    One row per run: first and last day and its length.  A batch slot that
    fails day after day shows up as a long run.  The run rule is the same
    gaps-and-islands rule as for incidents, partitioned by (site, hour).
    """
    c = F.col
    days = (
        events.where(c("site_id").isNotNull() & (c("status") == "failed"))
        .select("site_id", utc_hour("event_ts_utc").alias("hour"), utc_date("event_ts_utc").alias("event_date"))
        .distinct()
    )
    rank = F.dense_rank().over(Window.partitionBy("site_id", "hour").orderBy("event_date"))
    return (
        days.withColumn("_anchor", F.date_sub("event_date", rank.cast("int")))
        .groupBy("site_id", "hour", "_anchor")
        .agg(
            F.min("event_date").alias("first_day"),
            F.max("event_date").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
        )
        .drop("_anchor")
    )


# Reference SQL (DuckDB dialect) over the sources registered as views under
# their table names; tests compare the analyses above with it.
BATCH_RATES_SQL = CORE_SQL + """
SELECT site_id, week_start, batches_total, batches_retried, batches_failed,
       round_even(CAST(batches_retried AS DOUBLE) / nullif(batches_total, 0) * 100 * 100, 0) / 100 AS retry_rate_pct,
       round_even(CAST(batches_failed AS DOUBLE) / nullif(batches_total, 0) * 100 * 100, 0) / 100 AS fail_rate_pct
FROM (
  SELECT site_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
         CAST(coalesce(sum(batches_total), 0) AS BIGINT) AS batches_total,
         CAST(coalesce(sum(batches_retried), 0) AS BIGINT) AS batches_retried,
         CAST(coalesce(sum(batches_failed), 0) AS BIGINT) AS batches_failed
  FROM core GROUP BY ALL
)
"""

FLEET_BREAKDOWN_SQL = CORE_SQL + """,
g AS (
  SELECT site_id, CAST(coalesce(sum(records_received), 0) AS BIGINT) AS r,
         CAST(coalesce(sum(records_delivered), 0) AS BIGINT) AS d,
         CAST(coalesce(sum(records_valid), 0) AS BIGINT) AS v
  FROM core GROUP BY site_id
  UNION ALL
  SELECT NULL, CAST(coalesce(sum(records_received), 0) AS BIGINT), CAST(coalesce(sum(records_delivered), 0) AS BIGINT),
         CAST(coalesce(sum(records_valid), 0) AS BIGINT)
  FROM core
)
SELECT site_id, r AS records_received, d AS records_delivered, v AS records_valid,
       round_even(CAST(d AS DOUBLE) / nullif(r, 0) * 100 * 100, 0) / 100 AS delivery_rate_pct,
       round_even(CAST(v AS DOUBLE) / nullif(d, 0) * 100 * 100, 0) / 100 AS valid_rate_pct,
       round_even(CAST(r AS DOUBLE) / nullif((SELECT r FROM g WHERE site_id IS NULL), 0) * 100 * 10, 0) / 10
         AS volume_share_pct
FROM g
"""

WEEKDAY_PROFILE_SQL = """
WITH per_date AS (
  SELECT event_date, coalesce(sum(records_received), 0) AS total FROM transfer_daily GROUP BY event_date
),
per_day AS (
  SELECT isodow(event_date) AS weekday, max(dayname(event_date)) AS weekday_name,
         count(*) AS dates, avg(total) AS mean_daily_received
  FROM per_date GROUP BY 1
)
SELECT weekday, weekday_name, dates, mean_daily_received,
       mean_daily_received / nullif((SELECT mean_daily_received FROM per_day WHERE weekday = 1), 0)
         AS relative_to_monday
FROM per_day
"""

SOURCE_RECONCILIATION_SQL = """
WITH received AS (
  SELECT event_date, site_id, max(records_received) AS rec FROM transfer_daily
  GROUP BY ALL HAVING max(records_received) > 0
),
batch AS (
  SELECT CAST(timezone('UTC', event_ts_utc) AS DATE) AS event_date, site_id, sum(record_count) AS recs
  FROM batch_events WHERE site_id IS NOT NULL GROUP BY ALL
),
b AS (
  SELECT site_id, min(x) AS batch_ratio_min, max(x) AS batch_ratio_max, avg(x) AS batch_ratio_mean FROM (
    SELECT b.site_id, CAST(recs AS DOUBLE) / rec AS x FROM batch b JOIN received r USING (event_date, site_id)
    WHERE recs IS NOT NULL) GROUP BY site_id
),
q AS (
  SELECT site_id, min(x) AS rule_ratio_min, max(x) AS rule_ratio_max, avg(x) AS rule_ratio_mean FROM (
    SELECT q.site_id, CAST(records_evaluated AS DOUBLE) / rec AS x
    FROM rule_results q JOIN received r USING (event_date, site_id)
    WHERE records_evaluated IS NOT NULL) GROUP BY site_id
)
SELECT coalesce(b.site_id, q.site_id) AS site_id, batch_ratio_min, batch_ratio_max, batch_ratio_mean,
       rule_ratio_min, rule_ratio_max, rule_ratio_mean
FROM b FULL JOIN q ON b.site_id = q.site_id
"""

NOISE_PROFILE_SQL = CORE_SQL + """,
n AS (
  SELECT site_id,
         CASE WHEN baseline_delivery_pct <> 0 THEN delivery_rate_pct - baseline_delivery_pct END AS dd,
         CASE WHEN baseline_valid_pct <> 0 THEN valid_rate_pct - baseline_valid_pct END AS vd,
         p95_latency_seconds / nullif(baseline_p95_s, 0) AS ratio
  FROM core WHERE NOT any_flag
)
SELECT site_id, count(*) AS days, stddev_samp(dd) AS delivery_sigma, stddev_samp(vd) AS valid_sigma,
       max(abs(dd)) AS worst_delivery_dev, max(abs(vd)) AS worst_valid_dev, max(ratio) AS worst_p95_ratio
FROM n GROUP BY ROLLUP (site_id)
"""

STEADY_STATE_LOSS_SQL = CORE_SQL + """,
t AS (
  SELECT CAST(coalesce(sum(records_received), 0) AS BIGINT) AS r,
         CAST(coalesce(sum(records_delivered), 0) AS BIGINT) AS d,
         CAST(coalesce(sum(records_valid), 0) AS BIGINT) AS v
  FROM core WHERE NOT any_flag AND records_received IS NOT NULL AND records_delivered IS NOT NULL
    AND records_valid IS NOT NULL
)
SELECT r, d, v, r - d, d - v,
       CAST(r - v AS DOUBLE) / nullif(r, 0) * 100, CAST(r - d AS DOUBLE) / nullif(r, 0) * 100,
       CAST(d - v AS DOUBLE) / nullif(r, 0) * 100
FROM t
"""

RATE_METHOD_GAP_SQL = CORE_SQL + """,
w AS (
  SELECT site_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
         round_even(CAST(coalesce(sum(records_delivered), 0) AS DOUBLE)
           / nullif(coalesce(sum(records_received), 0), 0) * 100 * 100, 0) / 100 AS ds,
         round_even(sum(CAST(round(delivery_rate_pct * 100) AS BIGINT)) / count(delivery_rate_pct), 0) / 100 AS dm,
         round_even(CAST(coalesce(sum(records_valid), 0) AS DOUBLE)
           / nullif(coalesce(sum(records_delivered), 0), 0) * 100 * 100, 0) / 100 AS vs,
         round_even(sum(CAST(round(valid_rate_pct * 100) AS BIGINT)) / count(valid_rate_pct), 0) / 100 AS vm
  FROM core GROUP BY ALL
)
SELECT site_id, week_start, ds, dm, round_even((ds - dm) * 100, 0) / 100 AS dg,
       vs, vm, round_even((vs - vm) * 100, 0) / 100 AS vg,
       coalesce(round_even((ds - dm) * 100, 0) <> 0, false) OR coalesce(round_even((vs - vm) * 100, 0) <> 0, false)
FROM w
"""

FLEET_DAILY_TREND_SQL = CORE_SQL + """
SELECT event_date, r, d, v,
       round_even(CAST(d AS DOUBLE) / nullif(r, 0) * 100 * 100, 0) / 100,
       round_even(CAST(v AS DOUBLE) / nullif(d, 0) * 100 * 100, 0) / 100,
       sites_reporting, sites_flagged
FROM (
  SELECT event_date, CAST(coalesce(sum(records_received), 0) AS BIGINT) AS r,
         CAST(coalesce(sum(records_delivered), 0) AS BIGINT) AS d,
         CAST(coalesce(sum(records_valid), 0) AS BIGINT) AS v,
         count(DISTINCT site_id) AS sites_reporting,
         count(DISTINCT site_id) FILTER (WHERE any_flag) AS sites_flagged
  FROM core GROUP BY event_date
)
"""

WORKFLOW_WEEKLY_SQL = """
SELECT workflow, week_start, sites, r, d, v,
       round_even(CAST(d AS DOUBLE) / nullif(r, 0) * 100 * 100, 0) / 100,
       round_even(CAST(v AS DOUBLE) / nullif(d, 0) * 100 * 100, 0) / 100
FROM (
  SELECT workflow, CAST(date_trunc('week', event_date) AS DATE) AS week_start, count(DISTINCT site_id) AS sites,
         CAST(coalesce(sum(records_received), 0) AS BIGINT) AS r,
         CAST(coalesce(sum(records_delivered), 0) AS BIGINT) AS d,
         CAST(coalesce(sum(records_valid), 0) AS BIGINT) AS v
  FROM transfer_daily GROUP BY ALL
)
"""

_INCIDENT_DAYS_CTE = """,
fd AS (SELECT DISTINCT site_id, event_date FROM core WHERE any_flag),
fa AS (
  SELECT *, event_date - CAST(dense_rank() OVER (PARTITION BY site_id ORDER BY event_date) AS INTEGER) AS a FROM fd
),
idays AS (
  SELECT site_id, event_date, min(event_date) OVER (PARTITION BY site_id, a) AS start_date,
         max(event_date) OVER (PARTITION BY site_id, a) AS end_date
  FROM fa
)
"""

VOLUME_SHORTFALL_SQL = CORE_SQL + _INCIDENT_DAYS_CTE + """,
ref AS (
  SELECT site_id, isodow(event_date) AS wd, avg(records_received) AS ref FROM core WHERE NOT any_flag GROUP BY ALL
),
rows AS (
  SELECT i.site_id, i.start_date, i.end_date, c.records_received, r.ref
  FROM core c JOIN idays i USING (site_id, event_date)
  LEFT JOIN ref r ON r.site_id = c.site_id AND r.wd = isodow(c.event_date)
  WHERE c.any_flag
),
agg AS (
  SELECT site_id, start_date, end_date, CAST(coalesce(sum(records_received), 0) AS BIGINT) AS actual,
         CASE WHEN count(*) FILTER (WHERE ref IS NULL) = 0 THEN sum(ref) END AS expected
  FROM rows GROUP BY ALL
)
SELECT site_id, start_date, end_date, actual, expected, actual - expected,
       round_even((actual / nullif(expected, 0) - 1) * 100 * 10, 0) / 10
FROM agg
"""

INCIDENT_KPI_RANGES_SQL = CORE_SQL + _INCIDENT_DAYS_CTE + """,
lf AS (
  SELECT site_id, event_date, any_flag, 'delivery_rate_pct' AS metric, delivery_rate_pct AS value FROM core
  UNION ALL SELECT site_id, event_date, any_flag, 'valid_rate_pct', valid_rate_pct FROM core
  UNION ALL SELECT site_id, event_date, any_flag, 'p95_latency_seconds', CAST(p95_latency_seconds AS DOUBLE) FROM core
),
ins AS (
  SELECT lf.site_id, i.start_date, metric, min(value) AS mn, max(value) AS mx
  FROM lf JOIN idays i USING (site_id, event_date) GROUP BY ALL
),
nor AS (SELECT site_id, metric, min(value) AS nmn, max(value) AS nmx FROM lf WHERE NOT any_flag GROUP BY ALL)
SELECT ins.site_id, start_date, ins.metric, mn, mx, nmn, nmx
FROM ins LEFT JOIN nor ON nor.site_id = ins.site_id AND nor.metric = ins.metric
"""

RULE_INCIDENT_SHIFT_SQL = CORE_SQL + _INCIDENT_DAYS_CTE + """,
r AS (
  SELECT q.site_id, q.rule_id, q.records_failed AS f, q.records_evaluated AS e,
         i.event_date IS NOT NULL AS inside,
         round_even(CAST(q.records_failed AS DOUBLE) / nullif(q.records_evaluated, 0) * 100 * 1000, 0) / 1000 AS rate
  FROM rule_results q
  LEFT JOIN (SELECT DISTINCT site_id, event_date FROM idays) i USING (site_id, event_date)
  WHERE q.records_failed IS NOT NULL AND q.records_evaluated IS NOT NULL
    AND q.site_id IN (SELECT site_id FROM idays)
)
SELECT site_id, rule_id,
       round_even(CAST(sum(f) FILTER (WHERE inside) AS DOUBLE) / nullif(sum(e) FILTER (WHERE inside), 0)
         * 100 * 1000, 0) / 1000,
       round_even(CAST(sum(f) FILTER (WHERE NOT inside) AS DOUBLE) / nullif(sum(e) FILTER (WHERE NOT inside), 0)
         * 100 * 1000, 0) / 1000,
       max(rate) FILTER (WHERE inside)
FROM r GROUP BY ALL
"""

RULE_BREACH_DAYS_SQL = CORE_SQL + """
SELECT q.event_date, q.site_id, q.rule_id, q.rule_fail_pct,
       EXISTS (SELECT 1 FROM core c WHERE c.any_flag AND c.event_date = q.event_date AND c.site_id = q.site_id)
FROM rule_rows q WHERE q.rule_fail_pct > 1.0
"""

_SITE_NOISE_CTE = """,
noise AS (
  SELECT site_id,
         stddev_samp(CASE WHEN baseline_delivery_pct <> 0 THEN delivery_rate_pct - baseline_delivery_pct END) AS ds,
         stddev_samp(CASE WHEN baseline_valid_pct <> 0 THEN valid_rate_pct - baseline_valid_pct END) AS vs
  FROM core WHERE NOT any_flag GROUP BY site_id
)
"""

SIGMA_DEVIATIONS_SQL = CORE_SQL + _SITE_NOISE_CTE + """
SELECT c.site_id, c.event_date, delivery_rate_pct - baseline_delivery_pct,
       (delivery_rate_pct - baseline_delivery_pct) / nullif(ds, 0),
       valid_rate_pct - baseline_valid_pct, (valid_rate_pct - baseline_valid_pct) / nullif(vs, 0), any_flag
FROM core c LEFT JOIN noise n ON n.site_id = c.site_id
"""

DISPERSION_FLAGS_SQL = CORE_SQL + _SITE_NOISE_CTE + """
SELECT c.site_id, c.event_date,
       coalesce(delivery_rate_pct < baseline_delivery_pct - 4.0 * ds, false) AS fd,
       coalesce(valid_rate_pct < baseline_valid_pct - 4.0 * vs, false) AS fv,
       coalesce(delivery_rate_pct < baseline_delivery_pct - 4.0 * ds, false)
         OR coalesce(valid_rate_pct < baseline_valid_pct - 4.0 * vs, false),
       any_flag
FROM core c LEFT JOIN noise n ON n.site_id = c.site_id
"""

CALENDAR_GAP_REPORT_SQL = """
WITH spans AS (SELECT site_id, min(event_date) AS f, max(event_date) AS l FROM transfer_daily GROUP BY site_id),
cal AS (
  SELECT CAST(d AS DATE) AS event_date FROM range(
    (SELECT CAST(min(event_date) AS TIMESTAMP) FROM transfer_daily),
    (SELECT CAST(max(event_date) AS TIMESTAMP) FROM transfer_daily) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
)
SELECT s.site_id, c.event_date, c.event_date BETWEEN s.f AND s.l,
       NOT EXISTS (SELECT 1 FROM transfer_daily t WHERE t.event_date = c.event_date)
FROM spans s CROSS JOIN cal c
WHERE NOT EXISTS (SELECT 1 FROM transfer_daily t WHERE t.site_id = s.site_id AND t.event_date = c.event_date)
"""

FRESHNESS_CHECK_SQL = """
WITH s AS (SELECT site_id, max(event_date) AS last_daily_date FROM transfer_daily GROUP BY site_id),
e AS (SELECT site_id, max(event_ts_utc) AS last_event_ts FROM batch_events GROUP BY site_id)
SELECT s.site_id, last_daily_date, e.last_event_ts,
       CAST((SELECT max(event_date) FROM transfer_daily) - last_daily_date AS BIGINT) AS days_behind,
       (SELECT max(event_date) FROM transfer_daily) - last_daily_date > 1 AS stale
FROM s LEFT JOIN e ON e.site_id = s.site_id
"""

RECONCILIATION_MONITOR_SQL = """
WITH received AS (
  SELECT event_date, site_id, max(records_received) AS rec FROM transfer_daily
  GROUP BY ALL HAVING max(records_received) > 0
),
batch AS (
  SELECT CAST(timezone('UTC', event_ts_utc) AS DATE) AS event_date, site_id, sum(record_count) AS recs
  FROM batch_events WHERE site_id IS NOT NULL GROUP BY ALL
),
j AS (
  SELECT event_date, site_id, CAST(recs AS BIGINT) AS batch_records, rec AS records_received,
         CAST(recs AS DOUBLE) / rec AS ratio
  FROM batch JOIN received USING (event_date, site_id) WHERE recs IS NOT NULL
),
m AS (SELECT *, median(ratio) OVER (PARTITION BY site_id) AS site_median_ratio FROM j)
SELECT event_date, site_id, batch_records, records_received, ratio, site_median_ratio,
       ratio / nullif(site_median_ratio, 0) AS deviation,
       coalesce(ratio / nullif(site_median_ratio, 0) < 0.5 OR ratio / nullif(site_median_ratio, 0) > 2.0, false)
FROM m
"""

FIXED_PERIOD_BASELINES_SQL = """
WITH r AS (
  SELECT site_id, p95_latency_seconds,
         round_even(CAST(records_delivered AS DOUBLE) / nullif(records_received, 0) * 100 * 100, 0) / 100 AS d,
         round_even(CAST(records_valid AS DOUBLE) / nullif(records_delivered, 0) * 100 * 100, 0) / 100 AS v
  FROM transfer_daily WHERE event_date BETWEEN DATE '2026-01-05' AND DATE '2026-02-01'
)
SELECT site_id, count(*), round_even(median(d) * 100, 0) / 100, round_even(median(v) * 100, 0) / 100,
       round_even(median(p95_latency_seconds) * 100, 0) / 100
FROM r GROUP BY site_id
"""

CHANGE_LOG_CLEAN_SQL = """
SELECT DISTINCT change_id, change_ts_utc, CAST(timezone('UTC', change_ts_utc) AS DATE),
       upper(trim(scope)), upper(trim(scope)) = 'CONDUIT', change_type, description, environment
FROM change_log
"""

BATCH_SLOT_PROFILE_SQL = """
SELECT site_id, CAST(hour(timezone('UTC', event_ts_utc)) AS BIGINT) AS hour, count(*),
       count(*) FILTER (WHERE status = 'failed'), count(*) FILTER (WHERE retry_count > 0),
       count(DISTINCT CAST(timezone('UTC', event_ts_utc) AS DATE)) FILTER (WHERE status = 'failed'),
       max(retry_count)
FROM batch_events WHERE site_id IS NOT NULL GROUP BY ALL
"""

_CHANGES_CTE = """,
ch AS (
  SELECT DISTINCT change_id, change_ts_utc, change_type, upper(trim(scope)) AS scope_norm,
         upper(trim(scope)) = 'CONDUIT' AS fleet_wide
  FROM change_log
)
"""

INCIDENT_CHANGE_CONTEXT_SQL = CORE_SQL + INCIDENTS_SQL + _CHANGES_CTE + """,
m AS (
  SELECT i.site_id, i.start_date, ch.change_id, ch.change_ts_utc, ch.change_type, ch.fleet_wide
  FROM incidents i JOIN ch
    ON (ch.scope_norm = i.site_id OR ch.fleet_wide)
   AND CAST(timezone('UTC', ch.change_ts_utc) AS DATE) BETWEEN i.start_date AND i.end_date
),
ff AS (
  SELECT i.site_id, i.start_date, min(e.event_ts_utc) AS first_failed_ts
  FROM incidents i JOIN batch_events e
    ON e.site_id = i.site_id AND e.status = 'failed'
   AND CAST(timezone('UTC', e.event_ts_utc) AS DATE) BETWEEN i.start_date AND i.end_date
  GROUP BY ALL
)
SELECT i.site_id, i.start_date, i.end_date, m.change_id, m.change_ts_utc, m.change_type, m.fleet_wide,
       ff.first_failed_ts, (epoch_us(m.change_ts_utc) - epoch_us(ff.first_failed_ts)) / 60000000.0
FROM incidents i
LEFT JOIN m ON m.site_id = i.site_id AND m.start_date = i.start_date
LEFT JOIN ff ON ff.site_id = i.site_id AND ff.start_date = i.start_date
"""

ROLLOUT_ATTRIBUTION_SQL = CORE_SQL + INCIDENTS_SQL + _CHANGES_CTE + """,
cand AS (
  SELECT i.site_id, i.start_date, ch.*,
         row_number() OVER (PARTITION BY i.site_id, i.start_date
                            ORDER BY ch.change_ts_utc DESC, ch.fleet_wide ASC, ch.change_id ASC) AS rn
  FROM incidents i JOIN ch
    ON (ch.scope_norm = i.site_id OR ch.fleet_wide)
   AND ch.change_ts_utc < CAST(i.start_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC'
)
SELECT i.site_id, i.start_date, c.change_id, c.change_ts_utc, c.change_type, c.fleet_wide,
       (epoch_us(CAST(i.start_date AS TIMESTAMP) AT TIME ZONE 'UTC') - epoch_us(c.change_ts_utc)) / 3600000000.0
FROM incidents i LEFT JOIN cand c ON c.site_id = i.site_id AND c.start_date = i.start_date AND c.rn = 1
"""

RETRY_STORM_DAYS_SQL = """
SELECT CAST(timezone('UTC', event_ts_utc) AS DATE) AS event_date, site_id, count(*), min(retry_count),
       max(retry_count), count(*) FILTER (WHERE status = 'failed')
FROM batch_events WHERE site_id IS NOT NULL
GROUP BY ALL HAVING min(retry_count) >= 2 AND count(retry_count) = count(*)
"""

SLOT_FAILURE_STREAKS_SQL = """
WITH d AS (
  SELECT DISTINCT site_id, CAST(hour(timezone('UTC', event_ts_utc)) AS BIGINT) AS hour,
         CAST(timezone('UTC', event_ts_utc) AS DATE) AS event_date
  FROM batch_events WHERE site_id IS NOT NULL AND status = 'failed'
),
a AS (
  SELECT *, event_date - CAST(row_number() OVER (PARTITION BY site_id, hour ORDER BY event_date) AS INTEGER) AS k
  FROM d
)
SELECT site_id, hour, min(event_date), max(event_date), count(*) FROM a GROUP BY site_id, hour, k
"""


# Result column names of the SQL above, as the queries name them.
SIGMA_DEVIATIONS_SQL = named_columns(SIGMA_DEVIATIONS_SQL, ['site_id', 'event_date', 'delivery_dev', 'delivery_sigmas', 'valid_dev', 'valid_sigmas', 'any_flag'])
DISPERSION_FLAGS_SQL = named_columns(DISPERSION_FLAGS_SQL, ['site_id', 'event_date', 'flag_delivery_sigma', 'flag_valid_sigma', 'any_sigma_flag', 'any_flag'])
VOLUME_SHORTFALL_SQL = named_columns(VOLUME_SHORTFALL_SQL, ['site_id', 'start_date', 'end_date', 'actual_received', 'expected_received', 'shortfall', 'shortfall_pct'])
INCIDENT_CHANGE_CONTEXT_SQL = named_columns(INCIDENT_CHANGE_CONTEXT_SQL, ['site_id', 'start_date', 'end_date', 'change_id', 'change_ts_utc', 'change_type', 'fleet_wide', 'first_failed_ts', 'offset_minutes'])
ROLLOUT_ATTRIBUTION_SQL = named_columns(ROLLOUT_ATTRIBUTION_SQL, ['site_id', 'start_date', 'change_id', 'change_ts_utc', 'change_type', 'fleet_wide', 'lead_hours'])
STEADY_STATE_LOSS_SQL = named_columns(STEADY_STATE_LOSS_SQL, ['records_received', 'records_delivered', 'records_valid', 'lost_in_transfer', 'lost_in_validation', 'total_loss_pct', 'transfer_loss_pct', 'validation_loss_pct'])
RATE_METHOD_GAP_SQL = named_columns(RATE_METHOD_GAP_SQL, ['site_id', 'week_start', 'delivery_sum_rate', 'delivery_mean_rate', 'delivery_gap', 'valid_sum_rate', 'valid_mean_rate', 'valid_gap', 'differs'])
RULE_INCIDENT_SHIFT_SQL = named_columns(RULE_INCIDENT_SHIFT_SQL, ['site_id', 'rule_id', 'inside_fail_pct', 'outside_fail_pct', 'max_inside_daily_pct'])
BATCH_SLOT_PROFILE_SQL = named_columns(BATCH_SLOT_PROFILE_SQL, ['site_id', 'hour', 'batches', 'failed', 'retried', 'days_with_failure', 'max_retry_count'])
RETRY_STORM_DAYS_SQL = named_columns(RETRY_STORM_DAYS_SQL, ['event_date', 'site_id', 'batches', 'min_retry_count', 'max_retry_count', 'failed'])
SLOT_FAILURE_STREAKS_SQL = named_columns(SLOT_FAILURE_STREAKS_SQL, ['site_id', 'hour', 'first_day', 'last_day', 'days'])
INCIDENT_KPI_RANGES_SQL = named_columns(INCIDENT_KPI_RANGES_SQL, ['site_id', 'start_date', 'metric', 'incident_min', 'incident_max', 'normal_min', 'normal_max'])
RULE_BREACH_DAYS_SQL = named_columns(RULE_BREACH_DAYS_SQL, ['event_date', 'site_id', 'rule_id', 'rule_fail_pct', 'on_flagged_day'])
FLEET_DAILY_TREND_SQL = named_columns(FLEET_DAILY_TREND_SQL, ['event_date', 'records_received', 'records_delivered', 'records_valid', 'delivery_rate_pct', 'valid_rate_pct', 'sites_reporting', 'sites_flagged'])
WORKFLOW_WEEKLY_SQL = named_columns(WORKFLOW_WEEKLY_SQL, ['workflow', 'week_start', 'sites', 'records_received', 'records_delivered', 'records_valid', 'delivery_rate_pct', 'valid_rate_pct'])
CALENDAR_GAP_REPORT_SQL = named_columns(CALENDAR_GAP_REPORT_SQL, ['site_id', 'event_date', 'inside_site_span', 'date_missing_everywhere'])
RECONCILIATION_MONITOR_SQL = named_columns(RECONCILIATION_MONITOR_SQL, ['event_date', 'site_id', 'batch_records', 'records_received', 'ratio', 'site_median_ratio', 'deviation', 'out_of_band'])
FIXED_PERIOD_BASELINES_SQL = named_columns(FIXED_PERIOD_BASELINES_SQL, ['site_id', 'days', 'baseline_delivery_pct', 'baseline_valid_pct', 'baseline_p95_s'])
CHANGE_LOG_CLEAN_SQL = named_columns(CHANGE_LOG_CLEAN_SQL, ['change_id', 'change_ts_utc', 'change_date', 'scope_norm', 'fleet_wide', 'change_type', 'description', 'environment'])

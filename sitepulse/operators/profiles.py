"""Profiles that set one view of the fleet against another: true against summarised
latency, workflows against sites, incidents against normal rule failures, and recent
months against fixed baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT, REFERENCE_PERIOD, Thresholds
from sitepulse.functions import pct, rnd, sum0, utc_date, week_start
from sitepulse.operators.analyses import fixed_period_baselines
from sitepulse.operators.hygiene import exact_quantile
from sitepulse.operators.incidents import INCIDENTS_SQL
from sitepulse.operators.marts import CORE_SQL, KEY, baseline_columns, flag_columns, rule_fail_pct, with_daily_rates

DRIFT_PERIOD_DAYS = 28


def site_week_latency_profile(daily: DataFrame, events: DataFrame) -> DataFrame:
    """True weekly p95 of batch duration beside weekly summaries of daily p95 values, per site.

    The log is read once, into a histogram of durations per site-day; running counts over the
    day and over the week give both percentiles.  Weeks known to one source only keep their row.
    """
    c = F.col
    week = ["site_id", "week_start"]
    hist = (
        events.where(c("site_id").isNotNull() & c("duration_seconds").isNotNull())
        .groupBy("site_id", utc_date("event_ts_utc").alias("event_date"), "duration_seconds")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("week_start", week_start("event_date"))
    )

    def reaches_p95(*group: str):
        upto = Window.partitionBy(*group).orderBy("duration_seconds").rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum("n").over(upto) * 100 >= F.sum("n").over(Window.partitionBy(*group)) * 95

    days = (
        hist.withColumn("of_week", reaches_p95(*week))
        .withColumn("of_day", reaches_p95(*week, "event_date"))
        .groupBy(*week, "event_date")
        .agg(
            F.min(F.when(c("of_week"), c("duration_seconds"))).alias("week_p95"),
            F.min(F.when(c("of_day"), c("duration_seconds"))).alias("day_p95"),
        )
    )
    durations = days.groupBy(*week).agg(
        F.min("week_p95").alias("p95_duration_s"),
        F.max("day_p95").alias("worst_daily_duration_p95_s"),
        F.median("day_p95").alias("median_daily_duration_p95_s"),
    )
    reported = daily.groupBy("site_id", week_start("event_date").alias("week_start")).agg(
        F.max("p95_latency_seconds").alias("worst_daily_p95_seconds"),
        F.median("p95_latency_seconds").alias("median_daily_p95_seconds"),
    )
    return durations.join(reported, week, "full").select(
        "*",
        (c("median_daily_duration_p95_s") - c("p95_duration_s")).alias("summary_gap_s"),
        (c("median_daily_p95_seconds") - c("p95_duration_s")).alias("reported_gap_s"),
    )


def workflow_batch_profile(daily: DataFrame, events: DataFrame) -> DataFrame:
    """Weekly batch failures, retries and durations per transfer workflow.

    A batch belongs to the workflow that its site reported that day; batches of days without
    a daily row form the group of the null workflow.  The log is reduced per site-day before it
    meets the workflows.
    """
    c = F.col
    group = ["workflow", "week_start"]
    flows = daily.groupBy(*KEY).agg(F.min("workflow").alias("workflow"))
    hist = (
        events.where(c("site_id").isNotNull())
        .groupBy(utc_date("event_ts_utc").alias("event_date"), "site_id", "duration_seconds")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(c("status") == "failed").alias("failed"),
            F.count_if(c("retry_count") > 0).alias("retried"),
        )
        .join(flows, KEY, "left")
        .withColumn("week_start", week_start("event_date"))
    )
    sites = hist.groupBy(*group, "site_id").agg(*(F.sum(x).alias(x) for x in ("n", "failed", "retried")))
    counts = sites.groupBy(*group).agg(
        F.sum("n").alias("batches"),
        F.sum("failed").alias("batches_failed"),
        F.sum("retried").alias("batches_retried"),
        F.count(F.lit(1)).alias("sites"),
        F.count_if(c("failed") > 0).alias("sites_failing"),
    )
    timed = hist.where(c("duration_seconds").isNotNull())
    p95 = exact_quantile(timed, group, "duration_seconds", 95, "n").select(
        c("workflow").alias("of_workflow"), c("week_start").alias("of_week"), c("_quantile").alias("p95_duration_s")
    )
    same = c("workflow").eqNullSafe(c("of_workflow")) & (c("week_start") == c("of_week"))
    return counts.join(p95, same, "left").select(
        *group,
        "batches",
        "batches_failed",
        "batches_retried",
        rnd(pct("batches_failed", "batches"), 2).alias("fail_rate_pct"),
        rnd(pct("batches_retried", "batches"), 2).alias("retry_rate_pct"),
        "p95_duration_s",
        "sites",
        "sites_failing",
    )


def incident_rule_attribution(incidents: DataFrame, rules: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Per data-quality incident: the rules that breached, and how far above their normal rate.

    Normal is the site's own failure rate of the rule on days outside all of its incidents.
    An incident without a breaching rule keeps one row with nulls.
    """
    c = F.col
    run = ["site_id", "start_date", "end_date"]
    days = incidents.select(*run, F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
    rated = rules.select(*KEY, "rule_id", "records_failed", "records_evaluated", rule_fail_pct().alias("rate"))
    known = c("records_failed").isNotNull() & c("records_evaluated").isNotNull()
    breach = c("rate") > F.lit(thresholds.rule_breach_pct)
    sums = (
        rated.join(days, KEY, "left")
        .groupBy(*run, "rule_id")
        .agg(
            F.count_distinct(F.when(breach, c("event_date"))).alias("breach_days"),
            F.max("rate").alias("worst_fail_pct"),
            F.sum(F.when(known, c("records_failed"))).alias("failed"),
            F.sum(F.when(known, c("records_evaluated"))).alias("evaluated"),
        )
    )
    # The sums without an incident are those of the normal days, one row for each site and rule.
    rule = Window.partitionBy("site_id", "rule_id")
    normal = lambda x: F.max(F.when(c("start_date").isNull(), c(x))).over(rule)
    found = (
        sums.select(
            *run,
            "rule_id",
            "breach_days",
            "worst_fail_pct",
            rnd(pct("failed", "evaluated"), 3).alias("incident_fail_pct"),
            rnd(pct(normal("failed"), normal("evaluated")), 3).alias("normal_fail_pct"),
        )
        .where("breach_days > 0 AND start_date IS NOT NULL")
        .withColumn("excess_points", rnd(c("incident_fail_pct") - c("normal_fail_pct"), 3))
    )
    return incidents.where(F.array_contains("dimensions", "data quality")).select(*run).join(found, run, "left")


def baseline_drift(daily: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Each site's four-week medians against its fixed baselines, and the bad days that flags miss.

    A hidden day passes against the baseline of the whole window, which slow decay has lowered,
    and fails against the fixed one.  The batch log and the rules play no part, so they are not read.
    """
    c = F.col
    fixed = fixed_period_baselines(daily).drop("days")
    names = [name for name in fixed.columns if name != "site_id"]
    fixed = fixed.withColumnsRenamed({name: f"fixed_{name}" for name in names})
    flags = flag_columns(thresholds)
    flagged = flags["flag_delivery"] | flags["flag_valid"] | flags["flag_latency"]
    start = F.lit(REFERENCE_PERIOD[0])
    period = F.floor(F.date_diff("event_date", start) / DRIFT_PERIOD_DAYS).cast("int") * DRIFT_PERIOD_DAYS
    judged = (
        with_daily_rates(daily)
        .select("*", *baseline_columns(Window.partitionBy("site_id")))
        .withColumn("flagged", flagged)
        .join(fixed, "site_id", "left")
        .withColumns({name: c(f"fixed_{name}") for name in names})
        .withColumn("hidden", ~c("flagged") & flagged)
        .withColumn("period_start", F.date_add(start, period))
    )
    medians = judged.groupBy("site_id", "period_start").agg(
        F.count(F.lit(1)).alias("days"),
        rnd(F.median("delivery_rate_pct"), 2).alias("median_delivery_pct"),
        rnd(F.median("valid_rate_pct"), 2).alias("median_valid_pct"),
        rnd(F.median("p95_latency_seconds"), 2).alias("median_p95_s"),
        *(F.max(name).alias(name) for name in names),
        F.count_if("hidden").alias("hidden_days"),
    )
    return medians.select(
        "site_id",
        "period_start",
        "days",
        "median_delivery_pct",
        "median_valid_pct",
        "median_p95_s",
        rnd(c("median_delivery_pct") - c("baseline_delivery_pct"), 2).alias("delivery_drift"),
        rnd(c("median_valid_pct") - c("baseline_valid_pct"), 2).alias("valid_drift"),
        F.try_divide("median_p95_s", "baseline_p95_s").alias("p95_drift_ratio"),
        "hidden_days",
    )


# Reference SQL (DuckDB dialect) over the sources registered as views; tests compare the
# operators above with it.
_DAY = "CAST(timezone('UTC', event_ts_utc) AS DATE)"

SITE_WEEK_LATENCY_PROFILE_SQL = f"""
WITH b AS (SELECT site_id, {_DAY} AS d, duration_seconds AS v FROM batch_events
           WHERE site_id IS NOT NULL AND duration_seconds IS NOT NULL),
w AS (SELECT site_id, CAST(date_trunc('week', d) AS DATE) AS week_start, quantile_disc(v, 0.95) AS p FROM b GROUP BY ALL),
dd AS (SELECT site_id, d, quantile_disc(v, 0.95) AS p FROM b GROUP BY ALL),
s AS (SELECT site_id, CAST(date_trunc('week', d) AS DATE) AS week_start, max(p) AS hi, median(p) AS mid FROM dd GROUP BY ALL),
r AS (SELECT site_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
             max(p95_latency_seconds) AS hi, median(p95_latency_seconds) AS mid FROM transfer_daily GROUP BY ALL)
SELECT site_id, week_start, w.p AS p95_duration_s, s.hi AS worst_daily_duration_p95_s,
       s.mid AS median_daily_duration_p95_s, r.hi AS worst_daily_p95_seconds, r.mid AS median_daily_p95_seconds,
       s.mid - w.p AS summary_gap_s, r.mid - w.p AS reported_gap_s
FROM w JOIN s USING (site_id, week_start) FULL JOIN r USING (site_id, week_start)
"""

WORKFLOW_BATCH_PROFILE_SQL = f"""
WITH f AS (SELECT event_date, site_id, min(workflow) AS workflow FROM transfer_daily GROUP BY ALL),
b AS (SELECT f.workflow, CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, e.*
      FROM batch_events e LEFT JOIN f ON f.site_id = e.site_id AND f.event_date = {_DAY} WHERE e.site_id IS NOT NULL)
SELECT workflow, week_start, count(*) AS batches, count(*) FILTER (WHERE status = 'failed') AS batches_failed,
       count(*) FILTER (WHERE retry_count > 0) AS batches_retried,
       round_even(CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) * 100 * 100, 0) / 100 AS fail_rate_pct,
       round_even(CAST(count(*) FILTER (WHERE retry_count > 0) AS DOUBLE) / count(*) * 100 * 100, 0) / 100 AS retry_rate_pct,
       quantile_disc(duration_seconds, 0.95) AS p95_duration_s, count(DISTINCT site_id) AS sites,
       count(DISTINCT site_id) FILTER (WHERE status = 'failed') AS sites_failing
FROM b GROUP BY workflow, week_start
"""

INCIDENT_RULE_ATTRIBUTION_SQL = CORE_SQL + INCIDENTS_SQL + """
, rr AS (
  SELECT r.*, round_even(CAST(records_failed AS DOUBLE) / nullif(records_evaluated, 0) * 100 * 1000, 0) / 1000 AS rate,
         CASE WHEN records_failed IS NOT NULL AND records_evaluated IS NOT NULL THEN 1 END AS known
  FROM rule_results r),
normal AS (
  SELECT site_id, rule_id, round_even(CAST(sum(records_failed * known) AS DOUBLE)
         / nullif(sum(records_evaluated * known), 0) * 100 * 1000, 0) / 1000 AS pct
  FROM rr WHERE NOT EXISTS (SELECT 1 FROM incidents i WHERE i.site_id = rr.site_id
                            AND rr.event_date BETWEEN i.start_date AND i.end_date) GROUP BY ALL),
during AS (
  SELECT i.site_id, i.start_date, rr.rule_id, count(DISTINCT event_date) FILTER (WHERE rate > 1.0) AS breach_days,
         max(rate) AS worst, round_even(CAST(sum(records_failed * known) AS DOUBLE)
         / nullif(sum(records_evaluated * known), 0) * 100 * 1000, 0) / 1000 AS pct
  FROM incidents i JOIN rr ON i.site_id = rr.site_id AND rr.event_date BETWEEN i.start_date AND i.end_date
  GROUP BY ALL HAVING breach_days > 0)
SELECT i.site_id, i.start_date, i.end_date, d.rule_id, d.breach_days, d.worst AS worst_fail_pct,
       d.pct AS incident_fail_pct, n.pct AS normal_fail_pct,
       round_even((d.pct - n.pct) * 1000, 0) / 1000 AS excess_points
FROM incidents i LEFT JOIN during d ON d.site_id = i.site_id AND d.start_date = i.start_date
LEFT JOIN normal n ON n.site_id = d.site_id AND n.rule_id = d.rule_id
WHERE i.dimensions::VARCHAR LIKE '%data quality%'
"""

BASELINE_DRIFT_SQL = CORE_SQL + """
, fixed AS (
  SELECT site_id, round_even(median(delivery_rate_pct) * 100, 0) / 100 AS fd,
         round_even(median(valid_rate_pct) * 100, 0) / 100 AS fv,
         round_even(median(p95_latency_seconds) * 100, 0) / 100 AS fp
  FROM core WHERE event_date BETWEEN DATE '2026-01-05' AND DATE '2026-02-01' GROUP BY site_id),
p AS (
  SELECT core.site_id, DATE '2026-01-05' + CAST(floor((event_date - DATE '2026-01-05') / 28.0) * 28 AS INTEGER) AS period_start,
         count(*) AS days, round_even(median(delivery_rate_pct) * 100, 0) / 100 AS md,
         round_even(median(valid_rate_pct) * 100, 0) / 100 AS mv,
         round_even(median(p95_latency_seconds) * 100, 0) / 100 AS mp, any_value(fd) AS fd, any_value(fv) AS fv,
         any_value(fp) AS fp,
         count(*) FILTER (WHERE NOT (flag_delivery OR flag_valid OR flag_latency)
           AND (delivery_rate_pct < fd - 2.0 OR valid_rate_pct < fv - 2.0 OR p95_latency_seconds > 1.5 * fp)) AS hidden_days
  FROM core LEFT JOIN fixed ON core.site_id = fixed.site_id GROUP BY ALL)
SELECT site_id, period_start, days, md AS median_delivery_pct, mv AS median_valid_pct, mp AS median_p95_s,
       round_even((md - fd) * 100, 0) / 100 AS delivery_drift, round_even((mv - fv) * 100, 0) / 100 AS valid_drift,
       mp / nullif(fp, 0) AS p95_drift_ratio, hidden_days
FROM p
"""

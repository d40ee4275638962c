"""Looking back: published figures that no longer hold, effects of changes, and findings per incident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions import day_start_ts, flag, iso_weekday, pct, rnd, sum0, utc_date, utc_hour, week_start
from sitepulse.operators import analyses
from sitepulse.operators.analyses import _CHANGES_CTE, _SITE_NOISE_CTE
from sitepulse.operators.incidents import INCIDENTS_SQL
from sitepulse.operators.incremental import daily_versions
from sitepulse.operators.marts import CORE_SQL, KEY, named_columns

#: A week is published this many days after its Monday.
PUBLISHED_AFTER_DAYS = 8
#: Days on each side of a change, so that every weekday counts once.
IMPACT_DAYS = 7
CATCH_UP_DAYS = 7
#: A rate this many of the site's own standard deviations below its baseline is abnormal.
ABNORMAL_SIGMAS = -4.0


def scorecard_revisions(daily: DataFrame, restatements: DataFrame, published_after_days: int = PUBLISHED_AFTER_DAYS) -> DataFrame:
    """Weekly figures as published beside those of today, per site.

    Both come from one pass: a site-day keeps its latest version of all and its latest version of
    those that had arrived when its week was published.
    """
    c = F.col
    published_at = day_start_ts(week_start("event_date"), published_after_days)
    version = F.struct("version_ts", "records_received", "records_delivered", "records_valid")
    days = daily_versions(daily, restatements).withColumn("_at", published_at).groupBy(*KEY).agg(
        F.max("_at").alias("_at"),
        F.min("version_ts").alias("_first"),
        F.max(version).alias("current"),
        F.max(F.when(c("version_ts") <= c("_at"), version)).alias("published"),
    )
    sums = [sum0(f"{side}.records_{part}").alias(f"{side}_{part}") for part in ("received", "delivered", "valid") for side in ("published", "current")]
    weeks = days.groupBy("site_id", week_start("event_date").alias("week_start")).agg(
        *sums,
        F.count_if(c("_first") > c("_at")).alias("late_days"),
        F.count_if((c("_first") <= c("_at")) & (c("current.version_ts") > c("_at"))).alias("corrected_days"),
    )
    figures = [
        *(c(f"{side}_received") for side in ("published", "current")),
        *(rnd(pct(f"{side}_delivered", f"{side}_received"), 2).alias(f"{side}_delivery_pct") for side in ("published", "current")),
        *(rnd(pct(f"{side}_valid", f"{side}_delivered"), 2).alias(f"{side}_valid_pct") for side in ("published", "current")),
    ]
    same = [c(f"published_{f}").eqNullSafe(c(f"current_{f}")) for f in ("received", "delivery_pct", "valid_pct")]
    return weeks.select("site_id", "week_start", *figures, "late_days", "corrected_days").withColumn("changed", ~(same[0] & same[1] & same[2]))


def change_impact(core: DataFrame, changes: DataFrame, days: int = IMPACT_DAYS) -> DataFrame:
    """Rates, latency and new flags in the week before and after each change, at the sites it covers and at all others.

    Every site is summed up once for each date with a change.  The other sites are the sum of all
    less the covered one, so the work grows with dates and sites, not with changes times sites.
    """
    c = F.col
    clean = analyses.clean_changes(changes).select("change_id", "change_date", "scope_norm", "fleet_wide")
    ratio = F.try_divide(c("p95_latency_seconds").cast("double"), c("baseline_p95_s"))
    sources = {"received": c("records_received"), "delivered": c("records_delivered"), "valid": c("records_valid"), "ratio": ratio, "ratios": ratio.isNotNull().cast("long")}
    # A date lies after the changes of the week up to it and before those of the week that follows.
    offsets = F.explode(F.sequence(F.lit(1 - days), F.lit(days))).alias("_offset")
    near = core.select("*", offsets).withColumn("change_date", F.date_add("event_date", c("_offset")))
    # There are no more dates than days in the calendar.
    near = near.join(F.broadcast(clean.select("change_date").distinct()), "change_date")
    after = c("_offset") <= 0
    sums = [F.sum(F.when(side, value)).alias(f"{name}_{label}") for label, side in (("before", ~after), ("after", after)) for name, value in sources.items()]
    newly = flag(F.bool_or(after & c("any_flag"))) & ~flag(F.bool_or(~after & c("any_flag")))
    sites = (
        near.groupBy("change_date", "site_id")
        .agg(*sums, newly.cast("long").alias("newly_flagged_sites"), F.bool_or(after).alias("_has_after"), F.bool_or(~after).alias("_has_before"))
        .where("_has_after AND _has_before")
        .withColumn("sites", F.lit(1).cast("long"))
    )
    measures = ["sites", "newly_flagged_sites", *(f"{name}_{label}" for label in ("before", "after") for name in sources)]
    sites = sites.select("change_date", "site_id", F.struct(*(F.coalesce(m, F.lit(0)).alias(m) for m in measures)).alias("own"))
    everything = sites.groupBy("change_date").agg(*(F.sum(f"own.{m}").alias(m) for m in measures))
    fleet = everything.select("change_date", F.struct(*measures).alias("fleet"))
    found = clean.join(fleet, "change_date", "left").join(
        sites.withColumnRenamed("site_id", "_site").withColumnRenamed("change_date", "_date"),
        (c("change_date") == c("_date")) & (c("scope_norm") == c("_site")) & ~c("fleet_wide"),
        "left",
    )

    def measured(in_scope: bool) -> Column:
        whole, own = (lambda m: F.coalesce(f"fleet.{m}", F.lit(0))), (lambda m: F.coalesce(f"own.{m}", F.lit(0)))
        value = (lambda m: F.when(c("fleet_wide"), whole(m)).otherwise(own(m))) if in_scope else (lambda m: F.when(c("fleet_wide"), 0).otherwise(whole(m) - own(m)))
        return F.struct(F.lit(in_scope).alias("in_scope"), *(value(m).alias(m) for m in measures))

    rows = found.select("change_id", "change_date", "scope_norm", "fleet_wide", F.explode(F.array(measured(True), measured(False))).alias("m"))
    sides = ("before", "after")
    return rows.select(
        "change_id",
        "m.in_scope",
        "change_date",
        "scope_norm",
        "fleet_wide",
        "m.sites",
        "m.newly_flagged_sites",
        *(rnd(pct(f"m.delivered_{s}", f"m.received_{s}"), 2).alias(f"delivery_{s}_pct") for s in sides),
        *(rnd(pct(f"m.valid_{s}", f"m.delivered_{s}"), 2).alias(f"valid_{s}_pct") for s in sides),
        *(F.try_divide(f"m.ratio_{s}", f"m.ratios_{s}").alias(f"p95_ratio_{s}") for s in sides),
    )


def _volume_after(core: DataFrame, incidents: DataFrame) -> DataFrame:
    """Received volume of the unflagged days in the week after each incident, against the usual one."""
    c = F.col
    normal = core.where(~c("any_flag")).select("site_id", "event_date", "records_received", iso_weekday("event_date").alias("_weekday"))
    usual = normal.groupBy("site_id", "_weekday").agg(F.avg("records_received").alias("_usual"))
    week = F.explode(F.sequence(F.date_add("end_date", 1), F.date_add("end_date", CATCH_UP_DAYS))).alias("event_date")
    rows = incidents.select("site_id", "start_date", week).join(normal, ["site_id", "event_date"]).join(usual, ["site_id", "_weekday"])
    expected = F.when(F.count_if(c("_usual").isNull()) == 0, F.sum("_usual"))
    change = (F.try_divide(sum0("records_received").cast("double"), expected) - 1.0) * 100.0
    return rows.groupBy("site_id", "start_date").agg(rnd(change, 1).alias("week_after_pct"))


def incident_findings(core: DataFrame, incidents: DataFrame, events: DataFrame, changes: DataFrame) -> DataFrame:
    """One investigation file per incident: volume lost and caught up, failing hours, causes, quiet moves and changes.

    The batch log is reduced to one row per site-day before it meets the incidents.
    """
    c = F.col
    key = ["site_id", "start_date"]
    causes = events.where("site_id IS NOT NULL").groupBy("site_id", utc_date("event_ts_utc").alias("event_date")).agg(
        F.collect_set(F.when(c("status") == "failed", utc_hour("event_ts_utc"))).alias("hours"),
        F.count_if(F.lower("status").contains("timeout") | F.lower("error_message").contains("timeout")).alias("timeouts"),
        F.count_if(F.lower("error_message").rlike("rejected|refused")).alias("rejections"),
    )
    moves = analyses.sigma_deviations(core, analyses.noise_profile(core)).groupBy("site_id", "event_date").agg(
        F.min("delivery_sigmas").alias("delivery"), F.min("valid_sigmas").alias("valid")
    )
    dates = incidents.select(*key, "days", F.explode(F.sequence("start_date", "end_date")).alias("event_date"))
    # An hour that failed on every date occurs as often as there are dates.
    failed = F.flatten(F.collect_list("hours"))
    seen = (
        dates.join(causes, ["site_id", "event_date"], "left")
        .join(moves, ["site_id", "event_date"], "left")
        .groupBy(*key, "days")
        .agg(failed.alias("_hours"), sum0("timeouts").alias("timeouts"), sum0("rejections").alias("rejections"), F.min("delivery").alias("_delivery"), F.min("valid").alias("_valid"))
    )
    always = F.filter(F.array_sort(F.array_distinct("_hours")), lambda h: F.size(F.filter("_hours", lambda x: x == h)) == c("days"))
    quiet = [
        F.when(flag(c(low) < ABNORMAL_SIGMAS) & ~F.array_contains("dimensions", label), F.lit(label))
        for low, label in (("_delivery", "delivery"), ("_valid", "data quality"))
    ]
    during = analyses.changes_during(incidents, changes).groupBy(*key).agg(F.array_sort(F.collect_set("change_id")).alias("change_ids"))
    lost = analyses.volume_shortfall(core).select(*key, "shortfall_pct")
    return (
        incidents.join(seen.drop("days"), key, "left").join(lost, key, "left").join(_volume_after(core, incidents), key, "left").join(during, key, "left")
        .select(
            *key, "end_date", "days", "recovered_date", "dimensions", "rule_ids", "shortfall_pct", "week_after_pct",
            always.alias("failed_hours"), "timeouts", "rejections", F.array_compact(F.array(*quiet)).alias("unflagged_moves"),
            F.coalesce("change_ids", F.array().cast("array<string>")).alias("change_ids"),
        )
    )


# Reference SQL (DuckDB dialect).
SCORECARD_REVISIONS_SQL = """
WITH v AS (
  SELECT event_date AS d, site_id AS s, extracted_at AS t, records_received AS r, records_delivered AS dl, records_valid AS va FROM transfer_daily
  UNION ALL SELECT event_date, site_id, restated_at, records_received, records_delivered, records_valid FROM daily_restatements),
w AS (SELECT *, CAST(date_trunc('week', d) AS DATE) AS wk, (date_trunc('week', d) + INTERVAL 8 DAY) AT TIME ZONE 'UTC' AS pub FROM v),
cur AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY t DESC, r DESC NULLS LAST, dl DESC NULLS LAST, va DESC NULLS LAST) = 1),
pub AS (SELECT * FROM w WHERE t <= pub QUALIFY row_number() OVER (PARTITION BY d, s ORDER BY t DESC, r DESC NULLS LAST, dl DESC NULLS LAST, va DESC NULLS LAST) = 1),
c AS (SELECT s, wk, coalesce(sum(r), 0) AS r, coalesce(sum(dl), 0) AS dl, coalesce(sum(va), 0) AS va FROM cur GROUP BY ALL),
p AS (SELECT s, wk, coalesce(sum(r), 0) AS r, coalesce(sum(dl), 0) AS dl, coalesce(sum(va), 0) AS va FROM pub GROUP BY ALL),
k AS (SELECT s, wk, count(*) FILTER (WHERE first > pub) AS late, count(*) FILTER (WHERE first <= pub AND last > pub) AS corrected
      FROM (SELECT s, wk, d, pub, min(t) AS first, max(t) AS last FROM w GROUP BY ALL) GROUP BY ALL),
f AS (
  SELECT c.s, c.wk, CAST(coalesce(p.r, 0) AS BIGINT) AS pr, CAST(c.r AS BIGINT) AS cr,
         round_even(CAST(p.dl AS DOUBLE) / nullif(p.r, 0) * 100 * 100, 0) / 100 AS pd, round_even(CAST(c.dl AS DOUBLE) / nullif(c.r, 0) * 100 * 100, 0) / 100 AS cd,
         round_even(CAST(p.va AS DOUBLE) / nullif(p.dl, 0) * 100 * 100, 0) / 100 AS pv, round_even(CAST(c.va AS DOUBLE) / nullif(c.dl, 0) * 100 * 100, 0) / 100 AS cv
  FROM c LEFT JOIN p USING (s, wk))
SELECT f.*, k.late, k.corrected, pr IS DISTINCT FROM cr OR pd IS DISTINCT FROM cd OR pv IS DISTINCT FROM cv FROM f JOIN k USING (s, wk)
"""
SCORECARD_REVISIONS_SQL = named_columns(
    SCORECARD_REVISIONS_SQL,
    ["site_id", "week_start", "published_received", "current_received", "published_delivery_pct", "current_delivery_pct",
     "published_valid_pct", "current_valid_pct", "late_days", "corrected_days", "changed"],
)

CHANGE_IMPACT_SQL = CORE_SQL + _CHANGES_CTE + """,
changes AS (SELECT change_id, CAST(timezone('UTC', change_ts_utc) AS DATE) AS change_date, scope_norm, fleet_wide FROM ch),
near AS (
  SELECT change_id, change_date, scope_norm, fleet_wide, fleet_wide OR site_id = scope_norm AS inside, site_id, event_date >= change_date AS late, core.*
         EXCLUDE (site_id), p95_latency_seconds / nullif(baseline_p95_s, 0) AS ratio
  FROM changes JOIN core ON event_date BETWEEN change_date - 7 AND change_date + 6),
both_sides AS (SELECT change_id, site_id, bool_or(late AND any_flag) AND NOT bool_or(NOT late AND any_flag) AS newly FROM near GROUP BY ALL HAVING bool_or(late) AND bool_or(NOT late)),
sums AS (
  SELECT change_id, inside, count(DISTINCT site_id) AS sites, count(DISTINCT site_id) FILTER (WHERE newly) AS newly,
         round_even(CAST(sum(records_delivered) FILTER (WHERE NOT late) AS DOUBLE) / nullif(sum(records_received) FILTER (WHERE NOT late), 0) * 100 * 100, 0) / 100 AS db,
         round_even(CAST(sum(records_delivered) FILTER (WHERE late) AS DOUBLE) / nullif(sum(records_received) FILTER (WHERE late), 0) * 100 * 100, 0) / 100 AS da,
         round_even(CAST(sum(records_valid) FILTER (WHERE NOT late) AS DOUBLE) / nullif(sum(records_delivered) FILTER (WHERE NOT late), 0) * 100 * 100, 0) / 100 AS vb,
         round_even(CAST(sum(records_valid) FILTER (WHERE late) AS DOUBLE) / nullif(sum(records_delivered) FILTER (WHERE late), 0) * 100 * 100, 0) / 100 AS va,
         avg(ratio) FILTER (WHERE NOT late) AS pb, avg(ratio) FILTER (WHERE late) AS pa
  FROM near JOIN both_sides USING (change_id, site_id) GROUP BY ALL)
SELECT c.change_id, i.inside, c.change_date, c.scope_norm, c.fleet_wide, coalesce(sites, 0), coalesce(newly, 0), db, da, vb, va, pb, pa
FROM changes c CROSS JOIN (VALUES (true), (false)) i(inside) LEFT JOIN sums s ON s.change_id = c.change_id AND s.inside = i.inside
"""
CHANGE_IMPACT_SQL = named_columns(
    CHANGE_IMPACT_SQL,
    ["change_id", "in_scope", "change_date", "scope_norm", "fleet_wide", "sites", "newly_flagged_sites", "delivery_before_pct", "delivery_after_pct",
     "valid_before_pct", "valid_after_pct", "p95_ratio_before", "p95_ratio_after"],
)

INCIDENT_FINDINGS_SQL = CORE_SQL + INCIDENTS_SQL + _CHANGES_CTE + _SITE_NOISE_CTE + """,
ref AS (SELECT site_id, isodow(event_date) AS wd, avg(records_received) AS ref FROM core WHERE NOT any_flag GROUP BY ALL),
vol AS (
  SELECT i.site_id, i.start_date, c.any_flag, sum(records_received) AS actual, CASE WHEN count(*) = count(ref) THEN sum(ref) END AS expected
  FROM incidents i JOIN core c ON c.site_id = i.site_id
   AND (c.any_flag AND c.event_date BETWEEN i.start_date AND i.end_date OR NOT c.any_flag AND c.event_date BETWEEN i.end_date + 1 AND i.end_date + 7)
  LEFT JOIN ref r ON r.site_id = c.site_id AND r.wd = isodow(c.event_date) GROUP BY ALL),
pcts AS (SELECT site_id, start_date, any_flag, round_even((coalesce(actual, 0) / nullif(expected, 0) - 1) * 100 * 10, 0) / 10 AS p FROM vol),
ev AS (
  SELECT i.site_id, i.start_date, i.days, CAST(timezone('UTC', event_ts_utc) AS DATE) AS d, hour(timezone('UTC', event_ts_utc)) AS h, status, error_message
  FROM incidents i JOIN batch_events e ON e.site_id = i.site_id AND CAST(timezone('UTC', event_ts_utc) AS DATE) BETWEEN i.start_date AND i.end_date),
hrs AS (
  SELECT site_id, start_date, list(h ORDER BY h) AS hours
  FROM (SELECT site_id, start_date, h FROM ev WHERE status = 'failed' GROUP BY site_id, start_date, days, h HAVING count(DISTINCT d) = days) GROUP BY ALL),
causes AS (
  SELECT site_id, start_date, count(*) FILTER (WHERE status ILIKE '%timeout%' OR error_message ILIKE '%timeout%') AS t,
         count(*) FILTER (WHERE error_message ILIKE '%rejected%' OR error_message ILIKE '%refused%') AS r FROM ev GROUP BY ALL),
moves AS (
  SELECT i.site_id, i.start_date, min((delivery_rate_pct - c.baseline_delivery_pct) / nullif(ds, 0)) AS dm, min((valid_rate_pct - c.baseline_valid_pct) / nullif(vs, 0)) AS vm
  FROM incidents i JOIN core c ON c.site_id = i.site_id AND c.event_date BETWEEN i.start_date AND i.end_date LEFT JOIN noise n ON n.site_id = i.site_id GROUP BY ALL),
cids AS (
  SELECT i.site_id, i.start_date, list_sort(list(change_id)) AS ids FROM incidents i
  JOIN ch ON (ch.fleet_wide OR ch.scope_norm = i.site_id) AND CAST(timezone('UTC', change_ts_utc) AS DATE) BETWEEN i.start_date AND i.end_date GROUP BY ALL)
SELECT i.site_id, i.start_date, end_date, days, recovered_date, dimensions, rule_ids, a.p, b.p, coalesce(hours, []), coalesce(t, 0), coalesce(r, 0),
       list_filter([CASE WHEN dm < -4 AND NOT list_contains(dimensions, 'delivery') THEN 'delivery' END,
                    CASE WHEN vm < -4 AND NOT list_contains(dimensions, 'data quality') THEN 'data quality' END], lambda x: x IS NOT NULL),
       coalesce(ids, [])
FROM incidents i
LEFT JOIN pcts a ON a.site_id = i.site_id AND a.start_date = i.start_date AND a.any_flag
LEFT JOIN pcts b ON b.site_id = i.site_id AND b.start_date = i.start_date AND NOT b.any_flag
LEFT JOIN hrs ON hrs.site_id = i.site_id AND hrs.start_date = i.start_date
LEFT JOIN causes ON causes.site_id = i.site_id AND causes.start_date = i.start_date
LEFT JOIN moves ON moves.site_id = i.site_id AND moves.start_date = i.start_date
LEFT JOIN cids ON cids.site_id = i.site_id AND cids.start_date = i.start_date
"""
INCIDENT_FINDINGS_SQL = named_columns(
    INCIDENT_FINDINGS_SQL,
    ["site_id", "start_date", "end_date", "days", "recovered_date", "dimensions", "rule_ids", "shortfall_pct", "week_after_pct", "failed_hours",
     "timeouts", "rejections", "unflagged_moves", "change_ids"],
)

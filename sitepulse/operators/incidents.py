"""Incidents: runs of consecutive flagged days per site, and their descriptions.

Runs are found with the gaps-and-islands rule: within one site, the date
minus its dense rank among the site's flagged dates is constant along a run
of consecutive days.  That needs one window partitioned by site (bounded by
the site's days) and one aggregate clustered on the same site key, so no
extra shuffle is added.  The latest date of the whole core is a one-row
aggregate joined as a broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import MIN_INCIDENT_DAYS
from sitepulse.functions import english_list, month_day, one_decimal, sum0
from sitepulse.operators.marts import CORE_SQL

# Dimension label of each flag, in reporting order.
DIMENSIONS = [
    ("flag_delivery", "delivery"),
    ("flag_valid", "data quality"),
    ("flag_latency", "latency"),
    ("flag_retry", "retries"),
]

INCIDENT_COLUMNS = [
    "site_id",
    "start_date",
    "end_date",
    "days",
    "recovered_date",
    "dimensions",
    "min_delivery_pct",
    "min_valid_pct",
    "max_p95_s",
    "batches_total",
    "batches_failed",
    "batches_retried",
    "rule_ids",
    "baseline_delivery_pct",
    "baseline_valid_pct",
    "baseline_p95_s",
]


def run_anchor(site: str = "site_id", date: str = "event_date") -> Column:
    """A date that is the same for every row of one run of consecutive dates of a site.

    Repeated dates share a dense rank, so repeats stay in their run.
    """
    rank = F.dense_rank().over(Window.partitionBy(site).orderBy(date))
    return F.date_sub(F.col(date), rank.cast("int"))


def latest_date(core: DataFrame) -> DataFrame:
    """One-row frame with the latest event_date of the core."""
    return core.agg(F.max("event_date").alias("_last_date"))


def incident_windows(core: DataFrame) -> DataFrame:
    """One row per run of consecutive flagged days per site, described.

    A missing or unflagged date ends a run; different flags on adjacent days
    share one.  Recovery is the day after the run, unless the run reaches the
    latest date of the whole core (then it is still ongoing).
    """
    flagged = core.where(F.col("any_flag")).withColumn("_anchor", run_anchor())
    rules = F.coalesce(F.array_remove(F.split("dq_breaching_rule_ids", ","), ""), F.array().cast("array<string>"))
    runs = flagged.groupBy("site_id", "_anchor").agg(
        F.min("event_date").alias("start_date"),
        F.max("event_date").alias("end_date"),
        F.count_distinct("event_date").alias("days"),
        *[F.bool_or(c).alias(c) for c, _ in DIMENSIONS],
        F.min("delivery_rate_pct").alias("min_delivery_pct"),
        F.min("valid_rate_pct").alias("min_valid_pct"),
        F.max("p95_latency_seconds").alias("max_p95_s"),
        sum0("batches_total").alias("batches_total"),
        sum0("batches_failed").alias("batches_failed"),
        sum0("batches_retried").alias("batches_retried"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(rules)))).alias("rule_ids"),
        F.max("baseline_delivery_pct").alias("baseline_delivery_pct"),
        F.max("baseline_valid_pct").alias("baseline_valid_pct"),
        F.max("baseline_p95_s").alias("baseline_p95_s"),
    )
    dims = F.array_compact(F.array(*[F.when(F.col(c), F.lit(label)) for c, label in DIMENSIONS]))
    recovered = F.when(F.col("end_date") < F.col("_last_date"), F.date_add("end_date", 1))
    return (
        runs.crossJoin(F.broadcast(latest_date(core)))
        .withColumn("dimensions", dims)
        .withColumn("recovered_date", recovered)
        .select(*INCIDENT_COLUMNS)
    )


def persistent_incidents(incidents: DataFrame, min_days: int = MIN_INCIDENT_DAYS) -> DataFrame:
    """Incidents lasting at least ``min_days`` flagged days; shorter blips are left out."""
    return incidents.where(F.col("days") >= F.lit(min_days))


def _span(start: Column, end: Column) -> Column:
    return F.concat(month_day(start), F.lit("–"), month_day(end))


def _detail_parts() -> Column:
    c = F.col
    rules = F.when(
        F.size("rule_ids") > 0, F.concat(F.lit("; rules "), F.array_join("rule_ids", ", "), F.lit(" breached"))
    ).otherwise(F.lit(""))
    delivery = F.concat(
        F.lit("delivery fell to "),
        F.coalesce(one_decimal(c("min_delivery_pct")), F.lit("n/a")),
        F.lit("% (baseline "),
        F.coalesce(one_decimal(c("baseline_delivery_pct")), F.lit("n/a")),
        F.lit("%)"),
    )
    quality = F.concat(
        F.lit("valid rate fell to "),
        F.coalesce(one_decimal(c("min_valid_pct")), F.lit("n/a")),
        F.lit("% (baseline "),
        F.coalesce(one_decimal(c("baseline_valid_pct")), F.lit("n/a")),
        F.lit("%)"),
        rules,
    )
    latency = F.concat(
        F.lit("worst daily p95 "),
        F.coalesce(c("max_p95_s").cast("long").cast("string"), F.lit("n/a")),
        F.lit("s (baseline "),
        F.coalesce(c("baseline_p95_s").cast("long").cast("string"), F.lit("n/a")),
        F.lit("s)"),
    )
    retries = F.when(
        c("batches_failed") > 0, F.concat(c("batches_failed").cast("string"), F.lit(" failed batches"))
    ).otherwise(
        F.concat(
            c("batches_retried").cast("string"),
            F.lit(" of "),
            c("batches_total").cast("string"),
            F.lit(" batches retried, none failed"),
        )
    )
    def has(label: str) -> Column:
        return F.array_contains("dimensions", label)

    return F.array_join(
        F.array_compact(
            F.array(
                F.when(has("delivery"), delivery),
                F.when(has("data quality"), quality),
                F.when(has("latency"), latency),
                F.when(has("retries"), retries),
            )
        ),
        "; ",
    )


def incident_narratives(incidents: DataFrame) -> DataFrame:
    """Readable text per incident: date span, dimension label, details and recovery sentence."""
    recovery = F.when(
        F.col("recovered_date").isNotNull(),
        F.concat(F.lit("Recovered "), month_day("recovered_date"), F.lit(".")),
    ).otherwise(F.lit("Ongoing at window end."))
    return incidents.select(
        "site_id",
        "start_date",
        _span(F.col("start_date"), F.col("end_date")).alias("span"),
        english_list("dimensions").alias("dim_label"),
        "days",
        _detail_parts().alias("details"),
        recovery.alias("recovery"),
    )


def count_runs(flagged: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group``: number of runs of consecutive dates per site and sites with runs.

    ``flagged`` holds the flagged rows with ``site_id`` and ``event_date``
    (repeats allowed) plus the ``group`` columns.
    """
    rank = F.dense_rank().over(Window.partitionBy(*group, "site_id").orderBy("event_date"))
    anchored = flagged.withColumn("_anchor", F.date_sub("event_date", rank.cast("int")))
    runs = anchored.groupBy(*group, "site_id", "_anchor").agg(F.count(F.lit(1)).alias("_rows"))
    return runs.groupBy(*group).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_distinct("site_id").alias("sites_with_incidents")
    )


def threshold_sensitivity(core: DataFrame) -> DataFrame:
    """Flagged days and incidents under the current flags and if rule breaches also flagged a day.

    The two scenarios are evaluated in one pass: every core row is exploded
    into one row per scenario it is flagged under.
    """
    scenarios = F.array_compact(
        F.array(
            F.when(F.col("any_flag"), F.lit("current")),
            F.when(F.col("any_flag") | F.coalesce(F.col("dq_rules_breaching") > 0, F.lit(False)), F.lit("with_rule_breach")),
        )
    )
    flagged = core.select("site_id", "event_date", F.explode(scenarios).alias("scenario"))
    days = flagged.groupBy("scenario").agg(F.count(F.lit(1)).alias("flagged_days"))
    runs = count_runs(flagged, ["scenario"])
    names = core.sparkSession.createDataFrame([("current",), ("with_rule_breach",)], "scenario string")
    return (
        F.broadcast(names)
        .join(days, "scenario", "left")
        .join(runs, "scenario", "left")
        .select(
            "scenario",
            F.coalesce("flagged_days", F.lit(0).cast("long")).alias("flagged_days"),
            F.coalesce("incidents", F.lit(0).cast("long")).alias("incidents"),
            F.coalesce("sites_with_incidents", F.lit(0).cast("long")).alias("sites_with_incidents"),
        )
    )


def site_reliability_ranking(core: DataFrame, incidents: DataFrame) -> DataFrame:
    """Sites ranked by flagged days, then incidents (dense rank, 1 is worst).

    The rank is computed over the distinct (flagged_days, incidents) pairs,
    whose number is bounded by the window length, not by the number of sites;
    it is then joined back to the sites.
    """
    sites = core.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("site_days"), F.count_if("any_flag").alias("flagged_days")
    )
    per_site = incidents.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.max("days").alias("longest_incident_days"),
        F.bool_or(F.col("recovered_date").isNull()).alias("ongoing"),
    )
    joined = sites.join(per_site, "site_id", "left").select(
        "site_id",
        "site_days",
        "flagged_days",
        F.coalesce("incidents", F.lit(0).cast("long")).alias("incidents"),
        F.coalesce("longest_incident_days", F.lit(0).cast("long")).alias("longest_incident_days"),
        F.coalesce("ongoing", F.lit(False)).alias("ongoing"),
    )
    pairs = joined.select("flagged_days", "incidents").distinct()
    ranked = pairs.withColumn(
        "rank",
        F.dense_rank().over(Window.orderBy(F.desc("flagged_days"), F.desc("incidents"))).cast("long"),
    )
    return joined.join(ranked, ["flagged_days", "incidents"]).select(
        "site_id", "site_days", "flagged_days", "incidents", "longest_incident_days", "ongoing", "rank"
    )


# Reference SQL (DuckDB dialect) over the sources registered as views under
# their table names; tests compare the operators above with it.
INCIDENTS_SQL = """,
anchored AS (
  SELECT *, event_date - CAST(dense_rank() OVER (PARTITION BY site_id ORDER BY event_date) AS INTEGER) AS anchor
  FROM core WHERE any_flag
),
runs AS (
  SELECT site_id, min(event_date) AS start_date, max(event_date) AS end_date,
         count(DISTINCT event_date) AS days,
         bool_or(flag_delivery) AS fd, bool_or(flag_valid) AS fv,
         bool_or(flag_latency) AS fl, bool_or(flag_retry) AS fr,
         min(delivery_rate_pct) AS min_delivery_pct, min(valid_rate_pct) AS min_valid_pct,
         max(p95_latency_seconds) AS max_p95_s,
         CAST(coalesce(sum(batches_total), 0) AS BIGINT) AS batches_total,
         CAST(coalesce(sum(batches_failed), 0) AS BIGINT) AS batches_failed,
         CAST(coalesce(sum(batches_retried), 0) AS BIGINT) AS batches_retried,
         list_sort(list_distinct(flatten(list(
           list_filter(string_split(coalesce(dq_breaching_rule_ids, ''), ','), lambda x: x <> ''))))) AS rule_ids,
         max(baseline_delivery_pct) AS baseline_delivery_pct,
         max(baseline_valid_pct) AS baseline_valid_pct,
         max(baseline_p95_s) AS baseline_p95_s
  FROM anchored GROUP BY site_id, anchor
),
incidents AS (
  SELECT site_id, start_date, end_date, days,
         CASE WHEN end_date < (SELECT max(event_date) FROM core) THEN CAST(end_date + 1 AS DATE) END
           AS recovered_date,
         list_filter([CASE WHEN fd THEN 'delivery' END, CASE WHEN fv THEN 'data quality' END,
                      CASE WHEN fl THEN 'latency' END, CASE WHEN fr THEN 'retries' END],
                     lambda x: x IS NOT NULL) AS dimensions,
         min_delivery_pct, min_valid_pct, max_p95_s, batches_total, batches_failed, batches_retried,
         rule_ids, baseline_delivery_pct, baseline_valid_pct, baseline_p95_s
  FROM runs
)
"""

INCIDENT_WINDOWS_SQL = CORE_SQL + INCIDENTS_SQL + "SELECT * FROM incidents"

PERSISTENT_INCIDENTS_SQL = CORE_SQL + INCIDENTS_SQL + "SELECT * FROM incidents WHERE days >= 2"

INCIDENT_NARRATIVES_SQL = CORE_SQL + INCIDENTS_SQL + """
SELECT site_id, start_date,
       strftime(start_date, '%b %-d') || '–' || strftime(end_date, '%b %-d') AS span,
       CASE len(dimensions) WHEN 0 THEN '' WHEN 1 THEN dimensions[1]
         ELSE array_to_string(dimensions[1:len(dimensions) - 1], ', ') || ' and ' || dimensions[len(dimensions)]
       END AS dim_label,
       days,
       array_to_string(list_filter([
         CASE WHEN list_contains(dimensions, 'delivery') THEN
           'delivery fell to ' || printf('%.1f', min_delivery_pct) || '% (baseline '
           || printf('%.1f', baseline_delivery_pct) || '%)' END,
         CASE WHEN list_contains(dimensions, 'data quality') THEN
           'valid rate fell to ' || printf('%.1f', min_valid_pct) || '% (baseline '
           || printf('%.1f', baseline_valid_pct) || '%)'
           || CASE WHEN len(rule_ids) > 0 THEN '; rules ' || array_to_string(rule_ids, ', ') || ' breached' ELSE '' END
         END,
         CASE WHEN list_contains(dimensions, 'latency') THEN
           'worst daily p95 ' || CAST(max_p95_s AS BIGINT) || 's (baseline '
           || CAST(trunc(baseline_p95_s) AS BIGINT) || 's)' END,
         CASE WHEN list_contains(dimensions, 'retries') THEN
           CASE WHEN batches_failed > 0 THEN batches_failed || ' failed batches'
                ELSE batches_retried || ' of ' || batches_total || ' batches retried, none failed' END
         END], lambda x: x IS NOT NULL), '; ') AS details,
       CASE WHEN recovered_date IS NOT NULL THEN 'Recovered ' || strftime(recovered_date, '%b %-d') || '.'
            ELSE 'Ongoing at window end.' END AS recovery
FROM incidents
"""

THRESHOLD_SENSITIVITY_SQL = CORE_SQL + """,
scen AS (
  SELECT site_id, event_date, 'current' AS scenario FROM core WHERE any_flag
  UNION ALL
  SELECT site_id, event_date, 'with_rule_breach' FROM core
  WHERE any_flag OR coalesce(dq_rules_breaching > 0, false)
),
anch AS (
  SELECT *, event_date - CAST(dense_rank() OVER (PARTITION BY scenario, site_id ORDER BY event_date) AS INTEGER) AS a
  FROM scen
),
runs AS (SELECT DISTINCT scenario, site_id, a FROM anch),
names AS (SELECT * FROM (VALUES ('current'), ('with_rule_breach')) t(scenario))
SELECT n.scenario,
       (SELECT count(*) FROM scen s WHERE s.scenario = n.scenario) AS flagged_days,
       (SELECT count(*) FROM runs r WHERE r.scenario = n.scenario) AS incidents,
       (SELECT count(DISTINCT site_id) FROM runs r WHERE r.scenario = n.scenario) AS sites_with_incidents
FROM names n
"""

SITE_RELIABILITY_RANKING_SQL = CORE_SQL + INCIDENTS_SQL + """,
per_site AS (
  SELECT c.site_id, count(*) AS site_days, count(*) FILTER (WHERE any_flag) AS flagged_days
  FROM core c GROUP BY c.site_id
),
inc AS (
  SELECT site_id, count(*) AS incidents, max(days) AS longest, bool_or(recovered_date IS NULL) AS ongoing
  FROM incidents GROUP BY site_id
),
j AS (
  SELECT p.site_id, site_days, flagged_days, coalesce(incidents, 0) AS incidents,
         coalesce(longest, 0) AS longest_incident_days, coalesce(ongoing, false) AS ongoing
  FROM per_site p LEFT JOIN inc USING (site_id)
)
SELECT *, dense_rank() OVER (ORDER BY flagged_days DESC, incidents DESC) AS rank FROM j
"""

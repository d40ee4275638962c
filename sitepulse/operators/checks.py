"""The sixteen data-quality checks, each a row (check_id, name, status, violations, protects).

Row-level checks on one table share one aggregate, so a table is scanned
once for all of its checks.  Key checks use anti joins on distinct keys.
No check stops the others; ``quality_report`` unions all sixteen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions import pct, rnd, sum0, utc_date, week_start
from sitepulse.operators.marts import KEY

REPORT_SCHEMA = "check_id string, name string, status string, violations long, protects string"

# (check id, name, what the check protects), in report order.
CHECKS = [
    ("C1", "check_daily_unique", "one row per site-day, so sums and joins do not double count"),
    ("C2", "check_daily_grid", "every site reports every day, so gaps do not pass as recoveries"),
    ("C3", "check_whole_weeks", "the window holds whole Monday-to-Sunday weeks, so weekly totals compare"),
    ("C4", "check_funnel_order", "received >= delivered >= valid >= 0, so rates stay meaningful"),
    ("C5", "check_kpi_not_null", "no missing counts or latency, so no day silently drops out"),
    ("C6", "check_latency_positive", "p95 latency is positive, so latency baselines are sound"),
    ("C7", "check_event_coverage", "batch log and daily funnel cover the same site-days"),
    ("C8", "check_status_domain", "status is 'success' or 'failed', so failures are counted"),
    ("C9", "check_retry_nonnegative", "retry counts are present and non-negative"),
    ("C10", "check_rule_counts", "rule failures never exceed the records evaluated"),
    ("C11", "check_rule_coverage", "every daily site-day has rule results"),
    ("C12", "check_no_fanout", "the core keeps one row per daily row (no join fan-out)"),
    ("C13", "check_rate_bounds", "both daily rates lie between 0 and 100"),
    ("C14", "check_weekly_grain", "one weekly row per site and whole week, matching the core"),
    ("C15", "check_weekly_totals", "weekly volume sums equal the core's daily sums"),
    ("C16", "check_weekly_rates", "weekly rates are ratios of sums, not means of daily rates"),
]
_BY_ID = {cid: (name, protects) for cid, name, protects in CHECKS}


def _rows(one_row: DataFrame, violations: dict[str, Column]) -> DataFrame:
    """Turn one aggregate row of violation counts into one report row per check."""
    entries = []
    for cid, count in violations.items():
        name, protects = _BY_ID[cid]
        v = count.cast("long")
        entries.append(
            F.struct(
                F.lit(cid).alias("check_id"),
                F.lit(name).alias("name"),
                F.when(v == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                v.alias("violations"),
                F.lit(protects).alias("protects"),
            )
        )
    return one_row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def _skipped(spark: SparkSession, ids: list[str]) -> DataFrame:
    rows = [(cid, _BY_ID[cid][0], "SKIP", None, _BY_ID[cid][1]) for cid in ids]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def _not(condition: Column) -> Column:
    """True when the condition is false or null (a null operand is a violation)."""
    return ~F.coalesce(condition, F.lit(False))


def daily_source_checks(daily: DataFrame) -> DataFrame:
    """C1-C6 on the daily funnel, in one aggregate."""
    c = F.col
    stats = daily.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("event_date", "site_id").alias("keys"),
        F.count_distinct("event_date").alias("dates"),
        F.count_distinct("site_id").alias("sites"),
        F.min("event_date").alias("first"),
        F.max("event_date").alias("last"),
        F.count_if(
            _not(
                (c("records_received") >= c("records_delivered"))
                & (c("records_delivered") >= c("records_valid"))
                & (c("records_valid") >= 0)
            )
        ).alias("c4"),
        F.count_if(
            c("records_received").isNull()
            | c("records_delivered").isNull()
            | c("records_valid").isNull()
            | c("p95_latency_seconds").isNull()
        ).alias("c5"),
        F.count_if(_not(c("p95_latency_seconds") > 0)).alias("c6"),
    )
    def failed(cond: Column) -> Column:
        return _not(cond).cast("long")

    return _rows(
        stats,
        {
            "C1": c("rows") - c("keys"),
            "C2": F.abs(c("rows") - c("dates") * c("sites")),
            "C3": failed(F.weekday("first") == 0) + failed(F.weekday("last") == 6) + failed(c("dates") % 7 == 0),
            "C4": c("c4"),
            "C5": c("c5"),
            "C6": c("c6"),
        },
    )


def event_source_checks(events: DataFrame, daily: DataFrame) -> DataFrame:
    """C7-C9 on the batch log, read once.

    Log and daily rows meet in one aggregate per site-day; rows without a site count in the
    row checks only.
    """
    c = F.col
    logged = events.select(
        utc_date("event_ts_utc").alias("event_date"),
        "site_id",
        c("site_id").isNotNull().alias("in_log"),
        F.lit(False).alias("in_daily"),
        _not(c("status").isin("success", "failed")).cast("long").alias("c8"),
        _not(c("retry_count") >= 0).cast("long").alias("c9"),
    )
    reported = daily.select(
        *KEY, F.lit(False).alias("in_log"), F.lit(True).alias("in_daily"), F.lit(0).alias("c8"), F.lit(0).alias("c9")
    )
    site_days = (
        logged.unionByName(reported)
        .groupBy(*KEY)
        .agg(F.bool_or("in_log").alias("in_log"), F.bool_or("in_daily").alias("in_daily"), F.sum("c8").alias("c8"), F.sum("c9").alias("c9"))
    )
    stats = site_days.agg(F.count_if(c("in_log") != c("in_daily")).alias("c7"), sum0("c8").alias("c8"), sum0("c9").alias("c9"))
    return _rows(stats, {"C7": c("c7"), "C8": c("c8"), "C9": c("c9")})


def rule_source_checks(rules: DataFrame, daily: DataFrame) -> DataFrame:
    """C10-C11 on the rule results."""
    c = F.col
    counts = rules.agg(F.count_if(_not(c("records_failed") <= c("records_evaluated"))).alias("c10"))
    uncovered = (
        daily.select(*KEY)
        .distinct()
        .join(rules.select(*KEY).distinct(), KEY, "left_anti")
        .agg(F.count(F.lit(1)).alias("c11"))
    )
    return _rows(counts.crossJoin(uncovered), {"C10": c("c10"), "C11": c("c11")})


def model_checks(core: DataFrame | None, daily: DataFrame) -> DataFrame:
    """C12-C13 on the built core; SKIP without one."""
    if core is None:
        return _skipped(daily.sparkSession, ["C12", "C13"])
    c = F.col
    in_bounds = c("delivery_rate_pct").between(0, 100) & c("valid_rate_pct").between(0, 100)
    core_stats = core.agg(F.count(F.lit(1)).alias("core_rows"), F.count_if(_not(in_bounds)).alias("c13"))
    daily_rows = daily.agg(F.count(F.lit(1)).alias("daily_rows"))
    stats = core_stats.crossJoin(daily_rows)
    return _rows(stats, {"C12": F.abs(c("core_rows") - c("daily_rows")), "C13": c("c13")})


def weekly_checks(weekly: DataFrame | None, core: DataFrame | None, spark: SparkSession) -> DataFrame:
    """C14-C16: the weekly rollup against weeks recomputed from the core; SKIP without both."""
    if weekly is None or core is None:
        return _skipped(spark, ["C14", "C15", "C16"])
    c = F.col
    key = ["site_id", "week_start"]
    expected = core.groupBy("site_id", week_start("event_date").alias("week_start")).agg(
        sum0("records_received").alias("e_received"),
        sum0("records_delivered").alias("e_delivered"),
        sum0("records_valid").alias("e_valid"),
        F.count(F.lit(1)).alias("e_days"),
    )
    published = weekly.select(
        *key,
        c("records_received").alias("w_received"),
        c("records_delivered").alias("w_delivered"),
        c("records_valid").alias("w_valid"),
        c("delivery_rate_pct").alias("w_delivery"),
        c("valid_rate_pct").alias("w_valid_rate"),
        F.lit(True).alias("_w"),
    )
    aligned = expected.withColumn("_e", F.lit(True)).join(published, key, "full")
    one_side = c("_e").isNull() | c("_w").isNull()
    matched = c("_e").isNotNull() & c("_w").isNotNull()
    sums_differ = (
        ~c("w_received").eqNullSafe(c("e_received"))
        | ~c("w_delivered").eqNullSafe(c("e_delivered"))
        | ~c("w_valid").eqNullSafe(c("e_valid"))
    )
    exp_delivery = rnd(pct("e_delivered", "e_received"), 2)
    exp_valid = rnd(pct("e_valid", "e_delivered"), 2)
    rates_differ = _not(c("w_delivery") == exp_delivery) | _not(c("w_valid_rate") == exp_valid)
    joined_stats = aligned.agg(
        F.count_if(one_side).alias("one_side"),
        F.count_if(c("_e").isNotNull() & (c("e_days") != 7)).alias("short_weeks"),
        F.count_if(matched & sums_differ).alias("sum_diffs"),
        F.count_if(matched & rates_differ).alias("rate_diffs"),
    )
    grid = core.agg(
        F.count_distinct("site_id").alias("core_sites"),
        F.count_distinct(week_start("event_date")).alias("core_weeks"),
    )
    weekly_rows = weekly.agg(F.count(F.lit(1)).alias("weekly_rows"))
    stats = joined_stats.crossJoin(grid).crossJoin(weekly_rows)
    return _rows(
        stats,
        {
            "C14": F.abs(c("weekly_rows") - c("core_sites") * c("core_weeks")) + c("one_side") + c("short_weeks"),
            "C15": c("one_side") + c("sum_diffs"),
            "C16": c("one_side") + c("rate_diffs"),
        },
    )


def quality_report(
    daily: DataFrame,
    events: DataFrame,
    rules: DataFrame,
    core: DataFrame | None,
    weekly: DataFrame | None,
) -> DataFrame:
    """All sixteen checks as one report, one row per check id."""
    spark = daily.sparkSession
    parts = [
        daily_source_checks(daily),
        event_source_checks(events, daily),
        rule_source_checks(rules, daily),
        model_checks(core, daily),
        weekly_checks(weekly, core, spark),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


# Reference SQL (DuckDB dialect) for the source checks (violation counts).
DAILY_SOURCE_CHECKS_SQL = """
WITH s AS (
  SELECT count(*) AS n, count(DISTINCT (event_date, site_id)) AS k, count(DISTINCT event_date) AS d,
         count(DISTINCT site_id) AS st, min(event_date) AS f, max(event_date) AS l,
         count(*) FILTER (WHERE NOT coalesce(records_received >= records_delivered
           AND records_delivered >= records_valid AND records_valid >= 0, false)) AS c4,
         count(*) FILTER (WHERE records_received IS NULL OR records_delivered IS NULL OR records_valid IS NULL
           OR p95_latency_seconds IS NULL) AS c5,
         count(*) FILTER (WHERE NOT coalesce(p95_latency_seconds > 0, false)) AS c6
  FROM transfer_daily
),
v AS (
  SELECT 'C1' AS id, n - k AS x FROM s
  UNION ALL SELECT 'C2', abs(n - d * st) FROM s
  UNION ALL SELECT 'C3', CAST(isodow(f) <> 1 AS INT) + CAST(isodow(l) <> 7 AS INT) + CAST(d % 7 <> 0 AS INT) FROM s
  UNION ALL SELECT 'C4', c4 FROM s UNION ALL SELECT 'C5', c5 FROM s UNION ALL SELECT 'C6', c6 FROM s
)
SELECT id, CASE WHEN x = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(x AS BIGINT) FROM v
"""

EVENT_SOURCE_CHECKS_SQL = """
WITH ek AS (
  SELECT DISTINCT CAST(timezone('UTC', event_ts_utc) AS DATE) AS event_date, site_id
  FROM batch_events WHERE site_id IS NOT NULL
),
dk AS (SELECT DISTINCT event_date, site_id FROM transfer_daily),
v AS (
  SELECT 'C7' AS id, (SELECT count(*) FROM (SELECT * FROM ek EXCEPT SELECT * FROM dk))
                   + (SELECT count(*) FROM (SELECT * FROM dk EXCEPT SELECT * FROM ek)) AS x
  UNION ALL SELECT 'C8', count(*) FILTER (WHERE NOT coalesce(status IN ('success', 'failed'), false)) FROM batch_events
  UNION ALL SELECT 'C9', count(*) FILTER (WHERE NOT coalesce(retry_count >= 0, false)) FROM batch_events
)
SELECT id, CASE WHEN x = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(x AS BIGINT) FROM v
"""

RULE_SOURCE_CHECKS_SQL = """
WITH v AS (
  SELECT 'C10' AS id, count(*) FILTER (WHERE NOT coalesce(records_failed <= records_evaluated, false)) AS x
  FROM rule_results
  UNION ALL
  SELECT 'C11', count(*) FROM (
    SELECT DISTINCT event_date, site_id FROM transfer_daily
    EXCEPT SELECT DISTINCT event_date, site_id FROM rule_results)
)
SELECT id, CASE WHEN x = 0 THEN 'PASS' ELSE 'FAIL' END, CAST(x AS BIGINT) FROM v
"""

"""Site-day marts, the core model and the weekly rollup.

Grain discipline: every finer source is reduced to ``(event_date, site_id)``
before it meets the daily funnel, so the core has exactly one row per daily
row and the left joins cannot fan out.

Plan shape: the batch log is reduced by a hash aggregate with a map-side
partial step (a hot site is absorbed before the shuffle); the few rule results
of a site-day are shuffled once as they are.  The daily rows and both reduced marts are hash-partitioned on
the same key, so they meet in sort-merge joins without further exchanges,
or AQE turns a small side into a broadcast at run time.  The core is then
shuffled once by ``site_id`` for the baseline medians; weekly rollups and
incident runs are per-site too and reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import DEFAULT, Thresholds
from sitepulse.functions import flag, pct, rnd, sum0, utc_date, week_start
from sitepulse.schemas import DAILY_COLUMNS

KEY = ["event_date", "site_id"]


def batch_reliability(events: DataFrame) -> DataFrame:
    """Per site and UTC day: batch counts, failures, retries, worst retry count, longest batch.

    Rows without a site are dropped; site ids are used as stored, so
    spelling variants form their own groups.  Only status 'failed' exactly
    counts as a failure.  Repeated rows count each time.
    """
    return (
        events.where(F.col("site_id").isNotNull())
        .groupBy(utc_date("event_ts_utc").alias("event_date"), "site_id")
        .agg(
            F.count(F.lit(1)).alias("batches_total"),
            F.count_if(F.col("status") == "failed").alias("batches_failed"),
            F.count_if(F.col("retry_count") > 0).alias("batches_retried"),
            F.max("retry_count").alias("max_retry_count"),
            F.max("duration_seconds").alias("max_batch_duration_s"),
        )
    )


def rule_fail_pct(failed: Column | str = "records_failed", evaluated: Column | str = "records_evaluated") -> Column:
    """Rule failure rate in percent of the evaluated records, 3 decimals."""
    return rnd(pct(failed, evaluated), 3)


def rule_failure_rates(rules: DataFrame) -> DataFrame:
    """Every rule result with its failure rate; repeats and rule-id spellings kept."""
    return rules.select(
        *KEY, "rule_id", "records_evaluated", "records_failed", rule_fail_pct().alias("rule_fail_pct")
    )


def rule_day_summary(rules: DataFrame, thresholds: Thresholds = DEFAULT) -> DataFrame:
    """Per site-day: worst rule rate, number of breaching rows, worst rule, breaching rules.

    The worst rule is the minimum of (negated rate, rule id), so ties go to
    the smallest id and null rates never win.  A site-day with rule rows but
    no breach gets the empty string.  A site-day has few rule rows, so they
    are shuffled as they are, without a sort or a set per group before it.
    """
    rate = F.col("rule_fail_pct")
    breach = rate > F.lit(thresholds.rule_breach_pct)
    worst = F.min(F.when(rate.isNotNull(), F.struct((-rate).alias("r"), F.col("rule_id").alias("id"))))
    return (
        rules.select(*KEY, "rule_id", rule_fail_pct().alias("rule_fail_pct"))
        .repartition(*KEY)
        .groupBy(*KEY)
        .agg(
            F.max(rate).alias("dq_worst_rule_fail_pct"),
            F.count_if(breach).alias("dq_rules_breaching"),
            worst["id"].alias("dq_worst_rule_id"),
            F.array_join(F.array_sort(F.collect_set(F.when(breach, F.col("rule_id")))), ",").alias("dq_breaching_rule_ids"),
        )
    )


def daily_rate_columns() -> list[Column]:
    """Delivery and valid rates of a daily row (2 decimals, half to even).

    Valid rate divides by delivered records, not received ones.
    """
    return [
        rnd(pct("records_delivered", "records_received"), 2).alias("delivery_rate_pct"),
        rnd(pct("records_valid", "records_delivered"), 2).alias("valid_rate_pct"),
    ]


def with_daily_rates(daily: DataFrame) -> DataFrame:
    """Daily rows with their delivery and valid rates."""
    return daily.select("*", *daily_rate_columns())


def baseline_columns(over=None) -> list[Column]:
    """The three baseline expressions: rounded exact medians of the daily values."""

    def med(c: str) -> Column:
        m = F.median(c)
        return rnd(m.over(over) if over is not None else m, 2)

    return [
        med("delivery_rate_pct").alias("baseline_delivery_pct"),
        med("valid_rate_pct").alias("baseline_valid_pct"),
        med("p95_latency_seconds").alias("baseline_p95_s"),
    ]


def site_baselines(daily: DataFrame) -> DataFrame:
    """Per site: exact medians of daily delivery rate, valid rate and p95, rounded to 2 decimals.

    Every row counts, abnormal days included.  A site's group is bounded by
    its number of days, so the exact median never holds an unbounded group.
    """
    return (
        with_daily_rates(daily)
        .select("site_id", "delivery_rate_pct", "valid_rate_pct", "p95_latency_seconds")
        .groupBy("site_id")
        .agg(*baseline_columns())
    )


def flag_columns(thresholds: Thresholds = DEFAULT) -> dict[str, Column]:
    """The four materiality flags and their union, never null."""
    c = F.col
    flags = {
        "flag_delivery": flag(
            c("delivery_rate_pct") < c("baseline_delivery_pct") - F.lit(thresholds.delivery_drop_pp)
        ),
        "flag_valid": flag(c("valid_rate_pct") < c("baseline_valid_pct") - F.lit(thresholds.valid_drop_pp)),
        "flag_latency": flag(c("p95_latency_seconds") > F.lit(thresholds.p95_ratio) * c("baseline_p95_s")),
        "flag_retry": flag(
            (c("batches_failed") > 0) | (c("max_retry_count") >= F.lit(thresholds.retry_alert))
        ),
    }
    return flags


CORE_ORDER = [
    *DAILY_COLUMNS,
    "delivery_rate_pct",
    "valid_rate_pct",
    "batches_total",
    "batches_failed",
    "batches_retried",
    "max_retry_count",
    "max_batch_duration_s",
    "dq_worst_rule_fail_pct",
    "dq_rules_breaching",
    "dq_worst_rule_id",
    "dq_breaching_rule_ids",
    "baseline_delivery_pct",
    "baseline_valid_pct",
    "baseline_p95_s",
    "flag_delivery",
    "flag_valid",
    "flag_latency",
    "flag_retry",
    "any_flag",
]


def site_day_core(
    daily: DataFrame,
    events: DataFrame,
    rules: DataFrame,
    thresholds: Thresholds = DEFAULT,
) -> DataFrame:
    """The core model: one row per daily row with rates, diagnostics, baselines and flags.

    Batch and rule diagnostics are null when the site-day has none.  The
    baselines are medians over all of the site's daily rows, computed by a
    window partitioned by site so the core needs no join back to a baseline
    table; the same partitioning serves the weekly and incident operators.
    """
    return core_from_marts(daily, batch_reliability(events), rule_day_summary(rules, thresholds), thresholds)


def core_from_marts(
    daily: DataFrame, batches: DataFrame, rule_days: DataFrame, thresholds: Thresholds = DEFAULT, keys: Sequence[str] = KEY
) -> DataFrame:
    """The core model from a batch mart and a rule summary that are there already.

    ``keys`` may hold a further column that follows from the site.  It is kept, and if all three are
    dealt over tasks by it already, nothing is shuffled again.
    """
    more = [k for k in keys if k not in KEY]
    rated = daily.select(*more, *DAILY_COLUMNS, *daily_rate_columns())
    joined = rated.join(batches, [*keys], "left").join(rule_days, [*keys], "left")
    with_base = joined.select("*", *baseline_columns(Window.partitionBy(*more, "site_id")))
    flags = flag_columns(thresholds)
    any_flag = flags["flag_delivery"] | flags["flag_valid"] | flags["flag_latency"] | flags["flag_retry"]
    named = {**flags, "any_flag": any_flag}
    return with_base.select(*[named[c].alias(c) if c in named else F.col(c) for c in [*CORE_ORDER, *more]])


def flagged_days(core: DataFrame) -> DataFrame:
    """Core rows on which any flag fired, all columns unchanged."""
    return core.where(F.col("any_flag"))


def weekly_scorecard(core: DataFrame, thresholds: Thresholds = DEFAULT, site: Sequence[str] = ("site_id",)) -> DataFrame:
    """Per site and Monday-to-Sunday week: volumes, change, rates, p95 summaries, batch problems.

    Rates are ratios of weekly sums, never means of daily rates.  The change
    in received volume is against the site's previous existing week (a missing
    week is skipped, not treated as zero).  The p95 columns summarise daily
    p95 values; they are not a weekly p95.  ``site`` may begin with a column that follows from the site
    and by which the core is dealt over tasks already; it is kept, and nothing is shuffled again.
    """
    weeks = core.groupBy(*site, week_start("event_date").alias("week_start")).agg(
        sum0("records_received").alias("records_received"),
        sum0("records_delivered").alias("records_delivered"),
        sum0("records_valid").alias("records_valid"),
        F.max("p95_latency_seconds").alias("worst_daily_p95_seconds"),
        F.median("p95_latency_seconds").alias("median_daily_p95_seconds"),
        sum0("batches_failed").alias("batches_failed"),
        sum0("batches_retried").alias("batches_retried"),
        F.count_if("any_flag").alias("flagged_days"),
    )
    previous = F.lag("records_received").over(Window.partitionBy(*site).orderBy("week_start"))
    wow = rnd((F.try_divide(F.col("records_received").cast("double"), previous.cast("double")) - 1.0) * 100.0, 1)
    return weeks.select(
        "site_id",
        "week_start",
        "records_received",
        "records_delivered",
        "records_valid",
        wow.alias("wow_received_pct"),
        flag(F.abs(wow) > F.lit(thresholds.wow_volume_pct)).alias("flag_volume_swing"),
        rnd(pct("records_delivered", "records_received"), 2).alias("delivery_rate_pct"),
        rnd(pct("records_valid", "records_delivered"), 2).alias("valid_rate_pct"),
        "worst_daily_p95_seconds",
        "median_daily_p95_seconds",
        "batches_failed",
        "batches_retried",
        "flagged_days",
        *(c for c in site if c != "site_id"),
    )


KPI_METRICS = ["delivery_rate_pct", "valid_rate_pct", "p95_latency_seconds"]


def kpi_trends(core: DataFrame) -> DataFrame:
    """Long daily series of the three KPIs per site with an incident marker."""
    wide = core.select(
        "site_id",
        "event_date",
        *[F.col(m).cast("double").alias(m) for m in KPI_METRICS],
        F.col("any_flag").alias("in_incident"),
    )
    return wide.unpivot(
        ["site_id", "event_date", "in_incident"], KPI_METRICS, "metric", "value"
    ).select("site_id", "event_date", "metric", "value", "in_incident")


def named_columns(sql: str, columns: list[str]) -> str:
    """Wrap SQL so that its result columns carry the given names, in order."""
    return f"SELECT * FROM ({sql}) AS named_result({', '.join(columns)})"


# Reference SQL (DuckDB dialect) over the sources registered as views under
# their table names.  Tests run it beside the DataFrame operators.
CORE_SQL = """
WITH rated AS (
  SELECT event_date, site_id, workflow, records_received, records_delivered, records_valid,
         p95_latency_seconds, bytes_per_record,
         round_even(CAST(records_delivered AS DOUBLE) / nullif(records_received, 0) * 100 * 100, 0) / 100
           AS delivery_rate_pct,
         round_even(CAST(records_valid AS DOUBLE) / nullif(records_delivered, 0) * 100 * 100, 0) / 100
           AS valid_rate_pct
  FROM transfer_daily
),
batch AS (
  SELECT CAST(timezone('UTC', event_ts_utc) AS DATE) AS event_date, site_id,
         count(*) AS batches_total,
         count(*) FILTER (WHERE status = 'failed') AS batches_failed,
         count(*) FILTER (WHERE retry_count > 0) AS batches_retried,
         max(retry_count) AS max_retry_count,
         max(duration_seconds) AS max_batch_duration_s
  FROM batch_events WHERE site_id IS NOT NULL GROUP BY ALL
),
rule_rows AS (
  SELECT event_date, site_id, rule_id,
         round_even(CAST(records_failed AS DOUBLE) / nullif(records_evaluated, 0) * 100 * 1000, 0) / 1000
           AS rule_fail_pct
  FROM rule_results
),
rules AS (
  SELECT event_date, site_id,
         max(rule_fail_pct) AS dq_worst_rule_fail_pct,
         count(*) FILTER (WHERE rule_fail_pct > 1.0) AS dq_rules_breaching,
         arg_min(rule_id, (-rule_fail_pct, rule_id)) FILTER (WHERE rule_fail_pct IS NOT NULL)
           AS dq_worst_rule_id,
         coalesce(array_to_string(list_sort(list_distinct(
           list(rule_id) FILTER (WHERE rule_fail_pct > 1.0))), ','), '') AS dq_breaching_rule_ids
  FROM rule_rows GROUP BY ALL
),
base AS (
  SELECT site_id,
         round_even(median(delivery_rate_pct) * 100, 0) / 100 AS baseline_delivery_pct,
         round_even(median(valid_rate_pct) * 100, 0) / 100 AS baseline_valid_pct,
         round_even(median(p95_latency_seconds) * 100, 0) / 100 AS baseline_p95_s
  FROM rated GROUP BY site_id
),
joined AS (
  SELECT r.*, b.batches_total, b.batches_failed, b.batches_retried, b.max_retry_count,
         b.max_batch_duration_s, q.dq_worst_rule_fail_pct, q.dq_rules_breaching,
         q.dq_worst_rule_id, q.dq_breaching_rule_ids,
         s.baseline_delivery_pct, s.baseline_valid_pct, s.baseline_p95_s
  FROM rated r
  LEFT JOIN batch b USING (event_date, site_id)
  LEFT JOIN rules q USING (event_date, site_id)
  LEFT JOIN base s USING (site_id)
),
flagged AS (
  SELECT *,
         coalesce(delivery_rate_pct < baseline_delivery_pct - 2.0, false) AS flag_delivery,
         coalesce(valid_rate_pct < baseline_valid_pct - 2.0, false) AS flag_valid,
         coalesce(p95_latency_seconds > 1.5 * baseline_p95_s, false) AS flag_latency,
         coalesce(batches_failed > 0 OR max_retry_count >= 2, false) AS flag_retry
  FROM joined
),
core AS (
  SELECT *, flag_delivery OR flag_valid OR flag_latency OR flag_retry AS any_flag FROM flagged
)
"""

SITE_DAY_CORE_SQL = CORE_SQL + "SELECT * FROM core"

FLAGGED_DAYS_SQL = CORE_SQL + "SELECT * FROM core WHERE any_flag"

BATCH_RELIABILITY_SQL = CORE_SQL + "SELECT * FROM batch"

RULE_DAY_SUMMARY_SQL = CORE_SQL + "SELECT * FROM rules"

SITE_BASELINES_SQL = CORE_SQL + "SELECT * FROM base"

RULE_FAILURE_RATES_SQL = """
SELECT event_date, site_id, rule_id, records_evaluated, records_failed,
       round_even(CAST(records_failed AS DOUBLE) / nullif(records_evaluated, 0) * 100 * 1000, 0) / 1000
         AS rule_fail_pct
FROM rule_results
"""

WEEKLY_CTE = """,
weeks AS (
  SELECT site_id, CAST(date_trunc('week', event_date) AS DATE) AS week_start,
         CAST(coalesce(sum(records_received), 0) AS BIGINT) AS records_received,
         CAST(coalesce(sum(records_delivered), 0) AS BIGINT) AS records_delivered,
         CAST(coalesce(sum(records_valid), 0) AS BIGINT) AS records_valid,
         max(p95_latency_seconds) AS worst_daily_p95_seconds,
         median(p95_latency_seconds) AS median_daily_p95_seconds,
         CAST(coalesce(sum(batches_failed), 0) AS BIGINT) AS batches_failed,
         CAST(coalesce(sum(batches_retried), 0) AS BIGINT) AS batches_retried,
         count(*) FILTER (WHERE any_flag) AS flagged_days
  FROM core GROUP BY ALL
),
chg AS (
  SELECT *, round_even((CAST(records_received AS DOUBLE)
             / nullif(lag(records_received) OVER (PARTITION BY site_id ORDER BY week_start), 0) - 1)
             * 100 * 10, 0) / 10 AS wow_received_pct
  FROM weeks
),
weekly AS (
  SELECT site_id, week_start, records_received, records_delivered, records_valid, wow_received_pct,
         coalesce(abs(wow_received_pct) > 15.0, false) AS flag_volume_swing,
         round_even(CAST(records_delivered AS DOUBLE) / nullif(records_received, 0) * 100 * 100, 0) / 100
           AS delivery_rate_pct,
         round_even(CAST(records_valid AS DOUBLE) / nullif(records_delivered, 0) * 100 * 100, 0) / 100
           AS valid_rate_pct,
         worst_daily_p95_seconds, median_daily_p95_seconds, batches_failed, batches_retried, flagged_days
  FROM chg
)
"""

WEEKLY_SCORECARD_SQL = CORE_SQL + WEEKLY_CTE + "SELECT * FROM weekly"

KPI_TRENDS_SQL = CORE_SQL + """
SELECT site_id, event_date, metric, value, in_incident FROM (
  SELECT site_id, event_date, 'delivery_rate_pct' AS metric, delivery_rate_pct AS value, any_flag AS in_incident FROM core
  UNION ALL
  SELECT site_id, event_date, 'valid_rate_pct', valid_rate_pct, any_flag FROM core
  UNION ALL
  SELECT site_id, event_date, 'p95_latency_seconds', CAST(p95_latency_seconds AS DOUBLE), any_flag FROM core
)
"""

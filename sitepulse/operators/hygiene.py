"""Batch-log hygiene and profiles: copies, quarantine, failures, lateness, durations.

Duplicate handling relies on the promise that rows sharing a transfer id
are identical copies, so removing duplicate rows keeps exactly one row per
id; the row-level ``distinct`` collapses copies map-side before it shuffles,
so even a very large group of copies costs one row per task.

Duration quantiles are exact without holding a group in one task: durations
are whole seconds, so each group is first reduced to a histogram
(value -> count) with a partial aggregate, and the quantile is read off the
cumulative counts.  The window runs over a group's distinct durations,
bounded by the value domain rather than by the number of batches, so the
large site costs no more than a small one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import LATE_ALLOWANCE_HOURS
from sitepulse.functions import day_start_ts, hours_between, utc_date, week_start
from sitepulse.operators.marts import named_columns
from sitepulse.schemas import EVENTS

EVENT_COLUMNS = [f.name for f in EVENTS.fields]


def dedup_batch_events(events: DataFrame) -> DataFrame:
    """One row per transfer id; nothing else is filtered.

    Rows sharing a transfer id are identical copies, so removing duplicate
    rows leaves one row per id.  A row-level ``distinct`` aggregates on the
    row itself with a map-side hash step, about twice as fast as keeping the
    first value of each column per id.
    """
    return events.select(*EVENT_COLUMNS).distinct()


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Transfers logged more than once, with their copy counts.

    Copies of a transfer are identical, so its site and day are part of the
    grouping key and the count runs as a plain hash aggregate.
    """
    return (
        events.groupBy("transfer_id", "site_id", utc_date("event_ts_utc").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("transfer_id", "copies", "site_id", "event_date")
    )


def quarantine_reason() -> Column:
    """First reason that makes a batch row untrustworthy, or null for a clean row."""
    c = F.col
    return (
        F.when(c("site_id").isNull(), F.lit("null_site"))
        .when(c("status").isNull() | ~c("status").isin("success", "failed"), F.lit("bad_status"))
        .when(c("retry_count").isNull() | (c("retry_count") < 0), F.lit("bad_retry"))
    )


def split_quarantine(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with reason); together they are the input."""
    judged = events.select(*EVENT_COLUMNS, quarantine_reason().alias("reason"))
    clean = judged.where(F.col("reason").isNull()).drop("reason")
    quarantined = judged.where(F.col("reason").isNotNull())
    return clean, quarantined


def has_failed() -> Column:
    """Whether a batch failed or timed out (status compared trimmed and lower-cased)."""
    return F.lower(F.trim("status")).isin("failed", "timeout")


def failed_batch_log(events: DataFrame) -> DataFrame:
    """Every failed or timed-out transfer."""
    return (
        events.where(has_failed())
        .distinct()
        .select(
            "transfer_id",
            utc_date("event_ts_utc").alias("event_date"),
            "event_ts_utc",
            "site_id",
            "status",
            "retry_count",
            "duration_seconds",
            "error_message",
        )
    )


def is_late(allowance_hours: int = LATE_ALLOWANCE_HOURS) -> Column:
    """A row reached the log more than the allowance after the end of its UTC event day."""
    deadline_micros = F.unix_micros(day_start_ts(utc_date("event_ts_utc"), 1)) + F.lit(allowance_hours * 3_600_000_000)
    return F.unix_micros("loaded_at") > deadline_micros


def late_arrival_report(events: DataFrame, allowance_hours: int = LATE_ALLOWANCE_HOURS) -> DataFrame:
    """Per UTC event day: rows, rows later than the allowance, worst delay, sites with late rows."""
    late = is_late(allowance_hours)
    return (
        events.select(
            utc_date("event_ts_utc").alias("event_date"),
            "site_id",
            late.alias("_late"),
            hours_between("loaded_at", "event_ts_utc").alias("_delay"),
        )
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("_late").alias("late_rows"),
            F.max("_delay").alias("max_delay_hours"),
            F.count_distinct(F.when(F.col("_late"), F.col("site_id"))).alias("late_sites"),
        )
    )


def approx_distinct_transfers(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per site-day: exact row count and a HyperLogLog estimate of distinct transfer ids.

    Site-days are many and most hold few transfers, so the sketch starts as a short
    list of hashes and takes registers only where a site-day has many.  At a relative
    standard deviation of 2 % these are 4,096, which puts 5 % at 2.5 standard
    deviations or more.  Sketches merge map-side, so a hot site-day costs one per
    task.  The estimate is capped by the row count.
    """
    registers = math.ceil(2 * math.log2(1.04 / rsd))
    sketch = F.hll_sketch_agg("transfer_id", min(max(registers, 4), 21))
    return (
        events.where(F.col("site_id").isNotNull())
        .groupBy(utc_date("event_ts_utc").alias("event_date"), "site_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.hll_sketch_estimate(sketch).alias("_estimate"))
        .select("event_date", "site_id", "rows", F.least("_estimate", "rows").alias("distinct_transfers"))
    )


def approx_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of batch duration per site and for the whole fleet.

    ``percentile_approx`` keeps a mergeable quantile summary per group; one
    ``rollup`` yields the per-site rows and the fleet row (site_id null,
    rows without a site included).  Rank error is about 1/accuracy.
    """
    quantiles = F.percentile_approx("duration_seconds", [0.5, 0.95, 0.99], accuracy)
    rolled = (
        events.where(F.col("duration_seconds").isNotNull())
        .rollup("site_id")
        .agg(F.grouping_id().alias("_level"), F.count(F.lit(1)).alias("batches"), quantiles.alias("_q"))
    )
    keep = (F.col("_level") == 1) | F.col("site_id").isNotNull()
    return rolled.where(keep).select(
        F.when(F.col("_level") == 0, F.col("site_id")).alias("site_id"),
        "batches",
        F.col("_q")[0].cast("long").alias("p50_s"),
        F.col("_q")[1].cast("long").alias("p95_s"),
        F.col("_q")[2].cast("long").alias("p99_s"),
    )


def exact_quantile(
    rows: DataFrame, group: list[str], value: str, q_percent: int, weight: str | None = None
) -> DataFrame:
    """Per group: count, the smallest value v with at least q_percent % of values <= v, and max.

    Integer arithmetic on cumulative counts (``100 * cum >= q * total``)
    keeps the threshold exact.  ``weight`` names a column that says how many
    times a row counts.
    """
    hist = rows.groupBy(*group, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_n"))
    upto = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    cum = hist.select(
        *group, value, "_n", F.sum("_n").over(upto).alias("_cum"), F.sum("_n").over(whole).alias("_total")
    )
    reached = F.col("_cum") * 100 >= F.col("_total") * q_percent
    return cum.groupBy(*group).agg(
        F.sum("_n").alias("batches"),
        F.min(F.when(reached, F.col(value))).alias("_quantile"),
        F.max(value).alias("_max"),
    )


def _durations(events: DataFrame) -> DataFrame:
    return events.where(F.col("duration_seconds").isNotNull()).select(
        "site_id", week_start(utc_date("event_ts_utc")).alias("week_start"), "duration_seconds"
    )


def weekly_duration_p95(events: DataFrame) -> DataFrame:
    """True weekly 95th percentile of batch duration per site, from batch-level rows."""
    rows = _durations(events).where(F.col("site_id").isNotNull())
    q = exact_quantile(rows, ["site_id", "week_start"], "duration_seconds", 95)
    return q.select(
        "site_id", "week_start", "batches", F.col("_quantile").alias("p95_duration_s"), F.col("_max").alias("max_duration_s")
    )


def fleet_weekly_duration_p95(events: DataFrame) -> DataFrame:
    """True weekly 95th percentile of batch duration over the whole fleet, with site counts."""
    rows = _durations(events)
    q = exact_quantile(rows, ["week_start"], "duration_seconds", 95)
    sites = rows.groupBy("week_start").agg(F.count_distinct("site_id").alias("sites"))
    return q.join(sites, "week_start").select(
        "week_start", "batches", F.col("_quantile").alias("p95_duration_s"), "sites"
    )


# Reference SQL (DuckDB dialect) over the sources registered as views under
# their table names; tests compare the operators above with it.
_UTC_DATE = "CAST(timezone('UTC', event_ts_utc) AS DATE)"

DEDUP_BATCH_EVENTS_SQL = "SELECT DISTINCT * FROM batch_events"

DUPLICATE_EVENT_REPORT_SQL = f"""
SELECT transfer_id, count(*) AS copies, any_value(site_id) AS site_id, any_value({_UTC_DATE}) AS event_date
FROM batch_events GROUP BY transfer_id HAVING count(*) > 1
"""

FAILED_BATCH_LOG_SQL = f"""
SELECT DISTINCT transfer_id, {_UTC_DATE}, event_ts_utc, site_id, status, retry_count, duration_seconds,
       error_message
FROM batch_events WHERE lower(trim(status)) IN ('failed', 'timeout')
"""

LATE_ARRIVAL_REPORT_SQL = f"""
SELECT {_UTC_DATE} AS event_date, count(*),
       count(*) FILTER (WHERE loaded_at > CAST({_UTC_DATE} + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 48 HOUR),
       max((epoch_us(loaded_at) - epoch_us(event_ts_utc)) / 3600000000.0),
       count(DISTINCT site_id) FILTER (
         WHERE loaded_at > CAST({_UTC_DATE} + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' + INTERVAL 48 HOUR)
FROM batch_events GROUP BY 1
"""

WEEKLY_DURATION_P95_SQL = f"""
SELECT site_id, CAST(date_trunc('week', {_UTC_DATE}) AS DATE) AS week_start, count(*),
       quantile_disc(duration_seconds, 0.95), max(duration_seconds)
FROM batch_events WHERE site_id IS NOT NULL AND duration_seconds IS NOT NULL GROUP BY ALL
"""

FLEET_WEEKLY_DURATION_P95_SQL = f"""
SELECT CAST(date_trunc('week', {_UTC_DATE}) AS DATE) AS week_start, count(*),
       quantile_disc(duration_seconds, 0.95), count(DISTINCT site_id)
FROM batch_events WHERE duration_seconds IS NOT NULL GROUP BY ALL
"""

INGEST_EVENTS_QUARANTINE_SQL = """
SELECT *, CASE WHEN site_id IS NULL THEN 'null_site'
               WHEN status IS NULL OR status NOT IN ('success', 'failed') THEN 'bad_status'
               ELSE 'bad_retry' END AS reason
FROM batch_events
WHERE site_id IS NULL OR status IS NULL OR status NOT IN ('success', 'failed')
   OR retry_count IS NULL OR retry_count < 0
"""


# Result column names of the SQL above, as the queries name them.
FAILED_BATCH_LOG_SQL = named_columns(FAILED_BATCH_LOG_SQL, ['transfer_id', 'event_date', 'event_ts_utc', 'site_id', 'status', 'retry_count', 'duration_seconds', 'error_message'])
LATE_ARRIVAL_REPORT_SQL = named_columns(LATE_ARRIVAL_REPORT_SQL, ['event_date', 'rows', 'late_rows', 'max_delay_hours', 'late_sites'])
WEEKLY_DURATION_P95_SQL = named_columns(WEEKLY_DURATION_P95_SQL, ['site_id', 'week_start', 'batches', 'p95_duration_s', 'max_duration_s'])
FLEET_WEEKLY_DURATION_P95_SQL = named_columns(FLEET_WEEKLY_DURATION_P95_SQL, ['week_start', 'batches', 'p95_duration_s', 'sites'])

"""Incremental maintenance: restated daily rows, late batch rows, restatement impact.

Tables that are maintained in place are partitioned by ``event_date`` and
written with dynamic partition overwrite, so a run replaces exactly the
date partitions it touched and a rerun with the same input writes the same
files again (idempotent).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.config import PREVIOUS_LOAD_MARK
from sitepulse.functions import pct, rnd
from sitepulse.operators.marts import KEY, batch_reliability, named_columns, site_day_core
from sitepulse.schemas import DAILY_COLUMNS

UPSERT_COLUMNS = [*DAILY_COLUMNS, "version_ts", "restated"]


def daily_versions(daily: DataFrame, restatements: DataFrame) -> DataFrame:
    """Extracted and restated daily rows as versions of their site-days."""
    current = daily.select(*DAILY_COLUMNS, F.col("extracted_at").alias("version_ts"), F.lit(False).alias("restated"))
    restated = restatements.select(
        *DAILY_COLUMNS, F.col("restated_at").alias("version_ts"), F.lit(True).alias("restated")
    )
    return current.unionByName(restated)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per (event_date, site_id): the version with the latest version_ts.

    ``max_by`` over a struct of the row merges map-side, so the shuffle
    carries at most one candidate per key and task.
    """
    payload = F.struct(*[c for c in versions.columns if c not in KEY])
    return (
        versions.groupBy(*KEY)
        .agg(F.max_by(payload, F.col("version_ts")).alias("_v"))
        .select(*KEY, "_v.*")
        .select(*UPSERT_COLUMNS)
    )


def incremental_daily_upsert(daily: DataFrame, restatements: DataFrame) -> DataFrame:
    """The daily table after applying restatements: latest version per key, new keys inserted."""
    return latest_versions(daily_versions(daily, restatements))


def newer_versions(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """The latest version of every key that ``stored`` lacks or holds in an older version."""
    held = stored.select(*KEY, F.col("version_ts").alias("_held"))
    found = latest_versions(versions).join(held, KEY, "left")
    return found.where(F.col("_held").isNull() | (F.col("version_ts") > F.col("_held"))).drop("_held")


def merge_versions(spark: SparkSession, table: str, versions: DataFrame, staging: str) -> DataFrame:
    """Merge versions of daily rows into a stored daily table partitioned by event_date.

    Only the date partitions with a new key or a newer version are rewritten.  The changes and
    the new content of those partitions are first written under ``staging`` (a folder this call
    owns), which cuts the lineage to the table being replaced.  Returns the changed rows.
    """
    stored = spark.read.parquet(table).select(*UPSERT_COLUMNS)
    newer_versions(stored, versions).write.parquet(f"{staging}/changes")
    changes = spark.read.parquet(f"{staging}/changes")
    touched = changes.select("event_date").distinct()
    current = stored.join(F.broadcast(touched), "event_date", "left_semi")
    latest_versions(current.unionByName(changes)).write.parquet(f"{staging}/dates")
    # One task per date, or a few for a date with many sites, so files do not multiply.
    (
        spark.read.parquet(f"{staging}/dates")
        .select(*UPSERT_COLUMNS)
        .repartition("event_date", F.pmod(F.xxhash64("site_id"), F.lit(4)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(table)
    )
    return changes


def merge_restatements(spark: SparkSession, table: str, restatements: DataFrame, staging: str) -> list[str]:
    """Merge restated rows into a stored daily table; returns the changed dates as ISO strings."""
    versions = restatements.select(*DAILY_COLUMNS, F.col("restated_at").alias("version_ts"), F.lit(True).alias("restated"))
    changes = merge_versions(spark, table, versions, staging)
    return [r.event_date.isoformat() for r in changes.select("event_date").distinct().collect()]


def restatement_impact(
    daily: DataFrame, restatements: DataFrame, events: DataFrame, rules: DataFrame
) -> DataFrame:
    """Which restated site-days change their any_flag, with delivery rates before and after.

    The after-core recomputes the baselines on the upserted daily table.
    """
    c = F.col
    upserted = incremental_daily_upsert(daily, restatements)
    restated_keys = upserted.where(c("restated")).select(*KEY)
    before_core = site_day_core(daily, events, rules)
    after_core = site_day_core(upserted, events, rules)
    before_flags = before_core.groupBy(*KEY).agg(F.bool_or("any_flag").alias("any_flag_before"))
    before_delivery = daily.groupBy(*KEY).agg(
        F.max_by(rnd(pct("records_delivered", "records_received"), 2), c("extracted_at")).alias("delivery_before")
    )
    after = after_core.select(
        *KEY, c("any_flag").alias("any_flag_after"), c("delivery_rate_pct").alias("delivery_after")
    )
    return (
        restated_keys.join(before_flags, KEY, "left")
        .join(before_delivery, KEY, "left")
        .join(after, KEY, "left")
        .select(
            *KEY,
            "any_flag_before",
            "any_flag_after",
            "delivery_before",
            "delivery_after",
            (F.coalesce("any_flag_before", F.lit(False)) != c("any_flag_after")).alias("changed"),
        )
    )


def late_event_partition_reload(
    events: DataFrame, prev_as_of: dt.datetime = PREVIOUS_LOAD_MARK, as_of: dt.datetime | None = None
) -> DataFrame:
    """Batch-mart rows of the UTC days that received rows after the previous load mark.

    Touched days are the event days of rows with a site loaded in
    (prev_as_of, as_of]; each is recomputed over all its rows loaded by
    as_of.  ``as_of`` defaults to the latest load time in the log.
    """
    c = F.col
    if as_of is None:
        mark = events.agg(F.max("loaded_at").alias("_as_of"))
    else:
        mark = events.sparkSession.range(1).select(F.lit(as_of).cast("timestamp").alias("_as_of"))
    loaded = events.crossJoin(F.broadcast(mark)).where(c("loaded_at") <= c("_as_of")).drop("_as_of")
    mart = batch_reliability(loaded)
    new_rows = loaded.where(c("site_id").isNotNull() & (c("loaded_at") > F.lit(prev_as_of).cast("timestamp")))
    touched = batch_reliability(new_rows).select("event_date").distinct()
    return mart.join(F.broadcast(touched), "event_date", "left_semi")


def reload_partitions(mart_rows: DataFrame, table: str) -> None:
    """Overwrite only the event_date partitions present in ``mart_rows`` in the stored mart."""
    (
        mart_rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(table)
    )


# Reference SQL (DuckDB dialect).  Ties in the latest version time may keep
# any row, so the comparison covers the key, version time and origin.
INCREMENTAL_DAILY_UPSERT_KEYS_SQL = """
WITH v AS (
  SELECT event_date, site_id, extracted_at AS t, false AS restated FROM transfer_daily
  UNION ALL SELECT event_date, site_id, restated_at, true FROM daily_restatements
)
SELECT event_date, site_id, max(t) AS version_ts FROM v GROUP BY ALL
"""

LATE_EVENT_PARTITION_RELOAD_SQL = """
WITH mark AS (SELECT max(loaded_at) AS a FROM batch_events),
ev AS (SELECT *, CAST(timezone('UTC', event_ts_utc) AS DATE) AS d FROM batch_events
       WHERE loaded_at <= (SELECT a FROM mark)),
touched AS (
  SELECT DISTINCT d FROM ev WHERE site_id IS NOT NULL AND loaded_at > TIMESTAMPTZ '2026-07-06 00:00:00+00'
)
SELECT d AS event_date, site_id, count(*), count(*) FILTER (WHERE status = 'failed'),
       count(*) FILTER (WHERE retry_count > 0), max(retry_count), max(duration_seconds)
FROM ev WHERE site_id IS NOT NULL AND d IN (SELECT d FROM touched) GROUP BY ALL
"""


# Result column names of the SQL above, as the queries name them.
LATE_EVENT_PARTITION_RELOAD_SQL = named_columns(LATE_EVENT_PARTITION_RELOAD_SQL, ['event_date', 'site_id', 'batches_total', 'batches_failed', 'batches_retried', 'max_retry_count', 'max_batch_duration_s'])

"""Jobs that publish tables: the nightly rebuild, CSV marts, quality report, quarantine.

Each job writes into a folder it is given, or into a fixed folder per job
under the session's shared folder (``spark.checkpoint.dir``), replacing the
previous run's output.  The core is written once and read back, which cuts
its lineage: the marts built from it read the stored copy, so losing an
executor never recomputes the whole core.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse import schemas
from sitepulse.config import PREVIOUS_LOAD_MARK
from sitepulse.operators import checks, hygiene, incremental, marts
from sitepulse.session import shared_folder
from sitepulse.sources import load_catalog, read_csv, read_source

MART_NAMES = ["batch_reliability", "rule_failure_rates", "site_day_core", "weekly_scorecard", "flagged_days"]


class QualityFailure(RuntimeError):
    """At least one data-quality check failed."""


def _folder(spark: SparkSession, job: str, out: str | None, path: str | None = None) -> str:
    """The job's output folder: ``out``, or one per job (and source folder) under the shared folder."""
    if out:
        return out.rstrip("/")
    folder = f"{shared_folder(spark)}/{job}"
    if path is not None:
        folder += "/" + hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:16]
    return folder


def build_marts(spark: SparkSession, path: str, out: str) -> dict[str, DataFrame]:
    """Check the four sources and build the five marts; the core is stored under ``out`` and reused from there."""
    s = load_catalog(spark, path)
    s.changes  # a missing or malformed change log stops the run, though no mart reads it
    core_path = f"{out}/site_day_core"
    marts.site_day_core(s.daily, s.events, s.rules).write.mode("overwrite").parquet(core_path)
    core = spark.read.parquet(core_path)
    return {
        "batch_reliability": marts.batch_reliability(s.events),
        "rule_failure_rates": marts.rule_failure_rates(s.rules),
        "site_day_core": core,
        "weekly_scorecard": marts.weekly_scorecard(core),
        "flagged_days": marts.flagged_days(core),
    }


def nightly_rebuild(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Read the sources, build and write the five marts, and count what was written.

    Returns one row per table (table_name, row_count), counted from the
    tables as read back.  A rerun on the same input writes the same tables.
    """
    folder = _folder(spark, "nightly_rebuild", out, path)
    built = build_marts(spark, path, folder)
    for name, df in built.items():
        if name != "site_day_core":
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
    counts = [
        spark.read.parquet(f"{folder}/{name}")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in MART_NAMES
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def _comparable(df: DataFrame) -> DataFrame:
    """Treat an empty rule list and a missing one alike, as CSV cannot tell them apart."""
    if "dq_breaching_rule_ids" in df.columns:
        return df.withColumn("dq_breaching_rule_ids", F.coalesce("dq_breaching_rule_ids", F.lit("")))
    return df


def publish_csv_marts(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write the five marts as header CSV folders, read them back with declared schemas, compare.

    values_equal is true when the rows read back equal the rows written as
    multisets (``exceptAll`` both ways is empty).
    """
    folder = _folder(spark, "publish_csv_marts", out, path)
    built = build_marts(spark, path, f"{folder}/_work")
    results = []
    for name in MART_NAMES:
        df = built[name].select(*[f.name for f in schemas.MARTS[name].fields])
        target = f"{folder}/{name}"
        (
            df.write.mode("overwrite")
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(target)
        )
        back = read_csv(spark, target, schemas.MARTS[name])
        written, read = _comparable(df), _comparable(back)
        diff = written.exceptAll(read).unionByName(read.exceptAll(written))
        row = (
            df.agg(F.count(F.lit(1)).alias("rows_written"))
            .crossJoin(back.agg(F.count(F.lit(1)).alias("rows_read")))
            .crossJoin(diff.agg((F.count(F.lit(1)) == 0).alias("values_equal")))
            .select(F.lit(name).alias("table_name"), "rows_written", "rows_read", "values_equal")
        )
        results.append(row)
    out_df = results[0]
    for r in results[1:]:
        out_df = out_df.unionByName(r)
    return out_df


def quality_report(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Run all sixteen checks, write the report as a table and return it as read back.

    The core is stored once (lineage cut) and the model and weekly checks
    read the stored copy.
    """
    folder = _folder(spark, "quality_report", out, path)
    s = load_catalog(spark, path)
    built = build_marts(spark, path, f"{folder}/_work")
    report = checks.quality_report(s.daily, s.events, s.rules, built["site_day_core"], built["weekly_scorecard"])
    report.coalesce(1).write.mode("overwrite").parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def read_published(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """A published mart read back with its declared schema, or None when it was never written."""
    from sitepulse.sources import conform

    try:
        df = spark.read.parquet(f"{folder}/{name}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise
    return conform(df, schemas.MARTS[name], name)


def quality_report_on_published(spark: SparkSession, path: str, marts_folder: str) -> DataFrame:
    """The sixteen checks with the model and weekly checks run on the published marts.

    Source checks read the extracts under ``path``; the core and weekly
    checks read ``site_day_core`` and ``weekly_scorecard`` from
    ``marts_folder`` and are SKIP when those tables are absent.
    """
    s = load_catalog(spark, path)
    core = read_published(spark, marts_folder, "site_day_core")
    weekly = read_published(spark, marts_folder, "weekly_scorecard")
    return checks.quality_report(s.daily, s.events, s.rules, core, weekly)


def enforce_quality(report: DataFrame) -> None:
    """Raise QualityFailure listing the failed checks, if any."""
    failed = report.where(F.col("status") == "FAIL").select("check_id").orderBy("check_id").collect()
    if failed:
        raise QualityFailure("failed checks: " + ", ".join(r.check_id for r in failed))


def ingest_events_quarantine(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Split the batch log into clean and quarantined tables; return the quarantined rows."""
    folder = _folder(spark, "ingest_events_quarantine", out, path)
    clean, quarantined = hygiene.split_quarantine(read_source(spark, path, "batch_events"))
    clean.write.mode("overwrite").parquet(f"{folder}/clean")
    quarantined.write.mode("overwrite").parquet(f"{folder}/quarantined")
    return spark.read.parquet(f"{folder}/quarantined")


def _exists(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.parquet(folder).schema
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise
    return True


# Sites are grouped into this many buckets for the stored core, so a restatement
# rewrites the core of its bucket only.
SITE_BUCKETS = 256


def site_bucket():
    """Bucket of a site id for the stored core."""
    return F.pmod(F.xxhash64("site_id"), F.lit(SITE_BUCKETS))


def maintain_daily_table(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Keep a persistent daily table current with the extract and the restatements of ``path``.

    Every run merges new site-days and newer versions into the date partitions they touch,
    latest version winning; a rerun with the same input changes nothing.  The core, the weekly
    scorecard and the flagged days are stored beside it in site buckets, and those of the
    changed sites are refreshed (a baseline spans all of a site's days); the first run builds
    them for every site, and so does a run after one that stopped half way.  Late batches alone
    refresh nothing here; see ``nightly_loads`` for that.  Returns the maintained table.
    """
    folder = _folder(spark, "incremental_daily_upsert", out, path)
    table, runs = f"{folder}/daily", f"{folder}/runs"

    def note(ended: bool) -> None:
        row = spark.createDataFrame([(time.time_ns(), ended)], "at long, ended boolean")
        row.coalesce(1).write.mode("append").parquet(runs)

    stopped = _exists(spark, runs) and not spark.read.parquet(runs).orderBy(F.desc("at")).first().ended
    note(ended=False)
    versions = incremental.daily_versions(
        read_source(spark, path, "transfer_daily"), read_source(spark, path, "daily_restatements")
    )
    if not _exists(spark, table):
        changes = incremental.latest_versions(versions)
        changes.write.mode("overwrite").partitionBy("event_date").parquet(table)
        changes = spark.read.parquet(table)
    else:
        changes = incremental.merge_versions(spark, table, versions, f"{folder}/staging/{uuid.uuid4().hex}")
    outdated = spark.read.parquet(table) if stopped else changes
    touched = outdated.select(site_bucket().alias("site_bucket")).distinct()

    def in_touched(df: DataFrame) -> DataFrame:
        return df.withColumn("site_bucket", site_bucket()).join(F.broadcast(touched), "site_bucket", "left_semi").drop("site_bucket")

    def store(df: DataFrame, name: str) -> None:
        (
            df.withColumn("site_bucket", site_bucket())
            .repartition("site_bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("site_bucket")
            .parquet(f"{folder}/{name}")
        )

    stored = spark.read.parquet(table)
    events, rules = read_source(spark, path, "batch_events"), read_source(spark, path, "rule_results")
    store(marts.site_day_core(in_touched(stored), in_touched(events), in_touched(rules)), "site_day_core")
    core = in_touched(spark.read.parquet(f"{folder}/site_day_core").drop("site_bucket"))
    store(marts.weekly_scorecard(core), "weekly_scorecard")
    store(marts.flagged_days(core), "flagged_days")
    note(ended=True)
    return spark.read.parquet(table).select(*incremental.UPSERT_COLUMNS)


def reload_late_partitions(
    spark: SparkSession,
    path: str,
    out: str | None = None,
    prev_as_of: dt.datetime = PREVIOUS_LOAD_MARK,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Keep a stored batch mart current: recompute only the days that received late rows.

    On first use the mart is built from the rows loaded by ``prev_as_of``, the mark of
    the previous load.  Each run recomputes the UTC days that received rows after that
    mark and up to ``as_of``, overwrites only those date partitions, and returns their rows.
    """
    folder = _folder(spark, "late_event_partition_reload", out, path)
    table = f"{folder}/batch_reliability"
    events = read_source(spark, path, "batch_events")
    if not _exists(spark, table):
        previous = events.where(F.col("loaded_at") <= F.lit(prev_as_of))
        marts.batch_reliability(previous).write.mode("overwrite").partitionBy("event_date").parquet(table)
    rows = incremental.late_event_partition_reload(events, prev_as_of, as_of)
    staged = f"{folder}/staging/{uuid.uuid4().hex}"
    rows.write.mode("overwrite").parquet(staged)
    reloaded = spark.read.parquet(staged)
    incremental.reload_partitions(reloaded, table)
    touched = reloaded.select("event_date").distinct()
    return (
        spark.read.parquet(table)
        .join(F.broadcast(touched), "event_date", "left_semi")
        .select(*[f.name for f in schemas.BATCH_MART.fields])
    )

"""Structured Streaming jobs over extracts that land as Parquet files.

Every job reads a landing folder as a file stream with a declared schema, keeps its
progress in a checkpoint folder, and writes each micro-batch into partitions that carry
its number, so a micro-batch that is run again after a failure rewrites the same files.
Each ``run_*`` function processes what has landed, then stops, and returns the current
result table; running it again resumes from the checkpoint.

What was seen before is kept in tables beside the results, not in stream state with a
time limit, so a row counts however late or out of order it lands.  A micro-batch looks
up only the days that it holds itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse import schemas
from sitepulse.config import LATE_ALLOWANCE_HOURS, REFERENCE_PERIOD
from sitepulse.functions import pct, rnd, utc_date
from sitepulse.operators.analyses import fixed_period_baselines
from sitepulse.operators.hygiene import EVENT_COLUMNS, is_late
from sitepulse.operators.marts import KEY, rule_fail_pct

FILES_PER_TRIGGER = 4
SESSION_BUCKETS = 64


def read_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A Parquet landing folder as a stream, with a declared schema."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_batch(df: DataFrame, batch_id: int, path: str, *parts: str) -> None:
    """Replace what micro-batch ``batch_id`` wrote to ``path`` in the partitions it fills."""
    numbered = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    _replace_partitions(numbered, path, "batch_id", *parts)


def _replace_partitions(df: DataFrame, path: str, *parts: str) -> None:
    """Replace the partitions that ``df`` fills; a day or bucket goes into few files, as every later read lists them all."""
    dealt = df.hint("rebalance", *(p for p in parts if p != "batch_id"))
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def _unseen(batch: DataFrame, batch_id: int, seen: str, keys: list[str], day: str) -> DataFrame:
    """Rows of a micro-batch whose keys no other micro-batch has in the table ``seen``.

    Only the days between the first and the last of the batch are read.  What an earlier
    attempt at the same batch left there does not count.  The table is far larger in memory than
    its files suggest, so it is joined by a merge and never sent whole to every executor.
    """
    span = batch.agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    schema = ", ".join(f"{name} {kind}" for name, kind in batch.select(*dict.fromkeys([*keys, day])).dtypes) + ", batch_id long"
    known = _read_or_empty(batch.sparkSession, seen, schema).where(F.col("batch_id") != batch_id)
    if span["first"] is not None:
        known = known.where(F.col(day).between(F.lit(span["first"]), F.lit(span["last"])))
    return batch.join(known.select(*keys).hint("merge"), keys, "left_anti")


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception as exc:  # a stream that produced no rows leaves no files
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# --- Batch log: de-duplication ----------------------------------------------------------


def new_transfers(batch: DataFrame, batch_id: int, seen: str) -> DataFrame:
    """Rows of a micro-batch of the batch log that bring a transfer for the first time, with load_date.

    Copies of a transfer are identical, load time included, so one of them is kept and only
    stored transfers of the same load days can hold earlier ones.
    """
    rows = batch.withColumn("load_date", utc_date("loaded_at"))
    return _unseen(rows, batch_id, seen, ["transfer_id"], "load_date").distinct()


def run_event_dedup(spark: SparkSession, landing: str, out: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the batch log into ``out``/events with each transfer id written once."""
    events = f"{out}/events"

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(new_transfers(batch, batch_id, events), batch_id, events, "load_date")

    stream = read_stream(spark, landing, schemas.EVENTS, files_per_trigger)
    _run(stream.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return _read_or_empty(spark, events, _ddl(schemas.EVENTS)).select(*EVENT_COLUMNS)


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


# --- Batch log: streaming batch mart ---------------------------------------------------


def _partial_batch_mart(rows: DataFrame) -> DataFrame:
    return rows.groupBy(utc_date("event_ts_utc").alias("event_date"), "site_id").agg(
        F.count(F.lit(1)).alias("batches_total"),
        F.count_if(F.col("status") == "failed").alias("batches_failed"),
        F.count_if(F.col("retry_count") > 0).alias("batches_retried"),
        F.max("retry_count").alias("max_retry_count"),
        F.max("duration_seconds").alias("max_batch_duration_s"),
    )


def merged_batch_mart(partials: DataFrame) -> DataFrame:
    """Merge per-batch partial batch marts into one row per site-day."""
    return partials.groupBy(*KEY).agg(
        F.sum("batches_total").alias("batches_total"),
        F.sum("batches_failed").alias("batches_failed"),
        F.sum("batches_retried").alias("batches_retried"),
        F.max("max_retry_count").alias("max_retry_count"),
        F.max("max_batch_duration_s").alias("max_batch_duration_s"),
    )


def _refresh(spark: SparkSession, partials: str, batch_id: int, merge, table: str) -> None:
    """Write the merged rows of the dates that a micro-batch touched to ``table``, partitioned by event_date.

    Partial results lie by micro-batch and date.  Only files of the touched dates are read, of which
    there are no more than days in the calendar.
    """
    stored = _read_or_empty(spark, partials, "event_date date, batch_id long")
    touched = [r.event_date for r in stored.where(F.col("batch_id") == batch_id).select("event_date").distinct().collect()]
    if touched:
        _replace_partitions(merge(stored.where(F.col("event_date").isin(touched))), table, "event_date")


def run_batch_mart(
    spark: SparkSession,
    landing: str,
    out: str,
    allowance_hours: int = LATE_ALLOWANCE_HOURS,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Maintain the table ``out``/mart, the batch mart of the streamed batch log.

    Rows later than the allowance go to ``out``/late; the others, with each transfer id counted
    once, are reduced per micro-batch and merged into the dates they touch.
    """
    late, seen, partials, mart = (f"{out}/{name}" for name in ("late", "seen", "partials", "mart"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = new_transfers(batch, batch_id, seen).withColumn("_late", is_late(allowance_hours)).persist()
        _write_batch(rows.where("_late").drop("_late", "load_date"), batch_id, late)
        kept = rows.where(~F.col("_late") & F.col("site_id").isNotNull())
        _write_batch(_partial_batch_mart(kept), batch_id, partials, "event_date")
        _refresh(spark, partials, batch_id, merged_batch_mart, mart)
        _write_batch(rows.select("transfer_id", "load_date"), batch_id, seen, "load_date")
        rows.unpersist()

    stream = read_stream(spark, landing, schemas.EVENTS, files_per_trigger)
    _run(stream.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    columns = [f.name for f in schemas.BATCH_MART.fields]
    return _read_or_empty(spark, mart, _ddl(schemas.BATCH_MART)).select(*columns)


# --- Rule results: streaming rule summary ------------------------------------------------


def _partial_rule_summary(rows: DataFrame, breach_pct: float = 1.0) -> DataFrame:
    rate = rule_fail_pct()
    return (
        rows.select(*KEY, "rule_id", rate.alias("_rate"))
        .groupBy(*KEY)
        .agg(
            F.max("_rate").alias("worst_rate"),
            F.count_if(F.col("_rate") > breach_pct).alias("breaching"),
            F.min(F.when(F.col("_rate").isNotNull(), F.struct((-F.col("_rate")).alias("r"), F.col("rule_id").alias("id"))))
            .alias("worst"),
            F.collect_set(F.when(F.col("_rate") > breach_pct, F.col("rule_id"))).alias("breaching_ids"),
        )
    )


def merged_rule_summary(partials: DataFrame) -> DataFrame:
    """Merge per-batch partial rule summaries into the per site-day summary."""
    return partials.groupBy(*KEY).agg(
        F.max("worst_rate").alias("dq_worst_rule_fail_pct"),
        F.sum("breaching").alias("dq_rules_breaching"),
        F.min("worst").getField("id").alias("dq_worst_rule_id"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_list("breaching_ids")))), ",").alias(
            "dq_breaching_rule_ids"
        ),
    )


def run_rule_rates(spark: SparkSession, landing: str, out: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Maintain the table ``out``/summary, the per site-day rule summary of streamed rule results."""
    partials, summary = f"{out}/partials", f"{out}/summary"

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(_partial_rule_summary(batch), batch_id, partials, "event_date")
        _refresh(spark, partials, batch_id, merged_rule_summary, summary)

    stream = read_stream(spark, landing, schemas.RULES, files_per_trigger)
    _run(stream.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    columns = {
        "event_date": "date",
        "site_id": "string",
        "dq_worst_rule_fail_pct": "double",
        "dq_rules_breaching": "long",
        "dq_worst_rule_id": "string",
        "dq_breaching_rule_ids": "string",
    }
    return _read_or_empty(spark, summary, ", ".join(map(" ".join, columns.items()))).select(*columns)


# --- Daily rows: alerts against frozen baselines --------------------------------------------


def judge_against_baselines(rows: DataFrame, baselines: DataFrame, thresholds=None) -> DataFrame:
    """Funnel flags of daily rows against per-site baselines; rows with no flag are dropped."""
    from sitepulse.config import DEFAULT

    t = thresholds or DEFAULT
    c = F.col
    rated = rows.select(
        *KEY,
        rnd(pct("records_delivered", "records_received"), 2).alias("delivery_rate_pct"),
        rnd(pct("records_valid", "records_delivered"), 2).alias("valid_rate_pct"),
        "p95_latency_seconds",
    )
    joined = rated.join(baselines, "site_id", "left")
    fd = F.coalesce(c("delivery_rate_pct") < c("baseline_delivery_pct") - t.delivery_drop_pp, F.lit(False))
    fv = F.coalesce(c("valid_rate_pct") < c("baseline_valid_pct") - t.valid_drop_pp, F.lit(False))
    fl = F.coalesce(c("p95_latency_seconds") > t.p95_ratio * c("baseline_p95_s"), F.lit(False))
    return joined.select(
        *KEY,
        "delivery_rate_pct",
        "valid_rate_pct",
        "p95_latency_seconds",
        fd.alias("flag_delivery"),
        fv.alias("flag_valid"),
        fl.alias("flag_latency"),
    ).where(c("flag_delivery") | c("flag_valid") | c("flag_latency"))


ALERT_COLUMNS = [
    "event_date",
    "site_id",
    "delivery_rate_pct",
    "valid_rate_pct",
    "p95_latency_seconds",
    "flag_delivery",
    "flag_valid",
    "flag_latency",
]


ALERT_SCHEMA = (
    "event_date date, site_id string, delivery_rate_pct double, valid_rate_pct double, "
    "p95_latency_seconds long, flag_delivery boolean, flag_valid boolean, flag_latency boolean"
)


def run_flag_alerts(
    spark: SparkSession,
    landing: str,
    daily_for_baselines: DataFrame,
    out: str,
    period: tuple[dt.date, dt.date] = REFERENCE_PERIOD,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> DataFrame:
    """Alert on daily rows as they land, judged against baselines frozen over ``period``.

    The baselines are written to ``out``/baselines by the first run and kept by later ones.
    Each site-day is judged once, by the row extracted first among those that land together.
    """
    frozen, judged, alerts = f"{out}/baselines", f"{out}/judged", f"{out}/alerts"
    columns = ["site_id", "baseline_delivery_pct", "baseline_valid_pct", "baseline_p95_s"]
    try:
        spark.read.parquet(frozen)
    except AnalysisException:
        fixed_period_baselines(daily_for_baselines, *period).select(*columns).write.mode("overwrite").parquet(frozen)
    baselines = spark.read.parquet(frozen)

    def write(batch: DataFrame, batch_id: int) -> None:
        rest = [c for c in batch.columns if c not in KEY]
        unseen = _unseen(batch, batch_id, judged, KEY, "event_date")
        rows = unseen.groupBy(*KEY).agg(F.min_by(F.struct(*rest), "extracted_at").alias("_row")).select(*KEY, "_row.*").persist()
        _write_batch(judge_against_baselines(rows, baselines).select(*ALERT_COLUMNS), batch_id, alerts)
        _write_batch(rows.select(*KEY), batch_id, judged, "event_date")
        rows.unpersist()

    stream = read_stream(spark, landing, schemas.DAILY, files_per_trigger).where(F.col("event_date") > F.lit(period[1]))
    _run(stream.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    return _read_or_empty(spark, alerts, ALERT_SCHEMA).select(*ALERT_COLUMNS)


def run_incident_sessions(spark: SparkSession, alerts_folder: str, out: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Maintain the table ``out``/runs: runs of consecutive alert days per site, as alerts stream in.

    A day that arrives late can join two runs, so the runs of the site buckets that a
    micro-batch touches are computed anew from the alert days stored so far.
    """
    days, runs = f"{out}/days", f"{out}/runs"
    bucket = F.pmod(F.xxhash64("site_id"), F.lit(SESSION_BUCKETS)).alias("site_bucket")

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.select("site_id", "event_date", bucket).distinct(), batch_id, days, "site_bucket")
        stored = _read_or_empty(spark, days, "site_id string, event_date date, batch_id long, site_bucket long")
        touched = stored.where(F.col("batch_id") == batch_id).select("site_bucket").distinct()
        known = stored.join(F.broadcast(touched), "site_bucket", "left_semi").select("site_id", "event_date").distinct()
        place = F.row_number().over(Window.partitionBy("site_id").orderBy("event_date"))
        found = (
            known.withColumn("_run", F.date_sub("event_date", place))
            .groupBy("site_id", "_run")
            .agg(F.min("event_date").alias("start_date"), F.max("event_date").alias("end_date"), F.count("*").alias("days"))
            .select("site_id", "start_date", "end_date", "days", bucket)
        )
        _replace_partitions(found, runs, "site_bucket")

    stream = spark.readStream.schema(ALERT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(alerts_folder)
    _run(stream.writeStream.foreachBatch(write), f"{out}/_checkpoint")
    schema = "site_id string, start_date date, end_date date, days long"
    return _read_or_empty(spark, runs, schema).select("site_id", "start_date", "end_date", "days")

"""Batch durations over any span of days, answered from small stored summaries instead of the log.

For every site and UTC day the store keeps the number of batches, a sketch of their transfer ids and
a sketch of their durations.  Sketches of days and sites merge into those of weeks and fleets, at the
same error, so a four-week figure reads 28 small rows per site however long the log is.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.functions import utc_date
from sitepulse.operators.marts import KEY
from sitepulse.session import run_folder
from sitepulse.sources import read_source

TRAILING_DAYS = 28
#: Registers of the transfer sketch, as a power of two: 1.6 % standard error.
TRANSFER_BITS = 12
#: Size of the duration sketch: ranks are within 1 % of the true ones.
DURATION_ITEMS = 400
#: Parts in which the sites of a day are merged before the fleet is.
FLEET_PARTS = 64
SUMMARY = "site_id string, batches long, transfers binary, durations binary, loaded_to timestamp, event_date date"


def summarize_days(events: DataFrame) -> DataFrame:
    """One summary per site and UTC day; rows without a site are left out."""
    return events.where("site_id IS NOT NULL").groupBy("site_id", utc_date("event_ts_utc").alias("event_date")).agg(
        F.count("*").alias("batches"),
        F.hll_sketch_agg("transfer_id", TRANSFER_BITS).alias("transfers"),
        F.kll_sketch_agg_bigint("duration_seconds", DURATION_ITEMS).alias("durations"),
        F.max("loaded_at").alias("loaded_to"),
    )


def stored_summaries(spark: SparkSession, store: str) -> DataFrame | None:
    """The summaries of a store, or None before the first run."""
    try:
        return spark.read.schema(SUMMARY).parquet(store)
    except AnalysisException as problem:
        if "PATH_NOT_FOUND" in str(problem):
            return None
        raise


def renew_summaries(events: DataFrame, store: str) -> None:
    """Bring a store up to date with the log.

    Only days that got batches since the last run are summarized again, from all of their rows, so a
    run can be repeated.  Rows as old as the newest stored ones count as new: more may have come since.
    """
    known = stored_summaries(events.sparkSession, store)
    reached = known.agg(F.max("loaded_to")).first()[0] if known else None
    if reached is not None:
        day = utc_date("event_ts_utc")
        fresh = events.where(F.col("loaded_at") >= F.lit(reached)).select(day.alias("_day")).distinct()
        # There are no more dates than days in the calendar.
        events = events.join(F.broadcast(fresh), day == F.col("_day"), "left_semi")
    days = summarize_days(events).repartition("event_date")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(store)


def _merged() -> dict[str, Column]:
    return {
        "batches": F.sum("batches"),
        "transfers": F.hll_union_agg("transfers"),
        "durations": F.kll_merge_agg_bigint("durations", DURATION_ITEMS),
    }


def trailing_quantiles(summaries: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Batches, transfers, median and 95th percentile of the ``days`` days up to each day, per site and for all sites.

    Every day with a batch has a row; ``site_id`` is null for all sites together.
    """
    sites = summaries.select(*KEY, "batches", "transfers", "durations")
    part = F.pmod(F.xxhash64("site_id"), F.lit(FLEET_PARTS)).alias("_part")
    merged = [column.alias(name) for name, column in _merged().items()]
    fleet = sites.groupBy("event_date", part).agg(*merged).groupBy("event_date").agg(*merged)
    each = sites.unionByName(fleet.withColumn("site_id", F.lit(None).cast("string")))
    # The days of a site meet in one task: as many rows as the calendar has days.
    span = Window.partitionBy("site_id").orderBy(F.unix_date("event_date")).rangeBetween(1 - days, 0)
    found = each.select(*KEY, *(column.over(span).alias(name) for name, column in _merged().items()))
    measured = F.kll_sketch_get_n_bigint("durations") > 0
    quantile = lambda q: F.when(measured, F.kll_sketch_get_quantile_bigint("durations", F.lit(q)))
    return found.select(
        "site_id", "event_date", "batches", F.hll_sketch_estimate("transfers").alias("distinct_transfers"), quantile(0.5).alias("p50_s"), quantile(0.95).alias("p95_s")
    )


def trailing_duration_quantiles(spark: SparkSession, path: str, store: str | None = None) -> DataFrame:
    """Four-week batch durations per site and fleet for every day, from the summaries in ``store``.

    Without a store a new one is made under the shared folder.
    """
    store = store.rstrip("/") if store else run_folder(spark, "duration_summaries")
    renew_summaries(read_source(spark, path, "batch_events"), store)
    return trailing_quantiles(stored_summaries(spark, store))

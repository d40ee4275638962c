"""Source counts and the scorecard page, checked against independent reads."""

from __future__ import annotations

import pyarrow.parquet as pq

from sitepulse.plans import jobs


def test_load_sources_counts_rows_and_columns_from_the_files(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {r.source: (r.row_count, r.column_count) for r in jobs.load_sources(spark, folder).collect()}
    for name in ["transfer_daily", "batch_events", "rule_results", "change_log"]:
        meta = pq.ParquetFile(f"{folder}/{name}.parquet").metadata
        assert got[name] == (meta.num_rows, meta.num_columns)


def test_stakeholder_page_has_a_line_per_site_the_fleet_and_each_incident(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    page = jobs.stakeholder_scorecard(spark, folder)
    sections = {}
    for r in page.collect():
        sections.setdefault(r.section, []).append(r.line)
    assert len(sections["table"]) == jobs.latest_week_scorecard(spark, folder).count()
    latest = {r.site_id: r for r in jobs.latest_week_scorecard(spark, folder).collect()}
    for site, row in latest.items():
        line = next(line for line in sections["table"] if f"| {site} |" in line)
        assert ("| nothing |" in line) == (row.flagged_days == 0)
    assert len(sections["fleet"]) == 1 and sections["fleet"][0].startswith("Week of ")
    stories = jobs.incident_narratives(spark, folder).collect()
    assert len(sections["incidents"]) == len(stories)
    for s in stories:
        assert any(s.span in line and s.details in line and s.recovery in line for line in sections["incidents"])


def test_dedup_keeps_one_row_per_transfer_id(spark, data_dir):
    out = jobs.dedup_batch_events(spark, f"{data_dir}/odd")
    assert out.count() == out.select("transfer_id").distinct().count()
    events = spark.read.parquet(f"{data_dir}/odd/batch_events.parquet")
    assert out.count() == events.select("transfer_id").distinct().count()


def test_distinct_transfer_estimates_meet_their_accuracy_on_real_tables(spark, data_dir):
    from pyspark.sql import functions as F

    from sitepulse.functions import utc_date

    folder = f"{data_dir}/sf0.01"
    events = spark.read.parquet(f"{folder}/batch_events.parquet")
    exact = (
        events.where(F.col("site_id").isNotNull())
        .groupBy(utc_date("event_ts_utc").alias("event_date"), "site_id")
        .agg(F.count_distinct("transfer_id").alias("exact"))
    )
    joined = jobs.approx_distinct_transfers(spark, folder).join(exact, ["event_date", "site_id"])
    within = joined.select((F.abs(F.col("distinct_transfers") - F.col("exact")) <= 0.05 * F.col("exact")).alias("ok"))
    share = within.agg(F.avg(F.col("ok").cast("double"))).first()[0]
    assert share >= 0.95
    assert joined.where(F.col("distinct_transfers") > F.col("rows")).count() == 0


def test_approximate_quantiles_rank_within_one_percent_on_real_tables(spark, data_dir):
    from pyspark.sql import functions as F

    folder = f"{data_dir}/sf0.01"
    events = spark.read.parquet(f"{folder}/batch_events.parquet").where(F.col("duration_seconds").isNotNull())
    q = {r.site_id: r for r in jobs.approx_duration_quantiles(spark, folder).collect()}
    for site in ["SITE-00-0000", None]:
        rows = events if site is None else events.where(F.col("site_id") == site)
        n = rows.count()
        for value, target in [(q[site].p50_s, 0.5), (q[site].p95_s, 0.95), (q[site].p99_s, 0.99)]:
            share = rows.where(F.col("duration_seconds") <= value).count() / n
            assert abs(share - target) <= 0.01

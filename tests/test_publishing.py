"""Jobs that write tables: rebuild, CSV round trip, incremental merges, quarantine."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

import datetime as dt
import os

from pyspark.sql import functions as F

from sitepulse.operators import incremental
from sitepulse.plans import jobs, publish
from sitepulse.sources import read_source


def _files(folder: str) -> dict[str, int]:
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[os.path.relpath(p, folder)] = os.path.getsize(p)
    return out


def test_nightly_rebuild_counts_and_rerun_writes_the_same_tables(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    counts = {r.table_name: r.row_count for r in publish.nightly_rebuild(spark, src, scratch).collect()}
    daily_rows = read_source(spark, src, "transfer_daily").count()
    assert counts["site_day_core"] == daily_rows
    assert counts["rule_failure_rates"] == read_source(spark, src, "rule_results").count()
    assert counts["flagged_days"] == jobs.flagged_days(spark, src).count()
    first = {t: sorted(map(tuple, spark.read.parquet(f"{scratch}/{t}").collect())) for t in counts}
    publish.nightly_rebuild(spark, src, scratch).collect()
    second = {t: sorted(map(tuple, spark.read.parquet(f"{scratch}/{t}").collect())) for t in counts}
    assert first == second


def test_csv_marts_survive_the_round_trip(spark, data_dir, scratch):
    result = publish.publish_csv_marts(spark, f"{data_dir}/odd", scratch).collect()
    assert len(result) == 5
    for row in result:
        assert row.rows_written == row.rows_read
        assert row.values_equal, row.table_name


def test_quality_report_has_sixteen_rows_and_enforcement_raises(spark, data_dir, scratch):
    report = publish.quality_report(spark, f"{data_dir}/odd", scratch)
    rows = report.collect()
    assert sorted(r.check_id for r in rows) == sorted(f"C{i}" for i in range(1, 17))
    assert any(r.status == "FAIL" for r in rows)
    try:
        publish.enforce_quality(report)
    except publish.QualityFailure as exc:
        assert "C1" in str(exc) or "C2" in str(exc)
    else:
        raise AssertionError("a failing report must raise")


def test_merge_restatements_is_idempotent_and_inserts_new_keys(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.01"
    daily = read_source(spark, src, "transfer_daily")
    restatements = read_source(spark, src, "daily_restatements")
    table = f"{scratch}/daily"
    stored = incremental.latest_versions(
        daily.select(*incremental.DAILY_COLUMNS, F.col("extracted_at").alias("version_ts"), F.lit(False).alias("restated"))
    )
    stored.write.partitionBy("event_date").parquet(table)
    incremental.merge_restatements(spark, table, restatements, f"{scratch}/staging1")
    after_once = sorted(map(tuple, spark.read.parquet(table).select(*incremental.UPSERT_COLUMNS).collect()))
    incremental.merge_restatements(spark, table, restatements, f"{scratch}/staging2")
    after_twice = sorted(map(tuple, spark.read.parquet(table).select(*incremental.UPSERT_COLUMNS).collect()))
    assert after_once == after_twice
    expected = sorted(
        map(tuple, incremental.incremental_daily_upsert(daily, restatements).select(*incremental.UPSERT_COLUMNS).collect())
    )
    assert [r[:2] + r[8:9] for r in after_once] == [r[:2] + r[8:9] for r in expected]


def test_reload_partitions_replaces_only_touched_days(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.01"
    from sitepulse.operators import marts

    events = read_source(spark, src, "batch_events")
    table = f"{scratch}/mart"
    marts.batch_reliability(events).write.partitionBy("event_date").parquet(table)
    before = _files(table)
    reload = incremental.late_event_partition_reload(events)
    touched = {str(r.event_date) for r in reload.select("event_date").distinct().collect()}
    incremental.reload_partitions(reload, table)
    after = _files(table)
    untouched_before = {k: v for k, v in before.items() if k.split("/")[0].split("=")[1] not in touched}
    untouched_after = {k: v for k, v in after.items() if k.split("/")[0].split("=")[1] not in touched}
    assert untouched_before == untouched_after
    assert touched and all(any(k.startswith(f"event_date={d}/") for k in after) for d in touched)


def test_late_reload_respects_an_explicit_as_of(spark, data_dir):
    events = read_source(spark, f"{data_dir}/sf0.01", "batch_events")
    as_of = dt.datetime(2026, 7, 10, tzinfo=dt.timezone.utc)
    rows = incremental.late_event_partition_reload(events, as_of=as_of)
    expected_days = (
        events.where(
            F.col("site_id").isNotNull()
            & (F.col("loaded_at") > F.lit(dt.datetime(2026, 7, 6, tzinfo=dt.timezone.utc)))
            & (F.col("loaded_at") <= F.lit(as_of))
        )
        .select(F.to_date("event_ts_utc").alias("d"))
        .distinct()
        .count()
    )
    assert rows.select("event_date").distinct().count() == expected_days


def test_checks_on_published_marts_skip_when_absent(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    absent = publish.quality_report_on_published(spark, src, f"{scratch}/nothing")
    assert sorted(r.check_id for r in absent.where("status = 'SKIP'").collect()) == ["C12", "C13", "C14", "C15", "C16"]
    publish.nightly_rebuild(spark, src, f"{scratch}/marts").collect()
    present = publish.quality_report_on_published(spark, src, f"{scratch}/marts")
    assert present.where("status = 'SKIP'").count() == 0
    assert present.count() == 16


def test_maintained_daily_table_equals_the_upsert_and_reruns_are_idempotent(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.01"
    cols = ["event_date", "site_id", "version_ts", "restated"]
    expected = sorted(map(tuple, jobs.incremental_daily_upsert(spark, src).select(*cols).collect()))
    first = sorted(map(tuple, publish.maintain_daily_table(spark, src, scratch).select(*cols).collect()))
    second = sorted(map(tuple, publish.maintain_daily_table(spark, src, scratch).select(*cols).collect()))
    assert first == expected == second
    core = spark.read.parquet(f"{scratch}/site_day_core")
    restated_sites = {r.site_id for r in read_source(spark, src, "daily_restatements").select("site_id").distinct().collect()}
    assert restated_sites <= {r.site_id for r in core.select("site_id").distinct().collect()}
    stored = spark.read.parquet(f"{scratch}/daily")
    for site in restated_sites:
        assert core.where(F.col("site_id") == site).count() == stored.where(F.col("site_id") == site).count()


def test_stored_mart_reload_matches_the_recomputed_days(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.01"
    expected = sorted(map(tuple, jobs.late_event_partition_reload(spark, src).collect()))
    first = sorted(map(tuple, publish.reload_late_partitions(spark, src, scratch).collect()))
    again = sorted(map(tuple, publish.reload_late_partitions(spark, src, scratch).collect()))
    assert first == expected == again


def _copy_sources(spark, source, target, names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{target}/{name}.parquet")


def test_each_upsert_run_takes_new_days_and_refreshes_the_marts(spark, data_dir, scratch):
    folder, source = f"{data_dir}/odd", f"{scratch}/source"
    _copy_sources(spark, folder, source, ["batch_events", "rule_results", "daily_restatements"])
    daily = spark.read.parquet(f"{folder}/transfer_daily.parquet")
    daily.where("event_date < '2026-05-01'").write.parquet(f"{source}/transfer_daily.parquet")
    first = publish.maintain_daily_table(spark, source, f"{scratch}/out").count()
    daily.write.mode("overwrite").parquet(f"{source}/transfer_daily.parquet")
    spark.catalog.refreshByPath(source)
    grown = publish.maintain_daily_table(spark, source, f"{scratch}/out")
    once = publish.maintain_daily_table(spark, folder, f"{scratch}/other")
    assert first < grown.count() == once.count() == grown.select("event_date", "site_id").distinct().count()
    for mart in ("site_day_core", "weekly_scorecard", "flagged_days"):
        a, b = (spark.read.parquet(f"{scratch}/{out}/{mart}") for out in ("out", "other"))
        assert a.exceptAll(b.select(a.columns)).isEmpty() and a.count() == b.count(), mart


def test_a_source_that_loses_a_column_stops_the_next_read(spark, data_dir, scratch):
    from sitepulse.sources import SchemaMismatch, read_source

    _copy_sources(spark, f"{data_dir}/odd", scratch, ["rule_results"])
    read_source(spark, scratch, "rule_results").count()
    rest = spark.read.parquet(f"{data_dir}/odd/rule_results.parquet").drop("records_failed")
    rest.write.mode("overwrite").parquet(f"{scratch}/rule_results.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, scratch, "rule_results")


def test_the_rebuild_needs_a_change_log(spark, data_dir, scratch):
    _copy_sources(spark, f"{data_dir}/odd", f"{scratch}/in", ["transfer_daily", "batch_events", "rule_results"])
    with pytest.raises(AnalysisException):
        publish.nightly_rebuild(spark, f"{scratch}/in", f"{scratch}/out")


def test_one_bad_file_among_several_stops_the_job(spark, data_dir, scratch):
    from sitepulse.sources import SchemaMismatch, read_source

    daily = spark.read.parquet(f"{data_dir}/odd/transfer_daily.parquet")
    table = f"{scratch}/transfer_daily.parquet"
    daily.repartition(3).write.parquet(table)
    assert read_source(spark, scratch, "transfer_daily").count() == daily.count()
    daily.drop("records_valid").coalesce(1).write.mode("append").parquet(table)
    with pytest.raises(SchemaMismatch, match="records_valid"):
        read_source(spark, scratch, "transfer_daily")


@pytest.mark.parametrize("step", ["site_day_core", "weekly_scorecard", "flagged_days"])
def test_an_upsert_that_stopped_is_made_good_by_the_next_run(spark, data_dir, scratch, monkeypatch, step):
    source = f"{data_dir}/sf0.001"

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(publish.marts, step, stop)
        with pytest.raises(InterruptedError):
            publish.maintain_daily_table(spark, source, f"{scratch}/out")
    publish.maintain_daily_table(spark, source, f"{scratch}/out")
    publish.maintain_daily_table(spark, source, f"{scratch}/other")
    for mart in ("site_day_core", "weekly_scorecard", "flagged_days"):
        a, b = (spark.read.parquet(f"{scratch}/{out}/{mart}") for out in ("out", "other"))
        assert a.exceptAll(b.select(a.columns)).isEmpty() and a.count() == b.count(), mart


def test_the_noise_profile_has_a_fleet_row_when_every_day_is_flagged(spark, data_dir):
    from sitepulse.operators import analyses

    core = jobs.site_day_core(spark, f"{data_dir}/sf0.001").withColumn("any_flag", F.lit(True))
    assert [(r.site_id, r.days) for r in analyses.noise_profile(core).collect()] == [(None, 0)]

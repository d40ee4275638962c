"""Streaming jobs on small landing folders built by the test (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import re

from sitepulse import schemas
from sitepulse.operators import marts
from sitepulse.streaming import jobs as streams

UTC = dt.timezone.utc


def _event(tid, start, site, status, retry, loaded):
    return (tid, start, site, status, retry, 10, 5, None, loaded)


def _land(spark, rows, folder):
    spark.createDataFrame(rows, schemas.EVENTS).coalesce(1).write.mode("append").parquet(folder)


def test_batch_mart_stream_drops_copies_and_late_rows_across_restarts(spark, scratch):
    day = dt.datetime(2026, 3, 2, 10, tzinfo=UTC)
    first = [
        _event("T1", day, "S1", "failed", 0, day + dt.timedelta(minutes=5)),
        _event("T1", day, "S1", "failed", 0, day + dt.timedelta(minutes=5)),  # redelivered copy
        _event("T2", day, "S1", "success", 2, day + dt.timedelta(minutes=7)),
    ]
    second = [
        _event("T1", day, "S1", "failed", 0, day + dt.timedelta(minutes=5)),  # copy after a restart
        _event("T3", day, "S2", "success", 0, day + dt.timedelta(days=1)),
        _event("T4", day, "S2", "success", 1, day + dt.timedelta(days=4)),  # beyond the 48 h allowance
    ]
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(spark, first, landing)
    streams.run_batch_mart(spark, landing, out)
    _land(spark, second, landing)
    mart = {r.site_id: r for r in streams.run_batch_mart(spark, landing, out).collect()}
    assert mart["S1"].batches_total == 2 and mart["S1"].batches_failed == 1 and mart["S1"].max_retry_count == 2
    assert mart["S2"].batches_total == 1
    late = spark.read.parquet(f"{out}/late").collect()
    assert [r.transfer_id for r in late] == ["T4"]


def test_rule_stream_equals_the_batch_summary(spark, scratch):
    day = dt.date(2026, 3, 2)
    rows = [
        (day, "S1", "VR-101", 1000, 20),
        (day, "S1", "VR-102", 1000, 20),
        (day, "S1", "VR-103", 0, 1),
        (day, "S2", "VR-101", None, 3),
        (day, "S2", "VR-104", 500, 1),
    ]
    landing = f"{scratch}/rules"
    for part in (rows[:2], rows[2:]):
        spark.createDataFrame(part, schemas.RULES).coalesce(1).write.mode("append").parquet(landing)
    streamed = streams.run_rule_rates(spark, landing, f"{scratch}/out")
    batch = marts.rule_day_summary(spark.createDataFrame(rows, schemas.RULES))
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.select(*streamed.columns).collect()))


def test_a_transfer_that_lands_far_out_of_order_is_kept(spark, scratch):
    day = dt.datetime(2026, 3, 2, 1, tzinfo=dt.timezone.utc)
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    _land(spark, [_event("T1", day + dt.timedelta(days=30), "S1", "success", 0, day + dt.timedelta(days=30))], landing)
    streams.run_event_dedup(spark, landing, out)
    old = [
        _event("T2", day, "S1", "success", 0, day + dt.timedelta(minutes=5)),
        _event("T3", day, "S1", "success", 0, day + dt.timedelta(days=9)),
    ]
    _land(spark, old, landing)
    assert {r.transfer_id for r in streams.run_event_dedup(spark, landing, out).collect()} == {"T1", "T2", "T3"}
    mart = streams.run_batch_mart(spark, landing, f"{scratch}/mart")
    assert {(r.event_date.day, r.batches_total) for r in mart.collect()} == {(1, 1), (2, 1)}
    assert [r.transfer_id for r in spark.read.parquet(f"{scratch}/mart/late").collect()] == ["T3"]


def _daily(day, delivered, extracted):
    return (day, "S1", "WF", 1000, delivered, delivered, 60, 100, extracted)


def test_alerts_judge_the_first_extracted_row_against_frozen_baselines(spark, scratch):
    start = dt.date(2026, 1, 5)
    noon = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    normal = spark.createDataFrame([_daily(start + dt.timedelta(days=i), 990, noon) for i in range(20)], schemas.DAILY)
    day, landing, out = dt.date(2026, 3, 2), f"{scratch}/landing", f"{scratch}/out"
    rows = [
        _daily(day, 500, noon + dt.timedelta(hours=5)),
        _daily(day, 990, noon),
        _daily(day - dt.timedelta(days=1), 500, noon + dt.timedelta(days=90)),
    ]
    spark.createDataFrame(rows, schemas.DAILY).coalesce(1).write.parquet(landing)
    alerts = streams.run_flag_alerts(spark, landing, normal, out).collect()
    assert [r.event_date for r in alerts] == [day - dt.timedelta(days=1)]
    # The second run brings other daily rows for the baselines; those of the first run stay in force.
    later = spark.createDataFrame([_daily(day + dt.timedelta(days=1), 500, noon), _daily(day, 400, noon)], schemas.DAILY)
    later.coalesce(1).write.mode("append").parquet(landing)
    low = normal.withColumn("records_delivered", normal.records_delivered - 600)
    alerts = streams.run_flag_alerts(spark, landing, low, out).collect()
    assert sorted(r.event_date for r in alerts) == [day - dt.timedelta(days=1), day + dt.timedelta(days=1)]


def test_a_micro_batch_reads_only_the_dates_it_touches(spark, scratch, capsys, monkeypatch):
    merge = streams.merged_rule_summary
    monkeypatch.setattr(streams, "merged_rule_summary", lambda rows: rows.explain() or merge(rows))
    for number in range(3):
        rows = [(dt.date(2026, 3, 2 + number), "S1", "VR-101", 1000, 20)]
        spark.createDataFrame(rows, schemas.RULES).coalesce(1).write.mode("append").parquet(f"{scratch}/rules")
    assert streams.run_rule_rates(spark, f"{scratch}/rules", f"{scratch}/out", files_per_trigger=1).count() == 3
    filters = re.findall(r"PartitionFilters: \[(.*?)\], ", capsys.readouterr().out)
    assert len(filters) == 3 and all("event_date" in f and f.count("2026-03") == 1 for f in filters)


def test_a_day_of_a_micro_batch_is_one_file(spark, scratch):
    day = dt.datetime(2026, 3, 2, 10, tzinfo=UTC)
    _land(spark, [_event(f"T{i}", day, "S1", "success", 0, day + dt.timedelta(days=i % 2)) for i in range(100)], f"{scratch}/landing")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert streams.run_event_dedup(spark, f"{scratch}/landing", f"{scratch}/out").count() == 100
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(spark.read.parquet(f"{scratch}/out/events").inputFiles()) == 2


def test_what_was_seen_before_is_not_sent_to_every_executor(spark, scratch, capsys):
    keys = spark.createDataFrame([(dt.date(2026, 3, 2), site) for site in ("S1", "S2")], "event_date date, site_id string")
    streams._write_batch(keys.where("site_id = 'S1'"), 0, f"{scratch}/judged", "event_date")
    unseen = streams._unseen(keys, 1, f"{scratch}/judged", ["event_date", "site_id"], "event_date")
    unseen.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [r.site_id for r in unseen.collect()] == ["S2"]

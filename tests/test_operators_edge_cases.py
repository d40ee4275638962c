"""Operators on small hand-made tables, including odd rows.

Every row in these tests is made up for the test, including the deliberately
corrupted ones (duplicate keys, impossible counts, unknown statuses).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sitepulse import schemas
from sitepulse.operators import checks, hygiene, incidents, marts
from sitepulse.sources import SchemaMismatch, conform

D = dt.date
UTC = dt.timezone.utc


def daily_rows(spark, rows):
    data = [
        (d, s, "WF", rec, dlv, val, p95, 1000, dt.datetime(2026, 1, 1, tzinfo=UTC))
        for (d, s, rec, dlv, val, p95) in rows
    ]
    return spark.createDataFrame(data, schemas.DAILY)


def event_rows(spark, rows):
    data = [
        (tid, ts, site, status, retry, dur, 10, None, ts + dt.timedelta(minutes=5))
        for (tid, ts, site, status, retry, dur) in rows
    ]
    return spark.createDataFrame(data, schemas.EVENTS)


def rule_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.RULES)


def test_conform_keeps_extra_columns_and_rejects_missing_or_mistyped(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "records_failed long, extra string, records_evaluated double")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.RULES)
    ok = spark.createDataFrame(
        [(D(2026, 1, 5), "S", "VR-101", 10, 1, "x")],
        "event_date date, site_id string, rule_id string, records_evaluated long, records_failed long, note string",
    )
    assert conform(ok, schemas.RULES).columns[-1] == "note"


def test_worst_rule_ties_go_to_smallest_id_and_null_rates_never_win(spark):
    day, site = D(2026, 1, 5), "S1"
    rules = rule_rows(
        spark,
        [
            (day, site, "VR-103", 1000, 20),  # 2.0 %
            (day, site, "VR-102", 1000, 20),  # 2.0 %, ties with VR-103
            (day, site, "VR-101", 0, 5),  # zero evaluated: null rate
            (day, site, "vr-104", 1000, 1),  # lower case id kept as stored
        ],
    )
    row = marts.rule_day_summary(rules).first()
    assert row.dq_worst_rule_id == "VR-102"
    assert row.dq_worst_rule_fail_pct == 2.0
    assert row.dq_rules_breaching == 2
    assert row.dq_breaching_rule_ids == "VR-102,VR-103"


def test_core_flags_are_never_null_and_zero_volume_raises_no_delivery_flag(spark):
    site = "S1"
    rows = [(D(2026, 1, 5) + dt.timedelta(days=i), site, 1000, 990, 980, 100) for i in range(6)]
    rows.append((D(2026, 1, 11), site, 0, 0, 0, 100))  # zero volume: no rates
    daily = daily_rows(spark, rows)
    events = event_rows(spark, [("T1", dt.datetime(2026, 1, 6, 3, tzinfo=UTC), site, "failed", 0, 50)])
    rules = rule_rows(spark, [(D(2026, 1, 5), site, "VR-101", 100, 0)])
    core = marts.site_day_core(daily, events, rules)
    got = {r.event_date: r for r in core.collect()}
    assert core.count() == 7
    zero = got[D(2026, 1, 11)]
    assert zero.delivery_rate_pct is None and zero.flag_delivery is False
    assert zero.batches_total is None and zero.flag_retry is False
    assert zero.dq_breaching_rule_ids is None
    assert got[D(2026, 1, 6)].flag_retry is True and got[D(2026, 1, 6)].any_flag is True
    assert got[D(2026, 1, 5)].dq_breaching_rule_ids == ""
    assert all(r.any_flag is not None for r in got.values())


def test_thresholds_are_strict(spark):
    # Baseline p95 is 100; a p95 of exactly 150 is not above 1.5 x baseline.
    site = "S1"
    rows = [(D(2026, 1, 5) + dt.timedelta(days=i), site, 1000, 1000, 1000, 100) for i in range(4)]
    rows.append((D(2026, 1, 9), site, 1000, 1000, 1000, 150))
    core = marts.site_day_core(daily_rows(spark, rows), event_rows(spark, []), rule_rows(spark, []))
    assert core.where("any_flag").count() == 0


def test_incidents_merge_adjacent_flags_and_split_on_gaps(spark):
    site = "S1"
    base = [(D(2026, 1, 1) + dt.timedelta(days=i), site, 1000, 995, 990, 100) for i in range(20)]
    # Jan 10 delivery drop, Jan 11 latency spike (one incident), Jan 13 delivery drop (another).
    bad = {
        D(2026, 1, 10): (1000, 900, 895, 100),
        D(2026, 1, 11): (1000, 995, 990, 400),
        D(2026, 1, 13): (1000, 900, 895, 100),
    }
    rows = [(d, s, *bad.get(d, (r, dl, v, p))) for (d, s, r, dl, v, p) in base]
    core = marts.site_day_core(daily_rows(spark, rows), event_rows(spark, []), rule_rows(spark, []))
    found = incidents.incident_windows(core).orderBy("start_date").collect()
    assert [(r.start_date, r.end_date, r.days) for r in found] == [
        (D(2026, 1, 10), D(2026, 1, 11), 2),
        (D(2026, 1, 13), D(2026, 1, 13), 1),
    ]
    assert found[0].dimensions == ["delivery", "latency"]
    assert found[0].recovered_date == D(2026, 1, 12)
    text = incidents.incident_narratives(incidents.incident_windows(core)).orderBy("start_date").first()
    assert text.span == "Jan 10–Jan 11"
    assert text.dim_label == "delivery and latency"
    assert text.details.startswith("delivery fell to 90.0% (baseline 99.5%); worst daily p95 400s (baseline 100s)")
    assert text.recovery == "Recovered Jan 12."


def test_retries_without_failures_say_n_of_m(spark):
    site = "S1"
    rows = [(D(2026, 1, 1) + dt.timedelta(days=i), site, 1000, 995, 990, 100) for i in range(5)]
    ts = dt.datetime(2026, 1, 5, 10, tzinfo=UTC)
    events = event_rows(spark, [("T1", ts, site, "success", 2, 10), ("T2", ts, site, "success", 0, 10)])
    core = marts.site_day_core(daily_rows(spark, rows), events, rule_rows(spark, []))
    text = incidents.incident_narratives(incidents.incident_windows(core)).first()
    assert text.details == "1 of 2 batches retried, none failed"
    assert text.recovery == "Ongoing at window end."


def test_checks_fail_on_corrupted_inputs(spark):
    site = "S1"
    rows = [(D(2026, 1, 5) + dt.timedelta(days=i), site, 100, 90, 80, 10) for i in range(7)]
    rows.append((D(2026, 1, 5), site, 100, 120, 80, 0))  # duplicate key, delivered > received, p95 of 0
    rows.append((D(2026, 1, 6), site, None, 90, 80, 10))  # null count
    daily = daily_rows(spark, rows)
    report = {r.check_id: r.violations for r in checks.daily_source_checks(daily).collect()}
    assert report["C1"] == 2 and report["C4"] == 2 and report["C5"] == 1 and report["C6"] == 1
    events = event_rows(
        spark,
        [
            ("T1", dt.datetime(2026, 1, 5, 1, tzinfo=UTC), site, "FAILED", -1, 5),
            ("T2", dt.datetime(2026, 1, 5, 2, tzinfo=UTC), site, None, None, 5),
        ],
    )
    ev = {r.check_id: r.violations for r in checks.event_source_checks(events, daily).collect()}
    assert ev["C7"] == 6 and ev["C8"] == 2 and ev["C9"] == 2
    rules = rule_rows(spark, [(D(2026, 1, 5), site, "VR-101", 10, 11)])
    rr = {r.check_id: r.violations for r in checks.rule_source_checks(rules, daily).collect()}
    assert rr["C10"] == 1 and rr["C11"] == 6
    skipped = checks.quality_report(daily, events, rules, None, None).where("status = 'SKIP'").count()
    assert skipped == 5


def test_weekly_checks_catch_an_altered_sum_and_an_averaged_rate(spark):
    site = "S1"
    rows = [(D(2026, 1, 5) + dt.timedelta(days=i), site, 100 + i, 90, 80, 10) for i in range(7)]
    core = marts.site_day_core(daily_rows(spark, rows), event_rows(spark, []), rule_rows(spark, []))
    weekly = marts.weekly_scorecard(core)
    clean = {r.check_id: r.status for r in checks.weekly_checks(weekly, core, spark).collect()}
    assert clean == {"C14": "PASS", "C15": "PASS", "C16": "PASS"}
    broken = weekly.withColumn("records_valid", F.col("records_valid") + 1).withColumn(
        "delivery_rate_pct", F.col("delivery_rate_pct") + 0.01
    )
    bad = {r.check_id: r.status for r in checks.weekly_checks(broken, core, spark).collect()}
    assert bad == {"C14": "PASS", "C15": "FAIL", "C16": "FAIL"}


def test_exact_weekly_p95_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    start = dt.datetime(2026, 1, 5, tzinfo=UTC)
    rows = []
    for i in range(3000):
        site = "HOT" if i % 3 else f"S{i % 7}"
        rows.append((f"T{i}", start + dt.timedelta(hours=rng.randint(0, 24 * 20)), site, "success", 0, rng.randint(1, 400)))
    rows.append(("TN", start, "S1", "success", 0, None))  # null duration is ignored
    events = event_rows(spark, rows)
    got = {(r.site_id, r.week_start): r.p95_duration_s for r in hygiene.weekly_duration_p95(events).collect()}
    groups: dict = {}
    for _, ts, site, _, _, dur in rows:
        if dur is None:
            continue
        wk = (ts.date() - dt.timedelta(days=ts.date().weekday()))
        groups.setdefault((site, wk), []).append(dur)
    for key, values in groups.items():
        values.sort()
        expected = next(v for v in values if sum(x <= v for x in values) * 100 >= 95 * len(values))
        assert got[key] == expected


def test_approximate_profiles_stay_within_their_error_bounds(spark):
    start = dt.datetime(2026, 1, 5, tzinfo=UTC)
    rows = [(f"T{i % 900}", start, "S1", "success", 0, i % 500) for i in range(1000)]
    events = event_rows(spark, rows)
    distinct = hygiene.approx_distinct_transfers(events).first()
    assert distinct.rows == 1000
    assert abs(distinct.distinct_transfers - 900) <= 45
    q = {r.site_id: r for r in hygiene.approx_duration_quantiles(events).collect()}
    durations = sorted(r[5] for r in rows)
    for value, target in [(q["S1"].p50_s, 0.5), (q["S1"].p95_s, 0.95), (q["S1"].p99_s, 0.99)]:
        share = sum(d <= value for d in durations) / len(durations)
        assert abs(share - target) <= 0.01
    assert q[None].batches == 1000


def test_dedup_and_quarantine_keep_row_counts_whole(spark):
    ts = dt.datetime(2026, 1, 5, 1, tzinfo=UTC)
    rows = [("T1", ts, "S1", "success", 0, 5), ("T1", ts, "S1", "success", 0, 5), ("T2", ts, None, "Success", -1, 5)]
    events = event_rows(spark, rows)
    assert hygiene.dedup_batch_events(events).count() == 2
    clean, quarantined = hygiene.split_quarantine(events)
    assert clean.count() + quarantined.count() == 3
    assert [r.reason for r in quarantined.collect()] == ["null_site"]
    report = hygiene.duplicate_event_report(events).collect()
    assert report == [Row(transfer_id="T1", copies=2, site_id="S1", event_date=D(2026, 1, 5))]


def _violations(report) -> dict[str, int]:
    return {r.check_id: r.violations for r in report.collect()}


def test_model_checks_count_extra_rows_and_undefined_rates(spark):
    monday = D(2026, 1, 5)
    daily = daily_rows(spark, [(monday + dt.timedelta(days=i), "S1", 100, 90, 80, 60) for i in range(7)])
    core = marts.site_day_core(daily, event_rows(spark, []), rule_rows(spark, []))
    assert _violations(checks.model_checks(core, daily)) == {"C12": 0, "C13": 0}
    assert _violations(checks.model_checks(core.union(core.limit(1)), daily)) == {"C12": 1, "C13": 0}
    quiet = daily.union(daily_rows(spark, [(monday + dt.timedelta(days=7), "S1", 0, 0, 0, 60)]))
    core = marts.site_day_core(quiet, event_rows(spark, []), rule_rows(spark, []))
    assert _violations(checks.model_checks(core, quiet)) == {"C12": 0, "C13": 1}


def test_weekly_checks_count_a_week_of_six_days(spark):
    monday = D(2026, 1, 5)
    daily = daily_rows(spark, [(monday + dt.timedelta(days=i), "S1", 100, 90, 80, 60) for i in range(13)])
    core = marts.site_day_core(daily, event_rows(spark, []), rule_rows(spark, []))
    found = _violations(checks.weekly_checks(marts.weekly_scorecard(core), core, spark))
    assert found == {"C14": 1, "C15": 0, "C16": 0}


def test_distinct_transfers_hold_no_registers_for_small_site_days(spark, capsys):
    start = dt.datetime(2026, 1, 5, tzinfo=UTC)
    found = hygiene.approx_distinct_transfers(event_rows(spark, [(f"T{i % 9}", start, f"S{i % 3}", "success", 0, 1) for i in range(12)]))
    found.explain()
    # Registers of a fixed sketch stand in the plan as columns MS[0], MS[1] and so on.
    assert "MS[" not in capsys.readouterr().out
    assert {tuple(r)[1:] for r in found.collect()} == {("S0", 4, 3), ("S1", 4, 3), ("S2", 4, 3)}

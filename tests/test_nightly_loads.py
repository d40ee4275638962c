"""Nightly loads: every version equals a rebuild from the same rows, whatever happened on the way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitepulse.config import NIGHTLY_BOUNDS
from sitepulse.operators import incremental, marts
from sitepulse.plans import nightly_loads
from sitepulse.sources import read_source
from tests.oracle import assert_matches


def _rebuilt(spark, path, as_of) -> dict:
    """All marts from the rows that had arrived by ``as_of``."""
    by = lambda df, time: df if as_of is None else df.where(F.col(time) <= F.lit(as_of))
    versions = incremental.daily_versions(read_source(spark, path, "transfer_daily"), read_source(spark, path, "daily_restatements"))
    daily = nightly_loads.latest_daily_rows(by(versions, "version_ts"))
    events = by(read_source(spark, path, "batch_events"), "loaded_at")
    core = marts.site_day_core(daily, events, read_source(spark, path, "rule_results"))
    return {
        "daily_table": daily, "batch_reliability": marts.batch_reliability(events), "site_day_core": core,
        "weekly_scorecard": marts.weekly_scorecard(core), "flagged_days": marts.flagged_days(core),
    }


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def _assert_version(spark, store, path, number) -> None:
    for name, want in _rebuilt(spark, path, [*NIGHTLY_BOUNDS, None][number - 1]).items():
        assert _rows(nightly_loads.read_version(spark, store, name, number)) == _rows(want.select(*nightly_loads.TABLES[name].names)), name


def test_every_version_equals_a_rebuild_and_repeating_changes_nothing(spark, data_dir, scratch):
    path = f"{data_dir}/odd"
    report = nightly_loads.incremental_nightly_load(spark, path, scratch)
    assert_matches(report, path, nightly_loads.NIGHTLY_LOADS_SQL)
    again = nightly_loads.incremental_nightly_load(spark, path, scratch)
    assert _rows(again) == _rows(report) and again.count() == 4
    for number in (1, 2, 4):
        _assert_version(spark, scratch, path, number)

    snapshots = {(r.version, r.table_name): r for r in nightly_loads.snapshot_report(spark, scratch).collect()}
    assert len(snapshots) == 20
    for (version, name), row in snapshots.items():
        before = snapshots[version - 1, name].row_count if version > 1 else 0
        assert row.row_count - before == row.added - row.removed
        assert row.removed == 0 or name == "flagged_days"
    changes = nightly_loads.core_changes(spark, scratch, 3, 4)
    back = {(r.event_date, r.site_id): r for r in nightly_loads.core_changes(spark, scratch, 4, 3).collect()}
    kinds = {"added": "removed", "removed": "added", "changed": "changed"}
    assert changes.count() == len(back) > 0
    for r in changes.collect():
        other = back[r.event_date, r.site_id]
        assert (kinds[r.change], r.flag_after, r.flag_before, r.changed_columns) == (other.change, other.flag_before, other.flag_after, other.changed_columns)
    assert changes.where("change = 'added'").count() == snapshots[4, "site_day_core"].added
    assert nightly_loads.core_changes(spark, scratch, 4, 4).isEmpty()


@pytest.mark.parametrize("writes", [0, 2, 4, 5])
def test_a_stopped_load_leaves_the_last_version_and_the_next_one_catches_up(spark, data_dir, scratch, monkeypatch, writes):
    path = f"{data_dir}/sf0.001"
    nightly_loads.load(spark, path, scratch, 1, NIGHTLY_BOUNDS[0])
    seen = _rows(nightly_loads.read_version(spark, scratch, "site_day_core"))
    done = []

    def stopping(step):
        def run(*args):
            if len(done) == writes:
                raise InterruptedError
            done.append(step)
            return step(*args)
        return run

    with monkeypatch.context() as patched:
        patched.setattr(nightly_loads, "_write_parts", stopping(nightly_loads._write_parts))
        patched.setattr(nightly_loads, "_publish", stopping(nightly_loads._publish))
        with pytest.raises(InterruptedError):
            nightly_loads.load(spark, path, scratch, 2, NIGHTLY_BOUNDS[1])
    assert _rows(nightly_loads.read_version(spark, scratch, "site_day_core")) == seen
    nightly_loads.load(spark, path, scratch, 2, NIGHTLY_BOUNDS[1])
    _assert_version(spark, scratch, path, 2)


def test_rule_results_are_summed_up_again_only_where_they_changed(spark, data_dir, scratch):
    path, store = f"{scratch}/tables", f"{scratch}/store"
    for name in ("transfer_daily", "batch_events", "rule_results", "daily_restatements"):
        read_source(spark, f"{data_dir}/sf0.001", name).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    nightly_loads.load(spark, path, store, 1, NIGHTLY_BOUNDS[0])
    # Made up for the test: one more result, far above all others.
    row = read_source(spark, path, "rule_results").orderBy("site_id", "event_date").limit(1)
    changed = row.select(nightly_loads.site_part()).first()[0]
    row.select("event_date", "site_id", F.lit("VR-999").alias("rule_id"), F.lit(10).cast("long").alias("records_evaluated"), F.lit(9).cast("long").alias("records_failed")).write.mode("append").parquet(f"{path}/rule_results.parquet")
    nightly_loads.load(spark, path, store, 2, NIGHTLY_BOUNDS[1])
    versions = nightly_loads.published_versions(spark, store).orderBy("version").collect()
    before, after = ({p.part: p.folder for p in v.parts if p.table_name == "rule_day_summary"} for v in versions)
    assert len(before) > 1 and {part for part in after if after[part] != before.get(part)} == {changed}
    _assert_version(spark, store, path, 2)


def test_all_loads_check_the_schemas_once(spark, data_dir, scratch, monkeypatch):
    read = []
    monkeypatch.setattr(nightly_loads, "read_source", lambda spark, path, name: read.append(name) or read_source(spark, path, name))
    nightly_loads.load_all(spark, f"{data_dir}/sf0.001", scratch)
    assert sorted(read) == ["batch_events", "daily_restatements", "rule_results", "transfer_daily"]


def test_the_report_on_versions_reads_every_part_once(spark, data_dir, scratch, monkeypatch):
    nightly_loads.load_all(spark, f"{data_dir}/sf0.001", scratch, NIGHTLY_BOUNDS[:2])
    read, read_parts = [], nightly_loads._read_parts

    def reading(spark, name, parts):
        parts = [p for p in parts if p.table_name == name]
        read.extend(parts)
        return read_parts(spark, name, parts)

    with monkeypatch.context() as patched:
        patched.setattr(nightly_loads, "_read_parts", reading)
        report = {(r.version, r.table_name): r for r in nightly_loads.snapshot_report(spark, scratch).collect()}
    assert len(read) == len({*read}) > 0
    for (version, name), row in report.items():
        assert row.row_count == nightly_loads.read_version(spark, scratch, name, version).count()
        before, after = F.col("before").isNotNull(), F.col("after").isNotNull()
        changed = before & after & (F.size(nightly_loads.differing_columns(name, nightly_loads.DESCRIPTIVE)) > 0)
        counts = nightly_loads.compare_versions(spark, scratch, name, version - 1, version).agg(F.count_if(after & ~before), F.count_if(before & ~after), F.count_if(changed))
        assert (row.added, row.removed, row.changed) == tuple(counts.first())

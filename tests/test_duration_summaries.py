"""Trailing durations from stored summaries against the log itself."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from sitepulse.plans import duration_summaries as summaries
from sitepulse.sources import read_source
from tests.oracle import duck

LOG_SQL = """
WITH e AS (SELECT site_id, CAST(timezone('UTC', event_ts_utc) AS DATE) AS d, transfer_id, duration_seconds AS s FROM batch_events WHERE site_id IS NOT NULL),
both_kinds AS (SELECT * FROM e UNION ALL SELECT NULL, d, transfer_id, s FROM e),
days AS (SELECT DISTINCT site_id, d FROM both_kinds)
SELECT t.site_id, t.d, count(*) AS batches, count(DISTINCT transfer_id) AS transfers, list_sort(list(s) FILTER (WHERE s IS NOT NULL)) AS durations
FROM days t JOIN both_kinds e ON e.site_id IS NOT DISTINCT FROM t.site_id AND e.d BETWEEN t.d - 27 AND t.d GROUP BY ALL
"""


def test_quantiles_hold_against_the_log(spark, data_dir, scratch):
    for scale in ("sf0.001", "odd"):
        found = {(r.site_id, r.event_date): r for r in summaries.trailing_duration_quantiles(spark, f"{data_dir}/{scale}", f"{scratch}/{scale}").collect()}
        wanted = duck(f"{data_dir}/{scale}", LOG_SQL)
        assert len(found) == len(wanted)
        close = 0
        for site, day, batches, transfers, durations in wanted.itertuples(index=False):
            row = found[site if isinstance(site, str) else None, day.date()]
            assert row.batches == batches
            close += abs(row.distinct_transfers - transfers) <= 0.05 * transfers
            if not isinstance(durations, np.ndarray):
                assert row.p50_s is None and row.p95_s is None
                continue
            for q, value in ((0.5, row.p50_s), (0.95, row.p95_s)):
                assert (durations < value).mean() <= q + 0.02 and (durations <= value).mean() >= q - 0.02
        assert close >= 0.95 * len(wanted)


def test_late_batches_renew_only_their_own_days(spark, data_dir, scratch):
    events = read_source(spark, f"{data_dir}/sf0.001", "batch_events")
    last = events.agg(F.max("loaded_at")).first()[0]
    before = events.where(F.col("loaded_at") <= F.lit(last - dt.timedelta(days=20)))
    store = f"{scratch}/store"
    files = lambda: {r.f: r.event_date for r in summaries.stored_summaries(spark, store).select(F.input_file_name().alias("f"), "event_date").collect()}
    summaries.renew_summaries(before, store)
    first = files()
    summaries.renew_summaries(events, store)
    second = files()
    kept = set(first) & set(second)
    late = {r[0] for r in events.join(before, "transfer_id", "left_anti").select(F.to_date("event_ts_utc")).distinct().collect()}
    assert len(kept) > 20 and not late & {first[f] for f in kept}
    whole = summaries.summarize_days(events).select("site_id", "event_date", "batches", "loaded_to")
    assert whole.exceptAll(summaries.stored_summaries(spark, store).select(*whole.columns)).isEmpty()
    summaries.renew_summaries(before.limit(0), store)
    assert files() == second

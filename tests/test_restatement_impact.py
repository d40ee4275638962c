"""restatement_impact against two DuckDB cores: one on the daily table, one on the upserted table."""

from __future__ import annotations

import duckdb

from sitepulse.operators.marts import CORE_SQL
from sitepulse.plans import jobs
from tests.oracle import rows

UPSERTED = """
CREATE VIEW transfer_daily AS
SELECT event_date, site_id, workflow, records_received, records_delivered, records_valid,
       p95_latency_seconds, bytes_per_record, t AS extracted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date, site_id ORDER BY t DESC, restated DESC) AS rn FROM (
    SELECT *, extracted_at AS t, false AS restated FROM read_parquet('{f}/transfer_daily.parquet')
    UNION ALL BY NAME
    SELECT * EXCLUDE (restated_at), restated_at AS t, true AS restated
    FROM read_parquet('{f}/daily_restatements.parquet')
  )
) WHERE rn = 1
"""


def _core(folder: str, daily_view: str | None) -> dict:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["batch_events", "rule_results"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    if daily_view is None:
        con.execute(f"CREATE VIEW transfer_daily AS SELECT * FROM read_parquet('{folder}/transfer_daily.parquet')")
    else:
        con.execute(daily_view.format(f=folder))
    sql = CORE_SQL + "SELECT event_date, site_id, bool_or(any_flag) AS f, any_value(delivery_rate_pct) AS d FROM core GROUP BY ALL"
    return {(r[0], r[1]): (r[2], r[3]) for r in con.execute(sql).fetchall()}


def test_restatement_impact_matches_two_independent_cores(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    before = _core(folder, None)
    after = _core(folder, UPSERTED)
    got = jobs.restatement_impact(spark, folder).collect()
    assert got
    for r in got:
        key = (r.event_date, r.site_id)
        assert r.any_flag_after == after[key][0]
        assert (r.delivery_after is None and after[key][1] is None) or abs(r.delivery_after - after[key][1]) < 1e-9
        expected_before = before.get(key, (None, None))[0]
        assert r.any_flag_before == expected_before
        assert r.changed == (bool(expected_before) != after[key][0])
    assert len(rows(jobs.restatement_impact(spark, folder).toPandas())) == len(got)

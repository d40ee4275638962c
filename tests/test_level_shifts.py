"""Level shifts against every possible cut, and on series with planted shifts."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pytest

from sitepulse import schemas
from sitepulse.operators import level_shifts


def _cheapest(values, least, price):
    """Try every cut: cheapest first, then fewest segments, then earliest starts."""
    far = lambda v: sum(abs(x - np.median(v)) for x in v) / level_shifts.UNITS
    size = len(values)
    each = price * np.log(size) * far(values) / size
    found = []
    for count in range(size // least):
        for cuts in combinations(range(least, size), count):
            edges = [0, *cuts, size]
            if min(np.diff(edges)) >= least:
                parts = [values[a:b] for a, b in zip(edges, edges[1:])]
                found.append((round(sum(map(far, parts)) + len(parts) * each, 6), len(parts), edges[:-1]))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(30))
def test_cut_is_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    values = (rng.integers(0, 6, size=13) + np.repeat(rng.integers(0, 30, size=4), 4)[:13]).tolist()
    assert level_shifts.best_cut(values, 3, 0.5) == _cheapest(values, 3, 0.5)


def test_planted_shifts_are_found(spark):
    rng, first = np.random.default_rng(5), dt.date(2026, 1, 5)
    stamp = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    latency = lambda day: (600 if 40 <= day < 75 else 300) + int(rng.integers(-15, 16)) + (900 if day == 20 else 0)
    names = schemas.DAILY.names

    def row(site, day, p95):
        given = {"event_date": first + dt.timedelta(days=day), "site_id": site, "workflow": "w", "extracted_at": stamp, "p95_latency_seconds": p95}
        return tuple((given | {"records_received": 1000, "records_delivered": 990, "records_valid": None}).get(name) for name in names)

    rows = [row("S1", day, latency(day)) for day in range(110)]
    rows += [rows[3], rows[3], *(row("S2", day, 300 + 400 * (day > 13)) for day in range(27))]
    found = level_shifts.site_level_shifts(spark.createDataFrame(rows, schemas.DAILY)).orderBy("site_id", "start_date").collect()
    moved = [r for r in found if (r.site_id, r.metric) == ("S1", "p95_latency_seconds")]
    assert [((r.start_date - first).days, r.days) for r in moved] == [(0, 40), (40, 35), (75, 35)]
    assert moved[0].shift is None and 250 < moved[1].shift < 350 and -350 < moved[2].shift < -250
    # A constant rate stays whole, a series too short for two levels too, and nulls give no segment.
    assert [(r.site_id, r.days, r.level) for r in found if r.metric == "delivery_rate_pct"] == [("S1", 110, 99.0), ("S2", 27, 99.0)]
    assert [r.days for r in found if (r.site_id, r.metric) == ("S2", "p95_latency_seconds")] == [27]
    assert not [r for r in found if r.metric == "valid_rate_pct"]


def test_series_cut_together_are_cut_like_each_alone():
    rng = np.random.default_rng(1)
    rows = rng.integers(0, 6, size=(9, 13)) + np.repeat(rng.integers(0, 30, size=(9, 4)), 4, axis=1)[:, :13]
    series = [row[: 13 - i % 4] for i, row in enumerate(rows)]
    assert level_shifts.best_cuts(series, 3, 0.5) == [_cheapest(one.tolist(), 3, 0.5) for one in series]
    assert level_shifts.best_cuts([series[0], series[1][:5], series[1][:0]], 3, 0.5)[1:] == [[0], []]

"""Thresholds and fixed parameters of the KPI model."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Thresholds:
    """Materiality thresholds used to flag a site-day.

    delivery_drop_pp / valid_drop_pp: a rate more than this many percentage
    points below the site baseline flags the day.
    p95_ratio: a p95 latency above this multiple of the baseline flags the day.
    retry_alert: a maximum retry count at or above this flags the day (any
    failed batch flags it too).
    wow_volume_pct: weekly received-volume swing that is reported (never a flag).
    rule_breach_pct: a rule failure rate above this counts as a breach.
    """

    delivery_drop_pp: float = 2.0
    valid_drop_pp: float = 2.0
    p95_ratio: float = 1.5
    retry_alert: int = 2
    wow_volume_pct: float = 15.0
    rule_breach_pct: float = 1.0


DEFAULT = Thresholds()

# Scope value of a change that applies to the whole fleet.
FLEET_SCOPE = "CONDUIT"

# A batch row is late when it reaches the log more than this many hours after
# the end of the UTC day on which the batch started.
LATE_ALLOWANCE_HOURS = 48

# Fixed reference period for frozen baselines (inclusive bounds).
REFERENCE_PERIOD = (dt.date(2026, 1, 5), dt.date(2026, 2, 1))

# Dispersion-scaled flags: k standard deviations below baseline.
SIGMA_K = 4.0

# Reconciliation monitor band on the ratio to the site's median ratio.
RECONCILIATION_BAND = (0.5, 2.0)

# Previous load mark of the incremental batch-mart reload.
PREVIOUS_LOAD_MARK = dt.datetime(2026, 7, 6, 0, 0, 0, tzinfo=dt.timezone.utc)

# Bounds of the nightly loads that build up a store; one more load takes all later rows.
NIGHTLY_BOUNDS = tuple(dt.datetime(2026, month, day, tzinfo=dt.timezone.utc) for month, day in ((5, 4), (6, 1), (7, 6)))

# Freshness: a site more than this many days behind the fleet is stale.
STALE_AFTER_DAYS = 1

# Persistence rule: incidents shorter than this are treated as blips.
MIN_INCIDENT_DAYS = 2

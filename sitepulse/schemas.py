"""Declared schemas of the source extracts and of the published marts.

Sources are never read with schema inference: each one is checked against
its declared ``StructType`` (see ``sitepulse.sources.catalog``).
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
}


def _struct(spec: str) -> T.StructType:
    """Build a nullable StructType from 'name type, name type, ...' with flat types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


DAILY = _struct(
    "event_date date, site_id string, workflow string, records_received long, "
    "records_delivered long, records_valid long, p95_latency_seconds long, "
    "bytes_per_record long, extracted_at timestamp"
)

EVENTS = _struct(
    "transfer_id string, event_ts_utc timestamp, site_id string, status string, "
    "retry_count long, duration_seconds long, record_count long, error_message string, "
    "loaded_at timestamp"
)

RULES = _struct(
    "event_date date, site_id string, rule_id string, records_evaluated long, "
    "records_failed long"
)

CHANGES = _struct(
    "change_ts_utc timestamp, change_id string, scope string, change_type string, "
    "description string, environment string"
)

RESTATEMENTS = _struct(
    "event_date date, site_id string, workflow string, records_received long, "
    "records_delivered long, records_valid long, p95_latency_seconds long, "
    "bytes_per_record long, restated_at timestamp"
)

SOURCES = {
    "transfer_daily": DAILY,
    "batch_events": EVENTS,
    "rule_results": RULES,
    "change_log": CHANGES,
    "daily_restatements": RESTATEMENTS,
}

# The eight funnel columns of a daily row, in published order.
DAILY_COLUMNS = [f.name for f in DAILY.fields if f.name != "extracted_at"]

BATCH_MART = _struct(
    "event_date date, site_id string, batches_total long, batches_failed long, "
    "batches_retried long, max_retry_count long, max_batch_duration_s long"
)

RULE_MART = _struct(
    "event_date date, site_id string, rule_id string, records_evaluated long, "
    "records_failed long, rule_fail_pct double"
)

CORE = _struct(
    "event_date date, site_id string, workflow string, records_received long, "
    "records_delivered long, records_valid long, p95_latency_seconds long, "
    "bytes_per_record long, delivery_rate_pct double, valid_rate_pct double, "
    "batches_total long, batches_failed long, batches_retried long, max_retry_count long, "
    "max_batch_duration_s long, dq_worst_rule_fail_pct double, dq_rules_breaching long, "
    "dq_worst_rule_id string, dq_breaching_rule_ids string, baseline_delivery_pct double, "
    "baseline_valid_pct double, baseline_p95_s double, flag_delivery boolean, "
    "flag_valid boolean, flag_latency boolean, flag_retry boolean, any_flag boolean"
)

WEEKLY = _struct(
    "site_id string, week_start date, records_received long, records_delivered long, "
    "records_valid long, wow_received_pct double, flag_volume_swing boolean, "
    "delivery_rate_pct double, valid_rate_pct double, worst_daily_p95_seconds long, "
    "median_daily_p95_seconds double, batches_failed long, batches_retried long, "
    "flagged_days long"
)

# Published marts by table name.
MARTS = {
    "batch_reliability": BATCH_MART,
    "rule_failure_rates": RULE_MART,
    "site_day_core": CORE,
    "weekly_scorecard": WEEKLY,
    "flagged_days": CORE,
}

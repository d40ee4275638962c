"""Questions that follow an incident: recurring errors, changes that were undone, volume nobody flagged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.config import FLEET_SCOPE
from sitepulse.functions import hours_between, iso_weekday, utc_date
from sitepulse.operators.analyses import _CHANGES_CTE, clean_changes
from sitepulse.operators.hygiene import has_failed
from sitepulse.operators.incidents import INCIDENTS_SQL, run_anchor
from sitepulse.operators.marts import CORE_SQL, named_columns

#: A day dips if its volume is more than this share below the expected one.
DIP_SHARE = 0.15
#: Days after a dip in which missing records may still come.
CATCH_UP_DAYS = 7


def message_signature(message: Column) -> Column:
    """What messages of one cause have in common: their first line in lower case, words with digits as ``#``.

    Ids, times and stack traces differ from batch to batch and drop out.  A blank message gives ''.
    """
    line = F.regexp_extract(message, r"(?U)^\s*([^\n\r]*)", 1)
    words = F.array_remove(F.split(F.lower(line), r"(?U)\s+"), "")
    return F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), "#").otherwise(w)), " ")


def failure_signatures(events: DataFrame, incidents: DataFrame) -> DataFrame:
    """Recurring causes in the batch log, with the batches, sites and incidents that each one touches.

    Batches are counted per signature, site and day before anything else, so a message that every
    site logs costs one row per site-day from then on.
    """
    c = F.col
    transfers = events.where(c("error_message").isNotNull()).select(
        "transfer_id", "site_id", "event_ts_utc", message_signature(c("error_message")).alias("signature"), F.coalesce(has_failed(), F.lit(False)).alias("_failed")
    )
    days = transfers.distinct().groupBy("signature", "site_id", utc_date("event_ts_utc").alias("event_date")).agg(
        F.count("*").alias("batches"),
        F.count_if("_failed").alias("failed"),
        F.min("event_ts_utc").alias("first_seen"),
        F.max("event_ts_utc").alias("last_seen"),
    )
    dates = incidents.select("site_id", "start_date", F.explode(F.sequence("start_date", "end_date")).alias("event_date"))

    def totals() -> list[Column]:
        return [F.sum("batches").alias("batches"), F.sum("failed").alias("failed"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]

    # A site has at most one incident per day, so its set of incidents is no longer than the calendar.
    sites = days.join(dates, ["site_id", "event_date"], "left").groupBy("signature", "site_id").agg(*totals(), F.size(F.collect_set("start_date")).alias("incidents"))
    found = sites.groupBy("signature").agg(*totals(), F.count("site_id").alias("sites"), F.sum("incidents").alias("incidents"))
    return found.select("signature", "batches", "failed", "sites", "first_seen", "last_seen", "incidents")


def rollback_links(incidents: DataFrame, changes: DataFrame, fleet_scope: str = FLEET_SCOPE) -> DataFrame:
    """Each rollback with the change it undid, and the incidents that began and ended with that change.

    The undone change is the latest earlier one of the same scope and environment that is no
    rollback itself.  Both happening at one time is context, not proof of a cause.
    """
    c = F.col
    rolls_back = F.lower(F.regexp_replace("change_type", r"(?U)^\s+|\s+$", "")) == "rollback"
    clean = clean_changes(changes, fleet_scope).withColumn("_rolls_back", rolls_back).withColumn("_at", F.unix_micros("change_ts_utc"))
    # Of the changes made at one time, the one with the smallest id stands for all.
    line = ["scope_norm", "environment"]
    nth = F.row_number().over(Window.partitionBy(*line, "_at", "_rolls_back").orderBy("change_id"))
    change = F.struct("change_id", "change_type", "change_ts_utc", "change_date")
    earlier = Window.partitionBy(*line).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    linked = (
        clean.withColumn("_change", F.when(~c("_rolls_back") & (nth == 1), change))
        .withColumn("undone", F.last("_change", ignorenulls=True).over(earlier))
        .where("_rolls_back")
        .select("change_id", "change_ts_utc", "change_date", "scope_norm", "undone")
    )
    # Incidents are counted by their dates first, for their own site and for the whole fleet.
    scopes = F.explode(F.array_distinct(F.array("site_id", F.lit(fleet_scope)))).alias("scope_norm")
    begun = incidents.select(scopes, "start_date", "recovered_date").groupBy("scope_norm", "start_date", "recovered_date").agg(F.count("*").alias("_count"))
    ended = c("recovered_date").between(c("change_date"), F.date_add("change_date", 1))
    counted = (
        linked.join(begun, "scope_norm")
        .where(c("start_date").between(c("undone.change_date"), c("change_date")))
        .groupBy("change_id")
        .agg(F.sum("_count").alias("_begun"), F.sum(F.when(ended, c("_count"))).alias("_ended"))
    )
    count = lambda name: F.when(c("undone").isNotNull(), F.coalesce(name, F.lit(0))).cast("long")
    return linked.join(counted, "change_id", "left").select(
        "change_id",
        "change_ts_utc",
        "scope_norm",
        c("undone.change_id").alias("undone_change_id"),
        c("undone.change_type").alias("undone_change_type"),
        hours_between("change_ts_utc", "undone.change_ts_utc").alias("live_hours"),
        count("_begun").alias("incidents_while_live"),
        count("_ended").alias("ended_with_rollback"),
    )


def volume_dip_windows(core: DataFrame, dip_share: float = DIP_SHARE) -> DataFrame:
    """Runs of days on which a site received far fewer records than usual, flagged or not, and what came later.

    Usual is the mean of the site's unflagged rows on the same weekday.  The core lies together by
    site already, and everything here happens within a site.
    """
    c = F.col
    normal = F.when(~c("any_flag"), c("records_received"))
    days = core.groupBy("site_id", "event_date").agg(
        F.avg("records_received").alias("volume"), F.sum(normal).alias("_sum"), F.count(normal).alias("_rows"), F.bool_or("any_flag").alias("flagged")
    )
    weekday = Window.partitionBy("site_id", iso_weekday("event_date"))
    days = days.withColumn("expected", F.try_divide(F.sum("_sum").over(weekday).cast("double"), F.sum("_rows").over(weekday)))
    week_after = Window.partitionBy("site_id").orderBy(F.unix_date("event_date")).rangeBetween(1, CATCH_UP_DAYS)
    days = days.withColumn("_later", F.sum(c("volume") - c("expected")).over(week_after))
    dips = days.where(c("volume") < c("expected") * (1 - dip_share)).withColumn("_run", run_anchor())
    return (
        dips.groupBy("site_id", "_run")
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("end_date"),
            F.count("*").alias("days"),
            F.sum("volume").alias("received"),
            F.sum("expected").alias("expected"),
            F.count_if("flagged").alias("flagged_days"),
            F.max_by("_later", "event_date").alias("catch_up"),
        )
        .select("site_id", "start_date", "end_date", "days", "received", "expected", (c("expected") - c("received")).alias("missing"), "flagged_days", "catch_up")
    )


# Reference SQL (DuckDB dialect).
FAILURE_SIGNATURES_SQL = CORE_SQL + INCIDENTS_SQL + r""",
msg AS (
  SELECT DISTINCT transfer_id, site_id, event_ts_utc, CAST(timezone('UTC', event_ts_utc) AS DATE) AS d,
         coalesce(lower(trim(status)) IN ('failed', 'timeout'), false) AS bad,
         string_split_regex(lower(regexp_extract(error_message, '^[\s\x0B\x{85}\p{Z}]*([^\n\r]*)', 1)), '[\s\x0B\x{85}\p{Z}]+') AS words
  FROM batch_events WHERE error_message IS NOT NULL),
sig AS (
  SELECT * EXCLUDE (words), array_to_string(list_transform(list_filter(words, lambda w: w <> ''),
         lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), ' ') AS signature FROM msg)
SELECT signature, count(DISTINCT transfer_id), count(DISTINCT transfer_id) FILTER (WHERE bad), count(DISTINCT s.site_id), min(event_ts_utc), max(event_ts_utc),
       count(DISTINCT (i.site_id, i.start_date)) FILTER (WHERE i.site_id IS NOT NULL)
FROM sig s LEFT JOIN incidents i ON i.site_id = s.site_id AND s.d BETWEEN i.start_date AND i.end_date
GROUP BY signature
"""
FAILURE_SIGNATURES_SQL = named_columns(FAILURE_SIGNATURES_SQL, ["signature", "batches", "failed", "sites", "first_seen", "last_seen", "incidents"])

ROLLBACK_LINKS_SQL = CORE_SQL + INCIDENTS_SQL + _CHANGES_CTE + """,
typed AS (SELECT DISTINCT ch.*, l.environment, lower(trim(ch.change_type)) = 'rollback' AS back, CAST(timezone('UTC', ch.change_ts_utc) AS DATE) AS d
          FROM ch JOIN change_log l USING (change_id)),
linked AS (
  SELECT r.change_id, r.change_ts_utc, r.scope_norm, r.fleet_wide, r.d, u.change_id AS uid, u.change_type AS utype, u.change_ts_utc AS uts, u.d AS ud
  FROM typed r LEFT JOIN typed u ON NOT u.back AND u.scope_norm = r.scope_norm AND u.environment IS NOT DISTINCT FROM r.environment AND u.change_ts_utc < r.change_ts_utc
  WHERE r.back QUALIFY row_number() OVER (PARTITION BY r.change_id ORDER BY u.change_ts_utc DESC NULLS LAST, u.change_id) = 1)
SELECT change_id, change_ts_utc, scope_norm, uid, utype, (epoch_us(change_ts_utc) - epoch_us(uts)) / 3600000000.0,
       CASE WHEN uid IS NOT NULL THEN count(i.site_id) END,
       CASE WHEN uid IS NOT NULL THEN count(i.site_id) FILTER (WHERE i.recovered_date IN (l.d, l.d + 1)) END
FROM linked l LEFT JOIN incidents i ON (l.fleet_wide OR i.site_id = l.scope_norm) AND i.start_date BETWEEN l.ud AND l.d
GROUP BY change_id, change_ts_utc, scope_norm, uid, utype, uts
"""
ROLLBACK_LINKS_SQL = named_columns(
    ROLLBACK_LINKS_SQL,
    ["change_id", "change_ts_utc", "scope_norm", "undone_change_id", "undone_change_type", "live_hours", "incidents_while_live", "ended_with_rollback"],
)

VOLUME_DIP_WINDOWS_SQL = CORE_SQL + """,
ref AS (SELECT site_id, isodow(event_date) AS wd, avg(records_received) AS expected FROM core WHERE NOT any_flag GROUP BY ALL),
vol AS (SELECT site_id, event_date, avg(records_received) AS volume, bool_or(any_flag) AS flagged FROM core GROUP BY ALL),
days AS (SELECT v.*, expected FROM vol v LEFT JOIN ref r ON r.site_id = v.site_id AND r.wd = isodow(event_date)),
dips AS (SELECT *, event_date - CAST(row_number() OVER (PARTITION BY site_id ORDER BY event_date) AS INTEGER) AS run FROM days WHERE volume < expected * 0.85),
runs AS (
  SELECT site_id, min(event_date) AS start_date, max(event_date) AS end_date, count(*) AS days, sum(volume) AS received, sum(expected) AS expected,
         count(*) FILTER (WHERE flagged) AS flagged_days FROM dips GROUP BY site_id, run)
SELECT r.site_id, start_date, end_date, days, received, r.expected, r.expected - received, flagged_days,
       (SELECT sum(d.volume - d.expected) FROM days d WHERE d.site_id = r.site_id AND d.event_date BETWEEN end_date + 1 AND end_date + 7)
FROM runs r
"""
VOLUME_DIP_WINDOWS_SQL = named_columns(
    VOLUME_DIP_WINDOWS_SQL, ["site_id", "start_date", "end_date", "days", "received", "expected", "missing", "flagged_days", "catch_up"]
)

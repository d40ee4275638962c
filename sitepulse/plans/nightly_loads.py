"""Nightly loads into a store of versioned marts.

A load takes what arrived since the last one (new days, corrections and late batches), brings the
daily table, the batch mart, the core, the weekly scorecard and the flagged days up to date, and
publishes them together as the next version.

The tables are kept in parts, one per group of sites.  A load writes new files for the parts it
touches and never changes old ones.  Last, it appends one row to the table of versions, which says
where each part of each table lies, how far the load came and what it changed.  Readers follow that
row, so they move from one whole version to the next at once; a load that stops half way leaves
nothing that anyone reads, and the next attempt starts from the last whole version.  Parts that two
versions share need not be read to compare them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse import schemas
from sitepulse.config import NIGHTLY_BOUNDS
from sitepulse.functions import sum0
from sitepulse.operators import incremental, marts
from sitepulse.operators.marts import KEY
from sitepulse.schemas import DAILY_COLUMNS
from sitepulse.session import run_folder
from sitepulse.sources import read_source

#: Groups of sites that are stored together; fixed for the life of a store.
SITE_PARTS = 32
PART = T.StructField("part", T.IntegerType())
PART_KEY = ["part", "site_id", "event_date"]
DAILY_TABLE = T.StructType([*(f for f in schemas.DAILY.fields if f.name in DAILY_COLUMNS), T.StructField("version_ts", T.TimestampType())])
TABLES = {"daily_table": DAILY_TABLE} | {
    name: schemas.MARTS[name] for name in ("batch_reliability", "site_day_core", "weekly_scorecard", "flagged_days")
}
#: All that a version stores: its tables, and the rule summary, which a load makes anew only where rule results changed.
STORED = TABLES | {
    "rule_day_summary": T.StructType([f for f in schemas.CORE.fields if f.name in KEY or f.name.startswith("dq_")]),
}
KEYS = {name: ["site_id", "week_start"] if name == "weekly_scorecard" else KEY for name in TABLES}
#: Descriptive columns, which do not count when versions are compared.
DESCRIPTIVE = ["workflow", "bytes_per_record", "version_ts"]
BASELINES = ["baseline_delivery_pct", "baseline_valid_pct", "baseline_p95_s"]
REPORT = ["keys_inserted", "keys_updated", "keys_total", "records_received", "batch_site_days", "flagged_days"]
VERSION = (
    "version long, as_of timestamp, reached long, rules map<int, string>, "
    "parts array<struct<table_name: string, part: int, folder: string>>, " + ", ".join(f"{c} long" for c in REPORT)
)


def site_part() -> Column:
    """The part that a site belongs to."""
    return F.pmod(F.xxhash64("site_id"), F.lit(SITE_PARTS)).cast("int")


def by_part(df: DataFrame) -> DataFrame:
    """Rows with the ``part`` of their site, each part in one task.

    What is grouped, joined or ranked by part and site first is neither shuffled again nor sorted
    again when it is stored.
    """
    return df.withColumn("part", site_part()).repartitionById(SITE_PARTS, "part")


def published_versions(spark: SparkSession, store: str) -> DataFrame:
    """All published versions of a store: number, bound and report of each load, and where the tables lie."""
    return spark.read.schema(VERSION).parquet(f"{store}/versions")


def _version(spark: SparkSession, store: str, version: int | None = None) -> Row | None:
    """One version, or the latest one; None if there is none."""
    try:
        known = published_versions(spark, store)
    except AnalysisException as problem:
        if "PATH_NOT_FOUND" in str(problem):
            return None
        raise
    return (known if version is None else known.where(F.col("version") == version)).orderBy(F.desc("version")).first()


def _read_parts(spark: SparkSession, name: str, parts: Iterable[Row]) -> DataFrame:
    """The rows of some parts of a table."""
    folders = [f"{p.folder}/{name}/part={p.part}" for p in parts if p.table_name == name]
    return spark.read.schema(STORED[name]).parquet(*folders) if folders else spark.createDataFrame([], STORED[name])


def read_version(spark: SparkSession, store: str, name: str, version: int | None = None) -> DataFrame:
    """A published table, as of a version or of the latest one."""
    found = _version(spark, store, version)
    if found is None:
        raise LookupError(f"{store} has no version {version or ''}")
    return _read_parts(spark, name, found.parts)


def _write_parts(df: DataFrame, name: str, folder: str) -> list[Row]:
    """Store a table by parts; returns the parts that have rows.  Rows from ``by_part`` stay in their tasks."""
    columns = [F.col(f.name).cast(f.dataType) for f in STORED[name].fields]
    dealt = df if "part" in df.columns else by_part(df)
    dealt.select(*columns, "part").write.partitionBy("part").parquet(f"{folder}/{name}")
    stored = df.sparkSession.read.schema(T.StructType([*STORED[name].fields, PART])).parquet(f"{folder}/{name}")
    return [Row(table_name=name, part=r.part, folder=folder) for r in stored.select("part").distinct().collect()]


def latest_daily_rows(rows: DataFrame) -> DataFrame:
    """One row per site-day: the latest to arrive, and of rows that arrive together the greatest; ``part`` is kept."""
    order = ["version_ts", "records_received", "records_delivered", "records_valid", "p95_latency_seconds", "workflow", "bytes_per_record"]
    keys = _keys(rows)
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("row")).select(*keys, "row.*")
    return latest.select(*DAILY_TABLE.names, *(k for k in keys if k == "part"))


def _keys(rows: DataFrame) -> list[str]:
    return PART_KEY if "part" in rows.columns else KEY


def merged_batches(rows: DataFrame) -> DataFrame:
    """One batch mart from those of several loads; its counts add up, so the log is not read again."""
    return rows.groupBy(*_keys(rows)).agg(
        *(F.sum(c).alias(c) for c in ("batches_total", "batches_failed", "batches_retried")),
        *(F.max(c).alias(c) for c in ("max_retry_count", "max_batch_duration_s")),
    )


class Extracts:
    """What loads take their rows from.  Loads that share it check the schema of every file only once."""

    def __init__(self, spark: SparkSession, path: str):
        self._read = lambda name: read_source(spark, path, name)

    @cached_property
    def versions(self) -> DataFrame:
        """Daily rows and their corrections."""
        return incremental.daily_versions(self._read("transfer_daily"), self._read("daily_restatements"))

    @cached_property
    def events(self) -> DataFrame:
        return self._read("batch_events")

    @cached_property
    def rules(self) -> DataFrame:
        return self._read("rule_results")

    @cached_property
    def rule_marks(self) -> dict[int, str]:
        """For each part a number that changes with its rule results."""
        content = F.sum(F.xxhash64(*schemas.RULES.names).cast("decimal(38,0)")).cast("string")
        return {r.part: r.content for r in self.rules.groupBy(site_part().alias("part")).agg(content.alias("content")).collect()}


def _together(*steps: Callable[[], object]) -> list:
    """The results of steps that don't need each other; they run at the same time, so that no core waits for the last task of one."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(step) for step in steps]]


def load(spark: SparkSession, path: str, store: str, number: int, as_of: dt.datetime | None = None, extracts: Extracts | None = None) -> None:
    """Load what arrived since the version before and up to ``as_of`` (None: all there is) as version ``number``.

    Nothing happens if that version is there already, so a load can be repeated.  Rule results
    have no arrival time: all of them count, and sites whose results changed are refreshed.
    ``extracts`` are those of ``path``, if another load has read them already.
    """
    last = _version(spark, store)
    if last and last.version >= number:
        return
    extracts = extracts or Extracts(spark, path)
    versions, events, rules = extracts.versions, extracts.events, extracts.rules
    if as_of is None:
        times = versions.select("version_ts").union(events.select("loaded_at"))
        end = times.agg(F.max(F.unix_micros("version_ts"))).first()[0]
    else:
        end = round(as_of.timestamp() * 1_000_000)
    reached = last.reached if last else None
    end = reached if end is None else end

    def arriving(rows: DataFrame, time: str) -> DataFrame:
        since = F.lit(True) if reached is None else F.col(time) > F.timestamp_micros(F.lit(reached))
        return rows.where(since & (F.col(time) <= F.timestamp_micros(F.lit(end).cast("long"))))

    # Each attempt has a folder of its own; what a stopped one leaves there is never read.
    folder = f"{store}/data/{uuid.uuid4().hex}"
    arrived = arriving(versions, "version_ts").select(*DAILY_TABLE.names, site_part().alias("part"))
    batches = marts.batch_reliability(arriving(events, "loaded_at")).select("*", site_part().alias("part"))
    *_, rule_marks = _together(
        lambda: arrived.write.parquet(f"{folder}/new_versions"), lambda: batches.write.parquet(f"{folder}/new_batches"), lambda: extracts.rule_marks
    )
    new_versions, new_batches = (spark.read.parquet(f"{folder}/{name}") for name in ("new_versions", "new_batches"))

    known_marks = last.rules if last else {}
    touched = {r.part for r in new_versions.select("part").union(new_batches.select("part")).distinct().collect()}
    touched |= {part for part in {*rule_marks, *known_marks} if rule_marks.get(part) != known_marks.get(part)}
    before = [p for p in last.parts if p.part in touched] if last else []
    parts = [p for p in last.parts if p.part not in touched] if last else []

    # The summary of rule results holds for as long as the results of its part stay the same.
    renewed = {part for part in touched if rule_marks.get(part) != known_marks.get(part)}
    kept = [p for p in before if p.table_name == "rule_day_summary" and p.part not in renewed]
    rule_days = by_part(marts.rule_day_summary(rules.where(site_part().isin(*renewed)))) if renewed else None

    held, new_versions, new_batches = _read_parts(spark, "daily_table", before), new_versions.drop("part"), new_batches.drop("part")
    daily = latest_daily_rows(by_part(held.unionByName(new_versions)))
    batch_days = merged_batches(by_part(_read_parts(spark, "batch_reliability", before).unionByName(new_batches)))
    fresh = kept + sum(_together(
        lambda: _write_parts(rule_days, "rule_day_summary", folder) if renewed else [],
        lambda: _write_parts(daily, "daily_table", folder),
        lambda: _write_parts(batch_days, "batch_reliability", folder),
    ), [])
    sides = (by_part(_read_parts(spark, name, fresh)) for name in ("daily_table", "batch_reliability", "rule_day_summary"))
    fresh += _write_parts(marts.core_from_marts(*sides, keys=PART_KEY), "site_day_core", folder)
    core, parts = _read_parts(spark, "site_day_core", fresh), parts + fresh

    # The daily table has one row per key and loses none, so what it grew by are the new keys.
    weekly, flagged, keys, already, totals, batch_site_days = _together(
        lambda: _write_parts(marts.weekly_scorecard(by_part(core), site=PART_KEY[:2]), "weekly_scorecard", folder),
        lambda: _write_parts(marts.flagged_days(core), "flagged_days", folder),
        new_versions.select(*KEY).distinct().count,
        held.count,
        lambda: _read_parts(spark, "daily_table", parts).agg(F.count("*"), sum0("records_received")).first(),
        new_batches.count,
    )
    parts += weekly + flagged
    inserted = _read_parts(spark, "daily_table", fresh).count() - already
    report = [inserted, keys - inserted, *totals, batch_site_days, _read_parts(spark, "flagged_days", parts).count()]
    _publish(spark, store, (number, as_of, end, rule_marks, parts, *report))


def _publish(spark: SparkSession, store: str, version: tuple) -> None:
    """Append a version to the table of versions: one row in one file, which appears whole or not at all."""
    spark.createDataFrame([version], VERSION).coalesce(1).write.mode("append").parquet(f"{store}/versions")


def load_all(spark: SparkSession, path: str, store: str, bounds: Iterable[dt.datetime] = NIGHTLY_BOUNDS) -> None:
    """One load for each bound, and one for all that arrived after them."""
    extracts = Extracts(spark, path)
    for number, as_of in enumerate([*bounds, None], 1):
        load(spark, path, store, number, as_of, extracts)


def compare_versions(spark: SparkSession, store: str, name: str, older: int, newer: int) -> DataFrame:
    """The rows of a table by key in two versions: the key, ``before`` and ``after``, null where a row is absent.

    Parts that both versions share are not read, so the rows of untouched sites are left out.
    Version 0 is the empty store.
    """
    old, new = ((_version(spark, store, v) if v else Row(parts=[])).parts for v in (older, newer))
    keys, others = KEYS[name], [c for c in TABLES[name].names if c not in KEYS[name]]
    side = lambda parts: _read_parts(spark, name, parts).select(*keys, F.struct(*others).alias("row"))
    before, after = side([p for p in old if p not in new]).alias("b"), side([p for p in new if p not in old]).alias("a")
    same_key = reduce(Column.__and__, (F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys))
    found = before.join(after, same_key, "full")
    return found.select(*(F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in keys), F.col("b.row").alias("before"), F.col("a.row").alias("after"))


def _differences(name: str, ignored: Iterable[str]) -> dict[str, Column]:
    """For each compared column, sorted: do ``before`` and ``after`` differ in it, null against a value included?"""
    compared = sorted({*TABLES[name].names} - {*KEYS[name], *ignored})
    return {c: ~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")) for c in compared}


def differing_columns(name: str, ignored: Iterable[str]) -> Column:
    """Names of the columns in which ``before`` and ``after`` differ, null against a value included, sorted."""
    return F.array_compact(F.array(*(F.when(differs, F.lit(c)) for c, differs in _differences(name, ignored).items())))


def _changes_by_version(spark: SparkSession, name: str, published: list[Row]) -> DataFrame:
    """Rows of a table in every version, and how many keys were added, removed or changed since the one before.

    A part stands in one version or in several that follow each other, and is read once for all of
    them.  The rows of a key then lie side by side in the order of versions.
    """
    spans: dict[tuple[int, int], list[Row]] = {}
    for part in {p for v in published for p in v.parts if p.table_name == name}:
        holding = [place for place, v in enumerate(published) if part in v.parts]
        spans.setdefault((holding[0], holding[-1]), []).append(part)
    keys, compared = KEYS[name], sorted({*TABLES[name].names} - {*KEYS[name], *DESCRIPTIVE})
    since, until = F.col("since"), F.col("until")
    held = [
        _read_parts(spark, name, parts).select(*keys, *compared, F.lit(first).alias("since"), F.lit(last).alias("until"))
        for (first, last), parts in spans.items()
    ]
    rows = reduce(DataFrame.unionByName, held or [_read_parts(spark, name, []).select(*keys, *compared, F.lit(0).alias("since"), F.lit(0).alias("until"))])
    by_key = Window.partitionBy(*keys).orderBy("since")
    follows = F.coalesce(F.lag("until").over(by_key) == since - 1, F.lit(False))
    differs = reduce(Column.__or__, (~F.col(c).eqNullSafe(F.lag(c).over(by_key)) for c in compared))
    goes_on = F.coalesce(F.lead("since").over(by_key) == until + 1, F.lit(False))
    judged = rows.select("since", "until", follows.alias("follows"), differs.alias("differs"), goes_on.alias("goes_on"))
    counts = judged.groupBy("since", "until").agg(
        F.count("*").alias("n"), F.count_if(~F.col("follows")).alias("new"), F.count_if(~F.col("goes_on")).alias("ended"),
        F.count_if(F.col("follows") & F.col("differs")).alias("other"),
    )
    at = F.col("place")
    total = lambda column, where: sum0(F.when(where, F.col(column)))
    versions = spark.createDataFrame([(place, v.version, v.as_of) for place, v in enumerate(published)], "place int, version long, as_of timestamp")
    return versions.join(F.broadcast(counts), at.between(since, until + 1), "left").groupBy("version", F.lit(name).alias("table_name"), "as_of").agg(
        total("n", at <= until).alias("row_count"), total("new", at == since).alias("added"),
        total("ended", at == until + 1).alias("removed"), total("other", at == since).alias("changed"),
    )


def snapshot_report(spark: SparkSession, store: str) -> DataFrame:
    """Rows of every table in every version, and how many keys were added, removed or changed since the one before."""
    published = published_versions(spark, store).select("version", "as_of", "parts").orderBy("version").collect()
    return reduce(DataFrame.unionByName, (_changes_by_version(spark, name, published) for name in TABLES))


def core_changes(spark: SparkSession, store: str, older: int, newer: int) -> DataFrame:
    """Every site-day whose core differs between two versions, with the columns that changed.

    ``baseline_only`` marks site-days whose own figures stayed: only their flags changed, because
    the baseline of the site moved.
    """
    before, after = F.col("before").isNotNull(), F.col("after").isNotNull()
    compared = compare_versions(spark, store, "site_day_core", older, newer).select(
        *KEY,
        F.when(~before, "added").when(~after, "removed").otherwise("changed").alias("change"),
        F.when(before & after, differing_columns("site_day_core", [*DESCRIPTIVE, *BASELINES])).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("before.any_flag").alias("flag_before"),
        F.col("after.any_flag").alias("flag_after"),
    )
    flags_only = F.forall("changed_columns", lambda c: (c == "any_flag") | c.startswith("flag_"))
    return compared.where("change <> 'changed' OR size(changed_columns) > 0").withColumn("baseline_only", (F.col("change") == "changed") & flags_only)


def _store(spark: SparkSession, out: str | None, path: str) -> str:
    """A store with all loads of ``path``: the folder ``out``, or a new one under the shared folder."""
    store = out.rstrip("/") if out else run_folder(spark, "nightly_loads")
    load_all(spark, path, store)
    return store


def incremental_nightly_load(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Run the nightly loads over the extracts in ``path`` and report what each one changed."""
    found = published_versions(spark, _store(spark, out, path))
    return found.select(F.col("version").alias("load_no"), "as_of", *REPORT)


def mart_snapshots(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Publish a version of all marts after each nightly load and report how the versions differ."""
    return snapshot_report(spark, _store(spark, out, path))


def core_version_diff(spark: SparkSession, path: str, out: str | None = None, older: int = 3, newer: int = 4) -> DataFrame:
    """Site-days whose core differs between two published versions of the nightly loads."""
    return core_changes(spark, _store(spark, out, path), older, newer)


# Reference SQL (DuckDB dialect) for the report of the loads: each one is stated from the rows that
# had arrived by its bound.
NIGHTLY_LOADS_SQL = """
WITH bounds(n, since, upto) AS (VALUES
  (1, TIMESTAMPTZ '0001-01-01 00:00:00+00', TIMESTAMPTZ '2026-05-04 00:00:00+00'),
  (2, TIMESTAMPTZ '2026-05-04 00:00:00+00', TIMESTAMPTZ '2026-06-01 00:00:00+00'),
  (3, TIMESTAMPTZ '2026-06-01 00:00:00+00', TIMESTAMPTZ '2026-07-06 00:00:00+00'),
  (4, TIMESTAMPTZ '2026-07-06 00:00:00+00', TIMESTAMPTZ '9999-01-01 00:00:00+00')),
v AS (
  SELECT event_date AS d, site_id AS s, extracted_at AS t, records_received AS r, records_delivered AS dl, records_valid AS va,
         p95_latency_seconds AS p FROM transfer_daily
  UNION ALL SELECT event_date, site_id, restated_at, records_received, records_delivered, records_valid, p95_latency_seconds
  FROM daily_restatements),
latest AS (
  SELECT n, d, s, r, dl, va, p FROM bounds JOIN v ON t <= upto
  QUALIFY row_number() OVER (PARTITION BY n, d, s ORDER BY t DESC, r DESC NULLS LAST, dl DESC NULLS LAST, va DESC NULLS LAST, p DESC NULLS LAST) = 1),
keys AS (
  SELECT n, count(*) FILTER (WHERE first > since) AS inserted, count(*) FILTER (WHERE first <= since AND new) AS updated
  FROM (SELECT n, since, d, s, min(t) AS first, bool_or(t > since) AS new FROM bounds JOIN v ON t <= upto GROUP BY ALL) GROUP BY n),
e AS (SELECT CAST(timezone('UTC', event_ts_utc) AS DATE) AS d, site_id AS s, loaded_at AS t, status = 'failed' OR retry_count >= 2 AS bad
      FROM batch_events WHERE site_id IS NOT NULL),
batches AS (SELECT n, count(DISTINCT (d, s)) AS days FROM bounds JOIN e ON t > since AND t <= upto GROUP BY n),
bad AS (SELECT DISTINCT n, d, s FROM bounds JOIN e ON t <= upto WHERE bad),
rated AS (
  SELECT *, round_even(CAST(dl AS DOUBLE) / nullif(r, 0) * 100 * 100, 0) / 100 AS dr, round_even(CAST(va AS DOUBLE) / nullif(dl, 0) * 100 * 100, 0) / 100 AS vr
  FROM latest),
base AS (SELECT n, s, round_even(median(dr) * 100, 0) / 100 AS bd, round_even(median(vr) * 100, 0) / 100 AS bv, round_even(median(p) * 100, 0) / 100 AS bp FROM rated GROUP BY ALL),
flagged AS (
  SELECT r.n, count(*) AS days FROM rated r JOIN base b ON r.n = b.n AND r.s = b.s LEFT JOIN bad ON bad.n = r.n AND bad.d = r.d AND bad.s = r.s
  WHERE coalesce(dr < bd - 2, false) OR coalesce(vr < bv - 2, false) OR coalesce(p > 1.5 * bp, false) OR bad.n IS NOT NULL GROUP BY r.n)
SELECT b.n, CASE WHEN b.n < 4 THEN upto END, coalesce(inserted, 0), coalesce(updated, 0),
       (SELECT count(*) FROM latest l WHERE l.n = b.n), CAST(coalesce((SELECT sum(r) FROM latest l WHERE l.n = b.n), 0) AS BIGINT),
       coalesce(batches.days, 0), coalesce(flagged.days, 0)
FROM bounds b LEFT JOIN keys ON keys.n = b.n LEFT JOIN batches ON batches.n = b.n LEFT JOIN flagged ON flagged.n = b.n
"""
NIGHTLY_LOADS_SQL = marts.named_columns(NIGHTLY_LOADS_SQL, ["load_no", "as_of", *REPORT])

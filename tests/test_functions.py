"""Column helpers: rounding, percentages, UTC calendar and text formatting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sitepulse.functions import (
    day_start_ts,
    english_list,
    iso_weekday,
    month_day,
    one_decimal,
    pct,
    rnd,
    thousands,
    utc_date,
    utc_hour,
    week_start,
)


def _one(spark, expr, schema="x double", value=None):
    df = spark.createDataFrame([(value,)], schema)
    return df.select(expr.alias("y")).first().y


def test_rnd_rounds_half_to_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(99.865,), (99.875,), (0.125,), (2.5,), (None,)], "x double")
    got = [r.y for r in df.select(rnd("x", 2).alias("y")).collect()]
    # NumPy: np.round(99.865, 2) == 99.86, np.round(99.875, 2) == 99.88, np.round(0.125, 2) == 0.12
    assert got == [99.86, 99.88, 0.12, 2.5, None]


def test_median_of_two_rates_rounds_like_numpy(spark):
    df = spark.createDataFrame([("s", 99.86), ("s", 99.87)], "site string, r double")
    got = df.groupBy("site").agg(rnd(F.median("r"), 2).alias("m")).first().m
    assert got == 99.86


def test_pct_is_null_on_zero_or_null_divisor(spark):
    df = spark.createDataFrame([(5, 0), (None, 3), (3, 4), (0, 0)], "a long, b long")
    got = [r.y for r in df.select(pct("a", "b").alias("y")).collect()]
    assert got == [None, None, 75.0, None]


def test_utc_date_and_hour_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        # 23:30 at -02:00 is 01:30 UTC on the next day.
        df = spark.sql("SELECT TIMESTAMP '2026-03-02 23:30:00-02:00' AS ts")
        row = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h")).first()
        assert row.d == dt.date(2026, 3, 3)
        assert row.h == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_day_start_and_week_helpers(spark):
    df = spark.createDataFrame([(dt.date(2026, 7, 5),)], "d date")
    row = df.select(
        F.unix_micros(day_start_ts("d", 1)).alias("u"),
        week_start("d").alias("w"),
        iso_weekday("d").alias("wd"),
        month_day("d").alias("md"),
    ).first()
    assert row.u == int(dt.datetime(2026, 7, 6, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.w == dt.date(2026, 6, 29)
    assert row.wd == 7
    assert row.md == "Jul 5"


def test_one_decimal_rounds_the_binary_value(spark):
    df = spark.createDataFrame([(99.35,), (99.25,), (1234.56,), (None,)], "x double")
    got = [r.y for r in df.select(one_decimal("x").alias("y")).collect()]
    assert got == [f"{99.35:.1f}", f"{99.25:.1f}", "1234.6", None]


def test_thousands_and_english_list(spark):
    assert _one(spark, thousands(F.col("x")), "x long", 409442) == "409,442"
    df = spark.createDataFrame(
        [([],), (["delivery"],), (["delivery", "latency"],), (["delivery", "data quality", "retries"],)],
        "a array<string>",
    )
    got = [r.y for r in df.select(english_list("a").alias("y")).collect()]
    assert got == ["", "delivery", "delivery and latency", "delivery, data quality and retries"]


def test_utc_date_floors_before_the_epoch(spark):
    df = spark.sql("SELECT TIMESTAMP '1969-12-31 23:00:00+00:00' AS ts")
    row = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h")).first()
    assert row.d == dt.date(1969, 12, 31) and row.h == 23

"""Lasting shifts in a site's normal level, found by cutting its days into segments.

One baseline for the whole window hides a site that settled at a new level.  Here each site's
daily values are cut where that brings them closest to the medians of their segments, with a
price on every segment that grows with the noise of the site, so single bad days cut nothing.
The best cut is found exactly by dynamic programming over the days of one site and metric.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions import rnd
from sitepulse.operators.marts import KEY, with_daily_rates

METRICS = ["delivery_rate_pct", "valid_rate_pct", "p95_latency_seconds"]
LEAST_DAYS = 14
#: Price of a segment, in mean absolute distances times the logarithm of the number of days.
SEGMENT_PRICE = 3.0
#: Values are medians of at most two decimals, so they are whole in this unit and their distances exact.
UNITS = 200
SAME_TOTAL = 1e-6
#: Pairs of a start and an end that a task holds at once.
SPANS_AT_ONCE = 500_000


def span_distances(values: np.ndarray) -> np.ndarray:
    """Summed absolute distance from their median of the values from each place to each later one.

    ``values`` holds series of one length as rows.  The values after each start form a list in order
    of size.  They are taken out from the last one on, so the median moves by one place at most, and
    the one taken out had added its distance from the middle values that remain.
    """
    count, size = values.shape
    series, order = np.arange(count), np.argsort(values, axis=1, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(1, size + 1)[None], axis=1)
    ordered = np.pad(np.take_along_axis(values, order, axis=1), ((0, 0), (1, 1)))
    lower, higher = (np.empty((count, size + 2, size), dtype="int32") for _ in range(2))
    lower[..., 0], higher[..., 0] = np.arange(-1, size + 1), np.arange(1, size + 3)
    middle = np.full((count, size), (size + 1) // 2)

    def take_out(place: int, starts: slice, held: np.ndarray) -> None:
        """Take the value at ``place`` out of the lists of ``starts``, which have ``held`` values."""
        one, lists = series[:, None], np.arange(size)[starts]
        out, at = rank[:, place, None], middle[:, starts]
        down, up = lower[one, at, lists], higher[one, at, lists]
        middle[:, starts] = np.where(held % 2, np.where(out < at, at, down), np.where(out > at, at, up))
        below, above = lower[one, out, lists], higher[one, out, lists]
        higher[one, below, lists], lower[one, above, lists] = above, below

    for start in range(1, size):
        lower[..., start], higher[..., start], middle[:, start] = lower[..., start - 1], higher[..., start - 1], middle[:, start - 1]
        take_out(start - 1, slice(start, start + 1), np.array([size - start + 1]))
    added = np.zeros((count, size, size), dtype="int64")
    for place in range(size - 1, 0, -1):
        held = place + 1 - np.arange(place)
        take_out(place, slice(0, place), held)
        low = middle[:, :place]
        high = np.where(held % 2, higher[series[:, None], low, np.arange(place)], low)
        value = values[:, place, None]
        apart = np.maximum(np.take_along_axis(ordered, low, axis=1) - value, value - np.take_along_axis(ordered, high, axis=1))
        added[:, :place, place] = np.maximum(apart, 0)
    return added.cumsum(axis=2)


def best_cuts(found: list[np.ndarray], least: int = LEAST_DAYS, price: float = SEGMENT_PRICE) -> list[list[int]]:
    """Where the segments of the cheapest cut of each series start; values are in UNITS.

    Of equally cheap cuts the one with the fewest segments wins, then the one that cuts earliest.
    """
    sizes = np.array([len(values) for values in found])
    count, size = len(found), sizes.max(initial=0)
    if size < 2 * least:
        return [[0] if one else [] for one in sizes]
    # Shorter series are filled up in front, where no segment of theirs begins.
    values = np.stack([np.pad(one, (size - len(one), 0)) for one in found]).astype("int64")
    spans = span_distances(values)
    series, held = np.arange(count), np.maximum(sizes, 1)
    each = price * np.log(held) * spans[series, size - held, -1] / UNITS / held
    # For the values from each place on: distance and number of segments of the best cut, and where it cuts next.
    far, parts, following = (np.zeros((count, size + 1), dtype="int64") for _ in range(3))
    for start in range(size - least, -1, -1):
        stops = np.array([*range(start + least, size - least + 1), size])
        apart = spans[:, start, stops - 1] + far[:, stops]
        segments = parts[:, stops] + 1
        total = apart / UNITS + segments * each[:, None]
        ties = total <= total.min(axis=1, keepdims=True) + SAME_TOTAL
        best = np.argmin(np.where(ties, segments, size + 1), axis=1)
        far[:, start], parts[:, start], following[:, start] = apart[series, best], segments[series, best], stops[best]
    cuts = []
    for after, own in zip(following.tolist(), sizes.tolist()):
        filled = at = size - own
        if own < 2 * least:
            cuts.append([0] if own else [])
            continue
        starts = []
        while at < size:
            starts.append(at - filled)
            at = after[at]
        cuts.append(starts)
    return cuts


def best_cut(values: list[int], least: int = LEAST_DAYS, price: float = SEGMENT_PRICE) -> list[int]:
    """``best_cuts`` for one series."""
    return best_cuts([np.array(values, dtype="int64")], least, price)[0]


def site_level_shifts(daily: DataFrame, least_days: int = LEAST_DAYS, price: float = SEGMENT_PRICE) -> DataFrame:
    """The levels that each site's rates and latency settled at, with their dates and the shift from the level before.

    Repeated rows of a date count as one value, their median.  Each site and metric is a series of its
    own; series of like length are cut together, as many as fit into SPANS_AT_ONCE.
    """
    dates = with_daily_rates(daily).groupBy(*KEY).agg(*(F.median(m).alias(m) for m in METRICS))
    values = dates.unpivot([*KEY], [F.col(m).cast("double").alias(m) for m in METRICS], "metric", "value").where("value IS NOT NULL")
    # The rows are few for the work they make, so Spark must not join their partitions by size.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    series = values.repartition(tasks, "site_id", "metric").groupBy("site_id", "metric").agg(F.array_sort(F.collect_list(F.struct("event_date", "value"))).alias("days"))

    @F.pandas_udf("array<int>")
    def cut(found: pd.Series) -> pd.Series:
        starts = pd.Series(index=found.index, dtype="object")
        by_size = found.iloc[np.argsort(-found.map(len).to_numpy(), kind="stable")]
        first = 0
        while first < len(by_size):
            some = by_size.iloc[first : first + max(SPANS_AT_ONCE // len(by_size.iloc[first]) ** 2, 1)]
            rows = [(values * UNITS).round().astype("int64") for values in some]
            starts[some.index] = pd.Series(best_cuts(rows, least_days, price), index=some.index)
            first += len(some)
        return starts

    cuts = series.withColumn("starts", cut("days.value")).select("*", F.posexplode("starts").alias("nth", "start"))
    stop = F.coalesce(F.get("starts", F.col("nth") + 1), F.size("days"))
    part = cuts.select("site_id", "metric", F.slice("days", F.col("start") + 1, stop - F.col("start")).alias("part"))
    ordered, size = F.array_sort("part.value"), F.size("part")
    middle = F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))
    found = part.select(
        "site_id",
        "metric",
        F.get("part.event_date", F.lit(0)).alias("start_date"),
        F.get("part.event_date", size - 1).alias("end_date"),
        size.cast("long").alias("days"),
        rnd(middle / 2, 2).alias("level"),
    )
    before = F.lag("level").over(Window.partitionBy("site_id", "metric").orderBy("start_date"))
    return found.withColumn("shift", rnd(F.col("level") - before, 2))

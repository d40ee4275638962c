"""Mixing sources to target weights, block by block.

The texts of each source are dealt into blocks of about equal size, and every slot of the mix
goes to one queue of blocks.  Large sources have a queue each; all others share the last one,
in which each is spread thinly enough to keep its own target.

Slots are planned in periods.  By the end of each period every queue has had its true weight
of all slots so far, rounded up or down, so nothing is lost to rounding however long the mix
is.  Fair scheduling orders the slots of a period: with n of its p slots, block k of a queue may
start at slot k * p / n and must be done by slot (k + 1) * p / n, and of the blocks that may
start, the one due earliest goes next.  In every prefix of the mix each queue is less than two
blocks away from its target.  Periods are planned independently of each other.  Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.tables import read_table, staged

BLOCK_CHARS = 100_000
#: Slots that are planned together.
PERIOD = 1_000
#: Sources with a queue of their own, at most; the others share the last queue.
MAX_SOURCES = 500
#: Slots a period that a source needs for a queue of its own; with fewer, rounding could take back a slot.
LEAST_SLOTS = 2
#: Targets grow with the size of a source to this power, so small sources gain weight.
TEMPERATURE = 0.7
#: Takes the place of smaller weights, zero among them, as every text has a place in the mix.
LEAST_WEIGHT = 1e-9


def source_targets(documents: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Characters of every source and its share of the mix; the shares add up to one."""
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)).cast("long")).alias("chars"))
    sizes = staged(sizes.withColumn("chars", F.greatest("chars", F.lit(1))), "source_sizes")
    target = F.pow(F.col("chars").cast("double"), F.lit(TEMPERATURE))
    if weights is not None:
        # A map has no null key, so the weight of the null source stands beside it.
        names = [name for name in weights if name is not None]
        given = F.map_from_arrays(F.lit(names).cast("array<string>"), F.lit([float(weights[name]) for name in names]).cast("array<double>"))
        unnamed = F.when(F.col("source").isNull(), F.lit(weights.get(None)).cast("double"))
        target = F.coalesce(unnamed, F.element_at(given, F.col("source")), F.lit(float(min(weights.values()))))
    sizes = sizes.withColumn("weight", F.greatest(target, F.lit(LEAST_WEIGHT)))
    total = sizes.agg(F.sum("weight").alias("total"))
    return sizes.crossJoin(F.broadcast(total)).select("source", "chars", (F.col("weight") / F.col("total")).alias("share"))


def schedule(weights: DataFrame, periods: int = 1) -> DataFrame:
    """The first periods of the mix: queue, nth block of the queue, slot, share and period.

    ``weights`` has one row per queue with the columns queue and weight; each but the last needs
    LEAST_SLOTS slots a period.  ``share`` counts the slots of the queue in a period of ``period`` slots.
    """
    everything = Window.partitionBy(F.lit(0))
    upto = F.sum("weight").over(everything.orderBy("queue")) / F.sum("weight").over(everything)
    ends = weights.select("queue", F.when(F.col("queue") == F.max("queue").over(everything), 1.0).otherwise(upto).alias("upto"))
    ends = ends.withColumn("after", F.lag("upto", 1, 0.0).over(everything.orderBy("queue")))
    one = ends.agg(F.array_sort(F.collect_list(F.struct("queue", "after", "upto"))).alias("ends")).where("size(ends) > 0")
    # Rounding the sums of the weights, not each weight, lets the slots of all queues add up.
    each = one.crossJoin(weights.sparkSession.range(periods).withColumnRenamed("id", "number")).select(
        "number",
        F.lit(PERIOD).cast("long").alias("period"),
        F.expr(f"""
            transform(
              transform(ends, e -> struct(
                e.queue AS queue,
                floor(e.upto * {PERIOD} * number) - floor(e.after * {PERIOD} * number) AS first,
                floor(e.upto * {PERIOD} * (number + 1)) - floor(e.after * {PERIOD} * (number + 1)) AS next)),
              e -> struct(e.queue AS queue, e.next - e.first AS share, e.first AS first))
        """).alias("queues"),
    )
    picks = F.expr("""
        aggregate(
          sequence(0L, period - 1),
          struct(transform(queues, q -> 0L) AS done, cast(array() AS array<int>) AS picks),
          (s, slot) -> transform(
            array(array_min(filter(
              transform(queues, (q, i) -> struct(
                ceil((s.done[i] + 1) * period / nullif(q.share, 0)) AS due, i AS pick,
                s.done[i] < q.share AND floor(s.done[i] * period / nullif(q.share, 0)) <= slot AS ready)),
              x -> x.ready)).pick),
            p -> struct(transform(s.done, (d, i) -> d + if(i = p, 1L, 0L)) AS done, array_append(s.picks, p) AS picks)
          )[0],
          s -> s.picks)
    """)
    slots = each.select("number", "queues", "period", F.posexplode(picks).alias("slot", "pick"))
    slots = slots.select(F.col("queues")[F.col("pick")].alias("q"), "number", "period", "slot").select("q.*", "number", "period", "slot")
    nth = F.col("first") + F.row_number().over(Window.partitionBy("number", "queue").orderBy("slot")) - 1
    return slots.select("queue", nth.cast("long").alias("nth"), (F.col("number") * PERIOD + F.col("slot")).alias("slot"), "share", "period")


def mix_sources(documents: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The documents with their ``block`` within the queue and the ``slot`` of that block in the mix.

    Reading in the order of slots gives the mix.  Every row stays exactly once; when a source runs
    out, its later slots stay empty and the others keep their proportions.  ``weights`` sets targets
    by source, and a source that it does not name gets the smallest of them; without it targets follow
    the sizes tempered by TEMPERATURE.  A null source is a source, null texts have no characters, and
    an empty table stays empty.  Columns named block or slot are replaced.
    """
    documents = documents.drop("block", "slot")
    sources = staged(source_targets(documents, weights), "source_targets")
    large = sources.where(F.col("share") * PERIOD >= LEAST_SLOTS).orderBy(F.desc("share"), "source").limit(MAX_SOURCES)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.desc("share"), "source"))
    own = staged(large.select(F.col("source").alias("of"), rank.alias("queue")), "source_queues")
    dealt = sources.join(F.broadcast(own), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "chars", "share", F.coalesce("queue", F.lit(MAX_SOURCES + 1)).alias("queue")
    )
    queues = staged(dealt.groupBy("queue").agg(F.sum("share").alias("weight"), F.max("chars").alias("chars")), "queues")
    # A source with a small part of its queue's weight has that part of each of the queue's blocks.
    full = F.when(F.col("queue") <= MAX_SOURCES, F.ceil(F.col("chars") / BLOCK_CHARS)).otherwise(F.col("chars") / BLOCK_CHARS * F.col("weight") / F.col("share"))
    spread = dealt.join(F.broadcast(queues.select("queue", "weight")), "queue").select(F.col("source").alias("of"), "queue", "weight", full.cast("double").alias("blocks"))

    # Once all queues of single sources have run out, the last one has the mix for itself.
    ended = F.ceil((F.ceil(F.col("chars") / BLOCK_CHARS) + 1) / (F.col("weight") * PERIOD))
    periods = queues.where(F.col("queue") <= MAX_SOURCES).agg(F.max(ended)).first()[0] or 1
    plan = schedule(queues.select("queue", "weight"), periods)
    part = F.floor(F.col("nth") / PERIOD)
    slots = plan.groupBy("queue", part.alias("part")).agg(F.array_sort(F.collect_list("slot")).alias("slots"))

    # Both tables are written, so Spark knows their sizes: it sends them to every task while they are
    # small and meets the documents by key once they are not.
    slots, spread = staged(slots, "slots"), staged(spread, "source_blocks")

    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    placed = (
        documents.select(F.struct("*").alias("row"), "source", place.alias("place"))
        .join(spread, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("block", F.floor(F.col("place") * F.col("blocks")))
        .withColumn("part", F.floor(F.col("block") / PERIOD))
        .join(slots, ["queue", "part"], "left")
    )
    slot = F.coalesce(F.get("slots", (F.col("block") % PERIOD).cast("int")), F.floor(F.col("block") / F.col("weight")))
    return placed.select("row.*", "block", slot.alias("slot"))


def in_mixed_order(documents: DataFrame, weights: dict[str | None, float] | None = None) -> DataFrame:
    """The documents sorted so that files written from them hold the mix in order."""
    mixed = mix_sources(documents, weights)
    order = ["slot", F.xxhash64("doc_id")]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop("block", "slot")


def mix_documents(spark: SparkSession, path: str) -> DataFrame:
    """Place of every document in a mix of all sources with tempered weights."""
    return mix_sources(read_table(spark, path, "documents")).select("doc_id", "source", "n_chars", "block", "slot")

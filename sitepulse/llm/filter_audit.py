"""How document filters overlap: what each one removes, in every order they could run in.

Filters that run one after the other form a game: a coalition of filters is worth the documents
that at least one of them removes.  One pass over the documents counts them by the set of filters
they fail, which gives the worth of all 32 coalitions.  Everything else follows from these:

* What a step removes is the worth of the filters so far less that of the filters before it.
* The potential of a coalition (Hart and Mas-Colell) is its worth plus the potentials of the
  coalitions with one filter fewer, divided by its size.  The Shapley value of a filter, its fair
  part of all removals, is the potential of all filters less the potential without it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType

from sitepulse.llm.tables import read_table

#: A: too short.  B: repeats its words.  C: many capitals.  D: signs of code or tables.  E: a copy.
FILTERS = "ABCDE"
LEAST_WORDS = 100
LEAST_DISTINCT_PCT = 80
MOST_CAPITALS_PCT = 10
SIGNS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes of UTF-8 that go on with a code point.
CONTINUING = bytes(range(0x80, 0xC0))
COPY = 1 << FILTERS.index("E")
COUNTS = ["documents", "good", "toxic"]


@pandas_udf(IntegerType())
def text_failures(texts: pd.Series) -> pd.Series:
    """The filters among A to D that each text (as bytes) fails, one bit each, A lowest."""

    def failures(text: bytes) -> int:
        words = text.split()
        capitals = len(text) - len(text.translate(None, CAPITALS))
        chars = len(text.translate(None, CONTINUING))
        return (
            (len(words) < LEAST_WORDS)
            | (100 * len(set(words)) < LEAST_DISTINCT_PCT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS_PCT * chars) << 2
            | (len(text.translate(None, SIGNS)) < len(text)) << 3
        )

    return texts.map(failures).astype("int32")


def count_failures(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part (language) and by the set of filters they fail, with the good and toxic ones among them.

    A text is a copy if a smaller doc_id has the same text, in any language; a null doc_id is
    larger than all others.  Copies are counted by text before they are compared, so a text that
    fills a third of the table is no burden.  Of several labels of a document the highest counts.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    judged = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("text")
    )
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max("quality") == 1, F.lit(False)).cast("int").alias("good"),
        F.coalesce(F.max("toxic") == 1, F.lit(False)).cast("int").alias("toxic"),
    )
    kinds = ["text", "part", "fails", "good", "toxic"]
    marked = judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = marked.groupBy("doc_id", *kinds).agg(F.count("*").alias("documents"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "documents"))
    texts = rows.groupBy(*kinds).agg(F.sum("documents").alias("documents"), first.alias("first"))
    # One text has as many rows here as languages and labels, so these joins have no hot keys left.
    oldest = texts.groupBy("text").agg(F.min(F.struct("first.unnamed", "first.doc_id")).alias("oldest"))
    compared = texts.join(oldest, "text")
    is_first = F.struct("first.unnamed", "first.doc_id").eqNullSafe(F.col("oldest"))
    originals = F.when(is_first, F.col("first.documents")).otherwise(0)
    split = F.explode(
        F.array(
            F.struct(F.col("fails"), originals.alias("n")),
            F.struct((F.col("fails") + COPY).alias("fails"), (F.col("documents") - originals).alias("n")),
        )
    )
    counted = compared.select("part", "good", "toxic", split.alias("split"))
    n = F.col("split.n")
    return counted.groupBy("part", F.col("split.fails").alias("fails")).agg(
        F.sum(n).alias("documents"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic")
    )


def coalition_worths(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Per part the documents in all, and three arrays by coalition: documents, good and toxic ones it removes."""
    coalitions = F.explode(F.sequence(F.lit(0), F.lit((1 << len(filters)) - 1))).alias("coalition")
    caught = F.col("fails").bitwiseAND(F.col("coalition")) != 0
    worths = counts.select("*", coalitions).groupBy("part", "coalition").agg(
        F.sum("documents").alias("total"), *(F.sum(F.when(caught, F.col(c)).otherwise(0)).alias(c) for c in COUNTS)
    )
    rows = worths.groupBy("part").agg(F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("coalition", *COUNTS))).alias("rows"))
    return rows.select("part", "total", *(F.col(f"rows.{c}").alias(c) for c in COUNTS))


def potentials(worths: Column, filters: str = FILTERS) -> Column:
    """The potential of every coalition times the number of orders, which makes them whole numbers."""
    orders = factorial(len(filters))

    def with_next(known: Column, coalition: Column) -> Column:
        smaller = [
            F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition - (1 << i))).otherwise(0)
            for i in range(len(filters))
        ]
        total = sum(smaller, F.get(worths, coalition) * orders)
        return F.array_append(known, F.call_function("div", total, F.bit_count(coalition)))

    # A coalition comes after all its parts, as those have smaller numbers.
    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << len(filters)) - 1)), F.array(F.lit(0).cast("long")), with_next)


def audit(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of the filters and step, from the counts by failed filters.

    Columns: part, filter_order, step, kept (documents left after the step), removed (by it),
    redundant (failing its filter, but removed before), unique_fails (failing no other filter),
    good_lost, toxic_lost (removed by it) and shapley (removals of the filter summed over all orders).
    """
    everything = (1 << len(filters)) - 1
    bit = lambda letter: F.call_function("shiftleft", F.lit(1), F.call_function("locate", letter, F.lit(filters)) - 1)
    orders = F.explode(F.lit(["".join(order) for order in permutations(filters)])).alias("filter_order")
    steps = (
        coalition_worths(counts, filters)
        .withColumn("potential", potentials(F.col("documents"), filters))
        .select("*", orders)
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    )
    letters = F.transform(F.split("filter_order", ""), bit)
    before = F.aggregate(F.slice(letters, F.lit(1), F.col("step") - 1), F.lit(0), lambda a, b: a + b)
    steps = steps.withColumn("own", F.get(letters, F.col("step") - 1)).withColumn("before", before)
    after = F.col("before") + F.col("own")
    gain = lambda c: F.get(c, after) - F.get(c, F.col("before"))
    without = F.lit(everything) - F.col("own")
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - F.get("documents", after)).alias("kept"),
        gain("documents").alias("removed"),
        (F.get("documents", F.col("own")) - gain("documents")).alias("redundant"),
        (F.get("documents", F.lit(everything)) - F.get("documents", without)).alias("unique_fails"),
        gain("good").alias("good_lost"),
        gain("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everything)) - F.get("potential", without)).alias("shapley"),
    )


def audit_documents(spark: SparkSession, path: str) -> DataFrame:
    """The audit of all five filters over the table ``documents``, by language.

    Null texts count as empty, a null language as the empty string; repeated rows count each and
    are no copies of each other; other columns are ignored; an empty table gives an empty result.
    """
    return audit(count_failures(read_table(spark, path, "documents"), read_table(spark, path, "labels")))

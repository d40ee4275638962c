"""Searching every vector of a table, shard by shard, for a set of query vectors.

Rows are dealt into shards of bounded size by the hash of their id.  Every query visits
every shard and brings back its best matches there; the best of all shards remain.  A
task builds the index of one shard and streams the queries past it, so memory does not
grow with the table or with the number of queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Numbers held by one shard: 16,384 vectors of 64 dimensions.
SHARD_NUMBERS = 1 << 20

#: An index answers (query id, query vector, k, best known kth score) with ids and scores.
Search = Callable[[int, np.ndarray, int, float | None], tuple[np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def search_shards(
    vectors: DataFrame, queries: DataFrame, build: Callable[[np.ndarray, np.ndarray], Search], k: int, largest: bool, score: str
) -> DataFrame:
    """The ``k`` best rows for each query: query_id, rank, vec_id and score of the type ``score``.

    ``vectors`` has vec_id and vector; ``queries`` has vec_id, vector and known, a score that
    the kth match reaches at least, or null.  A query is no match of its own.  Vectors are compared with those of the same length only.
    Ties go to the smaller vec_id.
    """
    size = vectors.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    shards = -(-size // SHARD_NUMBERS) or 1
    rows = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector", F.lit(None).cast("double").alias("known"))
    asked = queries.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector", F.col("known").cast("double"))
    dealt = rows.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, indexes = None, [], {}
        for batch in batches:
            for number, part in batch.groupby("shard", sort=True):
                if number != shard:
                    shard, held, indexes = number, [], {}
                held.append(part[~part["asks"]])
                asks = part[part["asks"]]
                if not len(asks):
                    continue
                if held:
                    indexes |= _indexes(pd.concat(held), build)
                    held = []
                found = []
                for query, vector, known in zip(asks["vec_id"], asks["vector"], asks["known"]):
                    if search := indexes.get(len(vector)):
                        ids, scores = search(query, np.asarray(vector, dtype="float64"), k, None if pd.isna(known) else known)
                        found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
                if found:
                    yield pd.concat(found)

    best = F.desc("score") if largest else F.asc("score")
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id"))
    found = dealt.mapInPandas(answer, f"query_id long, vec_id long, score {score}")
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _indexes(rows: pd.DataFrame, build: Callable[[np.ndarray, np.ndarray], Search]) -> dict[int, Search]:
    """An index for each vector length in a shard."""
    return {
        int(size): build(part["vec_id"].to_numpy("int64"), np.stack(part["vector"].to_numpy()).astype("float64"))
        for size, part in rows.groupby(rows["vector"].map(len))
    }


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` smallest scores with their ids, ties by id."""
    order = np.lexsort((ids, scores))[:k]
    return ids[order], scores[order]

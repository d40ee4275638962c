"""Exact search for the highest inner products of integer vectors with a KD-tree per shard.

Nodes are split at the median of their widest dimension and keep the tight box around
their vectors.  The box bounds the inner product that a query can reach inside it.  The
search opens the box with the best bound first and ends when no bound reaches the kth
score.  That score starts from a first look at a few rows, and travels with the query to
every shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sitepulse.llm.tables import read_table
from sitepulse.llm.vector_shards import Search, best_of, search_shards, usable

MATCHES = 10
SCALE = 1024
LEAF = 256
#: Rows that every query is compared with first, to start from a good kth score.
FIRST_LOOK = 1_000
#: Doubles hold whole numbers exactly up to here.
EXACT = 2.0**53


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact also where doubles would round."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < EXACT:
        return (vectors @ query).astype("int64")
    return vectors.astype("int64") @ query.astype("int64")


class BoxTree:
    """Leaves are slices of the reordered vectors; every node has its box."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.order, self.all = np.arange(len(ids)), vectors
        self.root = self._split(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]
        del self.all

    def _split(self, start: int, stop: int) -> tuple:
        rows = self.order[start:stop]
        low, high = self.all[rows].min(axis=0), self.all[rows].max(axis=0)
        if stop - start <= LEAF:
            return low, high, start, stop
        along = self.all[rows, np.argmax(high - low)]
        half = (stop - start) // 2
        self.order[start:stop] = rows[np.argpartition(along, half)]
        return low, high, self._split(start, start + half), self._split(start + half, stop)

    def search(self, query: int, vector: np.ndarray, k: int, known: float | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest inner products with rows other than the query's own."""
        ids, scores = np.empty(0, dtype="int64"), np.empty(0, dtype="int64")
        limit = -np.inf if known is None else known
        up, down = np.maximum(vector, 0), np.minimum(vector, 0)
        # Bounds are whole numbers too; the slack covers those beyond what doubles hold exactly.
        reach = lambda node: float(node[1] @ up + node[0] @ down) * (1 + 1e-12) + 1
        boxes = [(-reach(self.root), 0, self.root)]
        opened = 0
        while boxes:
            bound, _, (_, _, first, second) = heapq.heappop(boxes)
            if -bound < limit:
                break
            if isinstance(first, int):
                found = inner_products(self.vectors[first:second], vector)
                good = (found >= limit) & (self.ids[first:second] != query)
                ids, less = best_of(np.append(ids, self.ids[first:second][good]), np.append(-scores, -found[good]), k)
                scores = -less
                if len(ids) == k:
                    limit = max(limit, scores[-1])
                continue
            for node in (first, second):
                opened += 1
                heapq.heappush(boxes, (-reach(node), opened, node))
        return ids, scores


def _build(ids: np.ndarray, vectors: np.ndarray) -> Search:
    return BoxTree(ids, vectors).search


def _first_scores(rows: list, k: int) -> Column:
    """The kth best score of each query among a few rows, or null when there are fewer than k."""
    trees = {size: [r for r in rows if len(r["vector"]) == size] for size in {len(r["vector"]) for r in rows}}
    trees = {n: (np.array([r["vec_id"] for r in part], dtype="int64"), np.array([r["vector"] for r in part])) for n, part in trees.items()}

    @pandas_udf("double")
    def known(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        indexes = {size: _build(*part) for size, part in trees.items()}
        for ids, vectors in batches:
            kth = []
            for query, vector in zip(ids, vectors):
                search = indexes.get(len(vector))
                scores = search(query, np.asarray(vector), k, None)[1] if search else []
                kth.append(float(scores[-1]) if len(scores) == k else None)
            yield pd.Series(kth, dtype="float64")

    return known("vec_id", "vector")


def highest_products(embeddings: DataFrame, queries: DataFrame, k: int = MATCHES) -> DataFrame:
    """The ``k`` rows of ``embeddings`` with the highest inner product for each row of ``queries``.

    Both have vec_id and embedding; components count as floor(1024 * x).  Vectors that are null,
    empty or hold null or non-finite components take no part.  Repeated rows count each; with fewer
    candidates than ``k``, all are returned; an empty table gives an empty result.  Scores must fit
    into 64 bits.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = embeddings.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    asked = queries.where(usable(F.col("embedding"))).select("vec_id", whole.alias("vector"))
    first = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIRST_LOOK).collect()
    return search_shards(rows, asked.withColumn("known", _first_scores(first, k)), _build, k, largest=True, score="long")


def highest_embedding_products(spark: SparkSession, path: str) -> DataFrame:
    """The highest inner products of every hundredth embedding with all others."""
    embeddings = read_table(spark, path, "embeddings")
    return highest_products(embeddings, embeddings.where("vec_id % 100 = 0"))


#: Exact search as a join of the queries with every row.
HIGHEST_PRODUCTS_SQL = """
WITH rows AS (
  SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(1024 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
  FROM embeddings
  WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
pairs AS (
  SELECT q.vec_id AS query_id, r.vec_id,
         CAST(list_sum(list_transform(list_zip(q.v, r.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
  FROM rows q JOIN rows r ON q.vec_id % 100 = 0 AND q.vec_id <> r.vec_id AND len(q.v) = len(r.v))
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
FROM pairs QUALIFY rank <= 10
"""

"""Nearest neighbours by Euclidean distance with a vantage-point tree per shard.

Each node splits its vectors by their distance to one of them, the vantage point.  The
triangle inequality bounds how near a branch can come to a query; a branch is left out
when that bound times ``factor`` exceeds the kth distance found.  Factor one gives exact
results, larger factors read fewer branches and may miss some neighbours.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm.tables import read_table
from sitepulse.llm.vector_shards import Search, best_of, search_shards, usable

NEIGHBOURS = 10
FACTOR = 1.1
LEAF = 256
#: Room for rounding in bounds that are computed from rounded distances.
SLACK = 1e-9


def distances(vectors: np.ndarray, to: np.ndarray) -> np.ndarray:
    gap = vectors - to
    return np.sqrt(np.einsum("ij,ij->i", gap, gap))


class VantageTree:
    """Leaves are slices of the reordered vectors; inner nodes keep the distance range of each branch."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, factor: float = 1.0) -> None:
        self.ids, self.vectors, self.factor = ids, vectors, factor
        self.order = np.arange(len(ids))
        self.root = self._split(0, len(ids))
        self.ids, self.vectors = ids[self.order], vectors[self.order]

    def _split(self, start: int, stop: int) -> tuple:
        if stop - start <= LEAF:
            return start, stop
        rows = self.order[start:stop]
        # The row farthest from the first one lies at the rim, where distances spread most.
        point = self.vectors[rows[np.argmax(distances(self.vectors[rows], self.vectors[rows[0]]))]]
        away = distances(self.vectors[rows], point)
        by_distance = np.argsort(away, kind="stable")
        self.order[start:stop], away = rows[by_distance], away[by_distance]
        half = (stop - start) // 2
        near, far = self._split(start, start + half), self._split(start + half, stop)
        return point, (away[0], away[half - 1], near), (away[half], away[-1], far)

    def search(self, query: int, vector: np.ndarray, k: int, known: float | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows other than the query's own."""
        ids, scores = np.empty(0, dtype="int64"), np.empty(0)
        limit = np.inf if known is None else known
        open_nodes = [(0.0, self.root)]
        while open_nodes:
            bound, node = open_nodes.pop()
            if bound * self.factor > limit * (1 + SLACK) + SLACK:
                continue
            if len(node) == 2:
                start, stop = node
                away = distances(self.vectors[start:stop], vector)
                near = (away <= limit) & (self.ids[start:stop] != query)
                ids, scores = best_of(np.append(ids, self.ids[start:stop][near]), np.append(scores, away[near]), k)
                if len(ids) == k:
                    limit = min(limit, scores[-1])
                continue
            point, *branches = node
            away = float(distances(point[None], vector)[0])
            bounds = [(max(bound, low - away, away - high), branch) for low, high, branch in branches]
            # The nearer branch is opened first, as it brings the limit down.
            open_nodes += sorted(bounds, key=lambda b: -b[0])
        return ids, scores


def _build(ids: np.ndarray, vectors: np.ndarray, factor: float) -> Search:
    return VantageTree(ids, vectors, factor).search


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = FACTOR) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both have vec_id and embedding.  Vectors that are null, empty, all zero or hold null or
    non-finite components take no part.  Repeated rows count each; with fewer candidates than
    ``k``, all are returned; an empty table gives an empty result.
    """
    kept = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.where(kept).select("vec_id", F.col("embedding").alias("vector"))
    asked = queries.where(kept).select("vec_id", F.col("embedding").alias("vector"), F.lit(None).alias("known"))
    return search_shards(rows, asked, partial(_build, factor=factor), k, largest=False, score="double")


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """The nearest neighbours of every hundredth embedding among all others."""
    embeddings = read_table(spark, path, "embeddings")
    return nearest(embeddings, embeddings.where("vec_id % 100 = 0"))

"""Documents that share most of their word shingles: a Jaccard join over sets of n-grams.

A document is the set of its shingles, and equal sets form one class.  Two classes link when
their sets have a Jaccard similarity of at least ``SIMILAR_PCT`` per cent.  Three filters lead to
the links; none of them loses one:

* **Meeting.**  Shingles are hashed into groups, more of them than two similar sets can differ in,
  so similar sets hold exactly the same shingles in at least one group.  Classes that do are
  neighbours, and only connected neighbours are compared at all.
* **Bounding.**  How many shingles of a set fall into each of ``AXES`` groups makes it a point.  Two
  sets share no more shingles than the smaller count of each group, summed.  An R-tree over the
  points applies this bound to whole boxes of sets before it does to single ones.
* **Verifying.**  The pairs left are compared shingle by shingle, unless others link them already.

Shingles and sets are known by 64-bit hashes.  With a billion different sets the chance that any
two share a hash is about 3 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StructType

from sitepulse.llm.components import connected_components
from sitepulse.llm.tables import read_table, staged

SHINGLE_WORDS = 3
SIMILAR_PCT = 90
#: Groups with fewer shingles often agree by chance; a set may leave out as many of them as there are spare ones.
FULL_GROUP = 3
SPARE_GROUPS = 4
SPARE_SHARE = 0.15
#: Sets meet others of their size class; each class reaches up to this many times its smallest size.
SIZE_STEP = 1.4
AXES = 32
LEAF = 16
#: Shingles that are compared in one task; groups with more of them are dealt over several tasks.
CELL_SHINGLES = 1 << 21
QUERIES_AT_ONCE = 128


def shingle_set(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the different shingles of a UTF-8 text, with A-Z in lower case.

    A text with fewer words than a shingle is one shingle; a text without words has none.
    """
    found = (text or b"").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    shingles = zip(*(islice(found, i, None) for i in range(min(words, len(found)))))
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles)), dtype=np.uint64))


def most_differences(sizes: int, similar_pct: int = SIMILAR_PCT) -> int:
    """Shingles that only one of two similar sets can hold, from the sum of their sizes."""
    return sizes * (100 - similar_pct) // (100 + similar_pct)


@cache
def size_classes(similar_pct: int = SIMILAR_PCT) -> np.ndarray:
    """The smallest set of each size class; smaller sets than the first have no similar ones but equal ones."""
    first = next(n for n in range(1, 1_000) if most_differences(2 * n + 1, similar_pct))
    starts = [first]
    while starts[-1] < 1 << 40:
        starts.append(int(starts[-1] * SIZE_STEP) + 1)
    return np.array(starts)


def meeting_keys(hashes: np.ndarray, similar_pct: int = SIMILAR_PCT) -> np.ndarray:
    """Keys of which two similar sets, unless they are equal, share at least one.

    A key stands for the content of one group within a size class.  A set also has keys for the
    next class when a similar set could lie there.
    """
    starts, size = size_classes(similar_pct), len(hashes)
    home = int(np.searchsorted(starts, size, side="right")) - 1
    keys = []
    for place in range(max(home, 0), home + 2):
        if 100 * size < similar_pct * int(starts[place]):
            continue
        needed = most_differences(2 * (int(starts[place + 1]) - 1), similar_pct) + 1
        spare = SPARE_GROUPS + int(SPARE_SHARE * needed)
        groups = needed + spare
        group = (hashes % np.uint64(groups)).astype(np.int64)
        counts = np.bincount(group, minlength=groups)
        # The sum of random hashes stands for the set of them.
        content = np.zeros(groups, dtype=np.uint64)
        np.add.at(content, group, hashes)
        content = (content ^ np.uint64(place * 0x9E3779B97F4A7C15 % (1 << 64))) + np.arange(groups, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        full = counts >= FULL_GROUP
        keys.append(content[full] if groups - full.sum() <= spare else content)
    return np.concatenate(keys).view(np.int64) if keys else np.empty(0, dtype=np.int64)


def set_id(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a whole set."""
    return int(np.uint64(xxhash.xxh64_intdigest(hashes.tobytes())).astype(np.int64))


class CountTree:
    """An R-tree over count vectors that finds the sets which may share enough shingles with a query.

    A box is known by its largest count on each axis and its smallest set, which is all the bound needs.
    """

    def __init__(self, counts: np.ndarray, similar_pct: int = SIMILAR_PCT) -> None:
        self.similar_pct = similar_pct
        self.order = np.concatenate(list(self._packed(counts, np.arange(len(counts))))) if len(counts) else np.arange(0)
        #: (largest counts, smallest size) of the boxes of each level, single sets first.
        self.levels = [(counts[self.order], counts[self.order].sum(axis=1))]
        while len(self.levels[-1][0]) > LEAF:
            highest, smallest = self.levels[-1]
            starts = np.arange(0, len(highest), LEAF)
            self.levels.append((np.maximum.reduceat(highest, starts), np.minimum.reduceat(smallest, starts)))

    def _packed(self, counts: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
        """The rows in leaves of sets that lie close together: halved along the widest axis, again and again."""
        if len(rows) <= LEAF:
            yield rows
            return
        axis = np.ptp(counts[rows], axis=0).argmax()
        # Whole leaves go to the left, so that leaves stay aligned with the boxes above them.
        half = -(-len(rows) // (2 * LEAF)) * LEAF
        rows = rows[np.argpartition(counts[rows, axis], min(half, len(rows) - 1))]
        yield from self._packed(counts, rows[:half])
        yield from self._packed(counts, rows[half:])

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, set) that the bound leaves, sorted by query."""
        sizes = queries.sum(axis=1)
        top = len(self.levels[-1][0])
        query, box = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        for level in range(len(self.levels) - 1, -1, -1):
            highest, smallest = self.levels[level]
            shared = np.minimum(queries[query], highest[box]).sum(axis=1)
            left = (100 + self.similar_pct) * shared >= self.similar_pct * (sizes[query] + smallest[box])
            query, box = query[left], box[left]
            if level:
                query, box = np.repeat(query, LEAF), (box[:, None] * LEAF + np.arange(LEAF)).ravel()
                inside = box < len(self.levels[level - 1][0])
                query, box = query[inside], box[inside]
        return query, self.order[box]


def _cell_links(cell: pd.DataFrame, similar_pct: int) -> pd.DataFrame:
    """Links (src, dst) that join all similar sets of one cell, asking sets against filed ones.

    A pair that others link already is not compared.
    """
    sets = [np.asarray(h, dtype=np.int64).view(np.uint64) for h in cell["hashes"]]
    ids, parts = cell["set_id"].to_numpy(), cell["component"].to_numpy()
    counts = np.array([np.bincount((s >> np.uint64(40)) % np.uint64(AXES), minlength=AXES) for s in sets], dtype=np.int32)
    filed, asking = np.flatnonzero(cell["filed"]), np.flatnonzero(cell["asking"])
    # Sets with the same label are linked; settled ones are linked to the pivot of their component.
    _, labels = np.unique(np.where(cell["settled"], parts, ids), return_inverse=True)
    tree = CountTree(counts[filed], similar_pct)
    links = []
    for start in range(0, len(asking), QUERIES_AT_ONCE):
        some = asking[start : start + QUERIES_AT_ONCE]
        query, found = tree.search(counts[some])
        found = filed[found]
        found = np.split(found, np.searchsorted(query, np.arange(1, len(some))))
        for one, near in zip(some, found):
            near = near[parts[near] == parts[one]]
            while (near := near[labels[near] != labels[one]]).size:
                for tried, other in enumerate(near, 1):
                    shared = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
                    if (100 + similar_pct) * shared >= similar_pct * (len(sets[one]) + len(sets[other])):
                        links.append((ids[one], ids[other]))
                        labels[labels == labels[other]] = labels[one]
                        break
                near = near[tried:]
    return pd.DataFrame(np.array(links, dtype=np.int64).reshape(-1, 2), columns=["src", "dst"])


def _first_holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first class of each batch that holds a key, and for the others a link to it in ``low``.

    So however many classes share a key, few rows with it are left to bring together.
    """
    for batch in batches:
        keys = np.concatenate([*batch["keys"], np.empty(0, dtype=np.int64)])
        ids = np.repeat(batch["set_id"].to_numpy("int64"), batch["keys"].map(len))
        order = np.argsort(keys, kind="stable")
        keys, ids = keys[order], ids[order]
        first = np.ones(len(keys), dtype=bool)
        first[1:] = keys[1:] != keys[:-1]
        low = ids[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))]
        yield pd.DataFrame({"key": keys[first], "set_id": ids[first], "low": ids[first]})
        links = np.unique(np.column_stack([ids[~first], low[~first]]), axis=0)
        # A class is a key of its own here, which spreads the links.
        yield pd.DataFrame({"key": links[:, 0], "set_id": links[:, 0], "low": links[:, 1]})


def _neighbours(sketches: DataFrame) -> DataFrame:
    """Classes that share a meeting key with others, directly or in a chain.

    Columns: set_id, first_id (the smallest doc_id), component, and its weight in shingles and pivot.
    """
    holders = sketches.select("set_id", "keys").mapInPandas(_first_holders, "key long, set_id long, low long")
    lowest = F.min("set_id").over(Window.partitionBy("key"))
    met = holders.select("set_id", F.when(F.col("low") != F.col("set_id"), F.col("low")).otherwise(lowest).alias("low"))
    parts = connected_components(met.where("set_id <> low").toDF("src", "dst")).withColumnRenamed("node", "set_id")
    classes = sketches.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"))
    found = staged(classes.join(parts, "set_id"), "shingle_neighbours")
    weights = found.groupBy("component").agg(F.sum("n_shingles").alias("weight"), F.min("set_id").alias("pivot"))
    return found.join(weights, "component")


def _cells(sets: DataFrame, similar_pct: int) -> tuple[DataFrame, DataFrame]:
    """The sets dealt into cells of bounded size in which all possible pairs meet, and the links known so far.

    Small components are packed together.  In a large one, most sets are near copies of its pivot,
    which is found out first; then only the others need to ask all sets for links, block by block.
    """
    small, large = sets.where(F.col("weight") <= CELL_SHINGLES), sets.where(F.col("weight") > CELL_SHINGLES)
    packs = max(1, -(-(small.agg(F.sum("n_shingles")).first()[0] or 0) // CELL_SHINGLES))
    none = F.lit(None).cast("long")
    yes, no = F.lit(True), F.lit(False)
    shape = ["component", "set_id", "hashes"]
    packed = small.select(
        none.alias("owner"), F.pmod(F.xxhash64("component"), F.lit(packs)).alias("ask"), none.alias("file"), *shape,
        yes.alias("asking"), yes.alias("filed"), no.alias("settled"),
    )

    pivots = large.where("set_id = pivot").select("component", F.col("hashes").alias("of_pivot")).dropDuplicates(["component"])
    shared = F.size(F.array_intersect("hashes", "of_pivot"))
    close = (100 + similar_pct) * shared >= similar_pct * (F.size("hashes") + F.size("of_pivot"))
    members = staged(large.join(pivots, "component").select(*shape, "pivot", close.alias("settled")), "large_neighbourhoods")
    known = members.where("settled and set_id <> pivot").select(F.col("pivot").alias("src"), F.col("set_id").alias("dst"))
    half = CELL_SHINGLES // 2
    blocks = members.groupBy("component").agg(
        F.ceil(F.sum(F.when(~F.col("settled"), F.size("hashes"))) / half).alias("asks"), F.ceil(F.sum(F.size("hashes")) / half).alias("files")
    )
    dealt = members.join(blocks.where("asks > 0"), "component")
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    block = lambda n: F.pmod(F.xxhash64("set_id"), F.col(n))
    asking = dealt.where(~F.col("settled")).select(
        F.col("component").alias("owner"), block("asks").alias("ask"), all_of("files").alias("file"), *shape, yes.alias("asking"), no.alias("filed"), "settled"
    )
    filed = dealt.select(
        F.col("component").alias("owner"), all_of("asks").alias("ask"), block("files").alias("file"), *shape, no.alias("asking"), yes.alias("filed"), "settled"
    )
    return packed.unionByName(asking).unionByName(filed), known


def similar_documents(documents: DataFrame, words: int = SHINGLE_WORDS, similar_pct: int = SIMILAR_PCT) -> DataFrame:
    """Number of shingles and component of every document; a component is named by its smallest doc_id.

    Documents are in one component if links lead from one to the other.  Null and empty texts and
    texts of blanks have no shingles and link with nothing.  A document without an id joins those
    with equal sets, and has no component if none of them has an id.  Repeated rows stay, each with
    the same result; other columns are ignored; an empty table gives an empty result.
    """
    sketch_type = StructType().add("set_id", LongType()).add("n_shingles", LongType()).add("keys", ArrayType(LongType()))

    @pandas_udf(sketch_type)
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sets = [shingle_set(t, words) for t in texts]
            rows = [(set_id(s), len(s), meeting_keys(s, similar_pct)) for s in sets]
            yield pd.DataFrame(rows, columns=sketch_type.names)

    @pandas_udf(ArrayType(LongType()))
    def hashes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: shingle_set(t, words).view(np.int64))

    data = F.col("text").cast("binary")
    sketches = staged(documents.select("doc_id", sketch(data).alias("s")).select("doc_id", "s.*"), "shingle_sketches")
    named = sketches.where("n_shingles > 0 and doc_id is not null")
    asked = _neighbours(named)
    texts = documents.select(F.col("doc_id").alias("first_id"), data.alias("text"))
    # The neighbours grow with the corpus, so they are never broadcast, whatever their size today.
    asking = texts.join(asked.hint("merge"), "first_id").select("set_id", "component", "weight", "pivot", hashes("text").alias("hashes"))
    sets = staged(asking.withColumn("n_shingles", F.size("hashes")), "shingle_sets")
    cells, known = _cells(sets, similar_pct)

    def links(cell: pd.DataFrame) -> pd.DataFrame:
        return _cell_links(cell, similar_pct)

    found = cells.groupBy("owner", "ask", "file").applyInPandas(links, "src long, dst long")

    parts = connected_components(found.unionByName(known)).withColumnRenamed("node", "set_id")
    classes = named.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    linked = classes.join(parts, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = linked.join(smallest, "component").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return sketches.select("doc_id", "n_shingles", "set_id").join(ids, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def document_components(spark: SparkSession, path: str) -> DataFrame:
    """``similar_documents`` of the table ``documents``."""
    return similar_documents(read_table(spark, path, "documents"))

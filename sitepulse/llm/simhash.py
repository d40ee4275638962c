"""Near-duplicate documents by SimHash fingerprints.

Texts with the same 64-bit fingerprint form one class.  Classes whose fingerprints
differ in few bits are linked, and linked classes form one component.

Links are found by the general pigeonhole principle.  The bits are dealt into
partitions, bits that tend to agree into the same one, and each partition gets its own
threshold.  If the thresholds add up to ``distance - partitions + 1``, two fingerprints
within ``distance`` bits are within the threshold in at least one partition, so it is
enough to compare fingerprints that come close there.  Any such allocation finds every
link; a dynamic program picks the one with the fewest expected comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sitepulse.llm.components import connected_components
from sitepulse.llm.tables import read_table, staged

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
#: Fingerprints that the partitions and thresholds are planned on; results do not depend on them.
PLANNED_ON = 4_000
#: Fingerprints of one partition value that are compared at once; larger groups are split into blocks.
BLOCK = 2_048


def text_fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set when more than half of the shingle hashes have it set.

    Words are what lies between ASCII blanks, with A-Z in lower case.  A text with fewer
    words than a shingle is one shingle; a text without words has the fingerprint zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = zip(*(islice(found, i, None) for i in range(min(words, len(found)))))
    hashes = map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), map(b" ".join, shingles))
    total, ones = 0, np.zeros(BITS, dtype=np.int64)
    while (part := np.fromiter(islice(hashes, SHINGLES_AT_ONCE), dtype="<u8")).size:
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        total += part.size
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``text_fingerprint`` of a text column as a signed 64-bit number; null counts as empty."""

    @pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = np.array([text_fingerprint(t, words) for t in texts], dtype=np.uint64)
            yield pd.Series(found.view(np.int64))

    return simhash(text)


@dataclass(frozen=True)
class Partition:
    """Some bits of a fingerprint, and in how many of them a partner may differ; -1 skips the partition."""

    mask: int
    threshold: int

    def flips(self) -> list[int]:
        """All patterns of 1 to ``threshold`` flipped bits within the partition."""
        bits = [1 << i for i in range(BITS) if self.mask >> i & 1]
        return [sum(some) for n in range(1, self.threshold + 1) for some in combinations(bits, n)]


def group_bits(sample: np.ndarray, parts: int) -> list[int]:
    """Masks of ``parts`` equal groups of bits; each group gathers bits that agree most with its first."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype("float64")
    spread = bits.std(axis=0)
    centred = (bits - bits.mean(axis=0)) / np.where(spread > 0, spread, 1)
    alike = np.abs(centred.T @ centred)
    left, masks = list(range(BITS)), []
    for i in range(parts):
        first = max(left, key=lambda b: alike[b, left].sum())
        chosen = sorted(left, key=lambda b: (b != first, -alike[first, b]))[: len(left) // (parts - i)]
        left = [b for b in left if b not in chosen]
        masks.append(sum(1 << b for b in chosen))
    return masks


def plan_partitions(sample: np.ndarray, rows: int, distance: int = DISTANCE) -> list[Partition]:
    """Partitions and thresholds with the least expected work for ``rows`` fingerprints.

    The work of a partition at a threshold is one unit for each key written, and one for each
    pair that comes close there: the share of such pairs in the sample times all pairs, or what
    evenly spread bits give where the sample holds none.
    """
    best: tuple[float, list[Partition]] = (float("inf"), [])
    sample = np.unique(sample)
    first, second = np.triu_indices(min(len(sample), 700), 1)
    apart = sample[first] ^ sample[second]
    for parts in range(1, distance + 2):
        masks = group_bits(sample, parts) if len(sample) else [((1 << BITS // parts) - 1) << i * (BITS // parts) for i in range(parts - 1)]
        if not len(sample):
            masks.append((1 << BITS) - 1 - sum(masks))
        budget = distance - parts + 1
        # plans[used] is the least work so far with thresholds that add up to used.
        plans: dict[int, tuple[float, list[Partition]]] = {0: (0.0, [])}
        for mask in masks:
            near = np.bitwise_count(apart & np.uint64(mask))
            longer: dict[int, tuple[float, list[Partition]]] = {}
            for threshold in range(-1, distance + 1):
                part = Partition(mask, threshold)
                if threshold > 2:
                    continue
                keys = 0 if threshold < 0 else 1 + len(part.flips())
                even = keys / 2.0 ** mask.bit_count()
                share = max((near <= threshold).mean() if len(near) else 0, even)
                work = keys * rows * 20 + share * rows * rows / 2
                for used, (sofar, chosen) in plans.items():
                    if sofar + work < longer.get(used + threshold, (float("inf"),))[0]:
                        longer[used + threshold] = (sofar + work, [*chosen, part])
            plans = longer
        if budget in plans and plans[budget][0] < best[0]:
            best = plans[budget]
    return [p for p in best[1] if p.threshold >= 0]


def _probes(fingerprints: DataFrame, plan: list[Partition]) -> DataFrame:
    """One row for each key under which a fingerprint is filed or looks for partners."""
    value = F.col("fingerprint")
    signed = lambda number: F.lit(number - (1 << BITS) if number >> (BITS - 1) else number)
    keys = []
    for number, part in enumerate(plan):
        for flip in [0, *part.flips()]:
            key = value.bitwiseXOR(signed(flip)).bitwiseAND(signed(part.mask))
            keys.append(F.struct(F.lit(number).alias("part"), key.alias("key"), F.lit(flip == 0).alias("filed")))
    return fingerprints.select(value, F.explode(F.array(*keys)).alias("probe")).select("fingerprint", "probe.*")


def _links_of(filed: np.ndarray, asking: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints within ``distance`` bits, directly or through others.

    Groups of near copies hold many more pairs than links needed to join them, so a
    fingerprint that is joined already is not linked again from the same side.
    """
    links = []
    root = {}

    def top(x: int) -> int:
        while root.get(x, x) != x:
            root[x] = x = root.get(root[x], root[x])
        return x

    for one in asking:
        near = filed[np.bitwise_count(filed ^ one) <= distance]
        for other in near.tolist():
            a, b = top(int(one)), top(other)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((int(one), other))
    return links


def fingerprint_links(fingerprints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (src, dst) that join all distinct fingerprints within ``distance`` bits.

    The links span the same components as all such pairs would; pairs that others already
    join are left out.  Groups of one key are compared in blocks, each pair of blocks in a
    task of its own if need be, so no group has to fit into one task.
    """
    rows = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(PLANNED_ON).toPandas()["fingerprint"]
    plan = plan_partitions(sample.to_numpy("int64").view(np.uint64), rows, distance)
    probes = _probes(fingerprints, plan)
    sizes = probes.groupBy("part", "key").agg(F.count("*").alias("size"), F.count_if("filed").alias("filed_size"))
    shared = sizes.where("size > 1 AND filed_size > 0").select(
        "part", "key", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")
    )
    # Block a meets block b in the cell (min, max); each row goes to every cell of its block.
    block = F.pmod(F.xxhash64("fingerprint", "filed"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = (
        probes.join(shared, ["part", "key"])
        .select("part", "key", "fingerprint", "filed", block.alias("block"), other.alias("other"))
        .select("part", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "fingerprint", "filed")
    )
    group = ["part", "key", "low", "high"]
    dealt = cells.repartition(*group).sortWithinPartitions(*group)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for cell in _whole_groups(batches, group):
            filed = cell["filed"].to_numpy(bool)
            values = cell["fingerprint"].to_numpy("int64").view(np.uint64)
            cuts = np.flatnonzero(np.any(cell[group].to_numpy()[1:] != cell[group].to_numpy()[:-1], axis=1)) + 1
            links = []
            for start, stop in zip([0, *cuts], [*cuts, len(cell)]):
                if stop - start > 1 and (known := values[start:stop][filed[start:stop]]).size:
                    links += _links_of(known, values[start:stop], distance)
            found = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            yield pd.DataFrame({"src": found[:, 0], "dst": found[:, 1]})

    return dealt.mapInPandas(compare, "src long, dst long").distinct()


def _whole_groups(batches: Iterator[pd.DataFrame], group: list[str]) -> Iterator[pd.DataFrame]:
    """Sorted batches cut anew so that no group is split between two of them."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[group].to_numpy()
        last = np.flatnonzero(np.any(keys != keys[-1], axis=1))
        cut = last[-1] + 1 if last.size else 0
        if held and (cut or np.any(held[-1][group].to_numpy()[-1] != keys[-1])):
            yield pd.concat([*held, batch[:cut]])
            held = []
        elif cut:
            yield batch[:cut]
        held.append(batch[cut:])
    if held:
        yield pd.concat(held)


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Fingerprint and component of every document; a component is named by its smallest doc_id.

    Null and empty texts and texts of blanks share the fingerprint zero and are linked like any
    other.  Repeated rows stay, each with the same result; other columns are ignored; an empty
    table gives an empty result.
    """
    prints = staged(documents.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_classes")
    parts = connected_components(fingerprint_links(classes.select("fingerprint"), distance))
    named = classes.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    named = named.withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Far fewer classes than documents remain; a class that a third of all rows share is split by AQE.
    ids = named.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """``near_duplicates`` of the table ``documents``."""
    return near_duplicates(read_table(spark, path, "documents"))

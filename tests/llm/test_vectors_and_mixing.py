"""Vector search against brute force, and the source mix against its targets."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitepulse.llm import kd_trees, mixing, vantage_trees, vector_shards
from tests.oracle import assert_matches

NAN, INF = float("nan"), float("inf")


def _vectors(spark, rows, size, seed=0):
    rng = np.random.default_rng(seed)
    found = [(i, (rng.normal(size=size) + 3 * (i % 5)).astype("float32").tolist()) for i in range(rows)]
    found += [(rows, None), (rows + 1, [NAN] * size), (rows + 2, [None] * size), (rows + 3, [INF] * size), (rows + 4, [])]
    found += [(rows + 5, [1.0]), (rows + 6, [0.0] * size), (rows + 7, found[3][1]), (rows + 8, found[3][1])]
    return spark.createDataFrame(found, "vec_id long, embedding array<float>").withColumn("score", F.lit("other"))


@pytest.fixture(params=[1 << 20, 2_000])
def shards(request, monkeypatch):
    monkeypatch.setattr(vector_shards, "SHARD_NUMBERS", request.param)
    for module in (vantage_trees, kd_trees):
        monkeypatch.setattr(module, "LEAF", 16)


def _brute(rows, queries, k, measure):
    out = {}
    for q, v in queries:
        found = sorted((measure(np.array(v, float), np.array(w, float)), i) for i, w in rows if i != q and len(w) == len(v))
        out[q] = found[:k]
    return out


def _answers(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
    return out


def test_exact_neighbours_with_factor_one(spark, shards):
    table = _vectors(spark, 400, 6)
    found = _answers(vantage_trees.nearest(table, table.where("vec_id % 20 = 3"), factor=1.0))
    usable = [(i, v) for i, v, _ in table.collect() if v and None not in v and np.isfinite(v).all() and any(v)]
    wanted = _brute(usable, [(i, v) for i, v in usable if i % 20 == 3], 10, lambda a, b: float(np.sqrt(((a - b) ** 2).sum())))
    for query, best in wanted.items():
        assert [i for _, i in found[query]] == [i for _, i in best]
        assert np.allclose([s for s, _ in found[query]], [s for s, _ in best])
    assert vantage_trees.nearest(table.limit(0), table.limit(0)).count() == 0


def test_recall_of_the_default_factor(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    queries = table.where("vec_id % 100 = 0")
    near, exact = (vantage_trees.nearest(table, queries, factor=f).select("query_id", "vec_id") for f in (vantage_trees.FACTOR, 1.0))
    assert near.join(exact, ["query_id", "vec_id"]).count() >= 0.95 * exact.count()


def test_highest_products_match_brute_force(spark, shards):
    table = _vectors(spark, 400, 6)
    found = _answers(kd_trees.highest_products(table, table.where("vec_id % 20 = 3")))
    usable = [(i, np.floor(1024 * np.array(v, float))) for i, v, _ in table.collect() if v and None not in v and np.isfinite(v).all()]
    wanted = _brute(usable, [(i, v) for i, v in usable if i % 20 == 3], 10, lambda a, b: -int(a @ b))
    assert found == {q: [(-s, i) for s, i in best] for q, best in wanted.items() if best}
    assert kd_trees.highest_products(table.limit(0), table.limit(0)).count() == 0


def test_highest_products_match_sql(spark, data_dir):
    for scale in ("sf0.01", "odd"):
        assert_matches(kd_trees.highest_embedding_products(spark, f"{data_dir}/{scale}"), f"{data_dir}/{scale}", kd_trees.HIGHEST_PRODUCTS_SQL)


@pytest.mark.parametrize("weights", [[1.0], [5.0, 3.0, 1.9, 0.1], [1.0] * 7, [0.6, 0.3, 0.1]])
def test_every_prefix_is_within_one_block_of_the_targets(spark, weights):
    table = spark.createDataFrame(list(enumerate(weights)), "queue int, weight double")
    slots = mixing.schedule(table).toPandas().sort_values("slot")
    period = slots["period"].iloc[0]
    assert slots["slot"].tolist() == list(range(period))
    for queue, own in slots.groupby("queue"):
        done = np.cumsum(slots["queue"].to_numpy() == queue)
        assert np.abs(done - np.arange(1, period + 1) * own["share"].iloc[0] / period).max() < 1


def test_mix_keeps_every_row(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 50)
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    # One source holds most rows; others are null, tiny, or beyond the limit of queues.
    rows = [(i, "text " * (i % 4) if i % 7 else None, "hot" if i % 3 else [None, "a", "b", "c"][i % 4]) for i in range(300)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, source string").withColumn("slot", F.lit("old"))
    # Columns named like those of the plan stay as they are.
    clashing = ["weight", "queue", "blocks", "part", "slots", "place", "of", "row", "share", "a.b"]
    docs = docs.select("*", *(F.lit(name).alias(name) for name in clashing))
    for weights in (None, {"hot": 0.5, None: 0.5}):
        mixed = mixing.mix_sources(docs, weights)
        assert mixed.count() == 301 and mixed.where("slot is null or block is null").isEmpty()
        assert mixed.select(*(f"`{name}`" for name in clashing)).distinct().collect() == [tuple(clashing)]
    assert mixing.in_mixed_order(docs.drop("slot")).columns == ["doc_id", "text", "source", *clashing]
    # The same places when both tables of the plan are too large to be sent to every task.
    small = {(r.doc_id, r.block, r.slot) for r in mixing.mix_sources(docs).collect()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert {(r.doc_id, r.block, r.slot) for r in mixing.mix_sources(docs).collect()} == small
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_true_weights_hold_over_many_periods(spark):
    weights = np.array([1 / 3, *(2 / 3 / 19 for _ in range(19))])
    table = spark.createDataFrame(list(enumerate(weights.tolist())), "queue int, weight double")
    slots = mixing.schedule(table, 60).toPandas().sort_values("slot")
    assert slots["slot"].tolist() == list(range(60 * mixing.PERIOD))
    for queue, own in slots.groupby("queue"):
        assert own["nth"].tolist() == list(range(len(own)))
        done = np.cumsum(slots["queue"].to_numpy() == queue)
        assert np.abs(done - np.arange(1, len(done) + 1) * weights[queue]).max() < 2


def test_small_sources_keep_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 1_000)
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    # 40 sources of 200 texts; those named a get three times the weight of the others.
    docs = spark.range(8_000).selectExpr("id AS doc_id", "repeat('x', 100) AS text", "concat(if(id % 40 < 20, 'a', 'b'), id % 40) AS source")
    weights = {f"{'a' if i < 20 else 'b'}{i}": 3.0 if i < 20 else 1.0 for i in range(40)}
    mixed = mixing.mix_sources(docs, weights).toPandas()
    assert len(mixed) == 8_000 and mixed["slot"].nunique() > 700
    # The sources named a run out after 20 * 20 * 4 / 3 slots; until then they have three quarters of the mix.
    early = mixed[mixed["slot"] < 400]["source"]
    assert abs(early.str.startswith("a").mean() - 0.75) < 0.03
    shares = early.value_counts(normalize=True)
    assert all(0.5 < shares[name] / (weight / 80) < 1.5 for name, weight in weights.items())

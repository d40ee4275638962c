"""The shingle join against comparing every pair of documents."""

from __future__ import annotations

import itertools
import random
import re
import string

import numpy as np
import pytest

from sitepulse.llm import shingle_overlap

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, set_id long, keys string"


def _shingles(text: str | None) -> frozenset[tuple[str, ...]]:
    text = (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    words = WORD.findall(text)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2)))


def _expected(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    sets = {doc_id: _shingles(text) for doc_id, text in rows}
    root = {i: i for i in sets}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def _found(df) -> dict[int, tuple[int, int]]:
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def _texts() -> list[str | None]:
    """Made up for the test: families of texts that differ in few words, of all lengths, around the limit."""
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n", "one", "ONE", "one two", "one  two\t", "a b c", "A b c d", "é É", "É é"]
    for size in (11, 12, 13, 20, 35, 60, 61, 150, 400, 401):
        base = [rng.choice("abcdefghijklmnop") + str(rng.randrange(500)) for _ in range(size)]
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(1 + size // 15)):
                at = rng.randrange(len(words))
                words[at : at + 1] = rng.choice([[], ["new"], [words[at], "more"]])
            texts.append(" ".join(words))
            base = words if rng.random() < 0.3 else base
    return texts


@pytest.mark.parametrize("cell_shingles", [shingle_overlap.CELL_SHINGLES, 700])
def test_components_equal_comparing_all_pairs(spark, monkeypatch, cell_shingles):
    monkeypatch.setattr(shingle_overlap, "CELL_SHINGLES", cell_shingles)
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame([(*r, 7, "kept") for r in [*rows, rows[5], rows[20]]], SCHEMA)
    found = shingle_overlap.similar_documents(docs)
    assert _found(found) == _expected(rows)
    assert found.count() == len(rows) + 2


def test_components_of_the_dirty_tables(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/odd/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    assert _found(shingle_overlap.document_components(spark, f"{data_dir}/odd")) == _expected(rows)


def test_empty_tables_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d", 0, ""), (None, "x y z", 0, ""), (3, "A b c d", 0, ""), (None, None, 0, "")], SCHEMA)
    assert sorted(r.component_id or 0 for r in shingle_overlap.similar_documents(docs).collect()) == [0, 0, 3, 3]
    assert shingle_overlap.similar_documents(docs.limit(0)).count() == 0


def test_similar_sets_share_a_meeting_key_and_pass_the_bound():
    rng = np.random.default_rng(1)
    for size in [*range(10, 60), 97, 250, 999, 5_000]:
        one = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        budget = shingle_overlap.most_differences(2 * size)
        gone = int(rng.integers(0, budget + 1))
        new = rng.integers(0, 1 << 63, (budget - gone) * 9 // 10, dtype=np.uint64)
        a, b = np.unique(one), np.unique(np.concatenate([one[gone:], new]))
        shared = len(np.intersect1d(a, b))
        if 190 * shared < 90 * (len(a) + len(b)) or np.array_equal(a, b):
            continue
        assert np.intersect1d(shingle_overlap.meeting_keys(a), shingle_overlap.meeting_keys(b)).size
        counts = np.array([np.bincount((s >> np.uint64(40)) % np.uint64(32), minlength=32) for s in (a, b)], dtype=np.int32)
        assert {(0, 1), (1, 0)} <= set(zip(*map(list, shingle_overlap.CountTree(counts).search(counts))))


def test_the_tree_finds_what_the_bound_allows():
    rng = np.random.default_rng(2)
    counts = rng.poisson(rng.uniform(1, 12, (300, 1)), (300, 8)).astype(np.int32)
    counts[200:] = counts[:100] + rng.integers(0, 2, (100, 8))
    bound = np.minimum(counts[:, None], counts[None]).sum(axis=2)
    sizes = counts.sum(axis=1)
    want = {tuple(map(int, p)) for p in np.argwhere(190 * bound >= 90 * (sizes[:, None] + sizes[None]))}
    assert {(int(a), int(b)) for a, b in zip(*shingle_overlap.CountTree(counts).search(counts))} == want

"""The filter audit against running the filters one after the other in every order."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from sitepulse.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _simulated(documents: list[tuple], labels: dict[int, tuple]) -> dict[tuple, tuple]:
    """Every order run step by step; documents are (doc_id, text, lang)."""
    failing = []
    for doc_id, text, lang in documents:
        text = text or ""
        words = WORD.findall(text)
        copy = any(other < doc_id for other, same, _ in documents if (same or "") == text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": copy,
        }
        good, toxic = labels.get(doc_id, (None, None))
        failing.append((lang or "", {f for f in fails if fails[f]}, good == 1, toxic == 1))
    found, shapley = {}, defaultdict(int)
    for part in {row[0] for row in failing}:
        for order in permutations("ABCDE"):
            left = [row for row in failing if row[0] == part]
            fails_of = lambda f, rows: [row for row in rows if f in row[1]]
            for step, f in enumerate(order, 1):
                gone = fails_of(f, left)
                everyone = fails_of(f, [row for row in failing if row[0] == part])
                left = [row for row in left if f not in row[1]]
                shapley[part, f] += len(gone)
                found[part, "".join(order), step] = (
                    len(left), len(gone), len(everyone) - len(gone), sum(row[1] == {f} for row in everyone), sum(row[2] for row in gone), sum(row[3] for row in gone),
                )
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def _audited(rows) -> dict[tuple, tuple]:
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in rows}


def test_audit_equals_running_every_order(spark):
    long_text = " ".join(f"word{i}" for i in range(120))
    #: Made up for the test: null and empty texts, copies across languages, repeated rows.
    texts = [
        (1, long_text, "en"), (2, long_text, "de"), (3, long_text, "en"), (3, long_text, "en"), (4, None, "en"), (5, "", None), (6, "", None),
        (7, "A B C #", "en"), (8, "same " * 200, "en"), (9, "same " * 200, "de"), (10, long_text + " 5 %", "de"), (11, long_text.upper(), "de"), (12, "é ü " * 150, None),
    ]
    labels = {1: (1, 0), 3: (1, 0), 4: (0, 1), 7: (1, 1), 9: (None, 1), 11: (0, None)}
    docs = spark.createDataFrame([(*t, 0, 0) for t in texts], "doc_id long, text string, lang string, good int, fails int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit(filter_audit.count_failures(docs, marks)).collect()
    assert _audited(rows) == _simulated(texts, labels)
    assert len(rows) == 3 * 120 * 5
    assert filter_audit.audit(filter_audit.count_failures(docs.limit(0), marks)).count() == 0
    assert filter_audit.audit(filter_audit.count_failures(docs, marks.limit(0))).count() == len(rows)


def test_audit_of_the_dirty_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert _audited(filter_audit.audit_documents(spark, folder).collect()) == _simulated(docs, labels)

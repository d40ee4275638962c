"""Fill-in-middle samples against a plain reading of the rules."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from sitepulse.llm import fill_in_middle

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
#: Made up for the test: null, empty and very long texts, blanks at the ends, other scripts, marks.
TEXTS = [
    None, "", " ", " \n\t ", "one", " one", "one ", "a b", "a  b\n c ", "é ü 日本語 😀  x y ½ ²", "has <P> inside", "< P> <P <S", "> a <M", "x" * 9_000,
    "word " * 9_000, "日本 " * 5_000, *(f"text number {i} with some words\n" * (i + 1) for i in range(60)),
]


def _expected(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_follow_the_rules_and_can_be_undone(spark):
    rows = [(i, t, "kept", "kept") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame([*rows, rows[9], rows[9]], "doc_id long, text string, form string, cut string")
    samples = fill_in_middle.rearranged(docs).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(samples) == len(TEXTS) + 2
    assert {r.form for r in samples} == {"plain", "psm", "spm"}
    for row in samples:
        assert tuple(row)[1:6] == _expected(row.doc_id, TEXTS[row.doc_id])
        assert row.back == (TEXTS[row.doc_id] or "")
    assert fill_in_middle.rearranged(docs.limit(0)).count() == 0
    assert fill_in_middle.rearranged(spark.createDataFrame([(None, "a b")], "doc_id long, text string")).count() == 1


def test_every_boundary_is_found_whatever_the_block_length():
    for text in TEXTS[1:15]:
        units = UNIT.findall(text[:700])
        for block_bytes in (1, 3, 64, 4_096):
            index = fill_in_middle.UnitIndex(text[:700].encode(), block_bytes)
            assert index.units == len(units)
            for n in range(0, len(units) + 1, 1 + len(units) // 20):
                upto = "".join(units[:n])
                assert index.boundary(n) == (len(upto.encode()), len(upto))


def test_digests_of_all_documents_of_the_dirty_tables(spark, data_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/odd/documents.parquet").select("doc_id", "text").collect()}
    for row in fill_in_middle.document_samples(spark, f"{data_dir}/odd").collect():
        *facts, output = _expected(row.doc_id, texts[row.doc_id])
        assert [row.n, row.form, row.prefix_chars, row.middle_chars] == facts
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()

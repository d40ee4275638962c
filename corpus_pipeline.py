"""From raw documents to token ids: the stages of corpus preparation, in order.

Each stage takes the documents that the one before it kept, is written as Parquet and read
again by the next one, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.llm import byte_pairs, line_quality, mixing, simhash, surrogates
from sitepulse.llm.tables import read_table, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents whose lines are mostly good; the model learns from the labelled ones."""
    model = line_quality.fit_labelled(read_table(spark, path, "documents"), read_table(spark, path, "labels"))
    return docs.where(line_quality.score(F.col("text"), model) >= line_quality.KEPT_QUALITY)


def keep_first_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One row of every group of near duplicates: the one with the smallest id.

    Of several rows with that id one stays.  A row without an id comes after all others of its
    group, so it stays only if no row of the group has an id.
    """
    # The numbers of the rows are written with them, so that every later read finds the same ones.
    numbered = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered_documents")
    row = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), F.col("document.doc_id").alias("doc_id"), "row")
    copies = simhash.near_duplicates(numbered.select(row.alias("doc_id"), F.col("document.text").alias("text")))
    kept = copies.where("doc_id.row = component_id.row").select("doc_id.row")
    return numbered.join(kept, "row", "left_semi").select("document.*")


def protect_people(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Surrogates in place of personal data, with the text length brought up to date."""
    return surrogates.replace_entities(docs, surrogates.secret_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents in the order of the mix of their sources."""
    return mixing.in_mixed_order(docs)


def tokenize(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers.

    The order of the mix is that of the files ``docs`` is read from and of their rows, which Spark
    does not keep when it reads them.  The result is sorted by it, and ``place`` grows along it.
    """
    file = F.col("_metadata.file_name")
    mixed = docs.select("doc_id", "source", "text", F.regexp_extract(file, r"^part-(\d+)", 1).cast("int").alias("part"), file.alias("file"), F.col("_metadata.row_index").alias("row"))
    order = ["part", "file", "row"]
    mixed = mixed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    ids = mixed.select("doc_id", "source", "place", byte_pairs.encode(F.col("text"), byte_pairs.default_tokenizer()).alias("ids"))
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate removal", keep_first_copies),
    ("personal data surrogates", protect_people),
    ("source mixing", mix),
    ("BPE encoding", tokenize),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """All stages over the table ``documents`` in the folder ``path``; the result is in the order of the mix."""
    docs = read_table(spark, path, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, path), name.replace(" ", "_"))
    return docs.orderBy("place")

"""Flat token files: writing them, and counting the tokens of their documents.

A flat file holds nothing but token ids of fixed width, one document after the other, each
closed by an end-of-document id.  There is no index, so counting means finding the
separators.  Files are read in blocks, each searched at once with NumPy.  A running sum of
the separators in the blocks before tells which document a block begins in, and documents
that reach over blocks are put together from their parts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitepulse.llm.tables import staged

BLOCK_BYTES = 16 << 20


def write_token_files(documents: DataFrame, folder: str, separator: int, width: int = 2) -> None:
    """Write a column ``ids`` of packed little-endian ids as flat files, ``separator`` after each row.

    The text writer stores the bytes as they are and puts the separator where lines would end.
    """
    _flat_writer(documents.select(_as_text()), separator, width).text(folder)


def write_numbered_token_files(
    documents: DataFrame, folder: str, separator: int, width: int = 2, files: int | None = None
) -> DataFrame:
    """``write_token_files`` that also tells where each document went: doc_id, file and document (from 0).

    Every partition goes into a file of its own, in its order, so no ids are shuffled; ``files`` deals
    the documents over so many partitions first.  A task that is repeated writes a new file, and the
    file that it leaves behind belongs to no document.
    """
    spark, end = documents.sparkSession, separator.to_bytes(width, "little")
    # An empty file tells the whole address of the folder, with its file system.
    spark.createDataFrame([], "value string").coalesce(1).write.text(folder)
    address = spark.read.text(folder).inputFiles()[0].rsplit("/", 1)[0]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, written = f"{uuid.uuid4().hex}.bin", 0
        store, place = _located(f"{address}/{name}")
        with store.open_output_stream(place) as file:
            for batch in batches:
                for ids in batch["ids"]:
                    file.write((ids.as_py() or b"") + end)
                numbers = pa.array(range(written, written + len(batch)), pa.int64())
                written += len(batch)
                yield pa.record_batch([batch["doc_id"], pa.array([name] * len(batch), pa.string()), numbers], ["doc_id", "file", "document"])

    dealt = documents.select("doc_id", "ids")
    dealt = dealt if files is None else dealt.repartition(files, "doc_id")
    places = T.StructType([dealt.schema["doc_id"], T.StructField("file", T.StringType()), T.StructField("document", T.LongType())])
    return staged(dealt.mapInArrow(write, places), "token_places")


def _located(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path as Spark states it, and the path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _as_text() -> Column:
    return F.coalesce(F.col("ids"), F.lit(b"")).cast("string").alias("value")


def _flat_writer(rows: DataFrame, separator: int, width: int) -> DataFrameWriter:
    return rows.write.option("encoding", "ISO-8859-1").option("lineSep", separator.to_bytes(width, "little").decode("latin-1"))


def count_documents(spark: SparkSession, folder: str, places: DataFrame, separator: int, width: int = 2) -> DataFrame:
    """Tokens of the documents that ``write_numbered_token_files`` wrote to ``folder``: doc_id, n_tokens."""
    counted = count_tokens(spark, folder, separator, width)
    return places.join(counted.drop("path"), ["file", "document"], "left").select("doc_id", "n_tokens")


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Tokens of every document in the flat files of a folder: file, document (from 0), n_tokens, path.

    The separator is not counted.  Documents without tokens count zero.  Ids after the last
    separator form a document of their own; bytes after the last whole id are ignored; empty files
    give no rows.  Files may be of any size.  Blocks are read through Arrow's file systems (local,
    HDFS, S3, GCS).
    """
    size = block_bytes // width * width
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("ids"))
    files = files.where("ids > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.floor((F.col("ids") * width - 1) / size))
    blocks = files.select("path", F.explode(starts).alias("block"), "ids")
    tasks = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "path", "block")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, block, ids in batch.itertuples(index=False):
                store, name = _located(path)
                with store.open_input_file(name) as file:
                    found = np.frombuffer(file.read_at(min(size, ids * width - block * size), block * size), dtype=f"<u{width}")
                ends = np.flatnonzero(found == separator)
                # Parts between separators; the last one goes on in the next block, or ends with the file.
                parts = np.diff(np.concatenate([[-1], ends, [len(found)]])) - 1
                last = (block + 1) * size >= ids * width
                if last and parts[-1] == 0:
                    parts = parts[:-1]
                yield pd.DataFrame({"path": path, "block": block, "part": np.arange(len(parts)), "n_tokens": parts, "separators": len(ends)})

    parts = staged(tasks.mapInPandas(scan, "path string, block long, part long, n_tokens long, separators long"), "token_parts")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = parts.where("part = 0").select("path", "block", F.coalesce(F.sum("separators").over(before), F.lit(0)).alias("passed"))
    documents = parts.join(first, ["path", "block"]).select("path", (F.col("passed") + F.col("part")).alias("document"), "n_tokens")
    counted = documents.groupBy("path", "document").agg(F.sum("n_tokens").alias("n_tokens"))
    return counted.select(F.element_at(F.split("path", "/"), -1).alias("file"), "document", "n_tokens", "path")

"""Fill-in-middle samples: texts with a middle part moved to the end, for learning to complete gaps.

A text is cut at two unit boundaries into prefix, middle and suffix; a unit is a word with the
blanks before it, or the blanks that end a text.  To find the n-th boundary without listing all
units, a text is seen as blocks of fixed length.  A Fenwick tree over the blocks holds how many
units end in them and how many code points they have, so that one descent leads to the block of a
boundary, and only that block is searched.

The parts are marked ``<P>``, ``<S>`` and ``<M>``, which lets ``restored`` rebuild the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import IntegerType, LongType, StructType

from sitepulse.llm.tables import read_table

SEED = 42
#: Percentage of texts that are cut, and of those, how many begin with their suffix.
CUT_PCT = 50
SUFFIX_FIRST_PCT = 80
BLOCK_BYTES = 4_096
MARKS = "<[PSM]>"
CUTS = (
    StructType()
    .add("units", LongType())
    .add("prefix_bytes", IntegerType())
    .add("middle_bytes", IntegerType())
    .add("prefix_chars", LongType())
    .add("middle_chars", LongType())
)
#: The blanks of ASCII, by byte value.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


class UnitIndex:
    """Where the units of a UTF-8 text end: a Fenwick tree over its blocks."""

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES) -> None:
        data = np.frombuffer(text, dtype=np.uint8)
        blank = BLANK[data]
        self.block_bytes = block_bytes
        # A unit ends where a blank follows a word, and with the text.
        self.ends = np.ones(len(data), dtype=bool)
        np.greater(blank[1:], blank[:-1], out=self.ends[:-1])
        self.starts_char = (data & 0xC0) != 0x80
        starts = np.arange(0, len(data), block_bytes)
        counts = np.zeros((len(starts) + 1, 2), dtype=np.int64)
        if len(data):
            counts[1:, 0] = np.add.reduceat(self.ends, starts, dtype=np.int64)
            counts[1:, 1] = np.add.reduceat(self.starts_char, starts, dtype=np.int64)
        upto = counts.cumsum(axis=0)
        self.units = int(upto[-1, 0])
        # Node i covers the blocks after i without its lowest set bit, up to i.
        nodes = np.arange(len(upto))
        self.tree = (upto - upto[nodes & (nodes - 1)]).tolist()

    def boundary(self, unit: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the first ``unit`` units."""
        if not unit:
            return 0, 0
        block = chars = 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if block + step < len(self.tree) and self.tree[block + step][0] < unit:
                block += step
                unit -= self.tree[block][0]
                chars += self.tree[block][1]
        first = block * self.block_bytes
        end = first + int(np.flatnonzero(self.ends[first : first + self.block_bytes])[unit - 1]) + 1
        return end, chars + int(np.count_nonzero(self.starts_char[first:end]))


@pandas_udf(CUTS)
def _cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """The two cuts of each text, drawn from all unit boundaries by two random numbers."""
    for texts, one, other in batches:
        rows = []
        for text, a, b in zip(texts, one, other):
            index = UnitIndex(text)
            first, second = sorted((a % (index.units + 1), b % (index.units + 1)))
            (start, chars), (end, chars_too) = index.boundary(first), index.boundary(second)
            rows.append((index.units, start, end - start, chars, chars_too - chars))
        yield pd.DataFrame(rows, columns=CUTS.names)


def rearranged(documents: DataFrame, seed: int = SEED) -> DataFrame:
    """Every document as a sample: doc_id, units, form, prefix_chars, middle_chars and output.

    The form is ``psm`` or ``spm`` after the order of prefix, suffix and middle, or ``plain`` for a
    text that stays whole: one in two, empty texts, and texts that hold a mark themselves.  Lengths
    are in code points and null for plain texts.  All choices follow from the seed and the doc_id,
    so repeated rows give the same sample each.  A null text counts as empty and a null doc_id as
    an id without digits; other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = documents.select("doc_id", text.alias("text"), digest.alias("digest"))
    draw = lambda i: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
    whole = (F.col("text") == "") | F.col("text").rlike(MARKS) | (draw(2) % 100 >= CUT_PCT)
    form = F.when(whole, "plain").when(draw(3) % 100 < SUFFIX_FIRST_PCT, "spm").otherwise("psm")
    cut = draws.select("doc_id", "text", form.alias("form"), _cuts(F.col("text").cast("binary"), draw(0), draw(1)).alias("cut"))

    data = F.col("text").cast("binary")
    start, size = F.col("cut.prefix_bytes"), F.col("cut.middle_bytes")
    prefix = F.substring(data, F.lit(1), start).cast("string")
    middle = F.substring(data, start + 1, size).cast("string")
    suffix = F.substring(data, start + size + 1, F.octet_length("text")).cast("string")
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .when(F.col("form") == "spm", F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle))
        .otherwise(F.col("text"))
    )
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id",
        "cut.units",
        "form",
        F.when(moved, F.col("cut.prefix_chars")).alias("prefix_chars"),
        F.when(moved, F.col("cut.middle_chars")).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that a sample was made from."""
    parts = F.split(output, MARKS)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_samples(spark: SparkSession, path: str) -> DataFrame:
    """Form, cuts and digests of the sample made from every document, and of the text rebuilt from it."""
    samples = rearranged(read_table(spark, path, "documents"))
    return samples.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )

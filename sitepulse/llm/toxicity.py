"""Toxicity scores from a weighted word list.

Texts are folded first: upper case, accents, look-alike letters of other scripts and
digits or signs written for letters all become plain letters, one for one.  One
Aho-Corasick pass then finds every term.  Hits inside longer words, and hits within
an exception phrase ("trash can"), do not count.  The weights found, set against the
length of the text, give the score through a logistic curve.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, LongType, StringType

from sitepulse.llm.labels import fit_logistic, held_out, training_texts
from sitepulse.llm.tables import read_table

#: Insults every list starts from; labelled texts add further terms and weigh them all.
BASE_TERMS = (
    "bastard", "clown", "cretin", "degenerate", "disgusting", "dumbass", "filth", "idiot", "imbecile",
    "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless",
)
#: Phrases in which a term is meant literally.
EXCEPTIONS = (
    "clown fish", "circus clown", "pond scum", "trash can", "trash bag", "trash bin", "trash collection",
    "take out the trash", "sore loser rule",
)
#: Letters of other scripts that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "і": "i", "ї": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ɩ": "i", "ɑ": "a", "ɡ": "g",
}
#: Digits and signs written for letters; "1" stands for i or l, so l is folded to i as well.
WRITTEN_FOR = {
    "0": "o", "1": "i", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "i", "l": "i",
}
LETTERS = re.compile(r"[^\W\d_]+")
BASE_WEIGHT = 3.0
#: Labelled texts that terms are learned from, at most.
FIT_TEXTS = 30_000
#: Different toxic texts that must hold a word before it can be a term.
MIN_TEXTS = 4
MIN_WEIGHT = 3.0


@lru_cache(maxsize=1)
def folding() -> dict[int, str]:
    """One plain letter for each character that can be read as one."""
    table = {}
    for code in (*range(0x250), *range(0x1E00, 0x1F00), *range(0x2100, 0x2150), *range(0x24B6, 0x24EA),
                 *range(0xFF00, 0xFF5F), *range(0x1D400, 0x1D800)):
        base = unicodedata.normalize("NFKD", chr(code))[:1].lower()
        if base.isascii() and base.isalnum():
            table[code] = base
    for letter, plain in LOOK_ALIKES.items():
        table[ord(letter)] = table[ord(letter.upper()[0])] = plain
    table = {code: WRITTEN_FOR.get(plain, plain) for code, plain in table.items()}
    return table | {ord(sign): plain for sign, plain in WRITTEN_FOR.items()}


def fold(text: str) -> str:
    """The text in plain lower-case letters; every character keeps its place."""
    return text.translate(folding())


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, and the logistic curve over weighted hits per length."""

    weights: dict[str, float]
    slope: float
    offset: float


class Lexicon:
    """The automaton of one model's terms and the exception phrases."""

    def __init__(self, weights: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> None:
        self.found = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.found.add_word(fold(term), (len(term), weight))
        for phrase in exceptions:
            self.found.add_word(fold(phrase), (len(phrase), 0.0))
        self.found.make_automaton()

    def hits(self, text: str) -> float:
        """Summed weight of the terms in a text, without those inside exception phrases."""
        size, total, free = len(text), 0.0, -1
        spans = []
        for last, (length, weight) in self.found.iter(fold(text)):
            first = last + 1 - length
            if (first and text[first - 1].isalnum()) or (last + 1 < size and text[last + 1].isalnum()):
                continue
            spans.append((first, -last, weight))
        for first, last, weight in sorted(spans):
            if -last > free:
                total += weight
                free = -last
        return total


def density(hits: float, chars: int) -> float:
    """Weighted hits on a logarithmic scale, set against the length of the text.

    The fourth root keeps a few insults in a very long text visible.
    """
    return math.log1p(hits / (1 + chars / 1000) ** 0.25)


@pandas_udf(ArrayType(StringType()))
def candidate_words(texts: pd.Series) -> pd.Series:
    """The different words of each text that could be terms."""
    return texts.map(lambda text: [w for w in {*LETTERS.findall(text.lower())} if len(w) > 1])


@pandas_udf(LongType())
def text_family(texts: pd.Series) -> pd.Series:
    """A number that near copies of a text mostly share and other texts don't: the least hash of its word triples."""

    def least(text: str) -> int:
        words = text.lower().encode("utf-8", "surrogatepass").split()
        triples = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
        return min(map(xxhash.xxh64_intdigest, map(b" ".join, triples))) >> 1

    return texts.map(least).astype("int64")


def learn_terms(texts: DataFrame) -> dict[str, float]:
    """Weights of terms, from labelled texts with the columns text and label.

    A word enters the list when its smoothed log-odds reach MIN_WEIGHT and at least MIN_TEXTS
    toxic texts hold it that are no near copies of each other, so a text that was copied many
    times adds none of its words.  Only words that pass leave the executors.
    """
    sizes = {row["label"]: row["count"] for row in texts.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    words = texts.select("label", text_family("text").alias("family"), candidate_words("text").alias("words"))
    spread = (
        words.select("label", "family", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.sum("label").alias("toxic"),
            F.sum(1 - F.col("label")).alias("clean"),
            F.count_distinct(F.when(F.col("label") == 1, F.col("family"))).alias("families"),
        )
    )
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    kept = spread.where((F.col("families") >= MIN_TEXTS) & (odds >= MIN_WEIGHT))
    return {term: BASE_WEIGHT for term in BASE_TERMS} | {r["word"]: r["w"] for r in kept.select("word", odds.alias("w")).collect()}


def _features(text: Column, weights: dict[str, float]) -> Column:
    @pandas_udf("double")
    def feature(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(weights)
        for texts in batches:
            yield pd.Series([density(lexicon.hits(t), len(t)) if t else 0.0 for t in texts], dtype="float64")

    return feature(text)


def fit(texts: DataFrame) -> ToxicityModel:
    """A model from labelled texts (columns text and label, 1 for toxic).

    The curve is fitted on the densities of the labelled texts, with a weak pull towards one
    that passes one half at the density of a single hit in a long text.
    """
    weights = learn_terms(texts)
    rows = texts.select(_features(F.col("text"), weights).alias("x"), "label").toPandas()
    beta = fit_logistic(rows[["x"]].to_numpy("float64"), rows["label"].to_numpy("float64"), prior=(6.0, -3.0))
    return ToxicityModel(weights, max(0.1, beta[0]), beta[1])


def score(text: Column, model: ToxicityModel) -> Column:
    """Toxicity from 0 to 1; null and empty texts score as texts without a hit."""
    return 1 / (1 + F.exp(-(model.slope * _features(text, model.weights) + F.lit(model.offset))))


def score_documents(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, by a model fitted on labelled documents that are not held out.

    Repeated rows are scored each; other columns are ignored; an empty table gives an empty
    result, and without labels the base terms decide.
    """
    documents = read_table(spark, path, "documents")
    model = fit(training_texts(documents, read_table(spark, path, "labels"), "toxic", FIT_TEXTS))
    scored = documents.select("doc_id", held_out().alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What a line looks like, and what its neighbours look like,
speaks for one or the other; the chain adds how likely good and bad lines follow each
other.  The forward-backward pass turns both into the probability that a line is good,
and the mean over all lines, weighted by their length, is the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from sitepulse.llm.labels import fit_logistic, held_out, training_texts
from sitepulse.llm.tables import read_table

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:'\"()-?"
BLANKS = b" \t\r\n\v\f"
OWN_FEATURES = 8
#: Lines of a chain in the fit, at most; longer documents become several chains, so every line counts.
CHAIN_LINES = 64
FIT_STEPS = 300
KEPT_QUALITY = 0.3


@dataclass(frozen=True)
class LineModel:
    """Weights for a good line by feature, scores of following lines, and the document curve."""

    weights: np.ndarray
    follow: np.ndarray
    slope: float
    offset: float


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with those of its two neighbours, and the lengths in bytes."""
    lines = (text or "").encode("utf-8", "replace").split(b"\n")
    own = np.zeros((len(lines) + 2, OWN_FEATURES))
    for i, line in enumerate(lines, 1):
        dense = len(line.translate(None, BLANKS))
        if not dense:
            own[i, 7] = 1
            continue
        words = line.split()
        letters = dense - len(line.translate(None, BLANKS + LETTERS))
        stops = dense - len(line.translate(None, BLANKS + STOPS))
        digits = dense - len(line.translate(None, BLANKS + DIGITS))
        own[i] = (
            (len(line) - len(line.translate(None, UPPER))) / dense,
            (dense - letters - stops - digits) / dense,
            digits / dense,
            1 - len({*words}) / len(words),
            sum(map(bytes.__eq__, words, words[1:])) / len(words),
            line.count(b"|") / len(words),
            min(1.0, len(words) / 20),
            0,
        )
    sizes = np.array([len(line) + 1 for line in lines], dtype="float64")
    return np.hstack([own[1:-1], own[:-2], own[2:], np.ones((len(lines), 1))]), sizes


def good_lines(fit: np.ndarray, follow: np.ndarray, real: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: P(line good), and the expected pairs of neighbouring labels.

    ``fit`` [chains, lines] is the score of "good" against "bad"; ``follow`` [2, 2] scores a label
    after another; ``real`` marks the lines that exist where chains differ in length.
    """
    chains, size = fit.shape
    real = np.ones((chains, size), dtype=bool) if real is None else real
    emit = np.exp(np.stack([-fit / 2, fit / 2], axis=2).clip(-30, 30))
    step = np.exp(follow)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for i in range(1, size):
        now = (ahead[:, i - 1] @ step) * emit[:, i]
        ahead[:, i] = np.where(real[:, i, None], now / now.sum(1, keepdims=True), ahead[:, i - 1])
    pairs = np.zeros((2, 2))
    for i in range(size - 2, -1, -1):
        later = emit[:, i + 1] * back[:, i + 1]
        joint = ahead[:, i, :, None] * step * later[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True))[real[:, i + 1]].sum(0)
        now = later @ step.T
        back[:, i] = np.where(real[:, i + 1, None], now / now.sum(1, keepdims=True), 1)
    both = ahead * back
    return both[:, :, 1] / both.sum(2), pairs


def document_quality(text: str, model: LineModel) -> float:
    """Length-weighted share of good lines, before the document curve."""
    features, sizes = line_features(text)
    fit = features @ model.weights
    emit = np.exp(fit.clip(-30, 30)).tolist()
    (bb, bg), (gb, gg) = np.exp(model.follow).tolist()
    # The odds of "good" carry all that two labels need, forwards and backwards.
    ahead, odds = [emit[0]], emit[0]
    for e in emit[1:]:
        odds = e * (bg + odds * gg) / (bb + odds * gb)
        ahead.append(odds)
    back, good = 1.0, [0.0] * len(emit)
    for i in range(len(emit) - 1, -1, -1):
        odds = ahead[i] * back
        good[i] = odds / (1 + odds)
        later = emit[i] * back
        back = (gb + later * gg) / (bb + later * bg)
    return float(np.average(good, weights=sizes))


def _chains(features: list[np.ndarray], labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Batches of chains of similar length: features, which lines exist, and the label of each chain."""
    batches: dict[int, list[tuple[np.ndarray, float]]] = {}
    for lines, label in zip(features, labels):
        for start in range(0, len(lines), CHAIN_LINES):
            chain = lines[start : start + CHAIN_LINES]
            batches.setdefault((len(chain) - 1).bit_length(), []).append((chain, label))
    out = []
    for chains in batches.values():
        sizes = np.array([len(chain) for chain, _ in chains])
        x = np.zeros((len(chains), sizes.max(), chains[0][0].shape[1]))
        for i, (chain, _) in enumerate(chains):
            x[i, : len(chain)] = chain
        out.append((x, np.arange(sizes.max()) < sizes[:, None], np.array([label for _, label in chains])))
    return out


def fit(texts: pd.DataFrame) -> LineModel:
    """A model from labelled texts (columns text and label, 1 for good quality).

    Each line starts from the label of its document.  The likelihood of the chains is raised
    by gradient steps; a logistic curve then maps the share of good lines to the labels.
    Without rows, the model scores every text one half.
    """
    width = 3 * OWN_FEATURES + 1
    weights, follow = np.zeros(width), np.zeros((2, 2))
    if len(texts):
        batches = _chains([line_features(text)[0] for text in texts["text"]], texts["label"].to_numpy("float64"))
        lines, target = sum(real.sum() for _, real, _ in batches), np.zeros((2, 2))
        for _, real, labels in batches:
            same = (real[:, 1:]).sum(1)
            target += np.diag([(same * (1 - labels)).sum(), (same * labels).sum()])
        moment, spread = np.zeros(width + 4), np.zeros(width + 4)
        for step in range(1, FIT_STEPS + 1):
            slope, pairs = -0.5 * weights, np.zeros((2, 2))
            for x, real, labels in batches:
                good, found = good_lines(x @ weights, follow, real)
                slope += np.where(real, labels[:, None] - good, 0).ravel() @ x.reshape(-1, width)
                pairs += found
            slope = np.concatenate([slope, (target - pairs).ravel() - 5.0 * follow.ravel()]) / lines
            moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            move = 0.1 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
            weights, follow = weights + move[:width], follow + move[width:].reshape(2, 2)
            follow = follow.clip(-3, 3)
    model = LineModel(weights, follow, 1.0, 0.0)
    shares = np.array([document_quality(t, model) for t in texts["text"]]).reshape(-1, 1)
    slope, offset = fit_logistic(shares, texts["label"].to_numpy("float64"), prior=(6.0, -3.0))
    return LineModel(weights, follow, max(0.1, slope), offset)


def score(text: Column, model: LineModel) -> Column:
    """Quality from 0 to 1 of a text column; null counts as empty."""

    @pandas_udf("double")
    def share(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([document_quality(t, model) for t in texts], dtype="float64")

    return 1 / (1 + F.exp(-(model.slope * share(text) + F.lit(model.offset))))


def fit_labelled(documents: DataFrame, labels: DataFrame) -> LineModel:
    """A model from the labelled documents that are not held out."""
    return fit(training_texts(documents, labels, "quality").toPandas())


def score_documents(spark: SparkSession, path: str) -> DataFrame:
    """Quality of every document, by a model fitted on labelled documents that are not held out.

    Repeated rows are scored each; other columns are ignored; an empty table gives an empty result.
    """
    documents = read_table(spark, path, "documents")
    model = fit_labelled(documents, read_table(spark, path, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEPT_QUALITY).cast("int"))

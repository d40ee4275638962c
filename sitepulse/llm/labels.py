"""Labelled documents for fitting, and the fold that is kept for measuring."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents a model is fitted on, at most: a share of the labels chosen by hash.
FIT_DOCUMENTS = 4_000


def held_out() -> Column:
    """Whether a document serves for measuring only: one in five, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, label: str, size: int = FIT_DOCUMENTS) -> DataFrame:
    """Text and label of at most ``size`` labelled documents that are not held out.

    The choice depends on ids alone, so it is the same in every run.  Null labels, null
    texts and documents without a label are left out.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").drop("doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, prior: tuple[float, ...]) -> list[float]:
    """Slopes and offset of a logistic curve: Newton steps, halved until the loss falls.

    ``prior`` holds the values that the result is weakly drawn to, and keeps without any rows.
    """
    x, prior = np.column_stack([x, np.ones(len(x))]), np.array(prior)

    def loss(beta: np.ndarray) -> float:
        z = x @ beta
        return float(np.sum(np.logaddexp(0, z) - y * z) + 0.5 * np.sum((beta - prior) ** 2))

    beta = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -35, 35)))
        gradient = x.T @ (p - y) + beta - prior
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(prior)), gradient)
        while np.abs(step).max() > 1e-6 and loss(beta - step) > loss(beta):
            step = step / 2
        beta = beta - step
        if np.abs(step).max() <= 1e-6:
            break
    return beta.tolist()

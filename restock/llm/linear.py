"""Sparse linear models over hashed features, trained by following the regularised leader.

Per coordinate, FTRL-proximal keeps the sum of adjusted gradients and of squared
gradients; weights follow from both in closed form, and the L1 term keeps a
coordinate at exactly zero until its gradients agree often enough.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Ftrl:
    def __init__(self, size: int, rate: float, l1: float, l2: float):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.rate, self.l1, self.l2 = rate, l1, l2

    def weights(self, index: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((1 + np.sqrt(n)) / self.rate + self.l2)

    def learn(self, index: np.ndarray, gradient: np.ndarray, weights: np.ndarray) -> None:
        """Take one gradient; indices are distinct, weights are theirs as of now."""
        n = self.n[index]
        grown = n + gradient**2
        self.z[index] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * weights
        self.n[index] = grown


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def fold(doc_id, folds: int):
    """Remainder of the id's CRC-32 (as decimal text; null as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def training_rows(docs: DataFrame, labels: DataFrame, label: str, at_most: int) -> DataFrame:
    """(text, label) of labelled documents: all, or the at_most with the smallest hash of their id.

    The chosen ids are at most at_most rows, so sending them to every task is
    bounded; so are the documents, even if ids repeat. Ids or labels that are null
    are left out, and so are labels other than 0 and 1; of several labels for one
    id the larger counts.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("labelled_id"), "labelled_id")
        .limit(at_most)
    )
    texts = docs.select(F.col("doc_id").alias("labelled_id"), "text")
    rows = texts.join(F.broadcast(chosen), "labelled_id").select("labelled_id", "text", "label")
    return rows.orderBy(F.xxhash64("labelled_id"), "labelled_id", F.xxhash64("text")).limit(at_most)

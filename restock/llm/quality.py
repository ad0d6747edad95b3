"""Quality classifier: hashed word n-grams and logistic regression.

A text is cut into words and runs of punctuation. Its features are the hashes of
every token and of every two neighbours; neighbours that are equal share one
feature, so repetition is learnt whatever the word. A feature's value is its
share of the tokens, and a score is the sigmoid of one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.linear import Ftrl, sigmoid, training_rows
from restock.llm.tasks import mapped
from restock.llm.words import Block, as_bytes, blocks, byte_classes, mix

BITS = 18
SCALE = 8.0  # feature values are shares of a text's tokens, times this
WORD = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
SPACE = [*range(0x00, 0x21), 0x7F]
CLASSES = byte_classes(WORD, set(range(256)) - set(WORD) - set(SPACE))


def features(texts: list[bytes]) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: (text, feature) pairs and the tokens of each text.

    Parts of a long text share one token, which counts once but pairs with both neighbours.
    """
    for b in blocks(texts, CLASSES, overlap=1):
        h = b.hashes(b.start, b.end)
        pair = mix(h[:-1] * np.uint64(3) + h[1:])
        pair[h[:-1] == h[1:]] = 1
        near = b.text[:-1] == b.text[1:]
        new = slice(int(b.continued), None)
        text = np.concatenate((b.text[new], b.text[1:][near]))
        index = (np.concatenate((h[new], pair[near])) >> np.uint64(64 - BITS)).astype(np.int64)
        yield b, text, index, np.bincount(b.text[new], minlength=b.texts)


def _counted(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Each text's distinct features, how often it has them, and its number of tokens."""
    index, count, tokens = np.zeros(0, np.int64), np.zeros(0), 0  # of a long text's parts so far
    for b, text, found, size in features(texts):
        key, times = np.unique(text * (1 << BITS) + found, return_counts=True)
        cut = np.searchsorted(key, np.arange(b.texts + 1) << BITS)
        if b.continued or b.continues:
            index, place = np.unique(np.concatenate((index, key)), return_inverse=True)
            count, tokens = np.bincount(place, np.concatenate((count, times))), tokens + size[0]
            if not b.continues:
                yield index, count, tokens
                index, count, tokens = index[:0], count[:0], 0
            continue
        for t in range(b.texts):
            own = slice(cut[t], cut[t + 1])
            yield key[own] & ((1 << BITS) - 1), times[own], size[t]


def fit(texts: list[bytes], labels: np.ndarray, passes: int = 3) -> np.ndarray:
    """Weights (the last one is the bias) from one update per text and pass."""
    rows = [
        (np.append(index, 1 << BITS), np.append(SCALE * count / max(1, tokens), 1.0), label)
        for (index, count, tokens), label in zip(_counted(texts), labels, strict=True)
    ]
    model, order = Ftrl((1 << BITS) + 1, rate=0.5, l1=0.05, l2=0.1), np.random.default_rng(1)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            index, value, label = rows[k]
            w = model.weights(index)
            model.learn(index, (sigmoid(w @ value) - label) * value, w)
    return model.weights().astype(np.float32)


def scores(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """Probability of label 1; a text without tokens gets the bias alone."""
    dot, tokens = np.zeros(len(texts)), np.zeros(len(texts))
    for b, text, index, size in features(texts):
        own = slice(b.first, b.first + b.texts)
        dot[own] += np.bincount(text, weights[index], minlength=b.texts)
        tokens[own] += size
    return sigmoid(dot * SCALE / np.maximum(tokens, 1) + weights[-1])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", at_most: int = 10_000) -> np.ndarray:
    """Weights learnt in one task from at most at_most labelled documents; without any, all zero."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (i, t, y)
            for b in batches
            for i, t, y in zip(b["labelled_id"].to_pylist(), as_bytes(b["text"]), b["label"].to_pylist(), strict=True)
        )
        if rows:
            weights = fit([r[1] for r in rows], np.array([r[2] for r in rows]))
            yield pa.RecordBatch.from_pydict({"weights": [weights.tobytes()]})

    rows = training_rows(docs, labels, label, at_most)
    learnt = mapped(rows.repartition(1), learn, "weights binary").collect()
    return np.frombuffer(learnt[0].weights, np.float32) if learnt else np.zeros((1 << BITS) + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.5) -> DataFrame:
    """doc_id, score and predicted label of every row; null and empty texts score the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(scores(as_bytes(b["text"]), shared.value))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = mapped(docs.select("doc_id", "text"), run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

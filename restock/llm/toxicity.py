"""Toxicity by multiple-instance learning: only whole texts are labelled, sentences are scored.

A sentence's score is the sigmoid of a sparse dot product over its words and
their first few bytes (inflected forms share a stem). A text is toxic if any of
its sentences is. Training takes the noisy-or of their scores, so that the gradient
of the text's loss reaches each sentence in proportion to its own score, and thus
finds the offending sentences without ever seeing one labelled. A text's score is
that of its worst sentence: harmless ones never add up, and one toxic sentence
counts the same in a text of any length. Only words and
stems that toxic texts hold significantly more often have weights, so that a few
hundred labels do not teach the model chance words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from restock.llm.linear import Ftrl, sigmoid, training_rows
from restock.llm.tasks import mapped
from restock.llm.words import Block, as_bytes, blocks, byte_classes

BITS = 20
STEMS = (4, 5)  # bytes of a word's beginning that are features beside the word
WORD = [*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]
CLASSES = byte_classes(WORD)
ENDS = np.isin(np.arange(256), list(b".!?\n"))
PRIOR = -8.0  # log-odds of a sentence before any learning: most are harmless
SIGNIFICANT = 10.83  # likelihood-ratio statistic that chance exceeds once in a thousand features
START = 3.0  # first weight of a telling feature


class Sentences:
    """Sentences with at least one word, in one block of texts."""

    def __init__(self, block):
        passed = np.cumsum(ENDS[block.data])
        at = passed[block.start]
        new = np.flatnonzero(np.diff(at, prepend=-1))
        self.of_word = np.repeat(np.arange(len(new)), np.diff(new, append=len(at)))
        self.text = block.text[new]
        self.start = block.start[new] - block.begin[self.text]
        self.end = (block.end[np.append(new[1:], len(at)) - 1] if len(new) else new) - block.begin[self.text]
        whole = block.hashes(block.start, block.end)
        size = block.end - block.start
        hashes = [whole]
        for n in STEMS:
            stem = block.hashes(block.start, np.minimum(block.start + n, block.end)) * np.uint64(2 * n + 1)
            hashes.append(np.where(size > n, stem, whole))
        self.features = (np.stack(hashes, 1) >> np.uint64(64 - BITS)).astype(np.int64)


def _sentences(texts: list[bytes]) -> Iterator[tuple[Block, Sentences]]:
    """Blocks and their sentences; parts of a long text share one word, and so the sentence that it is in."""
    for b in blocks([t.lower() for t in texts], CLASSES, overlap=1):
        yield b, Sentences(b)


def telling(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Which features are in toxic texts significantly more often, by a likelihood-ratio test."""
    held = np.zeros((2, 1 << BITS), np.int32)
    for own, label in zip(features, labels, strict=True):
        held[label, np.unique(own)] += 1
    texts = np.array([[np.sum(labels == 0)], [np.sum(labels == 1)]])
    often = np.flatnonzero(held[1] * len(labels) > held.sum(0) * texts[1])
    counts = np.stack([held[:, often], texts - held[:, often]])
    expected = counts.sum(1, keepdims=True) * texts / max(1, len(labels))
    ratio = np.divide(counts, expected, out=np.ones(counts.shape), where=counts > 0)
    found = np.zeros(1 << BITS, bool)
    found[often[2 * (counts * np.log(ratio)).sum((0, 1)) > SIGNIFICANT]] = True
    return found


def fit(texts: list[bytes], labels: np.ndarray, passes: int = 12) -> np.ndarray:
    """Weights (the last one is the bias) from one update per text and pass."""
    features, sentences, known = [], [], []
    for b, s in _sentences(texts):
        if b.continued:
            features[-1] = np.concatenate((features[-1], s.features[1:].astype(np.int32)))
            sentences[-1] = np.concatenate((sentences[-1], (s.of_word[1:] + sentences[-1][-1]).astype(np.int32)))
            continue
        cut = np.searchsorted(s.text[s.of_word], np.arange(b.texts + 1))
        for t in np.flatnonzero(np.diff(cut)):
            own = slice(cut[t], cut[t + 1])
            features.append(s.features[own].astype(np.int32))
            sentences.append((s.of_word[own] - s.of_word[cut[t]]).astype(np.int32))
            known.append(labels[b.first + t])
    learnt = telling(features, np.array(known, int))
    rows = []
    for own, sentence, label in zip(features, sentences, known, strict=True):
        word, column = np.nonzero(learnt[own])
        rows.append((*np.unique(own[word, column], return_inverse=True), sentence[word], sentence[-1] + 1, label))
    model, order = Ftrl(1 << BITS, rate=1.0, l1=0.0, l2=0.01), np.random.default_rng(1)
    model.z[learnt] = -START
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            index, place, sentence, size, label = rows[k]
            w = model.weights(index)
            p = sigmoid(PRIOR + np.bincount(sentence, w[place], size))
            clean = np.prod(1 - p)
            slope = p if not label else -p * clean / max(1 - clean, 1e-9)
            model.learn(index, np.bincount(place, slope[sentence], len(index)), w)
    return np.append(model.weights(), PRIOR).astype(np.float32)


def scores(texts: list[bytes], weights: np.ndarray, threshold: float) -> tuple[np.ndarray, list[list[dict]]]:
    """Score of each text's worst sentence, and all sentences that reach the threshold."""
    out, found = np.zeros(len(texts)), [[] for _ in texts]
    begun, so_far = 0, 0.0  # start and sum of the sentence that the next part goes on with
    for b, s in _sentences(texts):
        words = weights[s.features].sum(1)
        total = np.bincount(s.of_word, words, minlength=len(s.text))
        if b.continued:
            s.start[0], total[0] = begun, so_far + total[0] - words[0]
        if b.continues:
            begun, so_far = s.start[-1], total[-1]
        p = sigmoid(weights[-1] + total[: len(total) - b.continues])
        np.maximum.at(out, b.first + s.text[: len(p)], p)
        for k in np.flatnonzero(p >= threshold):
            t = b.first + s.text[k]
            found[t].append({"sentence": texts[t][s.start[k] : s.end[k]].decode("utf-8", "replace"), "score": float(p[k])})
    return out, found


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", at_most: int = 10_000) -> np.ndarray:
    """Weights learnt in one task from at most at_most labelled documents; without any, every text scores near 0."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            (i, t, y)
            for b in batches
            for i, t, y in zip(b["labelled_id"].to_pylist(), as_bytes(b["text"]), b["label"].to_pylist(), strict=True)
        )
        if rows:
            weights = fit([r[1] for r in rows], np.array([r[2] for r in rows]))
            used = np.flatnonzero(weights[:-1]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"used": [used.tobytes()], "weights": [weights[used].tobytes()]})

    rows = training_rows(docs, labels, label, at_most)
    weights = np.append(np.zeros(1 << BITS), PRIOR).astype(np.float32)
    for learnt in mapped(rows.repartition(1), learn, "used binary, weights binary").collect():
        weights[np.frombuffer(learnt.used, np.int32)] = np.frombuffer(learnt.weights, np.float32)
    return weights


FOUND = "score double, predicted int, offending array<struct<sentence:string,score:double>>"
OFFENDING = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))


def _scored(docs: DataFrame, weights: np.ndarray, threshold: float) -> DataFrame:
    """Whole rows of docs as column row, with their score, predicted label and offending sentences."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            p, found = scores(as_bytes(pc.struct_field(b["row"], "text")), shared.value, threshold)
            new = [pa.array(p), pa.array((p >= threshold).astype(np.int32)), pa.array(found, OFFENDING)]
            yield pa.RecordBatch.from_arrays([b["row"], *new], ["row", "score", "predicted", "offending"])

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return mapped(rows, run, T.StructType([*rows.schema, *T.StructType.fromDDL(FOUND)]))


def score(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """doc_id, score, predicted and offending (the sentences at fault) of every row.

    Null, empty and wordless texts score 0.
    """
    return _scored(docs.select("doc_id", "text"), weights, threshold).select("row.doc_id", "score", "predicted", "offending")


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = 0.3) -> DataFrame:
    """The rows of docs that score below the threshold, with docs' own columns."""
    return _scored(docs, weights, threshold).where("predicted = 0").select("row.*")

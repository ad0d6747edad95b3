"""Personal data in texts: strict patterns, and boosted trees over looser candidates.

Strict patterns find e-mail and IP addresses, payment cards and phone numbers.
Loose generators propose many more spans, often overlapping. Boosted trees learn
which formats and surroundings go with personal data, from the strict finds and
from altered copies of them that the patterns miss: phone numbers in national form
and cards with a wrong digit. Other candidates in the format of either may be
personal data too, so they don't count as wrong. A threshold, set on texts that the trees have not seen, keeps precision; candidates
above it that touch no strict find are added as "likely".
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.linear import sigmoid
from restock.llm.spans import Span, found, ordered
from restock.llm.tasks import mapped
from restock.plans.workspace import kept

PATTERNS = ("email", "ip", "card", "phone")
KINDS = (*PATTERNS, "likely")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# Patterns that open with a run start at the run's first character only and never give any of it back, or a long run would be read from each of its characters.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = (re.compile(r"(?<![^\s@<>,;])[^\s@<>,;]++@[^\s@<>,;]+[^\s@<>,;.]"), re.compile(r"[+(]?[0-9][0-9().\x20/-]{5,}[0-9]"), re.compile(r"[+(]?[0-9][0-9().-]{5,}[0-9]"))
COUNTRY = re.compile(r"\+([0-9]{1,3}(?![0-9])|[0-9])[\x20.-]*")
HINT = re.compile(r"(?:e-?mail|tel|phone|fax|call|mobile|card|visa|account|host|address|server|\bip)\W*$", re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and host, looked up from each @."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := HOST.match(text, at)):
            yield start, m.end()
            end = m.end()
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return sum(double[int(d)] if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict(text: str) -> list[Span]:
    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if len(m[0]) >= 12 and 12 <= len(d := digits(m)) <= 19 and _luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return spans


def candidates(text: str) -> list[tuple[int, int]]:
    """Loose spans, which may overlap."""
    loose = LOOSE if "@" in text else LOOSE[1:]
    return sorted({m.span() for pattern in loose for m in pattern.finditer(text)})


def describe(text: str, start: int, end: int) -> list[float]:
    """Features of a span: its format, then its surroundings."""
    span, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 1]
    groups = re.findall("[0-9]+", span)
    sizes = sorted(map(len, groups), reverse=True) + [0, 0]
    return [
        len(span), sum(sizes), len(groups), sizes[0], sizes[1], len(groups[-1]) if groups else 0, span.count("."), span.count("-"),
        span.count(" "), span.count("("), sum(map(str.isalpha, span)), span.count("@"), span.rfind(".") - span.find("@"),
        before[-1:].isalnum(), before[-1:] in " \n\t", after.isalnum(), after in " \n\t", after in ".,;:", bool(HINT.search(before)),
    ]


FEATURES, FORMAT = 19, 13  # how many there are, and how many of them tell the format


def altered(text: str, kind: str, start: int, end: int) -> Iterator[tuple[str, int, int]]:
    """A strict find in forms that the patterns miss, each amid its surroundings and with its place there."""
    span, before = text[start:end], text[max(0, start - 24) : start]
    forms = []
    if kind == "card":
        forms = [span[:-1] + str((int(span[-1]) + 1) % 10)]
    elif kind == "phone":
        national = COUNTRY.sub("", span)
        forms = [national, "-".join(re.findall("[0-9]+", national))]
    for form in dict.fromkeys(forms):
        yield before + form + text[end : end + 1], len(before), len(before) + len(form)


class Trees:
    """Boosted regression trees of two levels for log-odds; each is grown from sums over all examples, wherever these are."""

    def __init__(self, cuts: list[np.ndarray], sums: Callable[[Trees, tuple | None], np.ndarray], rounds: int = 60, rate: float = 0.3):
        self.trees: list[tuple] = []
        for _ in range(rounds):
            root = self._cut(sums(self, None)[0], cuts)[:2]
            leaves = [self._cut(side, cuts) for side in sums(self, root)]
            self.trees.append((*root, *((column, at, rate * low, rate * high) for column, at, low, high in leaves)))

    @staticmethod
    def _cut(side: np.ndarray, cuts: list[np.ndarray]) -> tuple[int, float, float, float]:
        """The (column, cut) that gains most, with the steps to take below and above it."""
        best = (-1.0, 0, 0.0, 0.0, 0.0)
        for column, at in enumerate(cuts):
            g, h = np.cumsum(side[column, : len(at) + 1], axis=0).T
            gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1)
            k = int(gain.argmax())
            best = max(best, (float(gain[k]), column, float(at[k]), float(g[k] / (h[k] + 1)), float((g[-1] - g[k]) / (h[-1] - h[k] + 1))))
        return best[1:]

    @staticmethod
    def _one(tree: tuple, x: np.ndarray) -> np.ndarray:
        column, cut, left, right = tree
        low, high = (np.where(x[:, c] <= at, a, b) for c, at, a, b in (left, right))
        return np.where(x[:, column] <= cut, low, high)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(sum((self._one(t, x) for t in self.trees), np.zeros(len(x))))


SHARES = np.linspace(0.02, 0.98, 25)  # of examples below each cut of a feature
STEPS = 10_000  # scores are told apart by this many steps for the threshold


def loss_sums(x: np.ndarray, y: np.ndarray, n: np.ndarray, cuts: list[np.ndarray], trees: Trees, root: tuple | None) -> np.ndarray:
    """Slope and bend of the loss of n-fold examples, summed by side of root, feature and place among its cuts.

    Both are rounded to a millionth or so, which makes the sums exact: the same in whatever order and parts they are taken.
    """
    p = trees(x)
    values = (np.rint(v * 2**20) / 2**20 for v in (n * (y - p), n * p * (1 - p)))
    above = x[:, root[0]] > root[1] if root else np.zeros(len(x), bool)
    sums = np.zeros((2, len(cuts), len(SHARES) + 1, 2))
    for column, at in enumerate(cuts):
        place = np.searchsorted(at, x[:, column]) + above * sums.shape[2]
        for k, v in enumerate(values):
            sums[:, column, :, k] = np.bincount(place, v, 2 * sums.shape[2]).reshape(2, -1)
    return sums


def threshold(steps: np.ndarray, right: np.ndarray, n: np.ndarray, precision: float) -> float | None:
    """The lowest score above which at least the given share of examples is right; one entry per step."""
    order = np.argsort(-steps)
    good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.cumsum(n[order]))
    return float(steps[order][good[-1]] / STEPS) if len(good) else None


def examples(text: str) -> Iterator[tuple[bool, tuple[int, ...]]]:
    """Whether it is right, and its features, of every candidate and every altered form of a strict find."""
    finds = strict(text)
    known = {s[1:] for s in finds}
    for span in candidates(text):
        yield span in known, tuple(map(int, describe(text, *span)))
    for find in finds:
        for form in altered(text, *find):
            yield True, tuple(map(int, describe(*form)))


def train(docs: DataFrame, precision: float = 0.99) -> tuple[Trees, float] | None:
    """Trees and their threshold, from every text; None if the texts have too few candidates to learn from.

    Strict finds and their altered forms are right. Other candidates are wrong,
    but those in the format of a right one are left out, as nobody knows. Two
    texts in three train the trees. On the others the threshold is the lowest
    score above which at least the given share of candidates is right. Equal
    examples are counted once for all; tasks sum up what each tree needs of them.
    """

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = Counter((own, *e) for own, text in zip(b["learning"].to_pylist(), b["text"].to_pylist(), strict=True) for e in examples(text or ""))
            columns = [list(c) for c in zip(*found, strict=True)] or [[], [], []]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns[:2], [pa.bool_()] * 2), pa.array(columns[2], pa.list_(pa.int32())), pa.array(found.values(), pa.int64())], ["learning", "right", "x", "n"])

    texts = docs.select((F.pmod(F.xxhash64("doc_id", "text"), F.lit(3)) > 0).alias("learning"), "text")
    rows = mapped(texts, describe_all, "learning boolean, right boolean, x array<int>, n long").groupBy("learning", "right", "x").agg(F.sum("n").alias("n"))
    rows = kept(rows, "candidates").withColumn("format", F.slice("x", 1, FORMAT))
    unknown = rows.where("NOT right").join(rows.where("right").select("format").distinct(), "format", "left_anti")
    rows = kept(rows.where("right").unionByName(unknown).drop("format"), "examples")

    own = rows.where("learning")
    seen = rows.agg(*(F.coalesce(F.sum(F.when(F.expr(c), F.col("n"))), F.lit(0)) for c in ("learning", "NOT learning", "learning AND right"))).first()
    if min(seen) < 20:
        return None
    shares = F.array(*map(F.lit, SHARES.tolist()))
    cuts = [np.unique(c) for c in own.agg(*(F.percentile(F.col("x")[i], shares, F.col("n")).alias(f"_{i}") for i in range(FEATURES))).first()]

    def arrays(b: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return b["x"].flatten().to_numpy().reshape(-1, FEATURES), b["right"].to_numpy(zero_copy_only=False).astype(float), b["n"].to_numpy()

    def sums(trees: Trees, root: tuple | None) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(loss_sums(*arrays(b), cuts, trees, root) for b in batches)
            if isinstance(total, np.ndarray):
                yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        found = own.mapInArrow(add, "sums binary").collect()  # a few kilobytes per task
        return sum(np.frombuffer(r.sums) for r in found).reshape(2, FEATURES, len(SHARES) + 1, 2)

    trees = Trees(cuts, sums)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x, right, n = arrays(b)
            yield pa.RecordBatch.from_pydict({"step": np.floor(trees(x) * STEPS).astype(np.int64), "right": (right * n).astype(np.int64), "n": n})

    scored = rows.where("NOT learning").mapInArrow(score, "step long, right long, n long").groupBy("step").agg(F.sum("right"), F.sum("n"))
    least = threshold(*np.array(scored.collect()).T, precision)  # at most a row per step
    return None if least is None else (trees, least)


def fit(texts: list[str], precision: float = 0.99) -> tuple[Trees, float] | None:
    """``train`` for a few texts at hand, without Spark."""
    found = [(k % 3 > 0, *e) for k, text in enumerate(texts) for e in examples(text)]
    formats = {x[:FORMAT] for _, right, x in found if right}
    found = [e for e in found if e[1] or e[2][:FORMAT] not in formats]
    if not found:
        return None
    learning, y, x = (np.array(c) for c in zip(*found, strict=True))
    if min(learning.sum(), (~learning).sum(), y[learning].sum()) < 20:
        return None
    cuts = [np.unique(np.quantile(c, SHARES)) for c in x[learning].T]
    trees = Trees(cuts, partial(loss_sums, x[learning], y[learning].astype(float), np.ones(learning.sum()), cuts))
    steps, place = np.unique(np.floor(trees(x[~learning]) * STEPS), return_inverse=True)
    least = threshold(steps, np.bincount(place, y[~learning]), np.bincount(place), precision)
    return None if least is None else (trees, least)


def personal_data_in(text: str, model: tuple[Trees, float] | None) -> list[Span]:
    spans = strict(text)
    if model and (loose := candidates(text)):
        taken = bytearray(len(text))
        for _, a, b in spans:
            taken[a:b] = b"\1" * (b - a)
        free = [(a, b) for a, b in loose if taken.find(1, a, b) < 0]
        if free:
            p = model[0](np.array([describe(text, *span) for span in free], float))
            for k in np.argsort(-p, kind="stable"):  # of overlapping candidates the likeliest stays
                a, b = free[k]
                if p[k] >= model[1] and taken.find(1, a, b) < 0:
                    spans.append(("likely", a, b))
                    taken[a:b] = b"\1" * (b - a)
    return ordered(spans, KINDS)


def find_personal_data(docs: DataFrame, model: tuple[Trees, float] | None) -> DataFrame:
    """doc_id and spans (kind, start, end, by start) of every row; null and empty texts have none."""
    return found(docs, lambda: partial(personal_data_in, model=model))

"""Benchmark passages in documents, by a prefix-filtered set join.

Benchmark items are cut into windows of consecutive words. A document can only
hold a window if it holds all of the window's word shingles, so one of them is
enough to look for: the rarest in the documents. Documents and windows join on
that shingle alone; its position and the document's length rule out windows that
would not fit, and the words themselves settle the rest.

Documents are read twice, to count shingles and to find them. Tasks skip what no
benchmark shingle equals by a filter of fixed size, so nothing that is sent to
them grows with the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.rows import KEY, row_key
from restock.llm.tasks import mapped
from restock.llm.words import Block, as_bytes, blocks, byte_classes, mix
from restock.plans.workspace import kept

CLASSES = byte_classes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
SHINGLE = 3  # words; windows of fewer words are one shingle
FILTER_BITS = 23


def _shared(length: int) -> int:
    """Words that parts of a long text share: all that a window around a shingle can reach, on both sides."""
    return 2 * max(1, length - 1)


def _shingles(block: Block, words: np.ndarray, size: int, shared: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every run of size words within a text.

    Of those in words that two parts of a text share, each part has one half.
    """
    n = max(0, len(words) - size + 1)
    h = np.full(n, size, np.uint64)
    for k in range(size):
        h = mix(h * np.uint64(31) + words[k : k + n])
    at = np.flatnonzero(block.text[:n] == block.text[size - 1 : size - 1 + n])
    if block.continued:
        at = at[at >= shared // 2]
    if block.continues:
        at = at[at < len(words) - shared // 2]
    return at, h[at]


def windows(benchmark: DataFrame, length: int) -> DataFrame:
    """item_id, words, their number (size) and shingles (hash, offset) of every distinct window of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks([t.lower() for t in as_bytes(b["text"])], CLASSES):
                hashes = block.hashes(block.start, block.end)
                word = [block.data[s:e].tobytes().decode() for s, e in zip(block.start, block.end, strict=True)]
                found = {s: dict(zip(*map(np.ndarray.tolist, _shingles(block, hashes, s)), strict=True)) for s in range(1, SHINGLE + 1)}
                edge = np.searchsorted(block.text, np.arange(block.texts + 1))
                rows = []
                for t in range(block.texts):
                    first, last = int(edge[t]), int(edge[t + 1])
                    size = min(length, last - first)
                    s = min(SHINGLE, size)
                    for at in range(first, last - size + 1) if size else ():
                        own = [{"shingle": found[s][k] - (found[s][k] >> 63 << 64), "offset": k - at} for k in range(at, at + size - s + 1)]
                        rows.append({"item_id": b["item_id"][block.first + t].as_py(), "words": word[at : at + size], "size": size, "shingles": own})
                yield pa.RecordBatch.from_pylist(rows, schema)

    kind = benchmark.schema["item_id"].dataType.simpleString()
    shingle = pa.struct([("shingle", pa.int64()), ("offset", pa.int32())])
    item = pa.string() if kind == "string" else pa.int64()
    schema = pa.schema([("item_id", item), ("words", pa.list_(pa.string())), ("size", pa.int32()), ("shingles", pa.list_(shingle))])
    ddl = f"item_id {'string' if kind == 'string' else 'bigint'}, words array<string>, size int, shingles array<struct<shingle:bigint,offset:int>>"
    ids = F.col("item_id") if kind == "string" else F.col("item_id").cast("long").alias("item_id")
    return mapped(benchmark.select(ids, "text"), run, ddl).distinct()


def _filter(shingles: DataFrame) -> np.ndarray:
    """Bit set of 2**FILTER_BITS bits (1 MB) with two bits for each shingle."""
    spots = F.array(*(F.shiftrightunsigned("shingle", s).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for s in (0, 40)))
    spot = shingles.select(F.explode(spots).alias("spot"))
    place = F.shiftright("spot", 3).alias("place")
    bits = F.expr("bit_or(shiftleft(1, cast(spot & 7 AS int)))").alias("bits")
    out = np.zeros(1 << FILTER_BITS - 3, np.uint8)
    for row in spot.groupBy(place).agg(bits).toLocalIterator():  # as many rows as the set has bytes, at most
        out[row.place] = row.bits
    return out


def _may_hold(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    hit = np.ones(len(h), bool)
    for shift in (0, 40):
        spot = (h >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
        hit &= (bits[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return hit


def _counted(docs: DataFrame, bits, sizes: list[int], length: int) -> DataFrame:
    """How often the documents hold each shingle that the filter lets pass."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for block in blocks([t.lower() for t in as_bytes(b["text"])], CLASSES, _shared(length)):
                words = block.hashes(block.start, block.end)
                found = np.concatenate([h[_may_hold(bits.value, h)] for s in sizes for h in [_shingles(block, words, s, _shared(length))[1]]])
                shingle, times = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(shingle.view(np.int64)), pa.array(times.astype(np.int64))], ["shingle", "times"])

    return mapped(docs.select("text"), run, "shingle bigint, times bigint").groupBy("shingle").agg(F.sum("times").alias("times"))


def _candidates(docs: DataFrame, bits, sizes: list[int], length: int) -> DataFrame:
    """Every row's id, key, number of words and the places where a sought shingle may be, with the words around."""
    place = pa.struct([("at", pa.int32()), ("shingle", pa.int64()), ("lead", pa.int32()), ("around", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            n_words, places = np.zeros(b.num_rows, np.int64), [[] for _ in range(b.num_rows)]
            for block in blocks([t.lower() for t in as_bytes(b["text"])], CLASSES, _shared(length)):
                words = block.hashes(block.start, block.end)
                count = np.bincount(block.text, minlength=block.texts)
                n_words[block.first : block.first + block.texts] = block.before + count
                edge = np.concatenate(([0], np.cumsum(count)))
                for s in sizes:
                    at, h = _shingles(block, words, s, _shared(length))
                    hit = _may_hold(bits.value, h)
                    for k, shingle in zip(at[hit].tolist(), h[hit].view(np.int64).tolist(), strict=True):
                        t = block.text[k]
                        low, high = max(edge[t], k - length + 1), min(edge[t + 1], k + length)
                        around = [block.data[x:y].tobytes().decode() for x, y in zip(block.start[low:high], block.end[low:high], strict=True)]
                        places[block.first + t].append({"at": block.before + k - edge[t], "shingle": shingle, "lead": k - low, "around": around})
            yield pa.RecordBatch.from_arrays([*(b[c] for c in own), pa.array(n_words), pa.array(places, pa.list_(place))], [*own, "n_words", "places"])

    own = ["doc_id", *KEY]
    kind = docs.schema["doc_id"].dataType.simpleString()
    ddl = f"doc_id {kind}, {KEY[0]} bigint, {KEY[1]} bigint, n_words bigint, places array<struct<at:int,shingle:bigint,lead:int,around:array<string>>>"
    return mapped(docs.select("doc_id", "text", *row_key()), run, ddl)


def _covered(spans: Column) -> Column:
    """Number of positions in at least one of the (start, end) spans, end exclusive."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).alias("reached"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda so_far, s: F.struct(
            (so_far.hit + F.greatest(F.lit(0), s.end - F.greatest(s.start, so_far.reached))).alias("hit"),
            F.greatest(s.end, so_far.reached).alias("reached"),
        ),
        lambda so_far: so_far.hit,
    )


def contamination(docs: DataFrame, benchmark: DataFrame, length: int = 13, share: int = 20) -> DataFrame:
    """Every row's doc_id, row key, n_words, n_hit (words inside a benchmark window), items and contaminated.

    items are the ids of the items whose windows occur, sorted as strings. A row
    is contaminated if at least one word in `share` is hit. Null and wordless
    texts have no words, hit nothing and are clean; items without words have no
    windows, and an item without an id counts for hits but is not listed.
    """
    cut = kept(windows(benchmark, length), "windows")
    each = cut.select("item_id", "words", "size", F.inline("shingles"))
    sizes = sorted(min(SHINGLE, r["size"]) for r in cut.select(F.least("size", F.lit(SHINGLE)).alias("size")).distinct().collect())
    context = docs.sparkSession.sparkContext
    if sizes:
        times = _counted(docs, context.broadcast(_filter(each)), sizes, length)
        rarity = F.struct(F.coalesce("times", F.lit(0)).alias("times"), "shingle", "offset")
        rarest = each.join(times, "shingle", "left").groupBy("item_id", "words", "size").agg(F.min(rarity).alias("rarest"))
        sought = kept(rarest.where("rarest.times > 0").select("item_id", "words", "size", "rarest.shingle", "rarest.offset"), "sought")
    else:
        sought = each
    found = _candidates(docs, context.broadcast(_filter(sought)), sizes, length).withColumn("row", F.monotonically_increasing_id())
    marked = kept(found, "candidates")
    start = F.col("at") - F.col("offset")
    fits = (start >= 0) & (start + F.col("size") <= F.col("n_words")) & (F.col("lead") >= F.col("offset"))
    first = F.greatest(F.lit(1), F.col("lead") - F.col("offset") + 1)  # Spark may compare words before it has checked what fits
    equal = F.slice("around", first, F.col("size")) == F.col("words")
    hits = (
        marked.select("row", "n_words", F.inline("places"))
        .join(sought.withColumnRenamed("shingle", "sought"), (F.col("shingle") == F.col("sought")) & fits)
        .where(equal)
        .groupBy("row")
        .agg(
            F.collect_set(F.struct(start.alias("start"), (start + F.col("size")).alias("end"))).alias("spans"),
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"),
        )
        .select("row", _covered(F.col("spans")).alias("n_hit"), "items")
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return marked.join(hits, "row", "left").select(
        "doc_id",
        *KEY,
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs that are clean, with docs' own columns."""
    dirty = kept(contamination(docs, benchmark).where("contaminated").select(*KEY).distinct(), "contaminated")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *row_key())
    return whole.join(dirty, KEY, "left_anti").select("row.*")

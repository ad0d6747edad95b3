"""Near-duplicate texts by SimHash fingerprints, compared through pivot distance tables.

A fingerprint's Hamming distances to many fixed reference fingerprints form its
table. Distances obey the triangle inequality, so two fingerprints within
max_bits of each other differ by at most max_bits in every entry; pairs that
don't are discarded before they are verified bit by bit. Tables are compared only
within buckets: of several bit blocks, at most max_bits differ, so the remaining
ones are equal and make the bucket's key. Equal fingerprints count once, whatever
the number of copies. Buckets crowded with distinct near copies are connected
without listing all of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.rows import KEY, claim, only, row_key
from restock.llm.tasks import mapped, share_package
from restock.llm.words import as_bytes
from restock.operators.components import components
from restock.plans.workspace import kept

SEED = 42
PIVOTS = [xxhash.xxh64_intdigest(b"pivot %d" % i) for i in range(16)]
PIECE = 1 << 16  # shingles whose bits are counted at once


def fingerprint(text: bytes, words: int) -> int:
    """Majority bits of the XXH64 of all word shingles; a text without words gives 0."""
    found = text.lower().split()  # on bytes: only A-Z change, only ASCII white space splits
    if not found:
        return 0
    joined = b" ".join(found)
    size = np.fromiter(map(len, found), np.int64, len(found))
    end = np.cumsum(size + 1) - 1
    start = (end - size)[: max(1, len(found) - words + 1)].tolist()
    hashed = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    last = end[min(words, len(found)) - 1 :].tolist()
    for at in range(0, len(start), PIECE):
        h = np.array([hashed(joined[a:b], SEED) for a, b in zip(start[at : at + PIECE], last[at : at + PIECE], strict=True)], np.uint64)
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(start), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """doc_id, row key and fingerprint (the 64 bits as a signed long) of every row; null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = np.array([fingerprint(t, words) for t in as_bytes(b["text"])], np.uint64)
            names = ["doc_id", *KEY]
            yield pa.RecordBatch.from_arrays([*(b[n] for n in names), pa.array(bits.view(np.int64))], [*names, "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, {KEY[0]} bigint, {KEY[1]} bigint, fingerprint bigint"
    return mapped(docs.select("doc_id", "text", *row_key()), run, schema)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _table(bits: Column) -> Column:
    """Distances to the pivots, one byte each, eight in a long."""
    parts = [F.shiftleft(F.bit_count(bits.bitwiseXOR(F.lit(_signed(p)))).cast("long"), 8 * (i % 8)) for i, p in enumerate(PIVOTS)]
    return F.array(*(reduce(Column.bitwiseOR, parts[i : i + 8]) for i in range(0, len(parts), 8)))


def _keys(bits: Column, max_bits: int, blocks: int) -> Column:
    """One (number, equal bits) key for each choice of blocks that may all be equal."""
    edge = [64 * i // blocks for i in range(blocks + 1)]
    masks = [
        sum(((1 << (edge[k + 1] - edge[k])) - 1) << edge[k] for k in chosen)
        for chosen in combinations(range(blocks), blocks - max_bits)
    ]
    return F.array(*(F.struct(F.lit(i).alias("n"), bits.bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(masks)))


def _pairs(keyed: DataFrame, max_bits: int) -> DataFrame:
    """All linked pairs a < b within the buckets."""
    tabled = keyed.withColumn("pivots", _table(F.col("fingerprint")))
    a, b = tabled.alias("a"), tabled.alias("b")

    def entry(side: str, i: int) -> Column:
        return F.shiftright(F.col(f"{side}.pivots")[i // 8], 8 * (i % 8)).bitwiseAND(F.lit(255))

    near = F.greatest(*(F.abs(entry("a", i) - entry("b", i)) for i in range(len(PIVOTS)))) <= max_bits
    same = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near & same)
    return pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def connect(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect distinct fingerprints just as all of their links would, one for each that is reached.

    A fingerprint is compared only with those not reached yet, so near copies soon leave few to compare.
    """
    rest = np.bitwise_count(bits[:, None] ^ np.array(PIVOTS, np.uint64)).astype(np.int8)
    ends: list[tuple[np.ndarray, np.ndarray]] = [(bits[:0], bits[:0])]
    while len(bits):
        reached = [(bits[0], rest[0])]
        bits, rest = bits[1:], rest[1:]
        while reached and len(bits):
            at, table = reached.pop()
            near = np.abs(rest - table).max(axis=1) <= max_bits
            near[near] = np.bitwise_count(bits[near] ^ at) <= max_bits
            if near.any():
                reached += zip(bits[near], rest[near], strict=True)
                ends.append((np.full(near.sum(), at), bits[near]))
                bits, rest = bits[~near], rest[~near]
    a, b = zip(*ends, strict=True)
    return np.concatenate(a), np.concatenate(b)


def _connections(keyed: DataFrame, crowds: DataFrame, max_bits: int, part: int) -> DataFrame:
    """Links that connect the fingerprints of each crowded bucket.

    A bucket is cut into parts, and every two parts meet in a task of their own.
    """
    parts = F.ceil(F.col("size") / part).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    others = F.filter(F.sequence(F.lit(0), parts - 1), lambda p: (p != own) | (parts == 1))
    met = F.transform(others, lambda p: F.struct(F.least(p, own).alias("i"), F.greatest(p, own).alias("j")))
    dealt = keyed.join(crowds, "key").select("key.*", "fingerprint", F.explode(met).alias("met")).select("n", "bits", "met.*", "fingerprint")

    def run(group: pa.Table) -> pa.Table:
        a, b = connect(group["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    share_package(keyed.sparkSession)
    found = dealt.groupBy("n", "bits", "i", "j").applyInArrow(run, "a bigint, b bigint")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def links(distinct: DataFrame, max_bits: int = 4, blocks: int = 6, crowd: int = 200, part: int = 20_000) -> DataFrame:
    """Pairs a < b of distinct fingerprints that differ in at most max_bits bits.

    All pairs of buckets of up to crowd fingerprints are listed. Of larger ones, such
    as thousands of near copies that all differ, only as many as connect the same
    fingerprints, so links grow with the fingerprints and not with their square; a task
    compares at most two parts of such a bucket.

    More blocks make smaller buckets and more rows, and never change what is connected; they
    must exceed max_bits. With 4 bits, 6 blocks give 15 rows a fingerprint and keys of
    21 bits, 7 give 35 rows and 27 bits, 8 give 70 rows and 32 bits. Comparisons are
    about rows * n * n / 2 ** (bits + 1) for n fingerprints, so 7 pay from some ten billion.
    """
    keyed = distinct.select("fingerprint", F.explode(_keys(F.col("fingerprint"), max_bits, blocks)).alias("key"))
    crowds = kept(keyed.groupBy("key").agg(F.count("*").alias("size")).where(F.col("size") > crowd), "crowds")
    pairs = _pairs(keyed.join(crowds, "key", "left_anti"), max_bits)
    return pairs.unionByName(_connections(keyed, crowds, max_bits, part)).distinct()


def _grouped(marked: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Each distinct fingerprint with the claim of its component's first row (see rows.claim)."""
    distinct = kept(marked.groupBy("fingerprint").agg(F.min(claim()).alias("first")), "distinct")
    linked = components(links(distinct, max_bits, blocks)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    return rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component")), "root").select("fingerprint", "component")


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """Every row's doc_id, fingerprint (16 hex digits) and component_id.

    component_id is the smallest doc_id reachable over links, the row's own
    included; null ids are passed over, so it is null only where a whole
    component has none. An empty table gives an empty result. For blocks see links.
    """
    marked = kept(fingerprints(docs, words), "fingerprints")
    return marked.join(_grouped(marked, max_bits, blocks), "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component.doc_id").alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4, blocks: int = 6) -> DataFrame:
    """One row of docs for each component, that with the smallest doc_id, with docs' own columns."""
    marked = kept(fingerprints(docs, words), "fingerprints")
    return only(docs, _grouped(marked, max_bits, blocks).select("component.*").distinct())

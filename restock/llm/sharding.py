"""Shards of bounded size by extendible hashing.

A bucket is named by the leading bits of its rows' hashes. While a bucket holds
more bytes than a shard may, it alone splits on another bit. Sizes are summed per
page of PAGE_BITS more bits, and each page of the directory is split by itself;
only rows in buckets that are still too large go on to the next page.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.llm.tasks import share_package
from restock.plans.workspace import kept

PAGE_BITS = 12
MASK = (1 << PAGE_BITS) - 1
BITS = 60


def _bits(depth: int) -> Column:
    """The first depth bits of the hash."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def _split(cells: dict[int, tuple[int, int]], limit: int) -> Iterator[tuple[int, str | None, int]]:
    """(cell, bits of its shard below this page, bytes of the shard); None for a cell that must split further."""
    buckets = [("", list(cells))]
    while buckets:
        bits, own = buckets.pop()
        size, rows = (sum(cells[c][i] for c in own) for i in (0, 1))
        if size <= limit or rows == 1:
            yield from ((c, bits, size) for c in own)
        elif len(bits) == PAGE_BITS:
            yield own[0], None, size
        else:
            next_bit = PAGE_BITS - 1 - len(bits)
            halves = [[c for c in own if c >> next_bit & 1 == b] for b in (0, 1)]
            buckets += [(f"{bits}{b}", half) for b, half in enumerate(halves) if half]


def _page(limit: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Splits one page's cells, which share the bits above the page; on the last page every cell is a shard at the least."""

    def split(cells: pd.DataFrame) -> pd.DataFrame:
        own = dict(zip(cells.cell, zip(cells.bytes, cells.rows, strict=True), strict=True))
        found = [(c, f"{c & MASK:0{PAGE_BITS}b}" if bits is None and last else bits, size) for c, bits, size in _split(own, limit)]
        return pd.DataFrame(found, columns=["cell", "bits", "shard_bytes"])

    return split


def shards(docs: DataFrame, limit: int = 16 << 20) -> DataFrame:
    """doc_id, shard (its hash bits), n_bytes and shard_bytes of every row.

    No shard holds more than limit bytes of text, but for a single text that is
    larger by itself. Rows with one id stay together as long as they fit, then
    split on bits of the row's own number. Null text has no bytes.
    """
    share_package(docs.sparkSession)
    mask = (1 << 24) - 1
    number = F.xxhash64(F.monotonically_increasing_id())
    placed = F.xxhash64("doc_id").bitwiseAND(F.lit(~mask)).bitwiseOR(number.bitwiseAND(F.lit(mask)))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = kept(docs.select("doc_id", size.alias("n_bytes"), placed.alias("hash")), "hashes").withColumn("prefix", F.lit(""))
    done = []
    for depth in range(0, BITS, PAGE_BITS):
        deeper = depth + PAGE_BITS
        sums = rows.groupBy(_bits(deeper).alias("cell")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        above = F.shiftrightunsigned("cell", PAGE_BITS).alias("above")
        directory = sums.groupBy(above).applyInPandas(_page(limit, deeper == BITS), "cell bigint, bits string, shard_bytes bigint")
        found = kept(rows.withColumn("cell", _bits(deeper)).join(directory, "cell"), "buckets")
        done.append(found.where("bits IS NOT NULL").select("doc_id", F.concat("prefix", "bits").alias("shard"), "n_bytes", "shard_bytes"))
        rows = found.where("bits IS NULL").select(
            "doc_id", "n_bytes", "hash", F.concat("prefix", F.lpad(F.bin(F.col("cell").bitwiseAND(F.lit(MASK))), PAGE_BITS, "0")).alias("prefix")
        )
        if rows.isEmpty():
            break
    return reduce(DataFrame.unionAll, done)

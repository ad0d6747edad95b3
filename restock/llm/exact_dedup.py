"""Exact duplicates by a tree merge of sorted digest runs.

Each row becomes a digest of its normalised text with the row's claim to stay. A
run is the set of digests that one group of input partitions holds of one range
of digests. In every round, groups of `fan` runs exchange their entries and merge
them, so a digest is met once per run, not once per copy; after the last round
each range is in one run. Texts match only if digest, length and a second,
independent hash agree, at every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.llm.rows import KEY, claim, only, row_key
from restock.plans.workspace import kept

DIGEST = ["digest", "size", "check"]
WHITE_SPACE = " \t\n\x0b\x0c\r"


def digests(docs: DataFrame) -> DataFrame:
    """Id, row key, length in code points and digest of every row's text without white space (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    bare = docs.select("doc_id", *row_key(), F.length(text).alias("length"), F.translate(text, WHITE_SPACE, "").alias("bare"))
    return bare.select(
        "doc_id",
        *KEY,
        "length",
        F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.octet_length("bare").alias("size"),
        F.xxhash64("bare").alias("check"),
    )


def merge(marked: DataFrame, fan: int = 16) -> DataFrame:
    """One row per distinct text: digest, keep (claim of the row that stays) and group_size.

    The longest original text stays, then the smallest id; null ids come last.
    """
    levels, partitions = 1, int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while fan**levels < partitions:
        levels += 1
    runs = marked.select(
        *DIGEST,
        F.struct((-F.col("length")).alias("rank"), claim().alias("row")).alias("best"),
        F.lit(1).cast("long").alias("copies"),
        (F.spark_partition_id() % fan**levels).cast("long").alias("source"),
    )
    for level in range(1, levels + 1):
        # Runs whose sources differ in the last digit only meet, and share out one more digit of the digests' range.
        runs = (
            runs.withColumn("source", F.floor(F.col("source") / fan))
            .withColumn("range", F.pmod("check", F.lit(fan**level)))
            .repartition(partitions, "source", "range")
            .sortWithinPartitions("source", "range", *DIGEST)
            .groupBy("source", "range", *DIGEST)
            .agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
        )
    return runs.select(*DIGEST, F.col("best.row").alias("keep"), F.col("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, keep_id, group_size, kept and text_sha256 of every row of docs.

    Rows that repeat the id and text of the row that stays count as kept too.
    An empty table gives an empty result.
    """
    marked = kept(digests(docs), "digests")
    return marked.join(merge(marked), DIGEST).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        ((F.col(KEY[0]) == F.col(f"keep.{KEY[0]}")) & (F.col(KEY[1]) == F.col(f"keep.{KEY[1]}"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """Exactly one row of docs for each group of equal texts, with docs' own columns."""
    return only(docs, merge(kept(digests(docs), "digests")).select("keep.*"))

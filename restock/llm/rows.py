"""Telling rows apart when ids may be null or repeat: two hashes over a row's id and text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["key_a", "key_b"]


def row_key() -> list[Column]:
    """128 bits that only rows with equal doc_id and text share."""
    return [F.xxhash64("doc_id", "text").alias(KEY[0]), F.xxhash64("text", F.lit(1), "doc_id").alias(KEY[1])]


def claim() -> Column:
    """Orders rows by doc_id, null ids last, and names the row."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *KEY)


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of docs whose key is in chosen, one for each key, with docs' own columns.

    Repeated rows collapse before they are shuffled, so many copies of one row
    never meet in one task.
    """
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *row_key())
    return whole.groupBy(*KEY).agg(F.first("row").alias("row")).join(chosen.select(*KEY), KEY, "left_semi").select("row.*")

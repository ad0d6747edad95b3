"""Positions of rows in a total order, computed without a single-task sort.

A window without a partition key would move every row into one task. Instead
the rows are range-partitioned and sorted by Spark, each row takes its index
inside its partition, and the partitions' row counts (one row per partition,
however large the data) give each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.plans.workspace import shared_dir


def sorted_slices(df: DataFrame, order: list[Column], helpers: Sequence[str] = ()) -> DataFrame:
    """Rows range-sorted by ``order``, tagged with their slice and their place in it.

    ``_part`` is the slice (the sorted partition) and ``_row_id`` grows with
    the order inside a slice, and across slices with ``_part``. A key that
    holds a third of all rows spans many slices. The sorted rows are
    checkpointed so that every later use sees the same slices, without the
    columns ``helpers``, which only the order needs.
    """
    shared_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .drop(*helpers)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # The id packs the partition index into its upper bits, the row index below.
    return ranked.withColumn("_part", F.shiftright("_row_id", 33))


def with_position(df: DataFrame, order: list[Column], name: str = "position", helpers: Sequence[str] = ()) -> DataFrame:
    """Add ``name``: the 1-based rank of each row under ``order``, gap-free, and drop the columns ``helpers``.

    ``order`` must be total (no ties) for the positions to be deterministic.
    The sorted rows are checkpointed so that indexes and counts come from the
    same materialised data, even if a task is retried.
    """
    ranked = sorted_slices(df, order, helpers)
    counts = ranked.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        "_first_id",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    # One row per partition: the broadcast is bounded by the partition count.
    return (
        ranked.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_row_id") - F.col("_first_id") + F.lit(1))
        .drop("_part", "_row_id", "_first_id", "_offset")
    )

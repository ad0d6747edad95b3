"""Connected components of a graph given as links between 64-bit node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.plans.workspace import kept


def _toward_least(links: DataFrame, upward_only: bool) -> DataFrame:
    """Replace each node's links by links to the least node among itself and its neighbours.

    With upward_only a node's larger neighbours move (each link seen from both
    ends), else its smaller ones and itself (seen from the larger end).
    """
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upward_only else links
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = seen.join(least, "a")
    moved = moved.where("b > a") if upward_only else moved.where("b <> least")
    moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if upward_only else moved.unionByName(least.select("a", F.col("least").alias("b")))).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that reaches a lesser one; root is the least node reachable.

    links has columns a and b, in any direction, repeats and loops allowed.
    Alternates the two star steps until nothing moves: each keeps all
    connections while stars merge, so long chains take a logarithmic number of
    rounds. Every round is written to the shared directory.
    """
    links = kept(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    summary = None
    while True:
        links = kept(_toward_least(_toward_least(links, True), False), "links")
        last, summary = summary, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == last:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

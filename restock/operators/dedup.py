"""Keep one row per key: the catalog's deduplication and first variants.

``top_row`` is ``row_number() == 1`` over a keyed window. Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so each task forwards at most
one row per key: a key that holds a third of all rows shrinks to one row per
task before it reaches a single reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The catalog key whose first row survives, as the shop's sheet has always
# been deduplicated: SKU and options 2 and 3 take no part.
CATALOG_KEY = ("handle", "title", "option1_value")


def top_row(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order``; NULL keys form one group."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(window)).where("_rank = 1").drop("_rank")


def top_row_of_each(
    df: DataFrame, own: Sequence[str], catalogs: Column | None, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """``top_row`` for several catalogs stored as one.

    ``own`` names the column that tells them apart (or is empty: then there is
    one catalog). Rows in which it is NULL hold in every catalog of the array
    ``catalogs``. Only keys of which some catalog has rows of its own are worked
    out for each; all others are looked at once and hold for all again.
    """
    if not own:
        return top_row(df, keys, order)
    (name,) = own
    touched = df.where(F.col(name).isNotNull()).select(*(F.col(k).alias(f"_own_{k}") for k in keys)).distinct().withColumn("_touched", F.lit(True))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_own_{k}")) for k in keys))
    holders = F.when(F.col(name).isNull() & F.col("_touched"), catalogs).otherwise(F.array(name))
    rows = df.join(touched, same, "left").withColumn(name, F.explode(holders)).select(df.columns)
    return top_row(rows, [name, *keys], order)


def catalog_dedup(
    catalog: DataFrame, key: Sequence[str] = CATALOG_KEY, own: Sequence[str] = (), catalogs: Column | None = None
) -> DataFrame:
    """First catalog row (smallest row_ord) per key, compared exactly."""
    return top_row_of_each(catalog, own, catalogs, list(key), [F.col("row_ord").asc()])


def first_variant(variants: DataFrame, own: Sequence[str] = (), catalogs: Column | None = None) -> DataFrame:
    """First remaining variant (smallest row_ord) of each parent SKU."""
    return top_row_of_each(variants, own, catalogs, ["parent_sku"], [F.col("row_ord").asc()])

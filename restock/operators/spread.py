"""Left joins that stay spread out where a few keys hold a large share of the rows.

A frequency sketch of fixed size finds the heavy keys. Their rows are dealt to several
tasks, each of which gets its own copy of the few rows they match; all other keys join
as usual. The result is that of a plain left join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 0.01  # of all rows, from which on a key is heavy: a hundred keys at most
SPREAD = 32  # tasks that a heavy key's rows may go to
TRACKED = 4096  # keys in the sketch


def heavy_keys(rows: DataFrame, key: str, share: float = SHARE) -> Column:
    """The keys that hold at least a share of the rows that have one, as one array to use in any query."""
    counted = rows.where(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k(`{key}`, {int(1 / share)}, {TRACKED})").alias("top"), F.count(F.lit(1)).alias("rows")
    )
    heavy = F.filter("top", lambda t: t["count"] >= share * F.col("rows"))
    return counted.select(F.transform(heavy, lambda t: t["item"])).scalar()


def spread_join(left: DataFrame, right: DataFrame, key: str, vary: Column) -> DataFrame:
    """left.join(right, key, "left"), with the rows of heavy keys dealt out by ``vary``.

    ``vary`` must differ between rows of one key and be the same whenever a task
    is repeated, such as a row's ordinal. Rows without a key match nothing and are
    dealt out as well.
    """
    heavy = heavy_keys(left, key)
    is_heavy = F.coalesce(F.array_contains(heavy, F.col(key)), F.lit(False))
    dealt = F.when(F.col(key).isNull() | is_heavy, F.pmod(F.xxhash64(vary), F.lit(SPREAD)).cast("int")).otherwise(0)
    copies = F.when(is_heavy, F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return left.withColumn("_deal", dealt).join(right.withColumn("_deal", F.explode(copies)), [key, "_deal"], "left").drop("_deal")

"""Quantities far outside their style's history, judged by sketches of earlier snapshots.

Each snapshot leaves one small quantile sketch per style. Sketches merge, so a new
snapshot is judged by the merged ones of all earlier snapshots; their sheets are never
read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restock.operators.spread import spread_join

ACCURACY = 1000  # the sketch's k: ranks are off by about 0.3%, those of up to 1000 quantities not at all
LEAST = 20  # quantities in a history that judges
REACH = 1.5  # quartile distances beyond the quartiles


def style_sketches(quantities: DataFrame, time: str) -> DataFrame:
    """One sketch of the quantities (``qty``) per style (``parent_sku``) and snapshot (``time``)."""
    return quantities.groupBy(time, "parent_sku").agg(F.kll_sketch_agg_double("qty", ACCURACY).alias("sketch"))


def style_limits(sketches: DataFrame, time: str) -> DataFrame:
    """The lowest and highest usual quantity of each style at each snapshot, from the snapshots before it.

    Snapshots at which a style has fewer than LEAST earlier quantities have no row.
    """
    earlier = Window.partitionBy("parent_sku").orderBy(time).rowsBetween(Window.unboundedPreceding, -1)  # one row per snapshot
    history = sketches.withColumn("history", F.kll_merge_agg_double("sketch").over(earlier)).drop("sketch")
    known = F.kll_sketch_get_n_double("history") >= LEAST
    quartiles = F.when(known, F.kll_sketch_get_quantile_double("history", F.array(F.lit(0.25), F.lit(0.75))))
    q1, q3 = F.get("quartiles", F.lit(0)), F.get("quartiles", F.lit(1))
    judged = history.withColumn("quartiles", quartiles).where("quartiles IS NOT NULL")
    return judged.select(time, "parent_sku", (q1 - REACH * (q3 - q1)).alias("low"), (q3 + REACH * (q3 - q1)).alias("high"))


def unusual(quantities: DataFrame, limits: DataFrame, time: str, row: Sequence[str]) -> DataFrame:
    """Quantities outside their style's limits; ``row`` names the columns that identify one."""
    style = F.concat_ws(":", time, "parent_sku").alias("_style")
    known = limits.select(style, "low", "high")
    joined = spread_join(quantities.select(time, *row, "parent_sku", "qty", style), known, "_style", F.struct(*row))
    return joined.where("qty < low OR qty > high").drop("_style")

"""Matching long stock rows to catalog variants, step by step.

These are the reconciliation's stages spelled out row for row: the branch
split, the parent-level match of one-size rows, the variant-level match of
sized rows with its fan-out, the tagged union and the conformed layout. They
serve inspection and audits; ``reconcile`` computes the same reconciled rows
with less data moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.text import ONE_SIZE_LABEL, parse_quantity
from restock.operators.spread import spread_join

OPTION_COLUMNS = (
    "option1_name", "option1_value", "option2_name", "option2_value", "option3_name", "option3_value",
)
EXPORT_COLUMNS = (
    "handle", "sku", *OPTION_COLUMNS, "qty", "parent_sku", "wholesaler_sku",
)
RECONCILED_COLUMNS = (*EXPORT_COLUMNS, "source_data")
TIE_COLUMNS = ("branch", "stock_row_ord", "size_label", "catalog_row_ord")

ONE_SIZE = "one_size"
SIZED = "sized"
BOTH = "both"
MISSING = "missing"


def branch_split(long_keys: DataFrame) -> DataFrame:
    """Tag each long row one_size or sized and move its SKU where the match needs it.

    A one-size row's normalised style becomes ``wholesaler_sku`` and its
    ``sku`` is left for the match to supply; a sized row keeps its ``sku``.
    """
    one_size = F.col("option1_value") == F.lit(ONE_SIZE_LABEL)
    return long_keys.select(
        "*",
        F.when(one_size, ONE_SIZE).otherwise(SIZED).alias("branch"),
    ).select(
        *[c for c in long_keys.columns if c != "sku"],
        "branch",
        F.when(one_size, F.col("sku")).alias("wholesaler_sku"),
        F.when(~one_size, F.col("sku")).alias("sku"),
    )


def _catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "parent_sku",
        F.col("row_ord").alias("catalog_row_ord"),
        "handle",
        "sku",
        *OPTION_COLUMNS,
        F.lit(True).alias("_matched"),
    )


def _tag(joined: DataFrame) -> DataFrame:
    return joined.withColumn(
        "source_data", F.when(F.col("_matched"), BOTH).otherwise(MISSING)
    ).drop("_matched")


def match_parent(one_size: DataFrame, parents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Left-join one-size rows to their parent's first variant; SKU comes from the catalog."""
    stock = one_size.select(
        *keep,
        F.col("row_ord").alias("stock_row_ord"),
        "qty_raw",
        "parent_sku",
        "wholesaler_sku",
    )
    joined = spread_join(stock, _catalog_side(parents), "parent_sku", F.col("stock_row_ord"))
    return _tag(joined).select(
        *keep,
        "stock_row_ord", "catalog_row_ord", "handle", "sku", *OPTION_COLUMNS,
        "qty_raw", "parent_sku", "wholesaler_sku", "source_data",
    )


def match_variant(sized: DataFrame, variants: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Left-join sized rows to every variant with the same SKU and parent.

    A SKU that two variants share (an outlet copy under another handle) gives
    two rows. SKU and parent come from the stock row; a NULL SKU matches nothing.
    """
    stock = sized.select(
        *keep,
        F.col("row_ord").alias("stock_row_ord"),
        F.col("option1_value").alias("size_label"),
        "size_pos",
        "qty_raw",
        "sku",
        "parent_sku",
    )
    # A parent follows from its normalised SKU, so the SKU alone is the key.
    joined = spread_join(stock, _catalog_side(variants).drop("parent_sku"), "sku", F.col("stock_row_ord"))
    return _tag(joined).select(
        *keep,
        "stock_row_ord", "size_label", "catalog_row_ord", "handle", "sku", *OPTION_COLUMNS,
        "qty_raw", "parent_sku", "source_data", "size_pos",
    )


def match_status(parent_matches: DataFrame, variant_matches: DataFrame) -> DataFrame:
    """Both branches' matches by column name, tagged with their branch."""
    ones = parent_matches.withColumn("branch", F.lit(ONE_SIZE)).withColumn(
        "size_label", F.lit(None).cast("string")
    ).withColumn("size_pos", F.lit(None).cast("int"))
    sized = variant_matches.withColumn("branch", F.lit(SIZED)).withColumn(
        "wholesaler_sku", F.lit(None).cast("string")
    )
    return ones.unionByName(sized)


def conform(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The export layout with the parsed quantity, tie-break columns after it."""
    return matches.select(
        *keep,
        "handle",
        "sku",
        *OPTION_COLUMNS,
        parse_quantity("qty_raw").alias("qty"),
        "parent_sku",
        "wholesaler_sku",
        "source_data",
        *TIE_COLUMNS,
        "size_pos",
    )

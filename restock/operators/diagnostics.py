"""Audits of the inputs and of the matching: where rows collide, fan out or get lost.

Each is a grouped aggregate or a semi/anti join over the same stages the
reconciliation uses, so it scales the same way: partial aggregation before
every shuffle, no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.text import is_blank, normalise_sku, parent_sku, parse_quantity
from restock.operators.match import SIZED
from restock.operators.reshape import quoted
from restock.sources.layout import StockLayout


def _sized_rows(split: DataFrame) -> DataFrame:
    return split.where((F.col("branch") == F.lit(SIZED)) & F.col("sku").isNotNull()).withColumn(
        "qty", parse_quantity("qty_raw")
    )


def _winner(qty: str = "qty", row_ord: str = "row_ord"):
    """The largest quantity (NULL counts largest), ties to the highest row_ord."""
    return F.max(F.struct(F.col(qty).isNull().alias("_null"), F.col(qty).alias("qty"), F.col(row_ord).alias("row_ord")))


def largest_quantity_per_sku(split: DataFrame) -> DataFrame:
    """Per sized SKU: the surviving quantity, its line and the number of rows."""
    grouped = _sized_rows(split).groupBy("sku").agg(
        F.first("parent_sku").alias("parent_sku"),
        _winner().alias("_best"),
        F.count(F.lit(1)).alias("lines"),
    )
    return grouped.select("sku", "parent_sku", "_best.qty", "_best.row_ord", "lines")


def stock_sku_collisions(split: DataFrame) -> DataFrame:
    """Sized SKUs that two or more stock lines map to, with the surviving and smallest quantity."""
    grouped = _sized_rows(split).groupBy("sku").agg(
        F.count_distinct("row_ord").alias("lines"),
        _winner().alias("_best"),
        F.min("qty").alias("min_qty"),
    )
    return grouped.where(F.col("lines") >= 2).select("sku", "lines", "_best.qty", "min_qty")


def catalog_duplicate_keys(catalog_keys: DataFrame) -> DataFrame:
    """Deduplication keys carried by several catalog rows, and the row that is kept."""
    grouped = catalog_keys.groupBy("handle", "title", "option1_value").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("sku").alias("distinct_skus"),
        F.min(F.struct(F.col("row_ord"), F.col("sku"))).alias("_kept"),
    )
    return grouped.where(F.col("rows") > 1).select(
        "handle", "title", "option1_value", "rows", "distinct_skus",
        F.col("_kept.row_ord").alias("kept_row_ord"), F.col("_kept.sku").alias("kept_sku"),
    )


def catalog_sku_fanout(variants: DataFrame) -> DataFrame:
    """SKUs ('' included) that two or more deduplicated variants carry."""
    grouped = variants.groupBy("sku").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct("handle").alias("handles"),
        F.min("row_ord").alias("first_row_ord"),
    )
    return grouped.where(F.col("variants") >= 2)


def unparsable_quantities(long: DataFrame) -> DataFrame:
    """Long stock cells whose quantity is not a plain number."""
    return long.where(parse_quantity("qty_raw").isNull()).select(
        "row_ord", "option1_value", "style_no", "qty_raw"
    )


def blank_stock_rows(raw: DataFrame, layout: StockLayout) -> DataFrame:
    """Stock lines whose style is blank: wholly empty lines and lines with quantities only."""
    empty = is_blank(quoted(layout.style))
    for c in layout.data_columns[1:]:
        empty = empty & is_blank(quoted(c))
    cells = sum(
        (F.when(is_blank(quoted(c)), 0).otherwise(1) for c in layout.cells), F.lit(0)
    )
    return raw.where(is_blank(quoted(layout.style))).select(
        F.col(layout.row_ord).cast("bigint").alias("row_ord"),
        F.when(empty, "empty").otherwise("no_style").alias("reason"),
        cells.cast("bigint").alias("cells"),
    )


def lost_one_size_items(sheet: DataFrame, layout: StockLayout, parents: DataFrame) -> DataFrame:
    """One-size lines whose parent SKU has no first variant in the catalog."""
    style = quoted(layout.style)
    ones = sheet.where(~is_blank(quoted(layout.one_size))).select(
        F.col(layout.row_ord).alias("row_ord"),
        normalise_sku(F.when(is_blank(style), None).otherwise(style)).alias("wholesaler_sku"),
        parse_quantity(quoted(layout.one_size)).alias("qty"),
    ).withColumn("parent_sku", parent_sku("wholesaler_sku"))
    known = parents.select("parent_sku").distinct()
    return ones.join(known, "parent_sku", "left_anti").select(
        "row_ord", "wholesaler_sku", "parent_sku", "qty"
    )


def phantom_zeroed_variants(coded: DataFrame, documented: DataFrame) -> DataFrame:
    """As-coded export rows that the documented export lacks or that differ in it."""
    other = documented.select(
        "sku",
        F.col("qty").alias("documented_qty"),
        F.col("wholesaler_sku").alias("_documented_source"),
        F.lit(True).alias("present"),
    )
    joined = coded.select("sku", F.col("qty").alias("coded_qty"), "wholesaler_sku").join(
        other, "sku", "left"
    )
    differs = (
        F.col("present").isNull()
        | ~F.col("coded_qty").eqNullSafe(F.col("documented_qty"))
        | ~F.col("wholesaler_sku").eqNullSafe(F.col("_documented_source"))
    )
    return joined.where(differs).select(
        "sku", "coded_qty", "documented_qty", F.coalesce("present", F.lit(False)).alias("present")
    )


def catalog_only_variants(variants: DataFrame, export: DataFrame) -> DataFrame:
    """Deduplicated variants whose SKU no export row carries."""
    return variants.join(export.select("sku"), "sku", "left_anti").select(
        "row_ord", "handle", "option1_value", "sku", "parent_sku"
    )


def stock_total_mismatches(sheet: DataFrame, layout: StockLayout) -> DataFrame:
    """Stock lines whose typed total disagrees with their cells.

    A blank cell counts as 0. ``reason`` is 'total_unparsable' when the total
    is not a plain number, 'cell_unparsable' when a quantity cell is not, and
    'differs' when both parse and the total is not the cells' sum.
    """
    if layout.total is None:
        raise ValueError("the stock layout has no total column")
    parsed = [parse_quantity(F.coalesce(F.nullif(quoted(c), F.lit("")), F.lit("0"))) for c in layout.cells]
    any_null = parsed[0].isNull()
    for p in parsed[1:]:
        any_null = any_null | p.isNull()
    cells_sum = sum(parsed[1:], parsed[0])
    total = parse_quantity(quoted(layout.total))
    lines = sheet.select(
        F.col(layout.row_ord).alias("row_ord"),
        quoted(layout.style).alias("style_no"),
        quoted(layout.total).alias("total_raw"),
        total.alias("total"),
        F.when(~any_null, cells_sum).alias("cells_sum"),
    )
    reason = (
        F.when(F.col("total").isNull(), "total_unparsable")
        .when(F.col("cells_sum").isNull(), "cell_unparsable")
        .when(F.abs(F.col("total") - F.col("cells_sum")) > F.lit(1e-9), "differs")
    )
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull())

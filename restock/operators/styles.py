"""The sized cells of a sheet against the catalog, line by line instead of cell by cell.

The variant SKU of a sized cell is the line's style, '-' and the size's label. So each
catalog SKU is cut into a style and a size of the sheet, and one row per style meets all
of its catalog variants at once. The long table, with a row per line and size, is never
sent between tasks: only one row per style is, with its largest quantity of each size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.text import WHITESPACE, blank_to, is_blank, parse_quantity, parent_sku, strip_note
from restock.operators.dedup import top_row_of_each
from restock.operators.match import OPTION_COLUMNS, SIZED
from restock.operators.reshape import quoted, sized_lines
from restock.sources.layout import StockLayout

VARIANT = ("handle", "sku", *OPTION_COLUMNS)


def size_endings(layout: StockLayout) -> Column:
    """What the SKUs of each size end with, in the sizes' order."""
    return F.array(*(F.rtrim(F.upper(F.lit(f"-{label}")), F.lit(WHITESPACE)) for label in layout.labels))


def endings_overlap(layout: StockLayout) -> bool:
    """Whether a SKU may be cut into style and size in two ways ('A-38-40' by '38-40' and '40'), or two labels read alike."""
    labels = {label.upper().strip() for label in layout.labels}
    return len(labels) < len(layout.labels) or any("-" in label for label in labels)


def largest_per_style(sheet: DataFrame, layout: StockLayout, keep: Sequence[str]) -> DataFrame:
    """Per style of the sized lines, the largest quantity of each size; NaN, above all numbers, where one is unparsable."""
    style = quoted(layout.style)
    name = F.when(~is_blank(style), F.ltrim(F.upper(strip_note(style)), F.lit(WHITESPACE)))
    quantities = [F.coalesce(parse_quantity(blank_to(quoted(c), "0")), F.lit(float("nan"))).alias(f"_{i}") for i, c in enumerate(layout.sizes)]
    lines = sized_lines(sheet, layout).select(*(quoted(k) for k in keep), name.alias("_style"), *quantities)
    largest = lines.groupBy(*keep, "_style").agg(*(F.max(f"_{i}").alias(f"_{i}") for i in range(len(quantities))))
    return largest.select(*keep, "_style", F.array(*(f"_{i}" for i in range(len(quantities)))).alias("_quantities"))


def variants_per_style(variants: DataFrame, layout: StockLayout, contested: DataFrame, own: Sequence[str], catalogs: Column | None) -> DataFrame:
    """The latest catalog row of each SKU, gathered by style: at most one per size (and catalog)."""
    latest = top_row_of_each(variants, own, catalogs, ["sku"], [F.col("row_ord").desc()])
    latest = latest.join(contested.select("sku").distinct().withColumn("contested", F.lit(True)), "sku", "left")
    cuts = F.filter(
        F.transform(size_endings(layout), lambda end, i: F.struct((i + 1).alias("size_pos"), end.alias("end"))),
        lambda cut: F.endswith("sku", cut["end"]),
    )
    cut = latest.select("*", F.inline(cuts)).withColumn("_style", F.expr("left(sku, length(sku) - length(end))"))
    variant = F.struct("size_pos", *own, F.col("row_ord").alias("catalog_row_ord"), *VARIANT, F.coalesce("contested", F.lit(False)).alias("contested"))
    return cut.groupBy("_style").agg(F.collect_list(variant).alias("_variants"))


def sized_by_style(
    sheet: DataFrame,
    layout: StockLayout,
    variants: DataFrame,
    parents: DataFrame,
    keep: Sequence[str] = (),
    catalogs: Column | None = None,
    stocked: bool = False,
) -> DataFrame:
    """Each sized SKU's largest quantity with its latest catalog row, if it has one.

    ``contested`` tells SKUs that may have other candidates: those that one-size rows
    may match too, and all if a SKU can be cut in two ways. ``stocked`` leaves out
    SKUs that are neither in the catalog nor in stock, which no report shows.
    """
    own = [k for k in keep if k in variants.columns]
    rows = largest_per_style(sheet, layout, keep).join(variants_per_style(variants, layout, parents, own, catalogs), "_style", "left")
    found = F.coalesce("_variants", F.array())
    if own:
        (name,) = own
        found = F.filter(found, lambda v: v[name].isNull() | (v[name] == F.col(name)))
    rows = rows.withColumn("_variants", found)

    def quantity(pos: Column) -> Column:
        return F.get("_quantities", pos - 1)

    matched = F.transform(
        "_variants",
        lambda v: F.struct(
            v["size_pos"].alias("size_pos"), quantity(v["size_pos"]).alias("qty"), *(v[c].alias(c) for c in VARIANT),
            v["catalog_row_ord"].alias("catalog_row_ord"), F.lit(True).alias("_matched"), v["contested"].alias("contested"),
        ),
    )
    sizes = F.sequence(F.lit(1), F.lit(len(layout.sizes)))
    if stocked:
        rows = rows.where("_style IS NOT NULL")
        sizes = F.filter(sizes, lambda pos: ~(quantity(pos) <= 0))
    none = F.lit(None).cast("string")
    endings = size_endings(layout)
    unknown = F.transform(
        F.array_except(sizes, F.transform("_variants", lambda v: v["size_pos"])),
        lambda pos: F.struct(
            pos.alias("size_pos"), quantity(pos).alias("qty"), none.alias("handle"), F.concat("_style", F.get(endings, pos - 1)).alias("sku"),
            *(none.alias(c) for c in OPTION_COLUMNS), F.lit(None).cast("bigint").alias("catalog_row_ord"), F.lit(None).cast("boolean").alias("_matched"),
            F.col("_style").isNull().alias("contested"),
        ),
    )
    long = rows.select(*keep, F.inline(F.concat(matched, unknown)))
    return long.select(
        *keep, *VARIANT,
        F.when(~F.isnan("qty"), F.col("qty")).alias("qty"),
        parent_sku("sku").alias("parent_sku"),
        none.alias("wholesaler_sku"),
        "_matched",
        F.lit(SIZED).alias("branch"),
        F.lit(None).cast("bigint").alias("stock_row_ord"),
        "catalog_row_ord",
        "size_pos",
        (F.lit(True) if endings_overlap(layout) else F.col("contested")).alias("contested"),
    )

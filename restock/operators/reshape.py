"""From the wide stock sheet to the long stock table.

A sized line (blank one-size cell) becomes one row per size column; every line,
sized or not, also gives one row for its one-size cell. That second rule is how
the job has always behaved: a sized line's one-size row carries quantity '0'
and later zeroes the product's first variant. ``mode="documented"`` emits
one-size rows only for lines that have a one-size quantity.

The unpivot plans as a single ``Expand`` inside whole-stage code generation:
no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.text import ONE_SIZE_LABEL, blank_to, is_blank, strip_note, variant_sku
from restock.sources.layout import StockLayout

AS_CODED = "as_coded"
DOCUMENTED = "documented"
MODES = (AS_CODED, DOCUMENTED)


def quoted(name: str) -> Column:
    """A column by its exact name, even one with dots like '7.5'."""
    return F.col("`" + name.replace("`", "``") + "`")


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    return mode


def blank_to_zero(sheet: DataFrame, layout: StockLayout) -> DataFrame:
    """Blank quantity cells and totals become the text '0'; the style stays as typed."""
    cells = {*layout.cells, layout.total}
    return sheet.select(
        *[blank_to(quoted(c), "0").alias(c) if c in cells else quoted(c) for c in sheet.columns]
    )


def sized_lines(sheet: DataFrame, layout: StockLayout) -> DataFrame:
    """Lines whose one-size cell is blank. A typed '0' or ' ' makes a line one-size."""
    return sheet.where(is_blank(quoted(layout.one_size)))


def one_size_rows(
    sheet: DataFrame, layout: StockLayout, mode: str = AS_CODED, keep: tuple[str, ...] = ()
) -> DataFrame:
    """One long row per line for its one-size cell: (row_ord, sku, 'SIZE F', qty_raw).

    ``sku`` is the style exactly as typed (NULL when blank). As coded, every
    line gives a row, a sized line with quantity '0'; documented, only lines
    with a non-blank one-size cell do. ``keep`` carries extra key columns.
    """
    check_mode(mode)
    style = quoted(layout.style)
    rows = sheet
    if mode == DOCUMENTED:
        rows = rows.where(~is_blank(quoted(layout.one_size)))
    return rows.select(
        *[quoted(k) for k in keep],
        quoted(layout.row_ord).alias("row_ord"),
        F.when(is_blank(style), F.lit(None).cast("string")).otherwise(style).alias("sku"),
        F.lit(ONE_SIZE_LABEL).alias("option1_value"),
        blank_to(quoted(layout.one_size), "0").alias("qty_raw"),
        F.lit(None).cast("int").alias("size_pos"),
        style.alias("style_no"),
    )


def unpivot_sizes(sheet: DataFrame, layout: StockLayout, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sized line and size column, blank cells included as '0'.

    Columns: row_ord, option1_value (the size label), qty_raw, sku (the variant
    SKU), size_pos (the column's place among the sizes, for tie-breaks) and
    style_no (as typed). A sheet without size columns gives no rows.
    """
    ids = [quoted(k) for k in keep] + [
        quoted(layout.row_ord).alias("row_ord"),
        quoted(layout.style).alias("style_no"),
        strip_note(quoted(layout.style)).alias("_note_free"),
    ]
    lines = sized_lines(sheet, layout)
    if not layout.sizes:
        empty = lines.select(*ids[:-1]).where(F.lit(False))
        return empty.select(
            *[quoted(k) for k in keep],
            "row_ord",
            F.lit(None).cast("string").alias("option1_value"),
            F.lit(None).cast("string").alias("qty_raw"),
            F.lit(None).cast("string").alias("sku"),
            F.lit(None).cast("int").alias("size_pos"),
            "style_no",
        )
    cells = [
        F.struct(
            blank_to(quoted(c), "0").alias("qty_raw"), F.lit(pos).alias("size_pos")
        ).alias(label)
        for pos, (c, label) in enumerate(zip(layout.sizes, layout.labels), start=1)
    ]
    wide = lines.select(*ids, *cells)
    long = wide.unpivot(
        [quoted(k) for k in keep] + [F.col("row_ord"), F.col("style_no"), F.col("_note_free")],
        [quoted(label) for label in layout.labels],
        "option1_value",
        "_cell",
    )
    return long.select(
        *[quoted(k) for k in keep],
        "row_ord",
        "option1_value",
        F.col("_cell.qty_raw").alias("qty_raw"),
        variant_sku(F.col("style_no"), F.col("option1_value"), F.col("_note_free")).alias("sku"),
        F.col("_cell.size_pos").alias("size_pos"),
        "style_no",
    )


def stock_long(
    sheet: DataFrame, layout: StockLayout, mode: str = AS_CODED, keep: tuple[str, ...] = ()
) -> DataFrame:
    """All sized cells plus the one-size rows, by column name.

    Carries size_pos and style_no besides the long table's row_ord,
    option1_value, qty_raw and sku; ``long_columns`` selects the public ones.
    """
    return unpivot_sizes(sheet, layout, keep).unionByName(one_size_rows(sheet, layout, mode, keep))


def long_columns(long: DataFrame) -> DataFrame:
    return long.select("row_ord", "option1_value", "qty_raw", "sku")

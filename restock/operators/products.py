"""Reconciled rows for the reports, with every product's stock and catalog rows in one place.

All candidates of a SKU have its parent. So stock and catalog rows are sent once, to
the task that their parent's hash names: each step here, and those that callers add per
parent or SKU, finds its rows there. Lines of one style are combined before they are
sent, so that a style on many lines doesn't burden its task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.text import WHITESPACE, blank_to, is_blank, normalise_sku, parent_sku, parse_quantity, strip_note
from restock.operators.dedup import first_variant, top_row_of_each
from restock.operators.match import BOTH, MISSING, ONE_SIZE, OPTION_COLUMNS, SIZED
from restock.operators.reshape import quoted
from restock.operators.styles import VARIANT, endings_overlap, size_endings
from restock.sources.layout import StockLayout


def reports_by_product(layout: StockLayout) -> bool:
    """Whether each SKU of a sized cell has one style and size, and its style's parent."""
    return bool(layout.sizes) and not endings_overlap(layout) and not any(")" in label for label in layout.labels)


def _number(cell: str) -> Column:
    """A cell's quantity; NaN, above all numbers, if it is unparsable."""
    return F.coalesce(parse_quantity(blank_to(quoted(cell), "0")), F.lit(float("nan")))


def combining(keys: Sequence[str], best: str, largest: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow``: one row per keys and batch, with the greatest ``best`` struct and the largest of each number, NaN above all."""

    def ranks(numbers: pa.Array) -> pa.Array:
        """Whole numbers in the order of the given ones, where Arrow's own maximum would skip NaN."""
        bits = np.where(np.isnan(x := numbers.fill_null(0).to_numpy(zero_copy_only=False)), np.nan, x).view(np.int64)
        return pa.array(np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits), mask=numbers.is_null().to_numpy(zero_copy_only=False))

    def numbers(ranks: pa.Array) -> pa.Array:
        bits = ranks.fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array(np.where(bits < 0, bits ^ np.int64(2**63 - 1), bits).view(np.float64), mask=ranks.is_null().to_numpy(zero_copy_only=False), from_pandas=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fields = b[best].flatten()
            order = pa.table([ranks(f) if pa.types.is_floating(f.type) else f for f in fields], [str(i) for i in range(len(fields))])
            order = pc.sort_indices(order, sort_keys=[(c, "ascending") for c in order.column_names], null_placement="at_start")
            rows = pa.table({**{k: b[k] for k in keys}, **{c: ranks(b[c]) for c in largest}}).take(order)
            rows = rows.append_column(best, pc.if_else(b[best].is_valid().take(order), order, None))
            found = rows.group_by(list(keys), use_threads=False).aggregate([(best, "last"), *((c, "max") for c in largest)]).combine_chunks()
            if found.num_rows == b.num_rows:
                yield b
            elif found.num_rows:
                whole = {c: found[c].combine_chunks() for c in found.column_names}
                columns = {**{k: whole[k] for k in keys}, best: b[best].take(whole[f"{best}_last"]), **{c: numbers(whole[f"{c}_max"]) for c in largest}}
                yield pa.RecordBatch.from_arrays([columns[c] for c in b.schema.names], schema=b.schema)

    return run


def stock_per_style(sheet: DataFrame, layout: StockLayout, keep: Sequence[str]) -> DataFrame:
    """Per parent and style, the largest quantity of each size and the best one-size row, by parent; lines without a style are left out."""
    style = quoted(layout.style)
    names = [f"_{i}" for i in range(len(layout.sizes))]
    lines = sheet.where(~is_blank(style)).select(
        *(quoted(k) for k in keep),
        is_blank(quoted(layout.one_size)).alias("_sized"),
        F.ltrim(F.upper(strip_note(style)), F.lit(WHITESPACE)).alias("_name"),
        normalise_sku(style).alias("_typed"),
        F.struct(_number(layout.one_size).alias("qty"), quoted(layout.row_ord).alias("row_ord"), normalise_sku(style).alias("sku")).alias("_line_one"),
        *(_number(c).alias(n) for c, n in zip(layout.sizes, names, strict=True)),
    ).withColumns({"_own": F.substring_index("_name", "-", 1), "_ones": parent_sku("_typed")})
    # A note amid white space can give a line's sizes another parent than its one-size row.
    together = F.col("_own") == F.col("_ones")
    one = F.col("_line_one").alias("_one")
    sized = F.struct(F.col("_own").alias("parent_sku"), F.col("_name").alias("_style"), F.when(together, F.col("_line_one")).alias("_one"), *names)
    alone = F.struct(F.col("_ones").alias("parent_sku"), F.lit(None).cast("string").alias("_style"), one, *(F.lit(None).cast("double").alias(n) for n in names))
    parts = F.when(F.col("_sized") & together, F.array(sized)).when(F.col("_sized"), F.array(sized, alone)).otherwise(F.array(alone))
    keys = ["parent_sku", "_style", *keep]
    styles = lines.select(*keep, F.inline(parts))
    styles = styles.mapInArrow(combining(keys, "_one", names), styles.schema).repartition("parent_sku")
    largest = styles.groupBy(*keys).agg(*(F.max(c).alias(c) for c in ("_one", *names)))
    return largest.select("parent_sku", "_style", *keep, "_one", F.when(F.col(names[0]).isNotNull(), F.array(*names)).alias("_quantities"))


def reported_rows(
    sheet: DataFrame, layout: StockLayout, variants: DataFrame, keep: Sequence[str] = (), catalogs: Column | None = None
) -> DataFrame:
    """The reconciled rows, as coded, that a report may show, with what decided for them.

    ``parent_known`` tells whether some reconciled row of the parent is in the
    catalog. The layout must pass ``reports_by_product``.
    """
    own = [k for k in keep if k in variants.columns]
    cut = F.get(F.filter(F.transform(size_endings(layout), lambda end, i: F.struct((i + 1).alias("pos"), end.alias("end"))), lambda c: F.endswith("sku", c["end"])), F.lit(0))
    named = {"_cut": cut, "size_pos": F.col("_cut.pos"), "_style": F.expr("left(sku, length(sku) - length(_cut.end))")}

    def catalog(rows: DataFrame) -> DataFrame:
        for name, value in named.items():
            rows = rows.withColumn(name, value)
        return rows

    row = F.struct("size_pos", "_style", *own, F.col("row_ord").alias("catalog_row_ord"), *VARIANT)
    if not own:
        variants = variants.repartition("parent_sku")  # sent once for both uses
    latest = top_row_of_each(variants, own, catalogs, ["parent_sku", "sku"], [F.col("row_ord").desc()])
    parents = first_variant(variants, own, catalogs)
    if own:
        latest, parents = latest.repartition("parent_sku"), parents.repartition("parent_sku")
    held = catalog(latest).select("parent_sku", "_style", F.when(F.col("_style").isNotNull(), row).alias("_variant"))
    first = catalog(parents).select("parent_sku", row.alias("_first"))
    stock = stock_per_style(sheet, layout, keep).withColumn("_stock", F.lit(True))
    rows = stock.unionByName(held, True).unionByName(first, True)

    # Catalog rows come first: those of the parent, then, before its stock, those of the style.
    so_far = (Window.unboundedPreceding, Window.currentRow)
    of_parent = Window.partitionBy("parent_sku").orderBy("_style", "_stock").rowsBetween(*so_far)
    of_style = Window.partitionBy("parent_sku", "_style").orderBy("_stock").rowsBetween(*so_far)
    rows = rows.select("*", F.collect_list("_first").over(of_parent).alias("_firsts"), F.collect_list("_variant").over(of_style).alias("_variants"))

    def valid(found: str) -> Column:
        return F.filter(found, lambda v: v[own[0]].isNull() | (v[own[0]] == F.col(own[0]))) if own else F.col(found)

    rows = rows.where("_stock").select(
        "parent_sku", "_style", *keep, "_one", "_quantities", F.get(valid("_firsts"), F.lit(0)).alias("_first"),
        F.when(F.col("_quantities").isNotNull(), valid("_variants")).otherwise(F.array()).alias("_variants"),
    )
    sheet_parent = Window.partitionBy("parent_sku", *keep).orderBy("_style")
    whole = sheet_parent.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.select(
        "*",
        F.max("_one").over(whole).alias("_best"),
        F.max(F.col("_quantities").isNotNull() & (F.col("_style") == F.col("_first._style"))).over(whole).alias("_met"),
        F.max(F.size("_variants") > 0).over(whole).alias("_any"),
        F.row_number().over(sheet_parent).alias("_number"),
    )

    none = F.lit(None).cast("string")

    def quantity(pos: Column) -> Column:
        return F.get("_quantities", pos - 1)

    def candidate(qty: Column, branch: str, source: str, catalog_row: Column | None, pos: Column, sku: Column | None = None) -> Column:
        one = branch == ONE_SIZE
        return F.struct(
            *((none if catalog_row is None else catalog_row[c]).alias(c) if c != "sku" or sku is None else sku.alias(c) for c in ("handle", "sku", *OPTION_COLUMNS)),
            F.when(~F.isnan(qty), qty).alias("qty"),
            (F.col("_best.sku") if one else none).alias("wholesaler_sku"),
            F.lit(source).alias("source_data"),
            F.lit(branch).alias("branch"),
            (F.col("_best.row_ord") if one else F.lit(None).cast("bigint")).alias("stock_row_ord"),
            (F.lit(None).cast("bigint") if catalog_row is None else catalog_row["catalog_row_ord"]).alias("catalog_row_ord"),
            pos.cast("int").alias("size_pos"),
        )

    best = candidate(F.col("_best.qty"), ONE_SIZE, BOTH, F.col("_first"), F.lit(None))
    matched = F.transform(
        "_variants",
        lambda v: F.when((v["sku"] == F.col("_first.sku")) & (F.col("_best.qty") > quantity(v["size_pos"])), best)
        .otherwise(candidate(quantity(v["size_pos"]), SIZED, BOTH, v, v["size_pos"])),
    )
    sizes = F.filter(F.sequence(F.lit(1), F.lit(len(layout.sizes))), lambda pos: ~(quantity(pos) <= 0))
    unknown = F.transform(
        F.array_except(sizes, F.transform("_variants", lambda v: v["size_pos"])),
        lambda pos: candidate(quantity(pos), SIZED, MISSING, None, pos, F.concat("_style", F.get(size_endings(layout), pos - 1))),
    )
    alone = (F.col("_number") == 1) & F.col("_first").isNotNull() & F.col("_best").isNotNull() & ~F.coalesce("_met", F.lit(False))
    known = F.col("_any") | (F.col("_first").isNotNull() & F.col("_best").isNotNull())
    found = F.concat(matched, F.when(F.col("_quantities").isNotNull(), unknown).otherwise(F.array()), F.when(alone, F.array(best)).otherwise(F.array()))
    return rows.select("parent_sku", *keep, known.alias("parent_known"), F.inline(found))

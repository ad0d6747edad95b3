"""Reconciliation: one row per SKU with the wholesaler's quantity, then the two reports.

The reconciled row of a SKU is the candidate with the largest quantity, where
an unparsable quantity (NULL) counts as larger than any number. Ties go to a
sized row over a one-size row, then to the later stock line, then to the later
catalog row, then to the size column further right. Quantities of lines that
map to one SKU are never added.

``reconcile`` reduces before it joins. Every sized row of one SKU meets the
same catalog variants, and every one-size row of one style meets the same
first variant, so the winner can be picked per SKU (and per style) before the
match; among a SKU's fan-out rows the latest catalog row wins, so the catalog
is reduced to that row per SKU. A hot key (a house style on a tenth of all
lines) therefore collapses map-side and never reaches the joins whole.
``reconcile_matches`` is the same rule applied to the full match table.

``mode="documented"`` groups unmatched one-size items by their style instead
of letting them collapse into one NULL-SKU row, and classifies a missing size
by whether its parent is in the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.text import parse_quantity
from restock.operators.dedup import top_row
from restock.operators.match import (
    BOTH,
    EXPORT_COLUMNS,
    MISSING,
    OPTION_COLUMNS,
    RECONCILED_COLUMNS,
    SIZED,
    branch_split,
)
from restock.operators.reshape import AS_CODED, DOCUMENTED, check_mode

MISSING_COLUMNS = ("parent_sku", "wholesaler_sku", "qty", "sku", "missing_type")


# What decides between two candidates of one SKU besides their quantities.
RANK_COLUMNS = ("branch", "stock_row_ord", "catalog_row_ord", "size_pos")


def winner_order() -> list[Column]:
    """Candidates of one SKU, best first."""
    return [
        F.col("qty").isNull().desc(),
        F.col("qty").desc(),
        (F.col("branch") == F.lit(SIZED)).desc(),
        F.col("stock_row_ord").desc(),
        F.col("catalog_row_ord").desc_nulls_last(),
        F.col("size_pos").desc_nulls_last(),
    ]


def _group_key(mode: str, keep: Sequence[str]) -> list[Column | str]:
    if mode == DOCUMENTED:
        return [*keep, "sku", F.when(F.col("sku").isNull(), F.col("wholesaler_sku"))]
    return [*keep, "sku"]


def _documented_rows(df: DataFrame, mode: str) -> DataFrame:
    if mode == DOCUMENTED:
        return df.where(F.col("sku").isNotNull() | F.col("wholesaler_sku").isNotNull())
    return df


def reconcile_matches(conformed: DataFrame, mode: str = AS_CODED, keep: Sequence[str] = ()) -> DataFrame:
    """Reconciled rows from the full, conformed match table."""
    check_mode(mode)
    rows = _documented_rows(conformed, mode)
    return top_row(rows, _group_key(mode, keep), winner_order()).select(*keep, *RECONCILED_COLUMNS)


def catalog_join(stock: DataFrame, catalog: DataFrame, key: str, own: Sequence[str]) -> DataFrame:
    """Left join on ``key``; where the catalog has ``own`` keys, its rows hold for an equal key, or for all if it is NULL."""
    if not own:
        return stock.join(catalog, key, "left")
    theirs = catalog.select(*(F.col(c).alias(f"_their_{c}" if c in (key, *own) else c) for c in catalog.columns))
    meets = stock[key] == theirs[f"_their_{key}"]
    for k in own:
        meets &= theirs[f"_their_{k}"].isNull() | (theirs[f"_their_{k}"] == stock[k])
    return stock.join(theirs, meets, "left").drop(*(f"_their_{c}" for c in (key, *own)))


def _qty_first() -> list[Column]:
    return [F.col("qty").isNull().desc(), F.col("qty").desc(), F.col("row_ord").desc()]


def sized_candidates(sized_keys: DataFrame, variants: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The best sized row of each SKU with its latest catalog row.

    ``sized_keys`` is the sized part of the long stock table with SKU keys. For
    sheets that share their size columns ``sized_by_style`` gives the same with
    less data moved.
    """
    keep = list(keep)
    sized = branch_split(sized_keys).withColumn("qty", parse_quantity("qty_raw"))
    sized = sized.select(*keep, "sku", "parent_sku", "qty", "row_ord", "size_pos", "branch")
    best_sized = top_row(sized, [*keep, "sku"], [*_qty_first(), F.col("size_pos").desc()])
    latest_variant = top_row(variants, ["sku"], [F.col("row_ord").desc()]).select(
        "sku",
        F.col("parent_sku").alias("_catalog_parent"),
        F.col("row_ord").alias("catalog_row_ord"),
        "handle",
        *OPTION_COLUMNS,
        F.lit(True).alias("_matched"),
    )
    # Equal normalised SKUs have equal parents, so the SKU alone is the key,
    # and a matched row's parent is the catalog's as much as the stock's.
    # Reading it from the catalog side keeps both uses of the deduplicated
    # catalog identical, so Spark computes that shuffle once and reuses it.
    return best_sized.join(latest_variant, "sku", "left").select(
        *keep,
        "handle", "sku", *OPTION_COLUMNS, "qty",
        F.coalesce("_catalog_parent", "parent_sku").alias("parent_sku"),
        F.lit(None).cast("string").alias("wholesaler_sku"),
        "_matched", "branch",
        F.col("row_ord").alias("stock_row_ord"),
        "catalog_row_ord", "size_pos",
    )


def reconcile(
    sized: DataFrame,
    one_size_keys: DataFrame,
    parents: DataFrame,
    mode: str = AS_CODED,
    keep: Sequence[str] = (),
    ranked: bool = False,
) -> DataFrame:
    """Reconciled rows, one per SKU (and per ``keep`` key, such as a snapshot).

    ``sized`` has the sized candidates, already matched. If it has a column
    ``contested``, only rows in which it is true can have rivals. ``one_size_keys``
    is the one-size part of the long stock table with SKU keys, and ``parents``
    has the first variant per parent SKU. Where it carries a ``keep`` key too,
    each key's stock meets its own catalog, and rows in which it is NULL hold for all.
    ``ranked`` adds RANK_COLUMNS, so that ``merge_reconciled`` can compare the rows
    with candidates of later lines.
    """
    check_mode(mode)
    keep = list(keep)
    own = [k for k in keep if k in parents.columns]
    if mode == DOCUMENTED:
        sized = sized.where(F.col("sku").isNotNull())

    ones = branch_split(one_size_keys).withColumn("qty", parse_quantity("qty_raw"))
    if mode == DOCUMENTED:
        ones = ones.where(F.col("wholesaler_sku").isNotNull())
    ones = ones.select(*keep, "wholesaler_sku", "parent_sku", "qty", "row_ord", "size_pos", "branch")
    best_ones = top_row(ones, [*keep, "wholesaler_sku"], _qty_first())
    first = parents.select(
        *own,
        "parent_sku",
        F.col("row_ord").alias("catalog_row_ord"),
        "handle",
        "sku",
        *OPTION_COLUMNS,
        F.lit(True).alias("_matched"),
    )
    one_rows = catalog_join(best_ones, first, "parent_sku", own).select(
        *keep,
        "handle", "sku", *OPTION_COLUMNS, "qty", "parent_sku", "wholesaler_sku",
        "_matched", "branch",
        F.col("row_ord").alias("stock_row_ord"),
        "catalog_row_ord", "size_pos",
    )

    alone = None
    if "contested" in sized.columns:
        alone = sized.where(~F.col("contested")).drop("contested")
        sized = sized.where("contested").drop("contested")
    rows = top_row(sized.unionByName(one_rows), _group_key(mode, keep), winner_order())
    if alone is not None:
        rows = alone.unionByName(rows)
    source = F.when(F.col("_matched"), BOTH).otherwise(MISSING)
    return rows.withColumn("source_data", source).select(*keep, *RECONCILED_COLUMNS, *(RANK_COLUMNS if ranked else ()))


def merge_reconciled(parts: DataFrame, keep: Sequence[str] = (), mode: str = AS_CODED) -> DataFrame:
    """The reconciled rows of several sets of stock lines together, from those of each set alone.

    A SKU's row is its best candidate, so the best of the sets' rows is the best
    of all lines, whatever the sets and their order. ``parts`` has ranked rows
    of all sets against one catalog.
    """
    return top_row(parts, _group_key(mode, keep), winner_order())


def source_sku_fallback(reconciled: DataFrame) -> DataFrame:
    """A missing wholesaler SKU falls back to the row's own SKU."""
    return reconciled.withColumn("wholesaler_sku", F.coalesce("wholesaler_sku", "sku"))


def shop_export(reconciled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Matched rows in the export layout; zero, negative and NULL quantities stay."""
    return (
        source_sku_fallback(reconciled)
        .where(F.col("source_data") == F.lit(BOTH))
        .select(*keep, *EXPORT_COLUMNS)
    )


def export_order() -> list[Column]:
    """The export's written order: quantity ascending with NULLs last, then SKU."""
    return [F.col("qty").asc_nulls_last(), F.col("sku").asc_nulls_last()]


def missing_order() -> list[Column]:
    """The missing report's written order: parent, then SKU, in code point order."""
    return [F.col("parent_sku").asc_nulls_last(), F.col("sku").asc_nulls_last()]


def with_missing_type(
    rows: DataFrame,
    mode: str = AS_CODED,
    parents: DataFrame | None = None,
    keep: Sequence[str] = (),
    reconciled: DataFrame | None = None,
) -> DataFrame:
    """Add missing_type to ``rows``: 'SIZE' when the parent is known, 'SKU' when not.

    As coded, a parent is known when some reconciled row of it (of
    ``reconciled``, all of ``rows`` by default) carries a handle, that is,
    matched the catalog. Documented, when the catalog has a first variant for
    it. Either way the known parents are a distinct key set joined back, so a
    parent with a huge number of rows is never gathered into one window.
    """
    check_mode(mode)
    keep = list(keep)
    if mode == AS_CODED:
        source = rows if reconciled is None else reconciled
        known = source.where(F.col("handle").isNotNull()).select(*keep, "parent_sku").distinct()
        typed = rows.join(known.withColumn("_known", F.lit(True)), [*keep, "parent_sku"], "left")
    else:
        if parents is None:
            raise ValueError("documented missing types need the catalog's first variants")
        own = [k for k in keep if k in parents.columns]
        known = parents.select(*own, "parent_sku").distinct()
        typed = catalog_join(rows, known.withColumn("_known", F.lit(True)), "parent_sku", own)
    return typed.withColumn("missing_type", F.when(F.col("_known"), "SIZE").otherwise("SKU")).drop("_known")


def missing_report(
    reconciled: DataFrame,
    mode: str = AS_CODED,
    parents: DataFrame | None = None,
    keep: Sequence[str] = (),
    known: DataFrame | None = None,
) -> DataFrame:
    """In-stock SKUs that the catalog lacks, typed as unknown product or missing size.

    As coded, rows without a SKU (unknown one-size items) are dropped;
    documented, they are reported under their wholesaler SKU. The types are
    decided over every reconciled row, but only the report's rows are joined.
    ``known`` may give those rows where ``reconciled`` has a part of them only. A
    column ``parent_known`` of ``reconciled`` already tells which parents are known.
    """
    check_mode(mode)
    filled = source_sku_fallback(reconciled)
    if mode == AS_CODED:
        identified = F.col("sku").isNotNull()
    else:
        identified = F.col("sku").isNotNull() | F.col("wholesaler_sku").isNotNull()
    rows = filled.where(
        identified & (F.col("source_data") == F.lit(MISSING)) & (F.col("qty") > 0)
    )
    if mode == AS_CODED and known is None and "parent_known" in reconciled.columns:
        typed = rows.withColumn("missing_type", F.when(F.col("parent_known"), "SIZE").otherwise("SKU"))
    else:
        typed = with_missing_type(rows, mode, parents, keep, reconciled=filled if known is None else known)
    return typed.select(*keep, *MISSING_COLUMNS)


def handle_fill(reconciled: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each row's handle, or the nearest earlier, else later, handle of its parent.

    Rows of a parent are ordered by quantity (NULLs last), then SKU (NULL
    last). The fill is a prefix scan that never gathers a parent into one
    task: the rows are range-sorted by (parent, quantity, SKU), so a parent
    with a huge number of rows spans many sorted slices; each slice fills
    from its own rows, and a summary with one row per parent and slice
    carries the last (and first) known handle across slices.
    """
    from pyspark.sql import Window

    from restock.operators.order import sorted_slices

    keep = list(keep)
    group = [*keep, "parent_sku"]
    order = [
        *[F.col(k).asc() for k in group],
        F.col("qty").asc_nulls_last(),
        F.col("sku").asc_nulls_last(),
    ]
    rows = sorted_slices(reconciled, order)
    running = (Window.unboundedPreceding, Window.currentRow)
    in_slice = Window.partitionBy(*group, "_part")
    rows = rows.withColumn(
        "_before", F.last("handle", ignorenulls=True).over(in_slice.orderBy("_row_id").rowsBetween(*running))
    ).withColumn(
        "_after",
        F.last("handle", ignorenulls=True).over(in_slice.orderBy(F.col("_row_id").desc()).rowsBetween(*running)),
    )
    known = F.col("handle").isNotNull()
    slices = rows.groupBy(*group, "_part").agg(
        F.max_by(F.when(known, F.col("handle")), F.when(known, F.col("_row_id"))).alias("_last"),
        F.min_by(F.when(known, F.col("handle")), F.when(known, F.col("_row_id"))).alias("_first"),
    )
    across = Window.partitionBy(*group)
    slices = slices.select(
        *group,
        "_part",
        F.last("_last", ignorenulls=True)
        .over(across.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried_before"),
        F.last("_first", ignorenulls=True)
        .over(across.orderBy(F.col("_part").desc()).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried_after"),
    )
    filled = rows.join(slices, [*group, "_part"], "left").withColumn(
        "handle_filled",
        F.when(F.col("parent_sku").isNull(), F.lit(None).cast("string")).otherwise(
            F.coalesce("handle", "_before", "_carried_before", "_after", "_carried_after")
        ),
    )
    return filled.drop("_before", "_after", "_carried_before", "_carried_after", "_part", "_row_id")

"""The reconciliation as one lazy plan, with every stage reachable by name.

``Reconciliation`` takes a stock sheet (already read, blank lines dropped)
and a catalog (blanks as ''), and exposes each stage as a DataFrame. Nothing
runs until an action; stages that several outputs share are built once per
object, so a job that writes both reports can persist ``reconciled``.

``keep`` names key columns that the stock carries besides a single sheet,
such as ``snapshot_id``: every grouping, window and join then runs per key,
so many sheets reconcile in one plan against one catalog. A catalog that has
such a column itself is one catalog per key, with rows that hold for all of them
where it is NULL (``catalogs`` lists the keys); ``reconciled`` and the reports then
match each sheet with its own, while the row-for-row matches need a shared one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators.dedup import CATALOG_KEY, catalog_dedup, first_variant
from restock.operators.keys import catalog_sku_keys, stock_sku_keys
from restock.operators.match import (
    ONE_SIZE,
    RECONCILED_COLUMNS,
    SIZED,
    branch_split,
    conform,
    match_parent,
    match_status,
    match_variant,
)
from restock.operators.products import reported_rows, reports_by_product
from restock.operators.reconcile import (
    RANK_COLUMNS,
    missing_report,
    reconcile,
    reconcile_matches,
    shop_export,
    sized_candidates,
)
from restock.operators.reshape import AS_CODED, check_mode, one_size_rows, unpivot_sizes
from restock.operators.styles import sized_by_style
from restock.sources.layout import StockLayout
from restock.sources.readers import LAYOUT_OPTIONS, read_catalog, read_stock


class Reconciliation:
    """Every stage of one reconciliation of stock against a catalog."""

    def __init__(
        self,
        sheet: DataFrame,
        layout: StockLayout,
        catalog: DataFrame,
        mode: str = AS_CODED,
        keep: Sequence[str] = (),
        catalog_key: Sequence[str] = CATALOG_KEY,
        catalogs: Column | None = None,
    ):
        self.sheet = sheet
        self.layout = layout
        self.catalog = catalog
        self.mode = check_mode(mode)
        self.keep = tuple(keep)
        self.catalog_key = tuple(catalog_key)
        self.catalogs = catalogs
        self.catalog_keep = tuple(k for k in self.keep if k in catalog.columns)

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        stock: str,
        catalog: str,
        fmt: str = "parquet",
        mode: str = AS_CODED,
        **options,
    ) -> Reconciliation:
        """Read a stock sheet and a catalog stored as ``fmt`` and reconcile them; ``options`` hold for both."""
        sheet, layout = read_stock(spark, stock, fmt, **options)
        shared = {k: v for k, v in options.items() if k not in LAYOUT_OPTIONS}
        return cls(sheet, layout, read_catalog(spark, catalog, fmt, **shared), mode)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, mode: str = AS_CODED) -> Reconciliation:
        """Reconcile ``stock_sheet`` against ``shop_catalog`` in a folder of Parquet tables."""
        return cls.from_paths(
            spark, f"{folder}/stock_sheet.parquet", f"{folder}/shop_catalog.parquet", mode=mode
        )

    def with_mode(self, mode: str) -> Reconciliation:
        return Reconciliation(self.sheet, self.layout, self.catalog, mode, self.keep, self.catalog_key, self.catalogs)

    # Stock side.
    @cached_property
    def sized_long(self) -> DataFrame:
        return unpivot_sizes(self.sheet, self.layout, self.keep)

    @cached_property
    def one_size_long(self) -> DataFrame:
        return one_size_rows(self.sheet, self.layout, self.mode, self.keep)

    @cached_property
    def long(self) -> DataFrame:
        return self.sized_long.unionByName(self.one_size_long)

    @cached_property
    def long_keys(self) -> DataFrame:
        return stock_sku_keys(self.long)

    @cached_property
    def split(self) -> DataFrame:
        return branch_split(self.long_keys)

    # Catalog side.
    @cached_property
    def catalog_keys(self) -> DataFrame:
        return catalog_sku_keys(self.catalog)

    @cached_property
    def variants(self) -> DataFrame:
        return catalog_dedup(self.catalog_keys, self.catalog_key, self.catalog_keep, self.catalogs)

    @cached_property
    def parents(self) -> DataFrame:
        return first_variant(self.variants, self.catalog_keep, self.catalogs)

    # Matching, row for row.
    @cached_property
    def parent_matches(self) -> DataFrame:
        ones = branch_split(stock_sku_keys(self.one_size_long))
        return match_parent(ones, self.parents, self.keep)

    @cached_property
    def variant_matches(self) -> DataFrame:
        sized = branch_split(stock_sku_keys(self.sized_long))
        return match_variant(sized, self.variants, self.keep)

    @cached_property
    def matches(self) -> DataFrame:
        return match_status(self.parent_matches, self.variant_matches)

    @cached_property
    def conformed(self) -> DataFrame:
        return conform(self.matches, self.keep)

    def reconciled_from_matches(self) -> DataFrame:
        """The reconciled rows from the full match table (the same rows as ``reconciled``)."""
        return reconcile_matches(self.conformed, self.mode, self.keep)

    # Outputs.
    def _ranked(self, stocked: bool) -> DataFrame:
        if self.layout.sizes:
            sized = sized_by_style(self.sheet, self.layout, self.variants, self.parents, self.keep, self.catalogs, stocked)
        else:
            sized = sized_candidates(stock_sku_keys(self.sized_long), self.variants, self.keep)
        return reconcile(sized, stock_sku_keys(self.one_size_long), self.parents, self.mode, self.keep, ranked=True)

    @cached_property
    def reconciled(self) -> DataFrame:
        return self._ranked(stocked=False).drop(*RANK_COLUMNS)

    @cached_property
    def ranked(self) -> DataFrame:
        """The reconciled rows that a report may show, with what decided for them, to merge with those of other lines."""
        return self.reportable.select(*self.keep, *RECONCILED_COLUMNS, *RANK_COLUMNS)

    @cached_property
    def reportable(self) -> DataFrame:
        """``ranked``, and where it comes at no cost ``parent_known``, which spares the missing report a join."""
        if self.mode == AS_CODED and reports_by_product(self.layout):
            return reported_rows(self.sheet, self.layout, self.variants, self.keep, self.catalogs)
        return self._ranked(stocked=True)

    @cached_property
    def reported(self) -> DataFrame:
        """The reconciled rows that a report may show: without SKUs neither in the catalog nor in stock."""
        return self.reportable.drop(*RANK_COLUMNS).select(*self.keep, *RECONCILED_COLUMNS)

    @cached_property
    def export(self) -> DataFrame:
        return shop_export(self.reported, self.keep)

    @cached_property
    def missing(self) -> DataFrame:
        return missing_report(self.reportable, self.mode, self.parents, self.keep)

"""Named jobs over a folder of Parquet tables: ``stock_sheet``, ``shop_catalog``
and ``stock_snapshots``.

Each function takes a SparkSession and the folder, and returns a DataFrame.
Most are stages or audits of the reconciliation, selected as reports; the
jobs that must write (the reports, quarantines, audits and the streaming
refresh) write under a fresh folder of the session's checkpoint directory
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.functions import text
from restock.operators import diagnostics, followup, outliers, tangles, typos
from restock.operators.dedup import catalog_dedup as first_per_key
from restock.operators.keys import catalog_sku_keys as add_keys
from restock.operators.order import with_position
from restock.operators.reconcile import (
    export_order as export_sort,
    handle_fill as fill_handles,
    missing_order as missing_sort,
    source_sku_fallback as fallback,
    with_missing_type,
)
from restock.operators.reshape import (
    DOCUMENTED,
    blank_to_zero as zero_blanks,
    long_columns,
    one_size_rows as one_size,
    sized_lines as sized,
    unpivot_sizes as unpivot,
)
from restock.plans import job
from restock.plans.pipeline import Reconciliation
from restock.plans.shop_stock import ShopStock
from restock.plans.snapshots import (
    snapshots_behind,
    arrival_audit,
    catalog_edit_effects as edit_effects,
    catalog_versions,
    export_changes,
    latest_snapshot_lines as newest_lines,
    missing_changes,
    quantity_drift,
    snapshot_reconciliation,
    stock_periods,
    typed_quantities,
)
from restock.plans.workspace import fresh_path, kept
from restock.sources.layout import catalog_layout_frame, stock_layout, stock_layout_frame
from restock.sources.readers import load, read_catalog, read_stock, with_row_ord
from restock.sources.sinks import (
    SHOP_IMPORT_HEADERS,
    quantity_text,
    read_csv_run,
    read_run,
    write_csv_run,
    write_run,
)


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def _recon(spark: SparkSession, folder: str, mode: str = "as_coded") -> Reconciliation:
    return Reconciliation.from_folder(spark, folder.rstrip("/"), mode)


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, _path(folder, "stock_snapshots"))


# Reading and checking the inputs.

def stock_sheet_read(spark: SparkSession, folder: str) -> DataFrame:
    """The stock sheet as text, roles from the header, wholly blank lines dropped."""
    sheet, _ = read_stock(spark, _path(folder, "stock_sheet"))
    return sheet


def catalog_read(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog's variant columns with blanks as '' and row order kept."""
    return read_catalog(spark, _path(folder, "shop_catalog"))


def stock_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every stock column; fails on a header that cannot be reconciled."""
    return stock_layout_frame(spark, load(spark, _path(folder, "stock_sheet")))


def catalog_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which catalog columns are present; fails when a required one is absent."""
    return catalog_layout_frame(spark, load(spark, _path(folder, "shop_catalog")))


# Reshaping the stock sheet.

def blank_to_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Blank quantity cells and totals as the text '0'."""
    sheet, layout = read_stock(spark, _path(folder, "stock_sheet"))
    return zero_blanks(sheet, layout)


def sized_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stock lines whose one-size cell is blank."""
    sheet, layout = read_stock(spark, _path(folder, "stock_sheet"))
    return sized(sheet, layout).select(layout.row_ord, layout.style, layout.one_size)


def one_size_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One one-size row per stock line, sized lines included with quantity '0'."""
    sheet, layout = read_stock(spark, _path(folder, "stock_sheet"))
    return one_size(sheet, layout).select("row_ord", "sku", "option1_value", "qty_raw")


def one_size_rows_documented(spark: SparkSession, folder: str) -> DataFrame:
    """One-size rows only for lines with a one-size quantity."""
    sheet, layout = read_stock(spark, _path(folder, "stock_sheet"))
    return one_size(sheet, layout, DOCUMENTED).select("row_ord", "sku", "option1_value", "qty_raw")


def unpivot_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per sized line and size column."""
    sheet, layout = read_stock(spark, _path(folder, "stock_sheet"))
    return unpivot(sheet, layout).select("row_ord", "option1_value", "qty_raw", "sku")


def stock_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every sized cell plus one one-size row per line."""
    return long_columns(_recon(spark, folder).long)


def variant_sku(spark: SparkSession, folder: str) -> DataFrame:
    """The variant SKU of every sized cell, before normalisation."""
    sheet, layout = read_stock(spark, _path(folder, "stock_sheet"))
    return unpivot(sheet, layout).select("row_ord", "option1_value", "sku")


def strip_note(spark: SparkSession, folder: str) -> DataFrame:
    """Every stock style with its bracketed note removed."""
    raw = with_row_ord(load(spark, _path(folder, "stock_sheet")))
    layout = stock_layout(raw.columns)
    return raw.select(
        F.col(layout.row_ord).cast("bigint").alias("row_ord"),
        F.col(layout.style).alias("style_no"),
        text.strip_note(layout.style).alias("note_free"),
    )


# SKU keys.

def strip_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog SKU with outer white space removed."""
    raw = with_row_ord(load(spark, _path(folder, "shop_catalog")))
    return raw.select("row_ord", "sku", text.strip_whitespace("sku").alias("trimmed"))


def normalise_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog SKU (blank as '') upper-cased and stripped."""
    catalog = catalog_read(spark, folder)
    return catalog.select("row_ord", "sku", text.normalise_sku("sku").alias("sku_norm"))


def parent_sku(spark: SparkSession, folder: str) -> DataFrame:
    """The parent SKU of every normalised catalog SKU."""
    catalog = catalog_read(spark, folder).select("row_ord", text.normalise_sku("sku").alias("sku_norm"))
    return catalog.select("row_ord", "sku_norm", text.parent_sku("sku_norm").alias("parent_sku"))


def stock_sku_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised SKU and parent of every long stock row."""
    return _recon(spark, folder).long_keys.select(
        "row_ord", "option1_value", "qty_raw", "sku", "parent_sku"
    )


def catalog_sku_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows with blanks as '', normalised SKU and parent."""
    return _recon(spark, folder).catalog_keys


def parse_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Every long stock row's quantity as a number, NULL when not a plain number."""
    long = _recon(spark, folder).long
    return long.select("row_ord", "option1_value", "qty_raw", text.parse_quantity("qty_raw").alias("qty"))


# Catalog preparation.

def catalog_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """First catalog row per handle, title and option1 value."""
    return _recon(spark, folder).variants


def first_variant(spark: SparkSession, folder: str) -> DataFrame:
    """First remaining variant of each parent SKU."""
    return _recon(spark, folder).parents


# Matching.

def branch_split(spark: SparkSession, folder: str) -> DataFrame:
    """Long rows tagged one_size or sized, SKUs placed for their match."""
    return _recon(spark, folder).split.select(
        "row_ord", "option1_value", "branch", "wholesaler_sku", "sku", "parent_sku"
    )


def match_parent(spark: SparkSession, folder: str) -> DataFrame:
    """One-size rows matched to their parent's first variant."""
    return _recon(spark, folder).parent_matches


def match_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Sized rows matched to every variant with their SKU."""
    return _recon(spark, folder).variant_matches.drop("size_pos")


def match_status(spark: SparkSession, folder: str) -> DataFrame:
    """All matches of both branches, tagged both or missing."""
    return _recon(spark, folder).matches.select(
        "branch", "stock_row_ord", "size_label", "catalog_row_ord", "handle", "sku",
        "option1_name", "option1_value", "option2_name", "option2_value", "option3_name",
        "option3_value", "qty_raw", "parent_sku", "wholesaler_sku", "source_data",
    )


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Matches in the export layout with the parsed quantity and tie-break columns."""
    return _recon(spark, folder).conformed.drop("size_pos")


# Reconciliation and its reports.

def reconciled(spark: SparkSession, folder: str) -> DataFrame:
    """One reconciled row per SKU."""
    return _recon(spark, folder).reconciled


def source_sku_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Reconciled rows' wholesaler SKU, falling back to their own SKU."""
    return fallback(_recon(spark, folder).reconciled).select("sku", "wholesaler_sku", "source_data")


def handle_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Each reconciled row's handle, filled from its parent's other rows."""
    return fill_handles(_recon(spark, folder).reconciled).select(
        "sku", "parent_sku", "handle", "handle_filled"
    )


def missing_type(spark: SparkSession, folder: str) -> DataFrame:
    """Each reconciled row's parent typed known (SIZE) or unknown (SKU)."""
    return with_missing_type(_recon(spark, folder).reconciled).select(
        "sku", "parent_sku", "source_data", "missing_type"
    )


def _run_job(spark: SparkSession, folder: str, mode: str = "as_coded", audit: bool = False) -> job.RunResult:
    return job.run(_recon(spark, folder, mode), fresh_path(spark, "reconcile"), audit=audit)


def shop_export(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job; returns the export it wrote (the missing report is written too)."""
    return _run_job(spark, folder).export(spark)


def missing_sku_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job; returns the missing report it wrote."""
    return _run_job(spark, folder).missing(spark)


def shop_export_documented(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job as documented; returns its export."""
    return _run_job(spark, folder, DOCUMENTED).export(spark)


def missing_sku_report_documented(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job as documented; returns its missing report."""
    return _run_job(spark, folder, DOCUMENTED).missing(spark)


def reconcile_run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every stage of one run, as appended to the audit table."""
    result = _run_job(spark, folder, audit=True)
    return result.audit(spark).select(F.lit(result.run_id).alias("run_id"), "stage", "rows")


def export_order(spark: SparkSession, folder: str) -> DataFrame:
    """The export with each row's position in its written order."""
    export = _recon(spark, folder).export
    ranked = with_position(export, export_sort())
    return ranked.select("position", *export.columns)


def missing_order(spark: SparkSession, folder: str) -> DataFrame:
    """The missing report with each row's position in its written order."""
    missing = _recon(spark, folder).missing
    ranked = with_position(missing, missing_sort())
    return ranked.select("position", *missing.columns)


def missing_sheet_write(spark: SparkSession, folder: str, qty_header: str = "qty") -> DataFrame:
    """Write the missing report as a headed CSV file set; return it read back as text."""
    missing = _recon(spark, folder).missing
    text = missing.select(
        "parent_sku", "wholesaler_sku", quantity_text("qty").alias("qty"), "sku", "missing_type"
    )
    table = fresh_path(spark, "missing-csv")
    write_csv_run(text, table, 0, missing_sort(), {"qty": qty_header, "sku": "SKU"})
    back = read_csv_run(spark, table, 0)
    return back.select("parent_sku", "wholesaler_sku", F.col(qty_header).alias("qty"), "SKU", "missing_type")


def shop_export_sheet_write(spark: SparkSession, folder: str, qty_header: str = "qty") -> DataFrame:
    """Write the export as the shop's headed import CSV; return it read back as text."""
    export = _recon(spark, folder).export
    table = fresh_path(spark, "export-csv")
    write_csv_run(export, table, 0, export_sort(), {**SHOP_IMPORT_HEADERS, "qty": qty_header})
    return read_csv_run(spark, table, 0)


# Audits of the inputs and the matching.

def stock_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Stock lines whose typed total is unparsable or differs from the sum of their cells."""
    sheet, layout = read_stock(spark, _path(folder, "stock_sheet"))
    return diagnostics.stock_total_mismatches(sheet, layout)


def largest_quantity_per_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Per variant SKU, the largest quantity of the sized lines mapping to it."""
    return diagnostics.largest_quantity_per_sku(_recon(spark, folder).split)


def stock_sku_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Variant SKUs that several stock lines map to."""
    return diagnostics.stock_sku_collisions(_recon(spark, folder).split)


def catalog_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog keys held by more than one row."""
    return diagnostics.catalog_duplicate_keys(_recon(spark, folder).catalog_keys)


def catalog_sku_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs shared by several deduplicated variants."""
    return diagnostics.catalog_sku_fanout(_recon(spark, folder).variants)


def unparsable_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine of stock cells that are not plain numbers, written to its own table."""
    rows = diagnostics.unparsable_quantities(_recon(spark, folder).long)
    table = fresh_path(spark, "quarantine")
    write_run(rows, table, 0)
    return read_run(spark, table, 0)


def blank_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stock lines without a style, written to their own table."""
    raw = with_row_ord(load(spark, _path(folder, "stock_sheet")))
    rows = diagnostics.blank_stock_rows(raw, stock_layout(raw.columns))
    table = fresh_path(spark, "rejected")
    write_run(rows, table, 0)
    return read_run(spark, table, 0)


def lost_one_size_items(spark: SparkSession, folder: str) -> DataFrame:
    """One-size items without a catalog parent."""
    recon = _recon(spark, folder)
    return diagnostics.lost_one_size_items(recon.sheet, recon.layout, recon.parents)


def phantom_zeroed_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows that exist or differ only because of sized lines' one-size rows."""
    recon = _recon(spark, folder)
    return diagnostics.phantom_zeroed_variants(recon.export, recon.with_mode(DOCUMENTED).export)


def catalog_only_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated variants that no stock row reaches."""
    recon = _recon(spark, folder)
    return diagnostics.catalog_only_variants(recon.variants, recon.export)


def missing_variant_drafts(spark: SparkSession, folder: str) -> DataFrame:
    """Draft import rows for in-stock sizes that the shop lacks of products it sells."""
    recon = _recon(spark, folder)
    return followup.missing_variant_drafts(recon.missing, recon.parents, recon.catalog)


def missing_sku_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Missing SKUs with the catalog SKUs that are one typing slip away."""
    recon = _recon(spark, folder)
    result = _run_job(spark, folder)
    return typos.missing_sku_typos(result.missing(spark), recon.catalog_keys, result.export(spark))


def missing_sku_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Missing SKUs that the catalog holds in another spelling or a dropped row."""
    recon = _recon(spark, folder)
    return followup.missing_sku_repairs(recon.missing, recon.catalog)


# Snapshots.

def latest_snapshot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The newest snapshot's sheet, late rows included, copies once."""
    return newest_lines(_snapshots(spark, folder))


def multi_snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export of every snapshot, in one run."""
    recon = snapshot_reconciliation(_snapshots(spark, folder), catalog_read(spark, folder))
    return recon.export


def shop_stock_after_imports(spark: SparkSession, folder: str) -> DataFrame:
    """The shop's stock after importing every snapshot's export, and how far behind each SKU is."""
    exports = fresh_path(spark, "exports")
    multi_snapshot_export(spark, folder).write.partitionBy("snapshot_id").parquet(exports)
    stock = ShopStock(spark, fresh_path(spark, "shop_stock"))
    written = spark.read.parquet(exports).withColumn("snapshot_id", F.col("snapshot_id").cast("bigint"))
    for version, (snapshot,) in enumerate(written.select("snapshot_id").distinct().orderBy("snapshot_id").collect()):  # one row per snapshot
        stock.load(written.where(F.col("snapshot_id") == snapshot), version)
    return snapshots_behind(stock.current(), _snapshots(spark, folder))


def sku_stock_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods of consecutive snapshots over which each SKU's export row stayed the same."""
    return stock_periods(multi_snapshot_export(spark, folder), _snapshots(spark, folder))


def unusual_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quantities far outside what their style had in earlier snapshots."""
    quantities = kept(typed_quantities(_snapshots(spark, folder)), "quantities")  # read three times below
    sketches = kept(outliers.style_sketches(quantities, "snapshot_id"), "sketches")
    limits = kept(outliers.style_limits(sketches, "snapshot_id"), "limits")
    return outliers.unusual(quantities, limits, "snapshot_id", ["row_ord", "size_label"])


def _backfill(spark: SparkSession, folder: str) -> tuple[Reconciliation, DataFrame]:
    snapshots = _snapshots(spark, folder)
    return snapshot_reconciliation(snapshots, catalog_read(spark, folder)), snapshots


def export_changes_between_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows added, removed or changed from each snapshot to the next."""
    recon, snapshots = _backfill(spark, folder)
    return export_changes(recon.export, snapshots)


def export_quantity_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per SKU, the largest swing of exported quantity from one snapshot to the next."""
    recon, snapshots = _backfill(spark, folder)
    return quantity_drift(export_changes(recon.export, snapshots))


def missing_changes_between_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Missing SKUs added, resolved or changed from each snapshot to the next."""
    recon, snapshots = _backfill(spark, folder)
    return missing_changes(recon.missing, snapshots)


def snapshot_arrival_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Size, copies and late rows of each snapshot in the stream."""
    return arrival_audit(_snapshots(spark, folder))


def catalog_edit_effects(spark: SparkSession, folder: str) -> DataFrame:
    """What catalog edits since the previous snapshot add to, remove from or change in the export."""
    return edit_effects(_snapshots(spark, folder), catalog_read(spark, folder), load(spark, _path(folder, "catalog_edits")))


def catalog_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every catalog row with the time from and until which it held."""
    return catalog_versions(catalog_read(spark, folder), load(spark, _path(folder, "catalog_edits"))).drop("edited")


def catalog_tangles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of catalog rows whose products collide over handles, SKUs or parents."""
    return tangles.catalog_tangles(add_keys(catalog_read(spark, folder)))

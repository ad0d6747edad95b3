"""Sized cells matched style by style: the same rows as the full match, without a row per line and size between tasks."""

from pyspark.sql import functions as F

from restock import Reconciliation
from restock.operators.styles import endings_overlap
from restock.plans.snapshots import snapshot_reconciliation
from restock.sources.layout import stock_layout
from restock.sources.readers import catalog_table


def _catalog(spark, skus):
    rows = [(i, f"h{i}", f"T{i}", "Size", "S", "", "", "", "", sku) for i, sku in enumerate(skus)]
    names = "row_ord bigint, handle string, title string, option1_name string, option1_value string, option2_name string, option2_value string, option3_name string, option3_value string, sku string"
    return catalog_table(spark.createDataFrame(rows, names))


def test_sizes_that_end_alike_equal_the_full_match(spark):
    names = ["row_ord", "style_no", "size_f", "38-40", "40", "s ", "total"]
    layout = stock_layout(names)
    assert endings_overlap(layout)
    cells = [("A", None, "3", "1", "n/a", ""), ("A-38", None, None, "5", "2", ""), (" b(x)", None, "0", "4", None, ""), ("A-38 (NEW)", "7", None, None, None, ""), (None, None, "2", None, None, ""), ("(", None, None, "6", None, "")]
    sheet = spark.createDataFrame([(i, *c) for i, c in enumerate(cells)], ", ".join(f"`{n}` {'bigint' if n == 'row_ord' else 'string'}" for n in names))
    catalog = _catalog(spark, ["A-38-40", "a-s", "B-40", "B-40", "", "A-38-XL"])
    for mode in ("as_coded", "documented"):
        r = Reconciliation(sheet, layout, catalog, mode)
        full = r.reconciled_from_matches()
        assert r.reconciled.exceptAll(full).count() == full.exceptAll(r.reconciled).count() == 0
        shown = F.expr("source_data = 'both' OR qty > 0")
        assert r.reported.where(shown & F.expr("sku IS NOT NULL")).exceptAll(full).count() == 0
        assert r.reported.where("source_data = 'both'").count() == full.where("source_data = 'both'").count()


def test_snapshots_reconcile_without_a_row_per_size(spark, small):
    catalog = catalog_table(spark.read.parquet(f"{small}/shop_catalog.parquet"))
    export = snapshot_reconciliation(spark.read.parquet(f"{small}/stock_snapshots.parquet"), catalog).export
    assert "Expand" not in export._jdf.queryExecution().optimizedPlan().toString()

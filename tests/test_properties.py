"""Laws of the reconciliation on the small tables: counts, keys, and invariance."""

from pyspark.sql import functions as F

from restock import Reconciliation
from restock.sources.readers import catalog_table, stock_sheet
from restock.sources.layout import stock_layout


def test_long_rows_law(spark, small):
    r = Reconciliation.from_folder(spark, small)
    sized = r.sheet.where(F.col("size_f").isNull() | (F.col("size_f") == "")).count()
    assert r.long.count() == len(r.layout.sizes) * sized + r.sheet.count()


def test_export_skus_unique_and_disjoint_from_missing(spark, small):
    r = Reconciliation.from_folder(spark, small)
    export = r.export
    assert export.count() == export.select("sku").distinct().count()
    assert export.where(F.col("sku").isNull()).count() == 0
    assert export.select("sku").intersect(r.missing.select("sku")).count() == 0


def _frames(spark, folder):
    stock = spark.read.parquet(f"{folder}/stock_sheet.parquet")
    catalog = spark.read.parquet(f"{folder}/shop_catalog.parquet")
    return stock, catalog


def _outputs(stock, catalog):
    layout = stock_layout(stock.columns)
    r = Reconciliation(stock_sheet(stock, layout), layout, catalog_table(catalog))
    return r.export, r.missing


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_partitioning_and_physical_order_change_nothing(spark, small):
    stock, catalog = _frames(spark, small)
    export, missing = _outputs(stock, catalog)
    shuffled_stock = stock.repartition(7, "style_no").sortWithinPartitions(F.rand(3))
    shuffled_catalog = catalog.repartition(5).sortWithinPartitions(F.rand(5))
    export2, missing2 = _outputs(shuffled_stock, shuffled_catalog)
    assert _same(export, export2)
    assert _same(missing, missing2)


def test_exact_catalog_repeats_change_nothing(spark, small):
    stock, catalog = _frames(spark, small)
    export, missing = _outputs(stock, catalog)
    export2, missing2 = _outputs(stock, catalog.unionByName(catalog.limit(200)))
    assert _same(export, export2)
    assert _same(missing, missing2)


def test_stock_line_repeated_under_another_row_ord_changes_nothing(spark, small):
    stock, catalog = _frames(spark, small)
    export, missing = _outputs(stock, catalog)
    top = stock.agg(F.max("row_ord")).first()[0]
    repeated = stock.withColumn("row_ord", F.col("row_ord") + F.lit(top))
    export2, missing2 = _outputs(stock.unionByName(repeated), catalog)
    assert _same(export, export2)
    assert _same(missing, missing2)


def test_no_python_in_plans(spark, small):
    r = Reconciliation.from_folder(spark, small)
    for df in (r.export, r.missing, r.reconciled):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_windows_of_reconciliation_are_keyed(spark, small):
    r = Reconciliation.from_folder(spark, small)
    plan = r.missing._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(" in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(" in line
            # Every window names a partition key before its ordering.
            assert "windowspecdefinition(specifiedwindowframe" not in line


def test_joined_count_without_the_fanout_join(spark, data_dir):
    from restock.plans.job import match_row_count

    for folder in ("sf0.001", "odd"):
        r = Reconciliation.from_folder(spark, str(data_dir / folder))
        assert match_row_count(r).first()["rows"] == r.matches.count()

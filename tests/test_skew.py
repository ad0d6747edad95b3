"""Hot keys: one style on a third of all lines, and many unknown one-size items.

The rows are generated for the test. The reduced reconciliation must equal
the full fan-out match row for row, whatever the skew.
"""

from pyspark.sql import functions as F

from golden import catalog_frame, reconciliation


def _lines(n):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # The house style, with and without notes and in any case.
            style = ["TS001", "ts001(B)", "TS001 (NEW)"][i % 9 // 3]
            rows.append((style, None, str(i % 7), str(i % 5) if i % 11 else "n/a", None, "x"))
        elif i % 3 == 1:
            # One-size items the catalog does not know: all share a NULL SKU.
            rows.append((f"HT{i:05d}", str(i % 13), None, None, None, "x"))
        else:
            rows.append((f"CA{i % 40:03d}", None, str(i % 4), None, "-1" if i % 17 == 0 else None, "x"))
    return rows


def test_hot_keys_reduce_to_the_full_match(spark):
    from golden import stock_frame

    stock = stock_frame(spark, _lines(3000)).repartition(6)
    catalog_rows = [("tee", "Tee", "Size", "S", "TS001-S"), ("tee", "Tee", "Size", "M", "TS001-M"),
                    ("tee-outlet", "Tee", "Size", "S", "TS001-S")]
    catalog_rows += [(f"ca{k:03d}", "Cami", "Size", "S", f"CA{k:03d}-S") for k in range(0, 40, 2)]
    catalog = catalog_frame(spark, catalog_rows)
    for mode in ("as_coded", "documented"):
        r = reconciliation(spark, mode, stock=stock, catalog=catalog)
        reduced, full = r.reconciled, r.reconciled_from_matches()
        assert reduced.exceptAll(full).count() == 0
        assert full.exceptAll(reduced).count() == 0
    r = reconciliation(spark, stock=stock, catalog=catalog)
    qty = {row.sku: row.qty for row in r.export.where(F.col("parent_sku") == "TS001").collect()}
    assert qty["TS001-S"] == 6.0  # the largest S quantity, never a sum
    assert qty["TS001-M"] is None  # an unparsable 'n/a' on one house-style line wins
    assert r.reconciled.where(F.col("sku").isNull()).count() == 1


def test_reduction_runs_before_the_shuffle(spark, small):
    from restock import Reconciliation

    plan = Reconciliation.from_folder(spark, small).reconciled._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def _fill_by_window(df):
    """The plain ordered fill within each parent, as a brute-force check."""
    from pyspark.sql import Window

    ahead = Window.partitionBy("parent_sku").orderBy(F.col("qty").asc_nulls_last(), F.col("sku").asc_nulls_last())
    behind = Window.partitionBy("parent_sku").orderBy(F.col("qty").desc_nulls_first(), F.col("sku").desc_nulls_first())
    run = (Window.unboundedPreceding, Window.currentRow)
    return df.select(
        "sku",
        F.when(F.col("parent_sku").isNull(), None).otherwise(
            F.coalesce(
                "handle",
                F.last("handle", True).over(ahead.rowsBetween(*run)),
                F.last("handle", True).over(behind.rowsBetween(*run)),
            )
        ).alias("handle_filled"),
    )


def test_handle_fill_of_a_hot_parent_spans_slices(spark):
    from restock.operators.reconcile import handle_fill

    # Made-up reconciled rows: parent P holds most rows, with few handles.
    rows = []
    for i in range(4000):
        parent = "P" if i % 4 else f"Q{i % 50}"
        handle = f"h{i}" if i % 97 == 0 else None
        qty = None if i % 31 == 0 else float(i % 113)
        rows.append((f"S{i:05d}", parent, handle, qty))
    rows.append((None, None, None, 3.0))
    df = spark.createDataFrame(rows, "sku string, parent_sku string, handle string, qty double").repartition(9)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        got = {(r.sku, r.handle_filled) for r in handle_fill(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    want = {(r.sku, r.handle_filled) for r in _fill_by_window(df).collect()}
    assert got == want
    assert sum(1 for _, h in got if h is not None) > 3000

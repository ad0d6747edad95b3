"""Reports worked out product by product: the rows of the full match, and no stock row sent on after it has met its catalog."""

from datetime import datetime
from math import inf, isnan, nan

import pyarrow as pa
from pyspark.sql import functions as F

from restock import Reconciliation
from restock.operators.products import combining, reports_by_product
from restock.operators.reconcile import missing_report
from restock.plans.snapshots import SNAPSHOT, edited_parents, stock_periods
from restock.sources.layout import stock_layout
from restock.sources.readers import catalog_table

NAMES = ["row_ord", "style_no", "size_f", "qty_s", "qty_7_5", "total"]
KEYED = ", ".join(["snapshot_id bigint", *(f"{n} {'bigint' if n == 'row_ord' else 'string'}" for n in NAMES)])
CATALOG = ["a-7.5", "A-S", "A-S", "B", "B-S", "c-S", "D -S", "", "E-1-S", "E-2-7.5", "-S"]
LINES = [
    ("A", None, "3", "n/a", ""), ("a (NEW)", "5", None, None, ""), ("A", "n/a", None, None, ""), ("B", "4", None, None, ""), ("b", None, "6", None, ""),
    ("D (x)", None, "1", "2", ""), (" (x) C", None, "9", "0", ""), ("E-1", None, "2", None, ""), ("E-2", "7", None, None, ""), ("E-3", None, None, "8", ""),
    (" ", "1", None, None, ""), ("(x)", None, "4", None, ""), (None, None, "4", None, ""), ("F", None, "5", "-1", ""), ("G", "5", None, None, ""),
]


def _recon(spark):
    names = "row_ord bigint, handle string, title string, option1_name string, option1_value string, option2_name string, option2_value string, option3_name string, option3_value string, sku string"
    catalog = spark.createDataFrame([(i, f"h{i}", f"T{i}", "Size", "S", "", "", "", "", sku) for i, sku in enumerate(CATALOG)], names)
    rows = [(snapshot, i, *line) for snapshot in (1, 2, 4) for i, line in enumerate(LINES) if (i + snapshot) % 4]
    layout = stock_layout(NAMES)
    assert reports_by_product(layout)
    return Reconciliation(spark.createDataFrame(rows, KEYED), layout, catalog_table(catalog), keep=(SNAPSHOT,))


def test_reports_equal_the_full_match(spark):
    recon = _recon(spark)
    shown = F.expr("sku IS NOT NULL AND (source_data = 'both' OR qty IS NULL OR qty > 0)")
    full = recon.reconciled_from_matches().where(shown)
    assert full.exceptAll(recon.reported).count() == recon.reported.exceptAll(full).count() == 0


def test_stock_and_catalog_rows_are_sent_once(spark):
    plan = _recon(spark).export._jdf.queryExecution().executedPlan().toString()
    sent = [line.split("hashpartitioning(")[1].split("#")[0] for line in plan.splitlines() if "Exchange hashpartitioning(" in line]
    # The catalog is sent by its key, then each table by parent; both uses of the catalog share their exchanges.
    assert sorted(sent) == ["handle", "handle", "parent_sku", "parent_sku", "parent_sku"]


def test_lines_of_a_style_are_combined_before_they_are_sent():
    one = pa.struct([("qty", pa.float64()), ("row_ord", pa.int64())])
    schema = pa.schema([("style", pa.string()), ("one", one), ("s", pa.float64()), ("m", pa.float64())])
    rows = [("A", (2.0, 7), -3.0, None), ("A", (2.0, 9), -1.5, None), ("A", None, nan, None), ("B", None, -inf, 0.0), ("B", None, -2.0, inf), (None, (nan, 1), None, None), (None, (5.0, 2), None, None)]
    batch = pa.RecordBatch.from_pylist([dict(zip(schema.names, (s, o and dict(zip(("qty", "row_ord"), o)), *n), strict=True)) for s, o, *n in rows], schema)
    (found,) = combining(["style"], "one", ["s", "m"])(iter([batch]))
    a, b, none = sorted(found.to_pylist(), key=lambda r: r["style"] or "z")
    assert (a["one"], isnan(a["s"]), a["m"]) == ({"qty": 2.0, "row_ord": 9}, True, None)
    assert (b["one"], b["s"], b["m"]) == (None, -2.0, inf)
    assert isnan(none["one"]["qty"]) and none["s"] is None


def test_stock_periods_send_no_export_row_between_tasks(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recon = _recon(spark)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (recon.export, stock_periods(recon.export, recon.sheet))]
        # The periods only add the exchanges of the snapshots' ids.
        sent = [sum("Exchange hashpartitioning(" in line and "snapshot_id" not in line for line in plan.splitlines()) for plan in plans]
        assert sent[0] == sent[1] and "handle" in plans[1]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_missing_report_joins_nothing_where_parents_are_known(spark):
    recon = _recon(spark)
    typed, joined = missing_report(recon.reportable, keep=(SNAPSHOT,)), missing_report(recon.reported, keep=(SNAPSHOT,))
    assert typed.exceptAll(joined).count() == joined.exceptAll(typed).count() == 0 < typed.count()
    assert "Join" not in typed._jdf.queryExecution().optimizedPlan().toString().split("Union")[0]


def test_edits_reach_the_parents_that_share_a_catalog_key(spark):
    names = ["row_ord", "handle", "title", "option1_value", "sku"]
    rows = [(1, "h", "T", "S", "A-S"), (2, "h", "T", "S", "B-S"), (3, "i", "T", "S", "C-S"), (4, "j", "T", "S", "D-S")]
    catalog = spark.createDataFrame(rows, names)
    edits = spark.createDataFrame([(1, datetime(2026, 1, 1), 1, "i", "T", "S", "E-S", False)], ["edit_id", "edited_at", *names, "removed"])
    assert sorted(r[0] for r in edited_parents(catalog, edits).collect()) == ["A", "B", "C", "E"]

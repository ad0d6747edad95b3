"""Change sets, quantity drift, arrivals and typos over rows built for the test, checked by hand and by brute force."""

from datetime import datetime

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from restock.operators.typos import missing_sku_typos
from restock.plans.snapshots import arrival_audit, changes_between_snapshots, previous_snapshots, quantity_drift

CHANGES = StructType([
    StructField("snapshot_id", LongType()),
    StructField("sku", StringType()),
    StructField("change", StringType()),
    StructField("old_qty", DoubleType()),
    StructField("new_qty", DoubleType()),
])


def test_drift_picks_the_largest_swing(spark):
    rows = [
        (2, "A-S", "changed", 3.0, 8.0),
        (3, "A-S", "changed", 8.0, 3.0),  # same size as the first, later: not picked
        (4, "A-S", "changed", 3.0, 1.0),
        (2, "B-M", "changed", None, 4.0),  # unknown old quantity: not a move
        (3, "B-M", "changed", 4.0, 4.0),  # another column changed, quantity did not
        (3, "C-L", "added", None, 9.0),
        (4, "C-L", "removed", 9.0, None),
        (4, "D-XL", "changed", 10.0, 0.0),
    ]
    got = quantity_drift(spark.createDataFrame(rows, CHANGES)).collect()
    assert sorted(tuple(r) for r in got) == [
        ("A-S", 2, 3.0, 8.0, 5.0, 3),
        ("D-XL", 4, 10.0, 0.0, -10.0, 1),
    ]


def test_drift_of_a_hot_sku_equals_brute_force(spark):
    # One SKU moves in every snapshot; the others now and then.
    rows = []
    for s in range(2, 400):
        rows.append((s, "HOT", "changed", float(s % 17), float(s % 23)))
        if s % 5 == 0:
            rows.append((s, f"K{s % 7}", "changed", float(s % 3), float(s % 11)))
    want = {}
    for s, sku, _, old, new in rows:
        if old == new:
            continue
        best = want.get(sku)
        count = best[-1] + 1 if best else 1
        if best is None or abs(new - old) > abs(best[3]):
            best = (s, old, new, new - old)
        want[sku] = (*best[:4], count)
    frame = spark.createDataFrame(rows, CHANGES).repartition(8)
    got = {r["sku"]: tuple(r)[1:] for r in quantity_drift(frame).collect()}
    assert got == want


SHEETS = "snapshot_id bigint, sku string, qty double, missing_type string"


def test_changes_over_gaps_send_each_row_once(spark):
    # A leaves and comes back, B changes, C stays: snapshot ids have a gap.
    rows = [(1, "A", 1.0, "SKU"), (5, "B", None, "SKU"), (1, "B", 2.0, "SKU"), (1, "C", 3.0, None), (5, "C", 3.0, None), (6, "C", 3.0, None), (6, "A", 1.0, "SKU")]
    table = spark.createDataFrame(rows, SHEETS)
    changes = changes_between_snapshots(table, previous_snapshots(table), "sku", ["qty", "missing_type"])
    got = {(r.snapshot_id, r.sku, r.change, r.old_qty, r.new_qty) for r in changes.collect()}
    assert got == {(5, "A", "removed", 1.0, None), (5, "B", "changed", 2.0, None), (6, "B", "removed", None, None), (6, "A", "added", None, 1.0)}
    assert changes.count() == 4
    assert "FullOuter" not in changes._jdf.queryExecution().optimizedPlan().toString()


def test_audit_tells_rows_apart_without_holding_their_cells(spark):
    columns = "snapshot_id bigint, taken_at timestamp, received_at timestamp, row_ord bigint, style_no string, size_f string, total string"
    t = datetime(2026, 1, 1)
    lines = [("A", None, "1"), ("A", None, "1"), (None, "A", "1"), ("A", "1", None), ("A", "", "1")]
    frame = spark.createDataFrame([(1, t, t, 1, *line) for line in lines], columns)
    audit = arrival_audit(frame)
    assert [(r.rows, r.distinct_rows, r.late_rows) for r in audit.collect()] == [(5, 4, 0)]
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert not any("style_no" in line for line in plan.splitlines() if "Aggregate" in line)


def test_typos_broadcast_no_listed_skus(spark):
    missing = spark.createDataFrame([("AB1-S", 2.0)], "sku string, qty double")
    held = spark.createDataFrame([("AB2-S",), ("XY-S",)], "sku string")
    found = missing_sku_typos(missing, held, held)
    assert [tuple(r) for r in found.collect()] == [("AB1-S", "AB2-S", 2.0, True, True)]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()

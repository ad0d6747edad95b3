"""Uploaded sheets with their own headings, catalogs edited over time, and the written pair of sheets."""

from datetime import datetime, timedelta

from restock.plans.snapshots import catalog_at
from restock.sources.readers import catalog_table

T0 = datetime(2026, 11, 2, 6, 0)
VARIANT = "handle string, title string, option1_value string, sku string"
CATALOG = f"row_ord long, {VARIANT}"
SNAPSHOTS = (
    "snapshot_id bigint, taken_at timestamp, received_at timestamp, row_ord bigint, "
    "style_no string, size_f string, S string, M string, total string"
)


def _catalog(spark, *rows):
    return catalog_table(spark.createDataFrame(rows, CATALOG))


def _edits(spark):
    """Made-up edits: row 1 set twice at one time, then removed; row 2 removed, then set again; row 9 is new."""
    hours = [
        (1, 1, 1, None, "A-2"), (2, 1, 1, False, "A-3"), (2, 1, 1, False, "A-3"), (3, 3, 1, True, None),
        (4, 1, 2, True, None), (5, 4, 2, None, "B-2"), (6, 2, 9, None, "N-1"),
    ]
    rows = [(e, T0 + timedelta(hours=h), row, removed, "h", "t", sku, sku) for e, h, row, removed, sku in hours]
    return spark.createDataFrame(rows, f"edit_id long, edited_at timestamp, row_ord long, removed boolean, {VARIANT}")


def test_catalog_as_it_stood(spark):
    first = spark.createDataFrame([(1, "h", "t", "A", "A-1"), (1, "h", "t", "A", "A-1"), (2, "h", "t", "B", "B-1")], CATALOG)
    first = first.unionAll(spark.createDataFrame([(3, "h", "t", "C", "C-1")], CATALOG))
    rows, _ = catalog_at(first, _edits(spark), [(n, T0 + timedelta(hours=n)) for n in range(5)])
    got = sorted((-1 if r.snapshot_id is None else r.snapshot_id, r.row_ord, r.sku) for r in rows.collect())
    assert got.pop(0) == (-1, 3, "C-1")  # a row without edits is there once and holds for all
    assert got == [(0, 1, "A-1"), (0, 2, "B-1"), (1, 1, "A-3"), (2, 1, "A-3"), (2, 9, "N-1"), (3, 9, "N-1"), (4, 2, "B-2"), (4, 9, "N-1")]

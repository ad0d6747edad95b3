"""Reports on the hand-made golden case, with rows worked out by hand from the rules."""

from datetime import datetime, timedelta

import pytest
from golden import STOCK, catalog_frame, stock_frame
from pyspark.sql import functions as F

from restock.plans import queries

T = datetime(2026, 1, 1)
LATER = T + timedelta(hours=8)
# The second, made-up snapshot: CA013 has more of S and none of M; most styles are gone.
SECOND = [("CA013", None, "9", None, "2", "11"), *STOCK[2:4], STOCK[10]]

WANT = {
    "missing_variant_drafts": {("dress", "Dress", "Size", "S", "DR050-S", 2.0)},
    "missing_sku_repairs": {
        ("CA013-L", 3, "CA013-L", "cami", "M", 2.0, "dropped"),
        ("JK090 -S", 10, "JK090-S", "jacket", "S", 3.0, "spelling"),
    },
    "shop_stock_after_imports": {
        ("BG100-BLK", "bag", 8.0, 2, 0), ("CA013-M", "cami", 0.0, 2, 0), ("CA013-S", "cami", 9.0, 2, 0),
        ("DR050-XL", "dress", 0.0, 1, 1), ("SK080-M", "skirt", -1.0, 1, 1), ("SK080-S", "skirt", None, 1, 1),
        ("TP070-S", "top", 0.0, 1, 1),
    },
    "largest_quantity_per_sku": {
        ("CA013-L", "CA013", 2.0, 1, 2), ("CA013-M", "CA013", 4.0, 2, 2), ("CA013-S", "CA013", 5.0, 1, 2),
        ("DR050-L", "DR050", 0.0, 7, 1), ("DR050-M", "DR050", 0.0, 7, 1), ("DR050-S", "DR050", 2.0, 7, 1),
        ("JK090 -L", "JK090 ", 0.0, 11, 1), ("JK090 -M", "JK090 ", 0.0, 11, 1), ("JK090 -S", "JK090 ", 3.0, 11, 1),
        ("SK080-L", "SK080", 0.0, 10, 2), ("SK080-M", "SK080", -1.0, 9, 2), ("SK080-S", "SK080", None, 9, 2),
        ("ZZ900-L", "ZZ900", 0.0, 4, 1), ("ZZ900-M", "ZZ900", 0.0, 4, 1), ("ZZ900-S", "ZZ900", 1.0, 4, 1),
    },
    "stock_sku_collisions": {
        ("CA013-L", 2, 2.0, 0.0), ("CA013-M", 2, 4.0, 0.0), ("CA013-S", 2, 5.0, 3.0),
        ("SK080-L", 2, 0.0, 0.0), ("SK080-M", 2, -1.0, -3.0), ("SK080-S", 2, None, 7.0),
    },
    "catalog_duplicate_keys": {("cami", "Cami", "M", 2, 2, 2, "CA013-M")},
    "catalog_sku_fanout": set(),
    "unparsable_quantities": {(9, "S", "SK080", "n/a")},
    "blank_stock_rows": set(),
    "lost_one_size_items": {(5, "HT200", "HT200", 6.0), (6, "HT201", "HT201", 9.0)},
    "phantom_zeroed_variants": {("DR050-XL", 0.0, None, False)},
    "catalog_only_variants": {
        (5, "bag", "Red", "BG100-RED", "BG100"), (10, "jacket", "S", "JK090-S", "JK090"), (11, "coat", "S", "CT300-S", "CT300"),
    },
    "stock_total_mismatches": {(9, "SK080", "-1", -1.0, None, "cell_unparsable")},
    "latest_snapshot_lines": {(2, LATER, i, *line) for i, line in enumerate(SECOND, start=1)},
    "snapshot_arrival_audit": {
        (1, T, 11, 11, 1, T + timedelta(hours=9)), (2, LATER, 5, 4, 0, LATER + timedelta(minutes=5)),
    },
    "export_changes_between_snapshots": {
        (2, "CA013-M", "changed", 4.0, 0.0), (2, "CA013-S", "changed", 5.0, 9.0), (2, "DR050-XL", "removed", 0.0, None),
        (2, "SK080-M", "removed", -1.0, None), (2, "SK080-S", "removed", None, None), (2, "TP070-S", "removed", 0.0, None),
    },
    "missing_changes_between_snapshots": {(2, "DR050-S", "removed", 2.0, None, None)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("golden"))
    stock_frame(spark).write.parquet(f"{folder}/stock_sheet.parquet")
    catalog_frame(spark).write.parquet(f"{folder}/shop_catalog.parquet")

    def snapshot(number, taken, lines, late=0):
        arrived = F.when(F.col("row_ord") == late, F.lit(taken + timedelta(hours=9))).otherwise(F.lit(taken + timedelta(minutes=5)))
        head = [F.lit(number).cast("long").alias("snapshot_id"), F.lit(taken).alias("taken_at"), arrived.alias("received_at")]
        return stock_frame(spark, lines).select(*head, "*")

    second = snapshot(2, LATER, SECOND)
    rows = snapshot(1, T, STOCK, late=2).unionAll(second).unionAll(second.where("row_ord = 1"))
    rows.write.parquet(f"{folder}/stock_snapshots.parquet")
    return folder


@pytest.mark.parametrize("name", WANT)
def test_report(spark, folder, name):
    rows = [tuple(r) for r in getattr(queries, name)(spark, folder).collect()]
    assert set(rows) == WANT[name] and len(rows) == len(WANT[name])


def test_blank_totals_become_zero_like_blank_cells(spark, tmp_path):
    lines = [("CA013", None, "5", "", " ", None), ("CA014", "", None, "n/a", "1", ""), (None, None, None, "", None, "3")]
    stock_frame(spark, lines).write.parquet(f"{tmp_path}/stock_sheet.parquet")
    found = {tuple(r) for r in queries.blank_to_zero(spark, str(tmp_path)).collect()}
    assert found == {(1, "CA013", "0", "5", "0", " ", "0"), (2, "CA014", "0", "0", "n/a", "1", "0"), (3, None, "0", "0", "0", "0", "3")}

"""Late lines, catalog edits and imports: step by step against doing everything anew. All rows are made up for the test."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from golden import CATALOG, STOCK
from helpers import rows
from pyspark.sql import functions as F
from restock.plans.shop_stock import ShopStock
from restock.plans.snapshots import catalog_edit_effects, catalog_at, snapshot_reconciliation
from restock.sources.readers import catalog_table

RANDOM = random.Random(19)
T = datetime(2026, 1, 1)
LINES = "snapshot_id long, taken_at timestamp, received_at timestamp, row_ord long, style_no string, size_f string, S string, M string, L string, total string"
CELLS = "row_ord long, handle string, title string, option1_name string, option1_value string, sku string"


def snapshots(spark, seed: int = 0):
    own = random.Random(seed)
    found = [(n, T + timedelta(hours=8 * n), T, k, *own.choice(STOCK)[:2], *(own.choice([None, "0", "4", "n/a", "9"]) for _ in range(3)), "") for n in (1, 2, 3) for k in range(1, 15)]
    return spark.createDataFrame(found, LINES)


def catalog(spark):
    return catalog_table(spark.createDataFrame([(k, *row) for k, row in enumerate(CATALOG, 1)], CELLS))


def test_each_snapshot_meets_its_own_catalog(spark):
    lines, first = snapshots(spark, 1), {k: row for k, row in enumerate(CATALOG, 1)}
    edits = []
    for number in range(40):
        row = RANDOM.randint(1, 14)
        cells = RANDOM.choice([None, RANDOM.choice(CATALOG), (*RANDOM.choice(CATALOG)[:4], RANDOM.choice(["CA013-L", "DR050-S", "ZZ900-S"]))])
        edits.append((number, T + timedelta(hours=RANDOM.randint(0, 26)), row, cells is None, *(cells or [None] * 5)))
    table = spark.createDataFrame(edits + edits[:5], "edit_id long, edited_at timestamp, removed_row long, removed boolean, handle string, title string, option1_name string, option1_value string, sku string")
    table = table.withColumnRenamed("removed_row", "row_ord")

    def export(snapshot: int, at: datetime | None) -> dict:
        own = dict(first)
        for _, when, row, removed, *cells in sorted(edits, key=lambda e: (e[1], e[0])):
            if at and when <= at:
                own[row] = None if removed else tuple(c or "" for c in cells)
        shop = catalog_table(spark.createDataFrame([(k, *row) for k, row in own.items() if row], CELLS))
        return {(snapshot, r.sku): tuple(r) for r in snapshot_reconciliation(lines.where(F.col("snapshot_id") == snapshot), shop).export.collect()}

    times = [(n, T + timedelta(hours=8 * n)) for n in (1, 2, 3)]
    now = {k: v for n, at in times for k, v in export(n, at).items()}
    own, ids = catalog_at(catalog(spark), table, times)
    assert rows(snapshot_reconciliation(lines, own, catalogs=ids).export.collect()) == rows(now.values())

    before = {k: v for (n, _), at in zip(times, [None, *(at for _, at in times)], strict=False) for k, v in export(n, at).items()}
    changes = {(r.snapshot_id, r.sku): r.change for r in catalog_edit_effects(lines, catalog(spark), table).collect()}
    want = {k: "added" if k not in before else "removed" if k not in now else "changed" for k in now.keys() | before if now.get(k) != before.get(k)}
    assert changes == want and len(set(want.values())) == 3


def test_an_import_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    stock = ShopStock(spark, str(tmp_path / "stock"), buckets=8)
    kinds = "sku string, handle string, qty double, snapshot_id long"
    stock.load(spark.createDataFrame([(f"A-{k}", "h", float(k), 1) for k in range(50)], kinds), 0)
    stock.load(spark.createDataFrame([("A-7", "h", None, 2), ("B-1", "h", 5.0, 2)], kinds), 1)
    written = {p.parent.name for p in Path(tmp_path).glob("stock/version=1/bucket=*/*.parquet")}
    assert 1 <= len(written) <= 2 and len({p.parent.name for p in Path(tmp_path).glob("stock/version=0/bucket=*/*.parquet")}) == 8
    stock.load(spark.createDataFrame([(f"A-{k}", "h", float(k), 1) for k in range(50)], kinds), 2)  # the older export once more
    found = {r.sku: (r.qty, r.snapshot_id) for r in stock.current().collect()}
    assert found == {f"A-{k}": (float(k), 1) for k in range(50)} | {"A-7": (None, 2), "B-1": (5.0, 2)}

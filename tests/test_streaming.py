"""The streaming refresh: arrival order, late rows, restarts and replays."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from golden import CATALOG, EXPORT, STOCK, catalog_frame, export_set, reconciliation
from restock.plans.workspace import fresh_path
from restock.sources.readers import catalog_table

SCHEMA = (
    "snapshot_id bigint, taken_at timestamp, received_at timestamp, row_ord bigint, "
    "style_no string, size_f string, S string, M string, L string, total string"
)
T0 = datetime(2026, 11, 2, 6, 0)


def _snapshot_rows(snapshot_id, stock, late=()):
    """Made-up snapshot rows: each line arrives minutes after the export, some late."""
    taken = T0 + timedelta(hours=8 * (snapshot_id - 1))
    rows = []
    for i, line in enumerate(stock, start=1):
        delay = timedelta(hours=9) if i in late else timedelta(minutes=i)
        rows.append((snapshot_id, taken, taken + delay, i, *line))
    return rows


def _feed(spark, source, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(source)


def test_snapshot_result_equals_batch_result(spark):
    from restock.plans.snapshots import snapshot_reconciliation

    rows = _snapshot_rows(1, STOCK) + _snapshot_rows(2, STOCK[:6])
    snapshots = spark.createDataFrame(rows, SCHEMA)
    recon = snapshot_reconciliation(snapshots, catalog_table(catalog_frame(spark)))
    per_snapshot = recon.export.where(F.col("snapshot_id") == 1).drop("snapshot_id")
    batch = reconciliation(spark).export
    assert per_snapshot.exceptAll(batch).count() == 0 and batch.exceptAll(per_snapshot).count() == 0
    assert len(CATALOG) == 11


def test_copies_of_a_line_change_no_snapshot_output(spark):
    from restock.plans.snapshots import snapshot_reconciliation

    rows = _snapshot_rows(1, STOCK) + _snapshot_rows(2, STOCK[:6])
    copies = rows + rows[::3] + rows[1::5]
    catalog = catalog_table(catalog_frame(spark))
    once = snapshot_reconciliation(spark.createDataFrame(rows, SCHEMA), catalog, drop_copies=True)
    twice = snapshot_reconciliation(spark.createDataFrame(copies, SCHEMA), catalog)
    for a, b in ((once.reconciled, twice.reconciled), (once.export, twice.export), (once.missing, twice.missing)):
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sheet_file_stream_runs_each_file_once(spark, tmp_path):
    from restock.plans.job import RunResult, current
    from restock.streaming.sheets import start_sheet_refresh

    drop = tmp_path / "drop"
    drop.mkdir()
    base = fresh_path(spark, "sheet-stream")
    out, checkpoint = f"{base}/out", f"{base}/checkpoint"
    catalog = catalog_table(catalog_frame(spark))

    def sheet(name, header, rows):
        lines = [",".join(header)] + [",".join("" if v is None else v for v in r) for r in rows]
        (drop / name).write_text("\n".join(lines) + "\n")

    # Made-up stock takes: the first sheet has only sizes S and M.
    sheet("take1.csv", ["row_ord", "STYLE NO", "SIZE F", "S", "M", "TOTAL"], [("1", "CA013", None, "1", "1", "2")])
    start_sheet_refresh(spark, str(drop), lambda: catalog, out, checkpoint, read_options={"multiLine": "false"}).awaitTermination()
    header = ["row_ord", "STYLE NO", "SIZE F", "S", "M", "L", "TOTAL"]
    sheet("take2.csv", header, [(str(i), *r) for i, r in enumerate(STOCK, start=1)])
    start_sheet_refresh(spark, str(drop), lambda: catalog, out, checkpoint, read_options={"multiLine": "false"}).awaitTermination()
    start_sheet_refresh(spark, str(drop), lambda: catalog, out, checkpoint, read_options={"multiLine": "false"}).awaitTermination()

    runs = spark.read.parquet(RunResult(0, out).audit_table).select("run_id").distinct().count()
    assert runs == 2
    assert export_set(current(spark, out).export(spark)) == EXPORT

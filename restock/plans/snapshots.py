"""Many stock snapshots at once: backfills, change sets and arrival audits.

A snapshot's sheet is every row that names its ``snapshot_id``, whenever it
arrived, each line once. All snapshots reconcile in one plan: ``snapshot_id``
is carried as an extra key through every grouping and join of the
reconciliation, against one shared catalog, so no snapshot's quantities mix
with another's and no loop runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restock.functions.text import blank_to, parse_quantity
from restock.operators.dedup import CATALOG_KEY, top_row
from restock.operators.keys import catalog_sku_keys, stock_sku_keys
from restock.operators.match import EXPORT_COLUMNS
from restock.operators.reshape import AS_CODED, DOCUMENTED, quoted, stock_long
from restock.plans.pipeline import Reconciliation
from restock.sources.layout import ROW_ORD, stock_layout
from restock.sources.readers import SNAPSHOT_COLUMNS, snapshot_sheets

SNAPSHOT = "snapshot_id"


def snapshot_reconciliation(
    snapshots: DataFrame, catalog: DataFrame, mode: str = AS_CODED, drop_copies: bool = False, catalogs: Column | None = None
) -> Reconciliation:
    """One reconciliation per snapshot, all in one plan keyed by ``snapshot_id``.

    A line that arrived twice is two identical rows with the same snapshot id
    and row ordinal: every candidate it yields has an identical twin, so the
    reconciled rows, the export and the missing report are the same with or
    without the copy. The copies are therefore not collapsed (which would cost
    a shuffle of every snapshot row) unless ``drop_copies`` asks for it, as
    row-level stages such as ``long`` or ``matches`` need. ``catalog`` and
    ``catalogs`` may come from ``catalog_at``.
    """
    layout = stock_layout([c for c in snapshots.columns if c not in SNAPSHOT_COLUMNS])
    sheets = snapshot_sheets(snapshots, layout, drop_copies)
    return Reconciliation(sheets, layout, catalog, mode, keep=(SNAPSHOT,), catalogs=catalogs)


def catalog_versions(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of every catalog row with the time from (``valid_from``) and until (``valid_to``) which it held.

    A row of ``catalog`` holds from the start (NULL); each edit of a row ends its
    version and, unless it removes the row, starts another. Of edits of one row at
    one time the largest edit_id counts; repeated rows and edits count once.
    ``edited`` tells rows that have edits from those that always held.
    """
    cells = [c for c in catalog.columns if c != ROW_ORD]
    latest = top_row(edits.where("edited_at IS NOT NULL"), [ROW_ORD, "edited_at"], [F.desc("edit_id")])
    later = latest.select(
        ROW_ORD,
        F.col("edited_at").alias("valid_from"),
        *[(F.coalesce(c, F.lit("")) if c in edits.columns else F.lit(None).cast("string")).alias(c) for c in cells],
        F.coalesce("removed", F.lit(False)).alias("removed"),
    )
    edited = later.select(ROW_ORD).distinct().withColumn("edited", F.lit(True))
    base = catalog.join(edited, ROW_ORD, "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    always = base.where("edited IS NULL").dropDuplicates([ROW_ORD]).withColumn("valid_to", F.lit(None).cast("timestamp"))
    first = base.where("edited").dropDuplicates([ROW_ORD]).withColumn("removed", F.lit(False)).drop("edited")
    until = F.lead("valid_from").over(Window.partitionBy(ROW_ORD).orderBy(F.asc_nulls_first("valid_from")))
    changing = first.unionByName(later).withColumn("valid_to", until).where("NOT removed").withColumn("edited", F.lit(True))
    columns = [ROW_ORD, "valid_from", "valid_to", *cells]
    return always.select(*columns, F.lit(False).alias("edited")).unionByName(changing.select(*columns, "edited"))


def catalog_at(catalog: DataFrame, edits: DataFrame, taken: Sequence[tuple[int, datetime | None]]) -> tuple[DataFrame, Column]:
    """The catalogs of several snapshots as one, and the array of the snapshots' ids.

    ``taken`` has each snapshot's id and the time its catalog is wanted at (None:
    before the first edit). A row without edits is there once, with a NULL
    snapshot_id, and holds for all; a version of an edited row is there for each
    snapshot that it holds for. So the catalog isn't copied for every snapshot.
    """
    times = [F.struct(F.lit(i).cast("bigint").alias("id"), F.lit(at or datetime.min).cast("timestamp").alias("at")) for i, at in taken]
    holds = F.filter(
        F.array(*times),
        lambda t: (F.col("valid_from").isNull() | (F.col("valid_from") <= t["at"])) & (F.col("valid_to").isNull() | (F.col("valid_to") > t["at"])),
    )
    holders = F.when(F.col("edited"), F.transform(holds, lambda t: t["id"])).otherwise(F.array(F.lit(None).cast("bigint")))
    rows = catalog_versions(catalog, edits).withColumn(SNAPSHOT, F.explode(holders)).drop("valid_from", "valid_to", "edited")
    return rows, F.array(*(F.lit(i).cast("bigint") for i, _ in taken))


def edited_parents(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Parents of all catalog rows, at any time, that share a catalog key with a row that was edited: no others' variants can change."""
    versions = catalog_sku_keys(catalog_versions(catalog, edits)).select(*CATALOG_KEY, "parent_sku", "edited")
    keys = versions.where("edited").select(*CATALOG_KEY).distinct()
    return versions.join(keys, list(CATALOG_KEY), "left_semi").select("parent_sku").distinct()


def catalog_edit_effects(snapshots: DataFrame, catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """What the catalog edits since the previous snapshot change in each snapshot's export, its stock being the same."""
    times = snapshots.groupBy(SNAPSHOT).agg(F.min("taken_at").alias("taken_at")).orderBy(SNAPSHOT).collect()  # one row per snapshot
    now = [(r[SNAPSHOT], r["taken_at"]) for r in times]
    before = [(i, at) for (i, _), at in zip(now, [None, *(at for _, at in now)], strict=False)]

    def export(taken: list) -> DataFrame:
        own, ids = catalog_at(catalog, edits, taken)
        return snapshot_reconciliation(snapshots, own, catalogs=ids).export.join(reached, "parent_sku", "left_semi")

    reached = edited_parents(catalog, edits)
    if not now:
        now = before = [(None, None)]
    found = row_changes(export(before), export(now), [SNAPSHOT, "sku"], [c for c in EXPORT_COLUMNS if c != "sku"])
    return found.select(SNAPSHOT, "sku", "change", "old_handle", "new_handle", "old_qty", "new_qty")


def latest_snapshot_lines(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot's sheet: its rows from anywhere in the stream, copies once."""
    newest = snapshots.select(F.max(SNAPSHOT)).scalar()
    columns = [c for c in snapshots.columns if c != "received_at"]
    return snapshots.where(F.col(SNAPSHOT) == newest).select(*columns).distinct()


def previous_snapshots(snapshots: DataFrame) -> DataFrame:
    """Each snapshot id with the next smaller id present (NULL for the first).

    The window runs over the distinct snapshot ids only: one row per snapshot,
    however many rows each snapshot holds.
    """
    ids = snapshots.select(SNAPSHOT).distinct()
    return ids.withColumn("previous_id", F.lag(SNAPSHOT).over(Window.orderBy(SNAPSHOT)))


def changes_between_snapshots(
    per_snapshot: DataFrame,
    previous: DataFrame,
    key: str,
    compared: Sequence[str],
    carried: Sequence[str] = (),
    group: str | None = None,
) -> DataFrame:
    """Rows added, removed or changed from each snapshot's predecessor to it, with old_ and new_ values.

    ``previous`` comes from ``previous_snapshots``. ``per_snapshot`` holds one row
    per (snapshot_id, key). Rows compare with NULL-safe equality on ``compared``;
    ``carried`` columns come along. A key's rows stand in a line by snapshot, each next
    to the one before and after it, so every row is sent to another task only once: not
    at all if the rows of each ``group``, a column that follows from the key, are already together.
    """
    values = list(dict.fromkeys([*compared, *carried]))
    following = previous.where("previous_id IS NOT NULL").select(F.col("previous_id").alias(SNAPSHOT), F.col(SNAPSHOT).alias("_following"))
    # One row per snapshot: sent to every task, so that no data row is shuffled on its snapshot alone.
    around = previous.where(F.col(SNAPSHOT).isNotNull()).join(following, SNAPSHOT, "left")
    line_key = [group, key] if group else [key]
    rows = per_snapshot.select(SNAPSHOT, *line_key, F.struct(*values).alias("_new")).join(F.broadcast(around), SNAPSHOT)
    line = Window.partitionBy(*line_key).orderBy(SNAPSHOT)
    old = F.when(F.lag(SNAPSHOT).over(line) == F.col("previous_id"), F.lag("_new").over(line))
    gone = F.col("_following").isNotNull() & ~F.coalesce(F.lead(SNAPSHOT).over(line) == F.col("_following"), F.lit(False))
    rows = rows.select("*", old.alias("_old"), gone.alias("_gone"))
    same = reduce(and_, (F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")) for c in compared))
    came = F.when(F.col("_old").isNull(), "added").when(~same, "changed")
    here = F.struct(F.col(SNAPSHOT).alias("at"), F.when(F.col("previous_id").isNotNull(), came).alias("change"), "_old", "_new")
    left = F.struct(F.col("_following").alias("at"), F.when(F.col("_gone"), "removed").alias("change"), F.col("_new").alias("_old"), F.lit(None).cast(rows.schema["_new"].dataType).alias("_new"))
    found = rows.select(key, F.inline(F.array(here, left))).where("change IS NOT NULL")
    return found.select(
        F.col("at").alias(SNAPSHOT), key, *(F.col(f"_{side}.{c}").alias(f"{side}_{c}") for side in ("old", "new") for c in values), "change"
    )


def row_changes(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compared: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Rows added, removed or changed from one version of a table to the next, with old_ and new_ values.

    Both versions have one row per key. Rows compare with NULL-safe equality on
    ``compared``; ``carried`` columns come along.
    """
    values = dict.fromkeys([*compared, *carried])
    sides = [
        rows.select(*keys, *(F.col(c).alias(f"{side}_{c}") for c in values), F.lit(True).alias(f"_in_{side}"))
        for side, rows in (("old", old), ("new", new))
    ]
    same = reduce(and_, (F.col(f"new_{c}").eqNullSafe(F.col(f"old_{c}")) for c in compared))
    change = (
        F.when(F.col("_in_old").isNull(), "added")
        .when(F.col("_in_new").isNull(), "removed")
        .when(~same, "changed")
    )
    return sides[0].join(sides[1], list(keys), "full_outer").withColumn("change", change).where(F.col("change").isNotNull())


def export_changes(export: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Upserts for the shop: export SKUs added, removed or changed per snapshot."""
    compared = [c for c in EXPORT_COLUMNS if c != "sku"]
    diff = changes_between_snapshots(export, previous_snapshots(snapshots), "sku", compared, group="parent_sku")
    return diff.select(
        SNAPSHOT, "sku", "change", F.col("old_qty"), F.col("new_qty")
    )


def quantity_drift(changes: DataFrame) -> DataFrame:
    """Per SKU, the largest swing of its exported quantity between consecutive snapshots.

    ``changes`` is the export change set. Only SKUs exported in both snapshots
    of a pair with two different known quantities count. The swing reported is
    the one of largest size (the earliest snapshot on ties), with the number of
    snapshot steps in which the quantity moved. The grouping by SKU combines
    partially before its shuffle, so a SKU that moves in every snapshot sends
    one row per task, not one per move.
    """
    old, new = F.col("old_qty"), F.col("new_qty")
    moves = changes.where(
        (F.col("change") == "changed") & old.isNotNull() & new.isNotNull() & (old != new)
    ).select(SNAPSHOT, "sku", "old_qty", "new_qty", (new - old).alias("drift"))
    largest = F.struct(F.abs("drift"), -F.col(SNAPSHOT))
    picked = F.max_by(F.struct(SNAPSHOT, "old_qty", "new_qty", "drift"), largest)
    per_sku = moves.groupBy("sku").agg(
        picked.alias("_largest"), F.count(F.lit(1)).alias("qty_changes")
    )
    return per_sku.select(
        "sku",
        *[F.col(f"_largest.{c}").alias(c) for c in (SNAPSHOT, "old_qty", "new_qty", "drift")],
        "qty_changes",
    )


def stock_periods(exports: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each SKU's periods of consecutive snapshots over which its export row stayed the same.

    Numbered without gaps, the snapshots of such a period keep their distance from
    a count of the snapshots that have this very row. A SKU has at most one row per
    snapshot, so no group is large.
    """
    ids = snapshots.select(SNAPSHOT).distinct()  # one row per snapshot
    numbered = ids.withColumn("_number", F.row_number().over(Window.orderBy(SNAPSHOT)))
    row = ["sku", *(c for c in EXPORT_COLUMNS if c != "sku")]
    seen = F.row_number().over(Window.partitionBy(*row).orderBy("_number"))
    runs = exports.join(F.broadcast(numbered), SNAPSHOT).withColumn("_run", F.col("_number") - seen)
    bounds = [F.min(SNAPSHOT).alias("first_snapshot"), F.max(SNAPSHOT).alias("last_snapshot"), F.count(F.lit(1)).alias("snapshots")]
    return runs.groupBy(*row, "_run").agg(*bounds).select("sku", "first_snapshot", "last_snapshot", "snapshots", *row[1:])


def typed_quantities(snapshots: DataFrame) -> DataFrame:
    """Every quantity typed into a snapshot's sheet: snapshot_id, row_ord, size_label, parent_sku and qty.

    Blank cells, text that is no plain number and lines without a style are left out.
    """
    layout = stock_layout([c for c in snapshots.columns if c not in SNAPSHOT_COLUMNS])
    sizes = {c: blank_to(quoted(c), " ") for c in layout.sizes}  # white space is no number, while a blank cell would count as 0
    long = stock_long(snapshot_sheets(snapshots, layout).withColumns(sizes), layout, DOCUMENTED, (SNAPSHOT,))
    rows = stock_sku_keys(long).select(SNAPSHOT, "row_ord", F.col("option1_value").alias("size_label"), "parent_sku", parse_quantity("qty_raw").alias("qty"))
    return rows.where("qty IS NOT NULL AND parent_sku IS NOT NULL")


def snapshots_behind(stock: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add to each SKU of the shop's stock how many snapshots are newer than its own."""
    ids = snapshots.select(SNAPSHOT).distinct()  # one row per snapshot
    newer = ids.withColumn("snapshots_behind", F.count("*").over(Window.orderBy(F.desc(SNAPSHOT))) - 1)
    return stock.join(F.broadcast(newer), SNAPSHOT).select("sku", "handle", "qty", SNAPSHOT, "snapshots_behind")


def missing_changes(missing: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Missing SKUs newly missing, resolved or changed per snapshot."""
    diff = changes_between_snapshots(
        missing, previous_snapshots(snapshots), "sku", ["qty", "missing_type"], group="parent_sku"
    )
    return diff.select(
        SNAPSHOT, "sku", "change", "old_qty", "new_qty",
        F.col("new_missing_type").alias("missing_type"),
    )


def arrival_audit(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: rows, distinct rows, rows that arrived late, and when it became whole.

    A row is late when it arrived at or after the next snapshot was taken. Rows are
    told apart by their snapshot, times, ordinal and a hash of their cells, so that
    no task has to hold the cells themselves.
    """
    totals = snapshots.groupBy(SNAPSHOT).agg(
        F.min("taken_at").alias("taken_at"),
        F.count(F.lit(1)).alias("rows"),
        F.max("received_at").alias("complete_at"),
    )
    taken = totals.select(SNAPSHOT, "taken_at")
    next_taken = taken.withColumn(
        "_next_taken", F.lead("taken_at").over(Window.orderBy(SNAPSHOT))
    ).select(SNAPSHOT, "_next_taken")
    known = [c for c in snapshots.columns if c in (*SNAPSHOT_COLUMNS, ROW_ORD)]
    cells = [quoted(c) for c in snapshots.columns if c not in known]
    told = F.xxhash64(*cells, *(c.isNull() for c in cells)).alias("_cells")
    distinct_rows = snapshots.select(*known, told).distinct().join(F.broadcast(next_taken), SNAPSHOT, "left")
    counted = distinct_rows.groupBy(SNAPSHOT).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("received_at") >= F.col("_next_taken"), True)).alias("late_rows"),
    )
    return totals.join(counted, SNAPSHOT).select(
        SNAPSHOT, "taken_at", "rows", "distinct_rows", "late_rows", "complete_at"
    )

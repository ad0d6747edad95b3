"""The whole reconciliation job: both reports from one plan, plus the run audit.

``run`` reconciles, writes the reconciled rows once as the run's own table,
and derives from that table the shop export (ordered by quantity, NULLs last,
then SKU) and the missing report (ordered by parent, then SKU) of the same
run. Reading the written table instead of a cached plan cuts the lineage: the
missing report's self-join and any lost executor read the table rather than
recomputing the reconciliation. Its audit counts every stage
over the full data and records the run with its start and end time; a replay
with the same run id rewrites that run's rows instead of adding new ones.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from restock.functions.text import is_blank
from restock.operators.match import ONE_SIZE, SIZED
from restock.operators.reconcile import export_order, missing_order, missing_report, shop_export
from restock.operators.reshape import AS_CODED, quoted
from restock.plans.pipeline import Reconciliation
from restock.sources.sinks import (
    SHOP_IMPORT_HEADERS,
    commit_run,
    latest_run,
    read_run,
    write_csv_run,
    write_run,
)

AUDIT_STAGES = (
    "stock_lines", "catalog_rows", "long_rows", "variants", "parents",
    "joined", "reconciled", "export", "missing",
)


@dataclass(frozen=True)
class RunResult:
    """Where one run wrote its outputs."""

    run_id: int
    out: str

    @property
    def export_table(self) -> str:
        return f"{self.out}/export"

    @property
    def missing_table(self) -> str:
        return f"{self.out}/missing"

    @property
    def audit_table(self) -> str:
        return f"{self.out}/audit"

    @property
    def reconciled_table(self) -> str:
        return f"{self.out}/reconciled"

    @property
    def committed_table(self) -> str:
        return f"{self.out}/committed"

    @property
    def export_sheet_table(self) -> str:
        return f"{self.out}/export_sheet"

    @property
    def missing_sheet_table(self) -> str:
        return f"{self.out}/missing_sheet"

    def export(self, spark: SparkSession) -> DataFrame:
        return read_run(spark, self.export_table, self.run_id)

    def missing(self, spark: SparkSession) -> DataFrame:
        return read_run(spark, self.missing_table, self.run_id)

    def audit(self, spark: SparkSession) -> DataFrame:
        return read_run(spark, self.audit_table, self.run_id)


def current(spark: SparkSession, out: str) -> RunResult:
    """The latest complete run under ``out``: its outputs are the current export and report."""
    result = RunResult(0, out.rstrip("/"))
    return RunResult(latest_run(spark, result.committed_table), result.out)


def match_row_count(recon: Reconciliation) -> DataFrame:
    """Rows the full variant match would give, counted without the fan-out join.

    Each sized row meets as many variants as share its SKU (at least one row
    when none does); each one-size row meets at most one first variant.
    """
    split = recon.split
    per_sku = split.where(F.col("branch") == F.lit(SIZED)).groupBy(*recon.keep, "sku").count()
    fanout = recon.variants.groupBy("sku").agg(F.count(F.lit(1)).alias("_variants"))
    sized = per_sku.join(fanout, "sku", "left").select(
        (F.col("count") * F.coalesce(F.col("_variants"), F.lit(1))).alias("_rows")
    )
    ones = split.where(F.col("branch") == F.lit(ONE_SIZE)).select(F.lit(1).cast("bigint").alias("_rows"))
    return sized.unionByName(ones).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"))


def stage_counts(recon: Reconciliation) -> dict[str, int]:
    """Rows of the stages before the reconciled ones, from one pass over the sheet, one over the catalog and one over the SKUs.

    These stages are never written. Counting them while the reports are written
    would count twice whatever a lost executor makes Spark compute again.
    """
    one_size = quoted(recon.layout.one_size)
    sized = F.count(F.when(is_blank(one_size), True))
    sheet = recon.sheet.agg(F.count("*").alias("lines"), sized.alias("sized")).first()
    ones = sheet.lines if recon.mode == AS_CODED else sheet.lines - sheet.sized
    keys = recon.catalog_keys.groupBy(*recon.catalog_key).agg(F.count("*").alias("rows"), F.min_by("parent_sku", "row_ord").alias("parent_sku"))
    catalog = keys.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"), F.count("*").alias("variants"), F.count_distinct("parent_sku").alias("parents")).first()
    return {
        "stock_lines": sheet.lines,
        "long_rows": len(recon.layout.sizes) * sheet.sized + ones,
        "catalog_rows": catalog.rows,
        "variants": catalog.variants,
        "parents": catalog.parents,
        "joined": match_row_count(recon).first()["rows"],
    }


def write_sheets(export: DataFrame, missing: DataFrame, result: RunResult, qty_header: str = "qty") -> None:
    """Write both reports of one run as headed CSV, in their written order."""
    for report, table, order, headers in (
        (export, result.export_sheet_table, export_order(), SHOP_IMPORT_HEADERS),
        (missing, result.missing_sheet_table, missing_order(), {"sku": "SKU"}),
    ):
        write_csv_run(report, table, result.run_id, order, {**headers, "qty": qty_header})


def run(
    recon: Reconciliation,
    out: str,
    run_id: int | None = None,
    audit: bool = True,
    sheets: bool = False,
    qty_header: str = "qty",
) -> RunResult:
    """Reconcile and write both reports (and the audit) as run ``run_id`` under ``out``.

    ``sheets`` also writes both reports as headed CSV in the sheets' layouts
    (the shop's import headings, and the missing report's), with the quantity
    column headed ``qty_header`` and whole quantities written without a
    decimal point.
    """
    spark = recon.sheet.sparkSession
    run_id = run_id if run_id is not None else time.time_ns() // 1_000_000
    started = datetime.now(timezone.utc)
    result = RunResult(run_id, out.rstrip("/"))

    reconciled_obs = Observation("reconciled")
    write_run(recon.reconciled, result.reconciled_table, run_id, observation=reconciled_obs)
    reconciled = read_run(spark, result.reconciled_table, run_id)
    export_obs, missing_obs = Observation("export"), Observation("missing")
    export = shop_export(reconciled, recon.keep)
    write_run(export, result.export_table, run_id, order=export_order(), observation=export_obs)
    missing = missing_report(reconciled, recon.mode, recon.parents, recon.keep)
    write_run(missing, result.missing_table, run_id, order=missing_order(), observation=missing_obs)
    if sheets:
        written_export = read_run(spark, result.export_table, run_id)
        written_missing = read_run(spark, result.missing_table, run_id)
        write_sheets(written_export, written_missing, result, qty_header)
    commit_run(spark, result.committed_table, run_id)
    if audit:
        counts = stage_counts(recon) | {
            "reconciled": reconciled_obs.get["rows"],
            "export": export_obs.get["rows"],
            "missing": missing_obs.get["rows"],
        }
        ended = datetime.now(timezone.utc)
        rows = [(run_id, stage, int(counts[stage]), started, ended) for stage in AUDIT_STAGES]
        audit_rows = spark.createDataFrame(
            rows, "run_id bigint, stage string, rows bigint, started_at timestamp, ended_at timestamp"
        )
        write_run(audit_rows.drop("run_id"), result.audit_table, run_id)
    return result


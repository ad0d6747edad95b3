"""Writers for the export, the missing report, quarantines and the run audit.

Each run writes its own partition, ``<table>/run_id=<id>/``, of a table that
keeps every run: a new run replaces the current report as a whole without
touching the previous one until it has committed, and a replay of the same
run id rewrites only that run's partition. A run counts once it is marked as
committed, after all of its outputs; the current reports are those of the
latest marked run, so they always belong together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

RUN_KEY = "run_id"

# Headers of the shop's import sheet, in column order, for the export's
# columns; the quantity column's heading (a stock location) is a parameter.
SHOP_IMPORT_HEADERS = {
    "handle": "Handle",
    "sku": "SKU",
    "option1_name": "Option1 Name",
    "option1_value": "Option1 Value",
    "option2_name": "Option2 Name",
    "option2_value": "Option2 Value",
    "option3_name": "Option3 Name",
    "option3_value": "Option3 Value",
    "parent_sku": "parent_sku",
    "wholesaler_sku": "wholesaler_sku",
}

# CSV options that keep text as it is: outer spaces stay, quotes are doubled
# inside quoted fields, NULL is an empty field and '' an empty quoted one.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def run_path(table: str, run_id: int, key: str = RUN_KEY) -> str:
    return f"{table.rstrip('/')}/{key}={run_id}"


def write_run(
    df: DataFrame,
    table: str,
    run_id: int,
    fmt: str = "parquet",
    order: Sequence[Column] | None = None,
    observation: Observation | None = None,
    **options,
) -> str:
    """Write ``df`` as run ``run_id`` of ``table``; rows sorted by ``order`` if given.

    A sorted write is range-partitioned by Spark, so part files follow the
    order and no single task holds the whole report. ``observation`` counts
    the written rows during the write itself; it sits above the sort, so the
    sort's sampling pass does not count them too.
    """
    target = run_path(table, run_id)
    rows = df.orderBy(*order) if order else df
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    rows.write.mode("overwrite").format(fmt).options(**options).save(target)
    return target


def read_run(spark: SparkSession, table: str, run_id: int, fmt: str = "parquet", **options) -> DataFrame:
    return spark.read.format(fmt).options(**options).load(run_path(table, run_id))


def commit_run(spark: SparkSession, table: str, run_id: int) -> None:
    """Mark run ``run_id`` as complete in ``table``, once all of its outputs are written."""
    write_run(spark.range(1).select(F.current_timestamp().alias("committed_at")), table, run_id)


def latest_run(spark: SparkSession, table: str) -> int | None:
    """The largest run id marked in ``table``; None if there is none yet."""
    return spark.read.schema(f"committed_at timestamp, {RUN_KEY} bigint").parquet(table).agg(F.max(RUN_KEY)).first()[0]


def quantity_text(qty: Column | str) -> Column:
    """A quantity as sheet text: whole numbers without a decimal point, NULL as NULL."""
    q = F.col(qty) if isinstance(qty, str) else qty
    return F.when(q % 1.0 == 0.0, F.format_string("%.0f", q + 0.0)).otherwise(q.cast("string"))


def write_csv_run(
    df: DataFrame,
    table: str,
    run_id: int,
    order: Sequence[Column],
    headers: dict[str, str] | None = None,
) -> str:
    """Write a headed CSV report as run ``run_id``: one header per part file, rows in order.

    ``headers`` renames columns to the sheet's headers (such as the quantity
    column's stock-location heading). Quantities are sorted as numbers, then
    written as sheet text.
    """
    headers = headers or {}
    ordered = df.orderBy(*order)
    named = ordered.select(
        *[(quantity_text(c) if kind == "double" else F.col(c)).alias(headers.get(c, c)) for c, kind in df.dtypes]
    )
    target = run_path(table, run_id)
    named.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(target)
    return target


def read_csv_run(spark: SparkSession, table: str, run_id: int) -> DataFrame:
    """A CSV report read back as text, exactly as written: '' and NULL stay apart."""
    from restock.sources.readers import CSV_READ_OPTIONS

    return spark.read.options(**CSV_READ_OPTIONS).csv(run_path(table, run_id))

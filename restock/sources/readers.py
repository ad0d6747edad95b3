"""Readers for the stock sheet, the catalog and the stream of stock snapshots.

Every cell is read as text, exactly as typed: nothing is trimmed or inferred.
Parquet, ORC, Delta-style tables and headed CSV files all work; a CSV file's
size columns are whatever its header says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.operators.reshape import quoted
from restock.sources.layout import ROW_ORD, CATALOG_COLUMNS, StockLayout, check_catalog, stock_layout

# CSV options that keep cell text intact: quoted fields may hold commas,
# doubled quotes, tabs and line breaks, and outer spaces are data. An empty
# field reads as NULL and a quoted empty one ("") as ''; the NUL character
# stands for "no NULL marker", so no real text is read as NULL.
CSV_READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}

# Options of ``read_stock`` that settle column roles; all others go to Spark's reader.
LAYOUT_OPTIONS = ("one_size", "sizes")

# Columns a snapshot row carries besides its sheet line.
SNAPSHOT_COLUMNS = ("snapshot_id", "taken_at", "received_at")


# Headings that name a column's role, as column names; any other is a size or an extra column.
ROLES = {ROW_ORD, "style_no", "size_f", "total", *(name for name, _ in CATALOG_COLUMNS)}


def header_name(name: str) -> str:
    """A sheet heading as a column name: 'STYLE NO' is style_no, 'Option1 Name' option1_name.

    Size headings ('7.5', 'UK 8', 'EU_38') stay as typed, since SKUs hold them so.
    """
    role = "_".join(name.strip().lower().split())
    return role if role in ROLES else name


def load(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Load a table by path, or by name with ``fmt='table'``.

    A CSV file's headings are turned into column names by ``header_name``, so
    sheets exported with their original headings read as they are. With
    multiLine switched off, large CSV files are split among tasks; cells may
    then hold no line breaks.
    """
    if fmt == "table":
        return spark.read.table(source)
    if fmt == "csv":
        df = spark.read.options(**{**CSV_READ_OPTIONS, **options}).csv(source)
        return df.toDF(*[header_name(c) for c in df.columns])
    return spark.read.options(**options).format(fmt).load(source)


def with_row_ord(df: DataFrame, row_ord: str = ROW_ORD) -> DataFrame:
    """Keep the source's row order as a whole number ``row_ord``.

    A column of that name is used as it is. Otherwise the order of the files
    and of rows inside them is captured at the scan: the file path and block
    decide between files, the row's id inside its block within a file.
    """
    if row_ord in df.columns:
        return df.withColumn(row_ord, F.col(row_ord).cast("bigint"))
    from restock.operators.order import with_position

    keyed = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_scan_id"),
    )
    places = ["_file", "_block", "_scan_id"]
    return with_position(keyed, [F.col(c) for c in places], row_ord, helpers=places)


def stock_sheet(df: DataFrame, layout: StockLayout | None = None, **layout_options) -> DataFrame:
    """The stock sheet's lines as text, wholly blank lines dropped.

    A line is wholly blank when every cell after the ordinal is NULL or ''.
    Columns are the ordinal, then the header's columns in header order.
    """
    layout = layout or stock_layout(df.columns, **layout_options)
    cells = [quoted(c).cast("string").alias(c) for c in layout.data_columns]
    typed = df.select(F.col(layout.row_ord).cast("bigint").alias(layout.row_ord), *cells)
    return typed.where(~wholly_blank(layout))


def wholly_blank(layout: StockLayout) -> Column:
    """True for a line whose every cell after the ordinal is blank (NULL or '').

    Written as "the longest cell is empty" rather than a conjunction per cell:
    one predicate keeps the optimizer from deriving a constraint per column,
    which on wide sheets under DISTINCT and joins costs seconds of planning.
    """
    lengths = [F.length(quoted(c)) for c in layout.data_columns]
    longest = lengths[0] if len(lengths) == 1 else F.greatest(*lengths)
    return F.coalesce(longest, F.lit(0)) == F.lit(0)


def read_stock(
    spark: SparkSession, source: str, fmt: str = "parquet", **options
) -> tuple[DataFrame, StockLayout]:
    """Read a stock sheet and resolve its column roles from the header."""
    layout_options = {k: options.pop(k) for k in LAYOUT_OPTIONS if k in options}
    raw = load(spark, source, fmt, **options)
    layout = stock_layout(raw.columns, **layout_options)  # a bad header fails here, before any job
    return stock_sheet(with_row_ord(raw), layout), layout


def catalog_table(df: DataFrame) -> DataFrame:
    """The catalog's variant columns as text, blanks read as ''.

    Extra columns are dropped. A required column that is absent fails the job
    here, before any write; an absent optional column is all NULL.
    """
    check_catalog(df.columns)
    present = set(df.columns)
    cols = [F.col(ROW_ORD).cast("bigint").alias(ROW_ORD)]
    for name, _required in CATALOG_COLUMNS:
        if name in present:
            cols.append(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name))
        else:
            cols.append(F.lit(None).cast("string").alias(name))
    return df.select(*cols)


def read_catalog(spark: SparkSession, source: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read the catalog with its row order kept and blanks as ''."""
    raw = load(spark, source, fmt, **options)
    check_catalog(raw.columns)
    return catalog_table(with_row_ord(raw))


def snapshot_sheets(
    snapshots: DataFrame, layout: StockLayout | None = None, drop_copies: bool = True
) -> DataFrame:
    """Every snapshot's whole stock sheet, each line once, keyed by ``snapshot_id``.

    Rows belong to the snapshot they name, whenever they arrived; copies that
    arrived twice count once. A snapshot row is identified by its snapshot id
    and row ordinal (rows sharing both are copies), so the copies collapse on
    that key rather than on every column. Wholly blank lines are dropped as in
    a sheet. ``drop_copies=False`` keeps copies, for consumers whose result
    copies cannot change.
    """
    sheet_cols = [c for c in snapshots.columns if c not in SNAPSHOT_COLUMNS]
    layout = layout or stock_layout(sheet_cols)
    cells = [quoted(c).cast("string").alias(c) for c in layout.data_columns]
    lines = snapshots.select(
        F.col("snapshot_id").cast("bigint").alias("snapshot_id"),
        F.col(layout.row_ord).cast("bigint").alias(layout.row_ord),
        *cells,
    )
    if drop_copies:
        lines = lines.dropDuplicates(["snapshot_id", layout.row_ord])
    return lines.where(~wholly_blank(layout))

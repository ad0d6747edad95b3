"""Column roles of the stock sheet and the catalog, resolved from the header.

The stock sheet is partly positional: after the row ordinal, the first column
is the style number, the second the one-size quantity, the last a line total
that is never read, and every column between them is a size. The catalog is
addressed by name. Both checks run on the driver over the schema only, so they
fail before any Spark job or write starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from restock.functions.text import ONE_SIZE_LABEL, size_label

ROW_ORD = "row_ord"

# Catalog columns that reconciliation reads, in export order, with whether
# the job needs them.
CATALOG_COLUMNS = (
    ("handle", True),
    ("title", True),
    ("option1_name", False),
    ("option1_value", True),
    ("option2_name", False),
    ("option2_value", False),
    ("option3_name", False),
    ("option3_value", False),
    ("sku", True),
)


class LayoutError(ValueError):
    """The header of a stock sheet or catalog cannot be reconciled."""


@dataclass(frozen=True)
class StockLayout:
    """Roles of the stock sheet's columns.

    ``sizes`` are the size columns in header order and ``labels`` their size
    labels; the position of a label in ``labels`` breaks quantity ties in
    favour of the column further right.
    """

    style: str
    one_size: str
    sizes: tuple[str, ...]
    total: str | None
    labels: tuple[str, ...]
    row_ord: str = ROW_ORD

    @property
    def cells(self) -> tuple[str, ...]:
        """Quantity cells: the one-size column, then the sizes."""
        return (self.one_size, *self.sizes)

    @property
    def data_columns(self) -> tuple[str, ...]:
        """Every column of a line except the ordinal, in header order."""
        tail = (self.total,) if self.total else ()
        return (self.style, self.one_size, *self.sizes, *tail)


def stock_layout(
    columns: list[str] | tuple[str, ...],
    *,
    one_size: str = "size_f",
    row_ord: str = ROW_ORD,
    sizes: list[str] | None = None,
) -> StockLayout:
    """Resolve the stock header into roles.

    The header must have at least a style, a one-size and a total column, and
    its second column must be ``one_size``. ``sizes`` names the size columns
    explicitly; by default they are the columns between the one-size column and
    the last one.
    """
    header = [c for c in columns if c != row_ord]
    if len(header) < 3:
        raise LayoutError(f"stock header needs style, one-size and total columns, got {header}")
    if header[1] != one_size:
        raise LayoutError(f"second stock column must be {one_size!r}, got {header[1]!r}")
    if sizes is None:
        size_cols = tuple(header[2:-1])
        total: str | None = header[-1]
    else:
        missing = [c for c in sizes if c not in header]
        if missing:
            raise LayoutError(f"size columns not in the stock header: {missing}")
        size_cols = tuple(sizes)
        total = None
    labels = tuple(size_label(c) for c in size_cols)
    if len(set(labels)) != len(labels):
        raise LayoutError(f"size columns share a label: {labels}")
    if ONE_SIZE_LABEL in labels:
        raise LayoutError(f"a size column may not be labelled {ONE_SIZE_LABEL!r}")
    return StockLayout(header[0], header[1], size_cols, total, labels, row_ord)


def stock_layout_frame(spark: SparkSession, stock: DataFrame, **kwargs) -> DataFrame:
    """One row per stock column after the ordinal: position, name, role, size label."""
    layout = stock_layout(stock.columns, **kwargs)
    rows = []
    for position, name in enumerate([c for c in stock.columns if c != layout.row_ord], start=1):
        if name == layout.style:
            role, label = "style", None
        elif name == layout.one_size:
            role, label = "one_size", None
        elif name in layout.sizes:
            role, label = "size", layout.labels[layout.sizes.index(name)]
        elif name == layout.total:
            role, label = "total", None
        else:
            role, label = "ignored", None
        rows.append((position, name, role, label))
    return spark.createDataFrame(
        rows, "position int, column_name string, role string, size_label string"
    )


def check_catalog(columns: list[str] | tuple[str, ...]) -> list[tuple[int, str, bool, bool]]:
    """Rows (position, column, required, present); raises if a required one is absent."""
    present = set(columns)
    rows = [
        (position, name, required, name in present)
        for position, (name, required) in enumerate(CATALOG_COLUMNS, start=1)
    ]
    absent = [name for _, name, required, there in rows if required and not there]
    if absent:
        raise LayoutError(f"catalog lacks required columns: {absent}")
    return rows


def catalog_layout_frame(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """The catalog column check as a DataFrame."""
    return spark.createDataFrame(
        check_catalog(catalog.columns),
        "position int, column_name string, required boolean, present boolean",
    )

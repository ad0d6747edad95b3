"""The hand-made golden case: a small stock sheet and catalog with every trap.

The rows are invented for the tests. Each line pins one rule: repeated lines
take the maximum, a typed '0' makes a line one-size, an unparsable quantity
wins, a space before a note survives, and so on.
"""

from pyspark.sql import SparkSession

STOCK = [
    ("CA013", None, "5", None, "2", "7"),
    ("ca013(CLEARANCE)", None, "3", "4", None, "7"),
    ("BG100(SALE)", "8", None, None, None, "8"),
    ("ZZ900", None, "1", None, None, "1"),
    ("HT200", "6", None, None, None, "6"),
    ("HT201", "9", None, None, None, "9"),
    ("DR050", None, "2", None, None, "2"),
    ("TP070", "0", "4", None, None, "4"),
    ("SK080", None, "n/a", "-1", None, "-1"),
    ("SK080(B)", None, "7", "-3", None, "4"),
    ("JK090 (NEW)", None, "3", None, None, "3"),
]
CATALOG = [
    ("cami", "Cami", "Size", "S", "CA013-S"),
    ("cami", "Cami", "Size", "M", " ca013-m "),
    ("cami", "Cami", "Size", "M", "CA013-L"),
    ("bag", "Bag", "Color", "Black", "BG100-BLK"),
    ("bag", "Bag", "Color", "Red", "BG100-RED"),
    ("dress", "Dress", "Size", "XL", "DR050-XL"),
    ("top", "Top", "Size", "S", "TP070-S"),
    ("skirt", "Skirt", "Size", "S", "SK080-S"),
    ("skirt", "Skirt", "Size", "M", "SK080-M"),
    ("jacket", "Jacket", "Size", "S", "JK090-S"),
    ("coat", "Coat", "Size", "S", "CT300-S"),
]

EXPORT = {
    ("skirt", "SK080-M", "Size", "M", -1.0, "SK080", "SK080-M"),
    ("dress", "DR050-XL", "Size", "XL", 0.0, "DR050", "DR050"),
    ("top", "TP070-S", "Size", "S", 0.0, "TP070", "TP070"),
    ("cami", "CA013-M", "Size", "M", 4.0, "CA013", "CA013-M"),
    ("cami", "CA013-S", "Size", "S", 5.0, "CA013", "CA013-S"),
    ("bag", "BG100-BLK", "Color", "Black", 8.0, "BG100", "BG100(SALE)"),
    ("skirt", "SK080-S", "Size", "S", None, "SK080", "SK080-S"),
}
MISSING = {
    ("CA013", "CA013-L", 2.0, "CA013-L", "SIZE"),
    ("DR050", "DR050-S", 2.0, "DR050-S", "SIZE"),
    ("JK090 ", "JK090 -S", 3.0, "JK090 -S", "SKU"),
    ("ZZ900", "ZZ900-S", 1.0, "ZZ900-S", "SKU"),
}
EXPORT_DOCUMENTED = EXPORT - {("dress", "DR050-XL", "Size", "XL", 0.0, "DR050", "DR050")}
MISSING_DOCUMENTED = MISSING | {
    ("HT200", "HT200", 6.0, None, "SKU"),
    ("HT201", "HT201", 9.0, None, "SKU"),
}


def stock_frame(spark: SparkSession, rows=STOCK, start: int = 1):
    return spark.createDataFrame(
        [(i + start, *r) for i, r in enumerate(rows)],
        "row_ord bigint, style_no string, size_f string, S string, M string, L string, total string",
    )


def catalog_frame(spark: SparkSession, rows=CATALOG):
    return spark.createDataFrame(
        [(i + 1, *r) for i, r in enumerate(rows)],
        "row_ord bigint, handle string, title string, option1_name string, option1_value string, sku string",
    )


def reconciliation(spark: SparkSession, mode: str = "as_coded", stock=None, catalog=None):
    from restock import Reconciliation
    from restock.sources.layout import stock_layout
    from restock.sources.readers import catalog_table, stock_sheet

    stock = stock if stock is not None else stock_frame(spark)
    catalog = catalog if catalog is not None else catalog_frame(spark)
    layout = stock_layout(stock.columns)
    return Reconciliation(stock_sheet(stock, layout), layout, catalog_table(catalog), mode)


def export_set(df):
    return {
        (r.handle, r.sku, r.option1_name, r.option1_value, r.qty, r.parent_sku, r.wholesaler_sku)
        for r in df.collect()
    }


def missing_set(df):
    return {(r.parent_sku, r.wholesaler_sku, r.qty, r.sku, r.missing_type) for r in df.collect()}

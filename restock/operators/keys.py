"""SKU keys: normalised variant SKU and parent SKU, for stock and catalog alike.

Both sides go through the same two expressions, so a stock cell and a catalog
variant meet exactly when their normalised SKUs are equal. The parent is a
function of the normalised SKU alone, which lets the variant match join on the
SKU only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.functions.text import normalise_sku, parent_sku


def with_sku_keys(df: DataFrame, sku: str = "sku") -> DataFrame:
    """Replace ``sku`` by its normalised form and add ``parent_sku``; NULL stays NULL."""
    return df.withColumn(sku, normalise_sku(sku)).withColumn("parent_sku", parent_sku(sku))


def stock_sku_keys(long: DataFrame) -> DataFrame:
    """Long stock rows with normalised sku and parent_sku."""
    return with_sku_keys(long)


def catalog_sku_keys(catalog: DataFrame) -> DataFrame:
    """Catalog rows (blanks already '') with normalised sku and parent_sku."""
    return with_sku_keys(catalog.withColumn("sku", F.coalesce("sku", F.lit(""))))

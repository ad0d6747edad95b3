"""What to do about missing SKUs: drafts of new variants, and catalog rows that only look different."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restock.functions.text import normalise_sku


def missing_variant_drafts(missing: DataFrame, parents: DataFrame, catalog: DataFrame) -> DataFrame:
    """Import rows for in-stock sizes that the shop lacks of products it sells.

    ``missing`` is the missing report, ``parents`` each parent's first variant.
    A draft takes handle, title and option name from its product. SKUs that any
    catalog row holds are left out, as are sizes already offered under the same
    handle, so importing the drafts never gives two variants one SKU.
    """
    product = parents.where("parent_sku <> '' AND handle <> ''").select("parent_sku", "handle", "title", "option1_name")
    size = F.substring_index("sku", "-", -1)
    drafts = missing.select("parent_sku", "sku", "qty").join(product, "parent_sku").withColumn("option1_value", size)
    held = catalog.select(normalise_sku("sku").alias("sku"))
    offered = catalog.select("handle", normalise_sku("option1_value").alias("option1_value"))
    new = drafts.join(held, "sku", "left_anti").join(offered, ["handle", "option1_value"], "left_anti")
    return new.select("handle", "title", "option1_name", "option1_value", "sku", "qty")


def missing_sku_repairs(missing: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows whose SKU has the same letters and digits as a missing one.

    Either the spelling differs, or deduplication dropped the row that holds
    the very SKU. SKUs without a letter (A-Z) or digit match nothing.
    """

    def core(sku: str) -> Column:
        return F.regexp_replace(sku, "[^A-Z0-9]", "").alias("core")

    rows = catalog.dropDuplicates(["row_ord"]).select(
        F.col("row_ord").alias("catalog_row_ord"),
        normalise_sku(F.coalesce("sku", F.lit(""))).alias("catalog_sku"),
        *(F.coalesce(c, F.lit("")).alias(c) for c in ("handle", "option1_value")),
    )
    pairs = missing.select("sku", "qty", core("sku")).where("core <> ''").join(rows.select("*", core("catalog_sku")), "core")
    reason = F.when(F.col("sku") == F.col("catalog_sku"), "dropped").otherwise("spelling").alias("reason")
    return pairs.select("sku", "catalog_row_ord", "catalog_sku", "handle", "option1_value", "qty", reason)

"""Groups of catalog rows whose products collide over handles, SKUs or parents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restock.operators.components import components
from restock.operators.spread import spread_join
from restock.plans.workspace import kept


def catalog_tangles(catalog_keys: DataFrame) -> DataFrame:
    """Every catalog row with its group, and how many handles and parents the group has.

    Rows belong together if they share a handle, a SKU or a parent ('' is none), or
    handle, title and option1 value, of which deduplication keeps one row only;
    directly or through other rows. ``group_id`` is the group's smallest row_ord.
    A group with more than one handle or parent is tangled.

    Each row is linked to the first row with its handle and the first with its
    parent, so the links grow with the rows and not with the pairs of a group.
    """
    rows = kept(catalog_keys.dropDuplicates(["row_ord"]), "catalog")

    def key(*columns: str):
        return F.to_json(F.struct(*columns))

    # Equal handles make equal handle, title and value superfluous, and equal SKUs have equal parents.
    product = F.when(F.col("handle") != "", key("handle")).otherwise(key("handle", "title", "option1_value"))
    family = F.when(F.col("parent_sku") != "", key("parent_sku")).when(F.col("sku") != "", key("sku"))
    shared = rows.select("row_ord", F.explode(F.array(product, family)).alias("key")).where("key IS NOT NULL")
    firsts = shared.groupBy("key").agg(F.min("row_ord").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    links = spread_join(shared, firsts, "key", F.col("row_ord")).where("first IS NOT NULL")
    found = components(links.select(F.col("row_ord").alias("a"), F.col("first").alias("b")))
    grouped = kept(
        rows.join(found.withColumnRenamed("node", "row_ord"), "row_ord", "left").select(
            "row_ord", "handle", "sku", "parent_sku", F.coalesce("root", "row_ord").alias("group_id")
        ),
        "groups",
    )
    names = [F.count_distinct(F.when(F.col(c) != "", F.col(c))).alias(n) for c, n in (("handle", "handles"), ("parent_sku", "parents"))]
    return spread_join(grouped, grouped.groupBy("group_id").agg(*names), "group_id", F.col("row_ord")).select(
        "row_ord", "handle", "sku", "parent_sku", "group_id", "handles", "parents"
    )

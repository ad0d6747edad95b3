"""Joins of heavy keys: the rows of a plain join, dealt to many tasks."""

import pytest
from helpers import rows
from pyspark.sql import functions as F

from restock.operators.match import match_parent, match_variant
from restock.operators.spread import spread_join


@pytest.fixture
def whole_partitions(spark):
    """Keeps Spark from joining small partitions and from broadcasting, as on large tables."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_heavy_key_is_dealt_out(spark, whole_partitions):
    left = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.col("id").cast("string")).alias("key"))
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("4", 3), ("5", 4), (None, 5)], "key string, value int")
    found = spread_join(left, right, "key", F.col("id"))
    plain = left.join(right, "key", "left")
    assert rows(found.select("id", "key", "value").collect()) == rows(plain.select("id", "key", "value").collect())
    tasks = found.where("key = 'hot'").select(F.spark_partition_id()).distinct().count()
    unmatched = found.where("key IS NULL").select(F.spark_partition_id()).distinct().count()
    assert (tasks, unmatched) == (8, 8) and plain.where("key = 'hot'").select(F.spark_partition_id()).distinct().count() == 1
    assert spread_join(left.limit(0), right, "key", F.col("id")).count() == 0


def test_house_style_spreads_in_both_matches(spark, whole_partitions):
    lines = spark.range(3000).select(
        F.col("id").alias("row_ord"), F.lit("S").alias("option1_value"), F.lit(1).alias("size_pos"), F.lit("1").alias("qty_raw"),
        F.when(F.col("id") % 3 == 0, "TS001").otherwise(F.concat(F.lit("A"), "id")).alias("parent_sku"),
    )
    stock = lines.select("*", F.concat("parent_sku", F.lit("-S")).alias("sku"), F.col("parent_sku").alias("wholesaler_sku"))
    options = [F.lit("").alias(f"option{n}_{part}") for n in (1, 2, 3) for part in ("name", "value")]
    catalog = stock.where("row_ord IN (0, 1, 2)").select("row_ord", "parent_sku", "sku", F.lit("h").alias("handle"), *options)
    for found in (match_parent(stock.drop("sku"), catalog), match_variant(stock, catalog)):
        hot = found.where("parent_sku = 'TS001' AND source_data = 'both'")
        assert hot.count() == 1000 and hot.select(F.spark_partition_id()).distinct().count() == 8
        assert found.where("source_data = 'both'").count() == 1002 and found.count() == 3000

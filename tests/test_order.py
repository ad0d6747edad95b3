"""Positions in a total order, against Python's sort."""

import random

from pyspark.sql import functions as F

from restock.operators.order import sorted_slices, with_position


def test_positions_match_a_sort(spark):
    rng = random.Random(7)
    data = [(rng.choice([None, *range(20)]), f"s{i:04d}") for i in range(500)]
    df = spark.createDataFrame(data, "qty int, sku string").repartition(6)
    ranked = with_position(df, [F.col("qty").asc_nulls_last(), F.col("sku")])
    got = sorted((r.position, r.qty, r.sku) for r in ranked.collect())
    expected = sorted(data, key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0, r[1]))
    assert got == [(i + 1, q, s) for i, (q, s) in enumerate(expected)]


def test_positions_of_empty_frame(spark):
    df = spark.createDataFrame([], "qty int, sku string")
    assert with_position(df, [F.col("sku")]).count() == 0


def test_columns_that_only_the_order_needs_are_not_stored(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2)], "file string, qty int")
    slices = sorted_slices(df, [F.col("file")], helpers=["file"])
    assert slices.columns == ["qty", "_row_id", "_part"]
    ranked = with_position(df, [F.col("file")], helpers=["file"])
    assert {tuple(r) for r in ranked.select("qty", "position").collect()} == {(2, 1), (1, 2)}

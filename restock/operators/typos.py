"""SKUs that are one typing slip apart, found without comparing all pairs.

Two different texts are one slip apart (a character inserted, deleted or replaced, or two
neighbours swapped) only if they are equal once at most one character is left out of
each. So every SKU is listed under itself and under each text that leaves one character
out, and only SKUs that meet there are compared: by the places of the characters left
out, not letter by letter.

The listed SKUs are many times larger than the files they are read from, by which Spark
would choose to collect and broadcast them; the joins ask for a merge instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _listed(skus: DataFrame, name: str) -> DataFrame:
    """Each SKU with the hashes it is listed under, and the place (0: none) and character left out."""
    text = F.col(name)

    def left_out(at: Column) -> Column:
        rest = F.concat(F.substring(text, F.lit(1), F.greatest(at - 1, F.lit(0))), F.substring(text, at + 1, F.length(text)))
        return F.struct(F.xxhash64(rest).alias("rest"), at.alias("at"), F.substring(text, at, F.lit(1)).alias("letter"))

    whole = F.struct(F.xxhash64(text).alias("rest"), F.lit(0).alias("at"), F.lit("").alias("letter"))
    places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
    return skus.select("*", F.inline(F.concat(F.array(whole), F.transform(places, left_out))))


def one_slip_apart(skus: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (sku, other) of distinct SKUs of two tables that differ by exactly one slip."""
    a = _listed(skus.select("sku").distinct(), "sku").alias("a")
    b = _listed(others.select("other").distinct(), "other").alias("b")
    at, to = F.col("a.at"), F.col("b.at")
    one_more = (at == 0) != (to == 0)
    replaced = (at == to) & (at > 0)
    swapped = (F.abs(at - to) == 1) & (at > 0) & (to > 0) & (F.col("a.letter") == F.col("b.letter"))
    pairs = a.join(b.hint("merge"), (F.col("a.rest") == F.col("b.rest")) & (one_more | replaced | swapped) & (F.col("sku") != F.col("other")))
    return pairs.select("sku", "other").distinct().where(F.levenshtein("sku", "other") <= 2)  # rules out hashes that are equal by chance


def missing_sku_typos(missing: DataFrame, catalog_keys: DataFrame, export: DataFrame) -> DataFrame:
    """Missing SKUs with each catalog SKU that is one slip away.

    ``same_size`` tells whether the text after the last '-' is equal: sizes come
    from headings, so slips happen in the style. ``stocked`` tells whether the
    export has the catalog's SKU already.
    """
    held = catalog_keys.where("sku <> ''").select(F.col("sku").alias("other"))
    pairs = one_slip_apart(missing, held)
    dashed = F.contains("sku", F.lit("-")) & F.contains("other", F.lit("-"))
    same_size = dashed & (F.substring_index("sku", "-", -1) == F.substring_index("other", "-", -1))
    stocked = export.select(F.col("sku").alias("other"), F.lit(True).alias("stocked"))
    return pairs.join(missing.select("sku", "qty").hint("merge"), "sku").join(stocked.hint("merge"), "other", "left").select(
        "sku", F.col("other").alias("catalog_sku"), "qty", same_size.alias("same_size"), F.coalesce("stocked", F.lit(False)).alias("stocked")
    )

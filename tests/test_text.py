"""Scalar rules: notes, white space, SKU normalisation, parents and quantities."""

import pytest
from pyspark.sql import functions as F

from restock.functions import text


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("s")).alias("r")).first().r


def test_whitespace_is_python_isspace():
    assert sorted(text.WHITESPACE) == sorted(c for c in map(chr, range(0x110000)) if c.isspace())


@pytest.mark.parametrize("value", [c + "ab" + c for c in text.WHITESPACE] + ["\t \xa0ab\u3000\n"])
def test_strip_whitespace_removes_every_space(spark, value):
    assert one(spark, text.strip_whitespace, value) == "ab"


def test_strip_whitespace_keeps_inner_and_null(spark):
    assert one(spark, text.strip_whitespace, " a \u3000b ") == "a \u3000b"
    assert one(spark, text.strip_whitespace, "\u180eab") == "\u180eab"
    assert one(spark, text.strip_whitespace, None) is None
    assert one(spark, text.strip_whitespace, " \t ") == ""


@pytest.mark.parametrize(
    "value, expected",
    [
        ("JK090 (NEW)", "JK090 "),
        ("A(x)B(y)-S", "A-S"),
        ("A(x-y)", "A"),
        ("A(x", "A(x"),
        ("(x)", ""),
        ("", ""),
        (None, None),
        ("A(x\ny)B", "A(x\ny)B"),
        ("A(x)\nB(y)", "A\nB"),
    ],
)
def test_strip_note(spark, value, expected):
    assert one(spark, text.strip_note, value) == expected


@pytest.mark.parametrize(
    "value, sku, parent",
    [
        ("CA013-XS", "CA013-XS", "CA013"),
        ("CA013(CLEANRANCE)", "CA013(CLEANRANCE)", "CA013"),
        ("ca013-xs", "CA013-XS", "CA013"),
        ("A(x)B(y)-S", "A(X)B(Y)-S", "A"),
        ("AB-100-S", "AB-100-S", "AB"),
        ("A(x-y)", "A(X-Y)", "A"),
        ("A(x", "A(X", "A(X"),
        ("(x)", "(X)", ""),
        (" ca013-m ", "CA013-M", "CA013"),
        ("JK090 -s", "JK090 -S", "JK090 "),
        (None, None, None),
    ],
)
def test_normalise_and_parent(spark, value, sku, parent):
    row = (
        spark.createDataFrame([(value,)], "s string")
        .select(text.normalise_sku("s").alias("sku"))
        .select("sku", text.parent_sku("sku").alias("parent"))
        .first()
    )
    assert (row.sku, row.parent) == (sku, parent)


def test_normalise_is_idempotent_and_full_unicode(spark):
    assert one(spark, text.normalise_sku, "straße-s") == "STRASSE-S"
    twice = spark.createDataFrame([("\tété-xs\xa0",)], "s string").select(
        text.normalise_sku(text.normalise_sku("s")).alias("r")
    )
    assert twice.first().r == "ÉTÉ-XS"


@pytest.mark.parametrize(
    "style, label, expected",
    [
        ("JK090 (NEW)", "S", "JK090 -S"),
        ("ca013(CLEARANCE)", "M", "ca013-M"),
        (" DR050 ", "7.5", "DR050 -7.5"),
        ("", "S", None),
        (None, "S", None),
        (" ", "S", "-S"),
    ],
)
def test_variant_sku(spark, style, label, expected):
    df = spark.createDataFrame([(style, label)], "s string, l string")
    assert df.select(text.variant_sku("s", "l").alias("r")).first().r == expected


@pytest.mark.parametrize(
    "raw, qty",
    [
        ("7", 7.0), (" 4 ", 4.0), ("2.0", 2.0), ("1e1", 10.0), ("-3", -3.0), ("+3", 3.0),
        ("2.", 2.0), (".5", 0.5), ("0", 0.0), ("\t12\n", 12.0),
        ("n/a", None), ("TBC", None), ("1,5", None), ("NaN", None), ("inf", None),
        (" ", None), ("\xa05", None), ("5\u2028", None), ("5\xa0", None), ("5 ", 5.0), ("1_0", None), ("1d", None),
        ("", None), (None, None), ("--1", None), ("1e", None),
    ],
)
def test_parse_quantity(spark, raw, qty):
    assert one(spark, text.parse_quantity, raw) == qty


def test_parse_quantity_matches_python_rule(spark):
    import re

    rule = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$", re.ASCII)
    samples = ["1", " 1 ", "1.", "-.5e-2", "1e+3", "\x0b7\x0c", "7\r", " 7", "٣", "1 2", "+", "."]
    got = spark.createDataFrame([(s,) for s in samples], "s string").select(
        "s", text.parse_quantity("s").alias("q")
    ).collect()
    for row in got:
        expected = float(row.s.strip(" \t\n\r\x0b\x0c")) if rule.fullmatch(row.s) else None
        assert row.q == expected, row.s


def test_blank_rules(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("0",)], "s string")
    got = [(r.b, r.z) for r in df.select(text.is_blank("s").alias("b"), text.blank_to("s", "0").alias("z")).collect()]
    assert got == [(True, "0"), (True, "0"), (False, " "), (False, "0")]


@pytest.mark.parametrize(
    "name, label", [("qty_xs", "XS"), ("qty_7_5", "7.5"), ("S", "S"), ("7.5", "7.5"), ("qty_10", "10"), ("uk 8", "UK 8"), ("EU_38", "EU_38")]
)
def test_size_label(name, label):
    assert text.size_label(name) == label

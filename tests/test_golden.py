"""The golden case in both modes, and the reduced plan against the full match."""

from golden import (
    EXPORT,
    EXPORT_DOCUMENTED,
    MISSING,
    MISSING_DOCUMENTED,
    export_set,
    missing_set,
    reconciliation,
)


def test_as_coded_counts(spark):
    r = reconciliation(spark)
    assert r.long.count() == 32
    assert r.variants.count() == 10
    assert r.parents.count() == 7
    assert r.matches.count() == 32
    assert r.reconciled.count() == 19


def test_as_coded_export_and_missing(spark):
    r = reconciliation(spark)
    assert export_set(r.export) == EXPORT
    assert missing_set(r.missing) == MISSING


def test_documented_export_and_missing(spark):
    r = reconciliation(spark, "documented")
    assert export_set(r.export) == EXPORT_DOCUMENTED
    assert missing_set(r.missing) == MISSING_DOCUMENTED


def test_option_columns_absent_from_catalog_are_null(spark):
    rows = reconciliation(spark).export.select("option2_name", "option3_value").distinct().collect()
    assert [tuple(r) for r in rows] == [(None, None)]


def test_reduced_reconcile_equals_full_match(spark):
    for mode in ("as_coded", "documented"):
        r = reconciliation(spark, mode)
        reduced, full = r.reconciled, r.reconciled_from_matches()
        assert reduced.exceptAll(full).count() == 0
        assert full.exceptAll(reduced).count() == 0

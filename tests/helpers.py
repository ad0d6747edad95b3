"""Shared test helpers: DuckDB over the Parquet tables, and multiset comparison."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("stock_sheet", "shop_catalog", "stock_snapshots", "catalog_edits", "sheet_uploads", "lineitem", "part")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def sql_rows(con, statement: str) -> tuple[list[str], Counter]:
    rel = con.execute(statement)
    return [d[0] for d in rel.description], rows(rel.fetchall())

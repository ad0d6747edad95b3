"""Every named query against its DuckDB statement, on the small and the odd tables.

The statements follow the rules literally (full fan-out match, windows over
whole groups); the Spark plans reduce before they join. Equal multisets of
rows, with equal column names, on both folders.
"""

import pytest

from helpers import duck, rows, sql_rows
from restock.plans import queries, sql

# Queries whose input is built before the library runs are checked elsewhere.
LIBRARY = sorted(n for n in sql.STATEMENTS if hasattr(queries, n))


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duck(str(data_dir / name)) for name in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", LIBRARY)
def test_query_matches_statement(spark, data_dir, connections, folder, name):
    columns, want = sql_rows(connections[folder], sql.STATEMENTS[name])
    df = getattr(queries, name)(spark, str(data_dir / folder))
    assert df.columns == columns
    got = rows(df.collect())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])

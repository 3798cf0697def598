"""Each SQL-checkable query equals its DuckDB reference SQL, as a multiset
of rows with the same column names, on the regular and the irregular data."""

import math
import os

import duckdb
import pytest

from votedelta import catalog
from votedelta.plans.reference_sql import QUERIES
from votedelta.sources.schemas import TABLES


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def _folders():
    base = os.environ["TEST_DATA_DIR"]
    found = [os.path.join(base, "sf0.01")]
    if os.path.isdir(os.path.join(base, "odd")):
        found.append(os.path.join(base, "odd"))
    return found


@pytest.fixture(scope="module", params=_folders(), ids=os.path.basename)
def folder_and_duck(request):
    con = duckdb.connect()
    for name in TABLES:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{request.param}/{name}.parquet'")
    return request.param, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, folder_and_duck, name):
    folder, con = folder_and_duck
    df = getattr(catalog, name)(spark, folder)
    rel = con.sql(QUERIES[name])
    assert df.columns == rel.columns
    assert _sorted(df.collect()) == _sorted(rel.fetchall())

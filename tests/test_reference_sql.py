"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from chainyard import oracles
from chainyard.plans import catalog
from tests.conftest import as_bag


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(oracles.REFERENCE_FILES))
def test_matches_reference_sql(spark, sf001, name):
    got = getattr(catalog, name)(spark, sf001).collect()
    want = duckdb_rows(sf001, oracles.reference_sql(name))
    assert len(got) == len(want)
    assert as_bag(got) == as_bag(want)

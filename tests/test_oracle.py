"""Every query that plain SQL can state is compared with that SQL, run by
DuckDB over the same tables: the small odd-rows copy and the smallest scale."""

import os

import pytest

from compare import compare, duckdb_for
from genesieve.plans import queries as Q
from genesieve.plans.oracle import ORACLE_SQL

FOLDERS = ["odd", "sf0.001"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_for(path)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, folder, name):
    path, con = folder
    ok, message = compare(getattr(Q, name)(spark, path), con, ORACLE_SQL[name])
    assert ok, message

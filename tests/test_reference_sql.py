"""Each job with reference SQL equals DuckDB's answer over the same tables."""

import os

import duckdb
import pytest

from signalyard.plans import applog, eventlog, ingest, monitor, reports, sync
from signalyard.reference_sql import ORACLE_SQL
from tests.compare import assert_same

MODULES = [ingest, reports, eventlog, monitor, sync, applog]
JSON_COLUMNS = {"ingest_bulk": ("properties",)}


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{sf001}/{f}'")
    return con


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, duck, sf001, name):
    expected = duck.sql(ORACLE_SQL[name]).df()
    got = job(name)(spark, sf001).toPandas()
    assert_same(got, expected, JSON_COLUMNS.get(name, ()))

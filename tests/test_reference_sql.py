"""Every job that has reference SQL returns exactly the rows DuckDB computes.

Runs on the clean smallest scale and on the dirty copy of the tables (nulls,
repeated rows, repeated keys), so each check sees violations.
"""

from __future__ import annotations

import duckdb
import pytest

from docshift import jobs
from docshift.jobs_sql import ORACLE_SQL

from .conftest import multiset

TABLES = ("shop_orders", "order_items", "order_documents", "source_changes", "catalog_columns", "target_export")


def duck_rows(base: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = f"{data_dir}/{folder}"
    got = multiset(getattr(jobs, name)(spark, base).collect())
    want = multiset(duck_rows(base, ORACLE_SQL[name]))
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert got == want

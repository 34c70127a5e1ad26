"""The same results with ANSI mode off, where casts and sizes of nulls behave differently."""

from __future__ import annotations

import pytest

from docshift import jobs
from docshift.jobs_sql import ORACLE_SQL

from .conftest import multiset
from .test_reconcile_brute_force import test_per_key_counts_match_plain_python as per_key_check
from .test_reference_sql import duck_rows


@pytest.fixture
def ansi_off(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize(
    "name", ["quality_gate", "target_counts", "item_line_totals", "money_overflow", "assert_metrics", "expected_documents"]
)
def test_reference_sql_with_ansi_off(ansi_off, data_dir, name):
    base = f"{data_dir}/odd"
    assert multiset(getattr(jobs, name)(ansi_off, base).collect()) == multiset(duck_rows(base, ORACLE_SQL[name]))


def test_per_key_counts_with_ansi_off(ansi_off, data_dir):
    per_key_check(ansi_off, data_dir, "odd")


def test_fingerprint_counts_null_arrays_as_zero(ansi_off, data_dir):
    row = jobs.target_fingerprint(ansi_off, f"{data_dir}/odd").first()
    want = duck_rows(f"{data_dir}/odd", ORACLE_SQL["target_counts"])[0]
    assert (row["document_count"], row["item_count"]) == tuple(want)

"""Extraction of stored tables in key ranges of similar size."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from docshift.sources.key_ranges import extract_ranges


@pytest.mark.parametrize("parts", [1, 4, 16])
def test_ranges_stay_even_where_keys_crowd(spark, parts):
    # nine tenths of the keys lie in a hundredth of the span, one key holds many rows, and the last are beyond a double's precision
    rows = [(k, f"r{k}") for k in range(900)] + [(2**62 + k, "far") for k in range(90)] + [(450, "hot")] * 300 + [(None, "no key")] * 3
    table = spark.createDataFrame(rows, "id bigint, label string")
    read = extract_ranges(table, "id", parts, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ranges").collect()
    assert Counter((r.id, r.label) for r in read) == Counter(rows)
    ranges = {n: [r.id for r in read if r.range_no == n] for n in {r.range_no for r in read}}
    assert sorted(ranges) == list(range(1, len(ranges) + 1)) and len(ranges) <= parts
    assert max(map(len, ranges.values())) <= len(rows) / parts + 305
    bounds = [(min(keys), max(keys)) for _, ids in sorted(ranges.items()) if (keys := [k for k in ids if k is not None])]
    assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))


def test_a_table_without_rows_has_no_ranges(spark):
    table = spark.createDataFrame([], "id bigint")
    assert extract_ranges(table, "id", 4, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ranges").count() == 0

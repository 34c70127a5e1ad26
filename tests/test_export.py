"""Reading the JSON-lines export: Spark results against a plain-Python reading of every line."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from docshift.sources.export import malformed_export_values, parse_target_export

from .conftest import multiset

_INT = re.compile(r"-?[0-9]+")
_MONEY = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
_SPACE = " \t\n\r\f\v"


class Lit(str):
    """A JSON number as written."""


def load(body):
    def reject(token):
        raise ValueError(token)

    try:
        value = json.loads(body, parse_int=Lit, parse_float=Lit, parse_constant=reject)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def int_like(v, bits=64):
    if isinstance(v, str) and _INT.fullmatch(v):
        n = int(v)
        return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None
    return None


def text(v):
    return v if isinstance(v, str) and not isinstance(v, Lit) else None


def money(v):
    return str(v) if isinstance(v, str) else None


def parse(body):
    v = load(body)
    if v is None:
        return None
    key = int_like(v.get("_id"))
    if key is None:
        return None
    c = v.get("customer")
    customer = (int_like(c.get("id")), text(c.get("name")), text(c.get("email"))) if isinstance(c, dict) else None
    raw = v.get("items")
    items = [
        (
            int_like(e.get("id")),
            int_like(e.get("lineNumber"), 32),
            text(e.get("sku")),
            int_like(e.get("quantity"), 32),
            money(e.get("unitPrice")),
            money(e.get("lineTotal")),
        )
        for e in (raw if isinstance(raw, list) else [])
        if isinstance(e, dict)
    ]
    m = v.get("migration")
    migration = (text(m.get("source")), text(m.get("mode"))) if isinstance(m, dict) else None
    return (
        key,
        customer,
        text(v.get("orderedAt")),
        text(v.get("updatedAt")),
        text(v.get("status")),
        items,
        money(v.get("orderTotal")),
        migration,
    )


def json_int(v):
    return isinstance(v, Lit) and bool(_INT.fullmatch(v))


def valid_money(v):
    if json_int(v):
        return True
    return isinstance(v, str) and not isinstance(v, Lit) and bool(_MONEY.fullmatch(v.strip(_SPACE)))


def problems(line, body):
    v = load(body)
    if v is None:
        return (line, True, False, 0, 0, 0)
    bad_key = not json_int(v.get("_id"))
    raw = v.get("items")
    objs, bad_items = [], 0
    if raw is not None:
        if not isinstance(raw, list):
            bad_items = 1
        else:
            bad_items = sum(1 for e in raw if not isinstance(e, dict))
            objs = [e for e in raw if isinstance(e, dict)]
    bad_money = int(not valid_money(v.get("orderTotal"))) + sum(
        int(not valid_money(o.get("unitPrice"))) + int(not valid_money(o.get("lineTotal"))) for o in objs
    )
    bad_numbers = sum(int(not json_int(o.get(k))) for o in objs for k in ("id", "lineNumber", "quantity"))
    if bad_key or bad_items or bad_money or bad_numbers:
        return (line, False, bad_key, bad_items, bad_money, bad_numbers)
    return None


def export_rows(path):
    table = pq.read_table(path).to_pylist()
    return [(r["export_line"], r["body"]) for r in table]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_parse_matches_plain_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/target_export.parquet"
    got = multiset(parse_target_export(spark.read.parquet(path)).collect())
    want = multiset([p for p in (parse(b) for _, b in export_rows(path)) if p is not None])
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_malformed_counts_match_plain_python(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/target_export.parquet"
    got = multiset(malformed_export_values(spark.read.parquet(path)).collect())
    want = multiset([p for p in (problems(line, b) for line, b in export_rows(path)) if p is not None])
    assert got == want


def test_made_up_lines(spark):
    # made-up export lines covering each kind of problem
    lines = [
        (1, '{"_id": 7, "orderTotal": 25.00, "items": [{"id": 1, "lineNumber": 1, "quantity": 2, "unitPrice": "1.00", "lineTotal": 2}]}'),
        (2, '{"_id": "8", "orderTotal": "NaN", "items": {"id": 1}}'),
        (3, '{"_id": true, "orderTotal": 1.5, "items": [1, null, {"id": 1.5, "quantity": true}]}'),
        (4, "[1, 2]"),
        (5, '{"_id": 9, "trunc'),
        (6, '{"_id": 10, "orderTotal": " 1e2 "}'),
    ]
    df = spark.createDataFrame(lines, "export_line bigint, body string")
    got = {r.export_line: tuple(r)[1:] for r in malformed_export_values(df).collect()}
    # a JSON fraction is not valid money, even when it has two decimals
    assert got[1] == (False, False, 0, 1, 0)
    assert got[2] == (False, True, 1, 1, 0)
    assert got[3] == (False, True, 2, 3, 3)
    assert got[4] == (True, False, 0, 0, 0) and got[5] == (True, False, 0, 0, 0)
    assert 6 not in got
    parsed = {r["_id"]: r for r in parse_target_export(df).collect()}
    assert sorted(parsed) == [7, 8, 10]
    assert parsed[7]["orderTotal"] == "25.00" and parsed[7]["items"][0]["lineTotal"] == "2"
    assert parsed[8]["items"] == [] and parsed[10]["orderTotal"] == " 1e2 "


def test_ids_are_whole_digit_texts_of_any_length(spark):
    # made-up export lines: a zero-padded id and one with a trailing line break
    bodies = ['{"_id": "%s7"}' % ("0" * 64), '{"_id": "8\\n"}']
    export = spark.createDataFrame(list(enumerate(bodies)), "export_line long, body string")
    assert [d["_id"] for d in parse_target_export(export).collect()] == [7]


def test_lines_pass_through_python_once(spark):
    export = spark.createDataFrame([(1, '{"_id": 7}')], "export_line bigint, body string")
    for read in (parse_target_export, malformed_export_values):
        plan = read(export)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1

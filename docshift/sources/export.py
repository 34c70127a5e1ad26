"""Typed reads of an untyped JSON-lines export of the document collection.

Spark's JSON readers turn a number into a double before it can be seen as
text, which would round money such as ``69.9500000000000000001``.  So each
line first passes through :func:`tag_scalars`, an Arrow-batched helper that
parses the JSON with the standard library and rewrites every scalar as tagged
text that keeps its literal: ``n:<number as written>``, ``s:<text>``,
``b:true``/``b:false``; JSON null stays null.  Everything after that - typing,
coercion, validity counts - is ordinary Spark (``from_json`` with string
leaves, regular expressions, higher-order functions).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.money import is_money_text

_TOP = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("_id", "customer", "orderedAt", "updatedAt", "status", "items", "orderTotal", "migration")
    ]
)
_CUSTOMER = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "name", "email")])
_ITEM = T.StructType(
    [T.StructField(n, T.StringType()) for n in ("id", "lineNumber", "sku", "quantity", "unitPrice", "lineTotal")]
)
_PROVENANCE = T.StructType([T.StructField(n, T.StringType()) for n in ("source", "mode")])
_INTEGER = r"^[ns]:-?[0-9]+\z"
_JSON_INTEGER = r"^n:-?[0-9]+\z"


def _make_tagger():
    """Build the Arrow-batched tagger; everything it needs is defined inside, so it ships by value."""

    def tag_one(body):
        import json

        class Literal(str):
            """A JSON number kept as the text it was written with."""

        def reject(token):
            raise ValueError(token)

        def tag(value):
            if isinstance(value, dict):
                return {k: tag(v) for k, v in value.items()}
            if isinstance(value, list):
                return [tag(v) for v in value]
            if isinstance(value, bool):
                return "b:true" if value else "b:false"
            if isinstance(value, Literal):
                return "n:" + value
            if isinstance(value, str):
                return "s:" + value
            return None

        if body is None:
            return None
        try:
            parsed = json.loads(body, parse_int=Literal, parse_float=Literal, parse_constant=reject)
        except (ValueError, RecursionError):
            return None
        if not isinstance(parsed, dict):
            return None
        return json.dumps(tag(parsed), ensure_ascii=False, separators=(",", ":"))

    def tag_scalars(bodies: pd.Series) -> pd.Series:
        return bodies.map(tag_one)

    # declared non-deterministic so that Spark calls it once per line, not again for every filter and field
    return F.pandas_udf(tag_scalars, T.StringType()).asNondeterministic(), tag_one


# JSON object text with every scalar tagged; null when the body is not a JSON object.
tag_scalars, tag_json_text = _make_tagger()


def _integer(v: Column, dtype: str = "bigint") -> Column:
    return F.when(v.rlike(_INTEGER), F.substring(v, 3, 1 << 30).try_cast(dtype))


def _text(v: Column) -> Column:
    return F.when(v.startswith("s:"), F.substring(v, 3, 1 << 30))


def _money_text(v: Column) -> Column:
    return F.when(v.startswith("s:") | v.startswith("n:"), F.substring(v, 3, 1 << 30))


def _is_object(v: Column) -> Column:
    return F.coalesce(v.startswith("{"), F.lit(False))


def _valid_money(v: Column) -> Column:
    return F.coalesce(
        v.rlike(_JSON_INTEGER) | (v.startswith("s:") & is_money_text(F.substring(v, 3, 1 << 30))),
        F.lit(False),
    )


def tagged_export(export: DataFrame) -> DataFrame:
    """``export_line, body`` plus the tagged top-level fields ``t`` (null when unreadable)."""
    tagged = export.select("export_line", "body", tag_scalars(F.col("body")).alias("_tagged"))
    return tagged.select(
        "export_line",
        "body",
        F.col("_tagged").isNull().alias("unreadable"),
        F.from_json("_tagged", _TOP).alias("t"),
    )


def _items_array(t: Column) -> Column:
    return F.when(F.coalesce(t["items"].startswith("["), F.lit(False)), F.from_json(t["items"], T.ArrayType(T.StringType())))


def parse_target_export(export: DataFrame) -> DataFrame:
    """Typed documents from export lines whose body is an object with an integer-like ``_id``."""
    return typed_documents(tagged_export(export))


def typed_documents(tagged: DataFrame) -> DataFrame:
    """:func:`parse_target_export` for lines that :func:`tagged_export` has read."""
    t = F.col("t")
    raw_items = _items_array(t)
    objects = F.filter(F.coalesce(raw_items, F.array().cast(T.ArrayType(T.StringType()))), lambda e: _is_object(e))
    # each element is parsed once; its fields are then read from the parsed struct
    parsed = F.transform(objects, lambda e: F.from_json(e, _ITEM))
    items = F.transform(
        parsed,
        lambda o: F.struct(
            _integer(o["id"]).alias("id"),
            _integer(o["lineNumber"], "int").alias("lineNumber"),
            _text(o["sku"]).alias("sku"),
            _integer(o["quantity"], "int").alias("quantity"),
            _money_text(o["unitPrice"]).alias("unitPrice"),
            _money_text(o["lineTotal"]).alias("lineTotal"),
        ),
    )
    customer = F.from_json(t["customer"], _CUSTOMER)
    migration = F.from_json(t["migration"], _PROVENANCE)
    return (
        tagged.where(~F.col("unreadable"))
        .select(
            _integer(t["_id"]).alias("_id"),
            F.when(
                _is_object(t["customer"]),
                F.struct(
                    _integer(customer["id"]).alias("id"),
                    _text(customer["name"]).alias("name"),
                    _text(customer["email"]).alias("email"),
                ),
            ).alias("customer"),
            _text(t["orderedAt"]).alias("orderedAt"),
            _text(t["updatedAt"]).alias("updatedAt"),
            _text(t["status"]).alias("status"),
            items.alias("items"),
            _money_text(t["orderTotal"]).alias("orderTotal"),
            F.when(
                _is_object(t["migration"]),
                F.struct(_text(migration["source"]).alias("source"), _text(migration["mode"]).alias("mode")),
            ).alias("migration"),
        )
        .where(F.col("_id").isNotNull())
    )


def malformed_export_values(export: DataFrame) -> DataFrame:
    """Per export line with a problem: unreadable flag and counts of bad keys, items, money and numbers."""
    return malformed_values(tagged_export(export))


def malformed_values(tagged: DataFrame) -> DataFrame:
    """:func:`malformed_export_values` for lines that :func:`tagged_export` has read."""
    t = F.col("t")
    raw_items = _items_array(t)
    arr = F.coalesce(raw_items, F.array().cast(T.ArrayType(T.StringType())))
    objects = F.filter(arr, lambda e: _is_object(e))
    parsed_objects = F.transform(objects, lambda e: F.from_json(e, _ITEM))
    not_a_list = t["items"].isNotNull() & raw_items.isNull()
    bad_items = not_a_list.cast("int") + F.size(F.filter(arr, lambda e: ~_is_object(e)))
    bad_money = (~_valid_money(t["orderTotal"])).cast("int") + F.aggregate(
        parsed_objects,
        F.lit(0),
        lambda acc, o: acc + (~_valid_money(o["unitPrice"])).cast("int") + (~_valid_money(o["lineTotal"])).cast("int"),
    )

    def not_int(v: Column) -> Column:
        return (~F.coalesce(v.rlike(_JSON_INTEGER), F.lit(False))).cast("int")

    bad_numbers = F.aggregate(
        parsed_objects, F.lit(0), lambda acc, o: acc + not_int(o["id"]) + not_int(o["lineNumber"]) + not_int(o["quantity"])
    )
    unreadable = F.col("unreadable")
    zero = F.lit(0)
    counted = tagged.select(
        "export_line",
        unreadable.alias("unreadable"),
        F.when(unreadable, F.lit(False)).otherwise(~F.coalesce(t["_id"].rlike(_JSON_INTEGER), F.lit(False))).alias("bad_key"),
        F.when(unreadable, zero).otherwise(bad_items).cast("int").alias("bad_items"),
        F.when(unreadable, zero).otherwise(bad_money).cast("int").alias("bad_money"),
        F.when(unreadable, zero).otherwise(bad_numbers).cast("int").alias("bad_numbers"),
    )
    return counted.where(
        F.col("unreadable") | F.col("bad_key") | (F.col("bad_items") > 0) | (F.col("bad_money") > 0) | (F.col("bad_numbers") > 0)
    )

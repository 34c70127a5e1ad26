"""Expected target documents, derived from the source tables by Spark SQL alone.

``expected_documents.sql`` is filled in from a mapping: its fields are rendered as SQL here, apart from the
build's column functions, so a bug in the build cannot reconcile with itself.
"""

from __future__ import annotations

from importlib import resources
from string import Template

from pyspark.sql import DataFrame

from docshift.mapping import ORDERS, DocumentMapping, Fields, Value

EXPECTED_SQL = Template(resources.files("docshift.plans").joinpath("expected_documents.sql").read_text())

_FORMS = {
    "plain": "{0}",
    "text": "trim({0})",
    "lower": "lower(trim({0}))",
    "upper": "upper(trim({0}))",
    "name": "concat_ws(' ', trim({0}), trim({1}))",
    "money": "CAST({0} AS STRING)",
    "utc": "concat(replace(CAST(timestampadd(SECOND, unix_seconds({0}), TIMESTAMP_NTZ '1970-01-01 00:00:00') AS STRING), ' ', 'T'), 'Z')",
}


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _rendered(value: Value | Fields, m: DocumentMapping) -> str:
    if isinstance(value, dict):
        return f"named_struct({', '.join(f"'{m.expected_name(name)}', {_rendered(v, m)}" for name, v in value.items())})"
    if value.form == "line_total":
        return "CAST(_line_total AS STRING)"
    return _FORMS[value.form].format(*map(_quoted, value.columns))


def expected_sql(m: DocumentMapping) -> str:
    """The SQL text for a mapping; ``{parents}`` and ``{children}`` are the two source tables."""
    columns = ("parent_key", "child_key", "child_parent_key", "child_order", "delete_flag", "quantity", "price")
    return EXPECTED_SQL.substitute(
        {c: _quoted(getattr(m, c)) for c in columns},
        child=_rendered(m.child, m),
        own_fields=",\n        ".join(f"{_rendered(m.document[name], m)} AS {_quoted(m.expected_name(name))}" for name in m.own_fields),
        own_names=", ".join(f"p.{_quoted(m.expected_name(name))}" for name in m.own_fields),
        children_name=_quoted(m.expected_name(m.field_of("children"))),
        total_name=_quoted(m.expected_name(m.field_of("total"))),
    )


def expected_documents(parents: DataFrame, children: DataFrame, m: DocumentMapping = ORDERS) -> DataFrame:
    """What the target should hold for every active parent row, with money as text."""
    return parents.sparkSession.sql(expected_sql(m), parents=parents, children=children)

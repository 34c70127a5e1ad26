"""Exact money as ``Column -> Column`` expressions.

Typed money is a fixed decimal and is never a float.  Money read back from a
document store travels as text, so reconciliation has to compare texts as
exact numbers at any scale: ``69.950`` equals ``69.95``, while
``69.9500000000000000001`` does not, and ``NaN``, ``Infinity``, empty text or
junk are *invalid* rather than unequal.  Casting to a decimal would round such
texts into false matches, so a text is first parsed into

* ``canon`` - a canonical text (sign, significant digits, exponent) that is
  equal for two texts exactly when their numbers are equal, and
* ``cents`` / ``sub`` - an exact two-part integer form, ``value = cents / 10^2 +
  sub / 10^30``, used for exact sums and products.

Everything is built from regular expressions and decimal arithmetic, so it runs
in the JVM without Python.  A valid text, once trimmed, is an optional sign,
digits with an optional point, and an optional exponent; the reading itself
lives in ``money.sql`` as session SQL functions.
"""

from __future__ import annotations

from decimal import Decimal
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.mapping import LINE_MONEY, ORDER_MONEY

WHOLE = T.DecimalType(38, 0)
SUB_DIGITS = 28  # digits kept beyond the second decimal place in the exact form


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_total(quantity: Column | str, price: Column | str, dtype: T.DecimalType = LINE_MONEY) -> Column:
    """Exact ``quantity x price`` as ``dtype``; null when an input is null or the product does not fit."""
    product = F.try_multiply(_col(quantity).cast(T.DecimalType(10, 0)), _col(price))
    return product.try_cast(dtype)


def to_money(c: Column | str, dtype: T.DecimalType = ORDER_MONEY) -> Column:
    """Cast to a fixed decimal; null when the value does not fit."""
    return _col(c).try_cast(dtype)


def money_text(c: Column | str) -> Column:
    """A decimal as plain text with its scale: minus if negative, no grouping, no exponent."""
    return _col(c).cast("string")


_FUNCTIONS_SQL = resources.files("docshift.functions").joinpath("money.sql").read_text()
PARSE_FUNCTION = "docshift_parse_money"


def register_money_functions(spark: SparkSession) -> None:
    """Register the money-reading SQL functions in the session (idempotent)."""
    for statement in _FUNCTIONS_SQL.split("\n;\n"):
        if statement.strip():
            spark.sql(statement)


def ensure_money_functions() -> None:
    """Make sure the active session has the money-reading SQL functions."""
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("parse_money needs an active Spark session")
    if not spark.catalog.functionExists(PARSE_FUNCTION):
        register_money_functions(spark)


def parse_money(c: Column | str) -> Column:
    """Parse a money text into ``struct<valid, canon, on_scale, cents, sub>``.

    ``valid`` is false for null, junk, ``NaN`` and ``Infinity``.  ``canon`` is a
    canonical text equal exactly for equal numbers.  ``on_scale`` is true when no
    non-zero digit lies beyond the second decimal place.  ``cents`` and ``sub``
    give the exact value as ``cents / 100 + sub / 10^30``; they are null when the
    value needs more than 36 integer digits or more than 30 decimal places.

    The reading is the SQL function ``docshift_parse_money`` (``money.sql``),
    registered in the active session on first use: one call per use keeps
    plans small, and plain two-decimal text takes a direct path.
    """
    ensure_money_functions()
    return F.call_function(PARSE_FUNCTION, _col(c))


def is_money_text(c: Column | str) -> Column:
    """True when the text is valid money (same rule as ``parse_money``); usable inside lambdas."""
    t = F.trim(_col(c), F.lit(" \t\n\r\f\u000b"))
    return F.coalesce(t.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"), F.lit(False))


def money_value(parsed: Column) -> Column:
    """The exact value of a parsed on-scale money text as ``decimal(38,2)``, else null."""
    return F.when(
        parsed["on_scale"], F.try_multiply(parsed["cents"], F.lit(Decimal("0.01"))).try_cast(ORDER_MONEY)
    )


def money_equal(left: Column, right: Column) -> Column:
    """Exact, scale-blind equality of two parsed money texts; null when either side is invalid."""
    return F.when(left["valid"] & right["valid"], left["canon"] == right["canon"])


def exact_equal(cents_a: Column, sub_a: Column, cents_b: Column, sub_b: Column) -> Column:
    """Exact equality of two values in the two-part form; null when a part is unknown."""
    cents_gap = F.try_subtract(cents_a, cents_b)
    sub_gap = F.try_subtract(sub_b, sub_a)
    scaled = F.try_multiply(cents_gap, F.lit(str(10**SUB_DIGITS)).cast(WHOLE)).try_cast(WHOLE)
    known = cents_gap.isNotNull() & sub_gap.isNotNull()
    return F.when(known, F.coalesce(scaled == sub_gap, F.lit(False)))


def _bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


_GROUP = 9  # digits of one group in the form without limits
_LONG = 1_000_000_000


def _digit_groups(text: Column, sign: int) -> Column:
    """A valid money text as an array of (place, value): groups of nine digits, ``place`` groups left of the point."""
    pattern = r"^\s*([+-]?)([0-9]*)(?:[.]([0-9]*))?(?:[eE]([+-]?[0-9]+))?\s*\z"
    part = lambda k: F.regexp_extract(text, pattern, k)
    exponent = F.when(part(4) == "", F.lit(0).cast("long")).otherwise(part(4).try_cast("long"))
    signed = F.when(part(1) == "-", F.lit(-sign)).otherwise(F.lit(sign)).cast("long")
    digits = F.regexp_replace(F.concat(part(2), part(3)), "^0+", "")
    read = F.struct(digits.alias("digits"), (exponent - F.length(part(3))).alias("lowest"), signed.alias("sign"))

    def cut(n: Column) -> Column:
        """From digits filled up to whole groups on both sides."""
        value = lambda k: F.substring(n["text"], F.length(n["text"]) - _GROUP * (k + 1) + 1, F.lit(_GROUP)).cast("long")
        group = lambda k: F.struct((n["place"] + k).alias("place"), (n["sign"] * value(k)).alias("value"))
        return F.transform(F.sequence(F.lit(0), (F.length(n["text"]) / _GROUP).cast("int") - 1), group)

    def filled(r: Column) -> Column:
        right = F.pmod(r["lowest"], F.lit(_GROUP)).cast("int")
        size = (F.ceil((F.length(r["digits"]) + right) / _GROUP) * _GROUP).cast("int")
        text = F.lpad(F.concat(r["digits"], F.repeat(F.lit("0"), right)), size, F.lit("0"))
        return F.struct(text.alias("text"), F.call_function("div", r["lowest"] - right, F.lit(_GROUP)).alias("place"), r["sign"].alias("sign"))

    none = F.array().cast("array<struct<place:bigint,value:bigint>>")
    return _bound(read, lambda r: F.when(r["digits"] == "", none).otherwise(_bound(filled(r), cut)))


def is_long_money(text: Column) -> Column:
    """Whether a money text may be too long for the two-part form of :func:`parse_money`, or for sums in it."""
    return F.coalesce((F.length(text) > 28) | text.rlike("[eE]"), F.lit(False))


def sums_to(texts: Column, total: Column) -> Column:
    """Whether an array of valid money texts adds up to ``total``, whatever their length.

    Groups of digits are summed place by place, ``total`` taken off, and carried upwards: nothing may be left.
    Null if an exponent has more than 18 digits.
    """
    groups = F.array_sort(F.concat(F.flatten(F.transform(texts, lambda t: _digit_groups(t, 1))), _digit_groups(total, -1)))
    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("left"), F.lit(True).alias("even"))

    def add(state: Column, group: Column) -> Column:
        gap = group["place"] - state["place"]
        unit = F.when(gap == 0, F.lit(1)).when(gap == 1, F.lit(_LONG)).otherwise(F.lit(_LONG * _LONG)).cast("long")
        # what is left of lower places must be whole units of this one
        carries = (state["left"] == 0) | ((gap <= 2) & (state["left"] % unit == 0))
        carried = F.when(state["left"] == 0, F.lit(0).cast("long")).otherwise(F.call_function("div", state["left"], unit))
        return F.struct(group["place"].alias("place"), (carried + group["value"]).alias("left"), (state["even"] & carries).alias("even"))

    return F.aggregate(groups, start, add, lambda s: s["even"] & (s["left"] == 0))


def sum_parts(parsed_array: Column, value=lambda x: x) -> Column:
    """Exact sum of an array of parsed money texts as ``struct<cents, sub>``."""
    zero = F.lit(0).cast(WHOLE)
    start = F.struct(zero.alias("cents"), zero.alias("sub"))
    return F.aggregate(
        parsed_array,
        start,
        lambda acc, x: F.struct(
            F.try_add(acc["cents"], value(x)["cents"]).try_cast(WHOLE).alias("cents"),
            F.try_add(acc["sub"], value(x)["sub"]).try_cast(WHOLE).alias("sub"),
        ),
    )


def text_class(parsed: Column) -> Column:
    """``invalid``, ``on_scale`` or ``off_scale`` for a parsed money text."""
    return (
        F.when(~parsed["valid"], F.lit("invalid"))
        .when(parsed["on_scale"], F.lit("on_scale"))
        .otherwise(F.lit("off_scale"))
    )

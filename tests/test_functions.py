"""Column functions against brute-force Python: exact money, canonical JSON, fingerprints."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

from pyspark.sql import functions as F
from pyspark.sql import types as T
from docshift.functions.money import money_value, parse_money, text_class

# Made-up money texts: plain, scaled, exponent forms, junk and off-scale values.
MONEY_TEXTS = [
    "69.95", "69.950", "69.9500000000000000001", "-0.00", "0", "00.10", ".1", "1.", "1e2", "1.1e2",
    "-1.5E-1", " 25.0 ", "NaN", "Infinity", "", "not-money", "+3.00", "1e-40", "1e50", "12.345",
    "-12.34", None, "1116724.2400000000000000001", "100", "\t7.50\n", "1e", "--1", "1.2.3", "0.001e3",
]


def exact(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    return value if value.is_finite() else None


def test_money_equality_matches_exact_decimals(spark):
    rows = spark.createDataFrame([(t,) for t in MONEY_TEXTS], "t string").select("t", parse_money("t").alias("p")).collect()
    for a in rows:
        for b in rows:
            x, y = exact(a.t), exact(b.t)
            want = None if x is None or y is None else x == y
            got = None if not (a.p.valid and b.p.valid) else a.p.canon == b.p.canon
            assert want == got, (a.t, b.t)


def test_money_validity_rule_matches_parser(spark):
    from docshift.functions.money import is_money_text

    rows = spark.createDataFrame([(t,) for t in MONEY_TEXTS], "t string").select(
        parse_money("t")["valid"].alias("a"), is_money_text("t").alias("b")
    ).collect()
    assert all(r.a == r.b for r in rows)


def test_money_exact_parts_reconstruct_the_value(spark):
    rows = spark.createDataFrame([(t,) for t in MONEY_TEXTS], "t string").select("t", parse_money("t").alias("p")).collect()
    for r in rows:
        value = exact(r.t)
        if value is not None and r.p.cents is not None:
            assert Decimal(r.p.cents) / 100 + Decimal(r.p.sub) / Decimal(10) ** 30 == value, r.t


def test_money_classes_and_values(spark):
    df = spark.createDataFrame([(t,) for t in MONEY_TEXTS if t is not None], "t string")
    got = {r.t: (r.c, r.v) for r in df.select("t", text_class(parse_money("t")).alias("c"), money_value(parse_money("t")).alias("v")).collect()}
    for text, (cls, value) in got.items():
        d = exact(text)
        if d is None:
            assert cls == "invalid", text
        elif d == d.quantize(Decimal("0.01")) if abs(d) < Decimal("1e36") else True:
            assert cls == "on_scale", text
            if abs(d) < Decimal("1e36"):
                assert value == d, text
        else:
            assert cls == "off_scale" and value is None, text


# Made-up documents with awkward text: quotes, backslashes, control characters, non-ASCII.
DOC_TYPE = T.StructType(
    [
        T.StructField("_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("Zeta", T.StringType()),
        T.StructField("items", T.ArrayType(T.StructType([T.StructField("b", T.LongType()), T.StructField("a", T.StringType())]))),
        T.StructField("nested", T.StructType([T.StructField("y", T.StringType()), T.StructField("x", T.LongType())])),
    ]
)
DOCS = [
    (1, 'quote " and back\\slash', "tab\tnew\nline\rcr\bbs\fff", [(2, "x"), None, (None, None)], ("é ü 漢", -5)),
    (2, "ctl \u0001\u001b\u001f\u000b\u007f", None, None, None),
    (3, "literal \\u001B text", "ß", [], ("", 0)),
]


def python_canonical(row):
    def obj(v, t):
        if v is None:
            return None
        if isinstance(t, T.StructType):
            return {f.name: obj(x, f.dataType) for f, x in zip(t.fields, v)}
        if isinstance(t, T.ArrayType):
            return [obj(x, t.elementType) for x in v]
        return v

    return json.dumps(obj(row, DOC_TYPE), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_money_texts_beyond_every_fixed_size(spark):
    from docshift.functions.money import money_value, parse_money, text_class

    long = "7" * 33 + ".25"
    texts = {
        long: ("on_scale", Decimal(long)),
        "1e99999999999": ("on_scale", None),
        "10E+99999999998": ("on_scale", None),
        "1e-99999999999": ("off_scale", None),
        "0e99999999999": ("on_scale", Decimal("0.00")),
        "12.34 ": ("invalid", None),
        "12.34\u0085": ("invalid", None),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_money("t").alias("p"))
    found = {r.t: r for r in rows.select("t", text_class(F.col("p")).alias("c"), money_value(F.col("p")).alias("v"), "p.canon").collect()}
    assert {t: (r.c, r.v) for t, r in found.items()} == texts
    assert found["1e99999999999"].canon == found["10E+99999999998"].canon


def test_sums_of_any_length_are_exact(spark):
    import random
    from decimal import Context, Decimal

    from docshift.functions.money import sums_to

    rng = random.Random(2)
    exact = Context(prec=2000)

    def text():
        """A made-up money text of up to 60 digits on either side of the point."""
        whole, part = (str(rng.randrange(10 ** rng.choice([1, 9, 18, 60]))) for _ in range(2))
        return rng.choice(["", "-", "+"]) + rng.choice(["", "00"]) + whole + rng.choice(["", ".", f".{part}"]) + rng.choice(["", "", "e3", "E-40", "e+70"])

    rows = []
    for _ in range(300):
        texts = [text() for _ in range(rng.randrange(6))]
        total = Decimal(0)
        for t in texts:
            total = exact.add(total, Decimal(t))
        rows.append((texts, format(total, "f"), True))
        rows.append((texts, format(exact.add(total, Decimal(1).scaleb(rng.randrange(-100, 80), exact)), "f"), False))
    rows += [(["1" * 60, "0." + "0" * 30 + "1"], "1" * 60 + "." + "0" * 30 + "1", True), (["1e2000000000"], "1e3000000000", False), ([" 5 "], "5.0", True)]
    found = spark.createDataFrame(rows, "texts array<string>, total string, equal boolean")
    assert found.where(sums_to(F.col("texts"), F.col("total")) != F.col("equal")).count() == 0

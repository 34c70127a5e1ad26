"""Column expressions: text normalisation, UTC text, exact money and canonical JSON."""
from docshift.functions.money import (
    exact_equal,
    line_total,
    money_equal,
    money_text,
    money_value,
    parse_money,
    sum_parts,
    text_class,
    to_money,
)
from docshift.functions.text import compose_name, normalize_text, utc_text

__all__ = [
    "compose_name",
    "exact_equal",
    "line_total",
    "money_equal",
    "money_text",
    "money_value",
    "normalize_text",
    "parse_money",
    "sum_parts",
    "text_class",
    "to_money",
    "utc_text",
]

"""Column expressions shared by the operators."""

from faena.functions.dates import is_monday, month_label, month_of, parse_month, parse_week
from faena.functions.numbers import plain_decimal, must_be_decimal
from faena.functions.text import composite_label, distinct_members, fold_name, utrim

__all__ = [
    "composite_label", "distinct_members", "fold_name", "is_monday",
    "month_label", "month_of", "parse_month", "parse_week", "plain_decimal",
    "must_be_decimal", "utrim",
]

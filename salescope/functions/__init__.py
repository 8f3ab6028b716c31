"""Shared column expressions, all built from Spark's own functions so they stay in generated code."""

from salescope.functions.dates import days_between, month_label, month_start, quarter_label, quarter_start, year_label, year_start
from salescope.functions.draws import hash_draw
from salescope.functions.money import MONEY, money, percent, rounded_quotient
from salescope.functions.text import derive_email

__all__ = [
    "MONEY",
    "days_between",
    "derive_email",
    "hash_draw",
    "money",
    "month_label",
    "month_start",
    "percent",
    "quarter_label",
    "quarter_start",
    "rounded_quotient",
    "year_label",
    "year_start",
]

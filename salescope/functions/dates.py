"""Calendar periods and day counts.

Reports group on the first day of the period (a compact ``date`` key that shuffles
cheaply) and print the label only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def year_start(d: Column) -> Column:
    return F.trunc(d, "year")


def month_label(d: Column) -> Column:
    """``yyyy-MM``, e.g. 2024-03."""
    return F.date_format(d, "yyyy-MM")


def year_label(d: Column) -> Column:
    """Four-digit year as text."""
    return F.date_format(d, "yyyy")


def quarter_label(d: Column) -> Column:
    """Year, ``-Q`` and the quarter number, e.g. 2024-Q1."""
    return F.concat(F.date_format(d, "yyyy"), F.lit("-Q"), F.quarter(d).cast("string"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as ``bigint`` (negative when ``later`` is earlier)."""
    return F.datediff(later, earlier).cast("bigint")

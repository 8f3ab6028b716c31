"""Text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def derive_email(name: Column, customer_id: Column, domain: str = "example.com") -> Column:
    """Lower-cased name with every space (U+0020) turned into a dot, then the id, '@' and the domain.

    Other characters, including leading or trailing spaces turned dots and non-ASCII letters,
    are kept. Null when the name is null.
    """
    return F.concat(
        F.replace(F.lower(name), F.lit(" "), F.lit(".")),
        customer_id.cast("string"),
        F.lit("@"),
        F.lit(domain),
    )

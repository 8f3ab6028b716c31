"""Table preparation: filling derived attributes, numbering, flattening nested catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from salescope.functions.text import derive_email
from salescope.operators.sampling import assign_surrogate_keys


def fill_missing_emails(customers: DataFrame, domain: str = "example.com") -> DataFrame:
    """Per distinct customer row: the stored email, or one derived from name and id; ``derived`` flags the latter."""
    stored = F.col("email")
    made = derive_email(F.col("customer_name"), F.col("customer_id"), domain)
    return customers.dropDuplicates().select(
        "customer_id",
        F.coalesce(stored, made).alias("email"),
        (stored.isNull() & F.col("customer_name").isNotNull()).alias("derived"),
    )


def number_by_signup(customers: DataFrame) -> DataFrame:
    """Number distinct customer rows 1..N in signup order (nulls last), then id, then the other columns."""
    rows = customers.dropDuplicates()
    order = [F.asc_nulls_last("signup_date"), F.asc("customer_id")] + [F.asc_nulls_first(c) for c in rows.columns if c not in ("signup_date", "customer_id")]
    return assign_surrogate_keys(rows, order, "customer_seq").select(F.col("customer_seq").cast("bigint"), "customer_id", "signup_date")


def flatten_catalog(catalog: DataFrame, name_col: str = "category_name", list_col: str = "products") -> DataFrame:
    """One row per product of a nested catalogue (a category name with its list of product names).

    The catalogue is either one row per category (``name_col``, ``list_col``) or rows holding a
    map from category name to product list in ``list_col``. ``category_id`` numbers category
    names from 1 in ascending code-point order; ``position`` is the product's 1-based place in
    its list. Categories with empty or null lists have no row.
    """
    if isinstance(catalog.schema[list_col].dataType, MapType):
        catalog = catalog.select(F.explode(list_col).alias(name_col, list_col))
    numbered = assign_surrogate_keys(catalog.select(name_col, list_col), [F.asc(name_col)], "category_id")
    return numbered.select(
        F.col("category_id").cast("bigint"),
        F.col(name_col).alias("category_name"),
        F.posexplode(list_col).alias("pos", "product_name"),
    ).select("category_id", "category_name", (F.col("pos") + 1).cast("int").alias("position"), "product_name")

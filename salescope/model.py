"""The five-table shop model: declared schemas, keys, required columns, allowed values and references.

customers 1-* shop_orders 1-* order_items *-1 products *-1 categories
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY_COLUMN = DecimalType(12, 2)

SCHEMAS: dict[str, StructType] = {
    "categories": StructType(
        [
            StructField("category_id", LongType()),
            StructField("category_name", StringType()),
        ]
    ),
    "products": StructType(
        [
            StructField("product_id", LongType()),
            StructField("product_name", StringType()),
            StructField("category_id", LongType()),
            StructField("unit_price", MONEY_COLUMN),
            StructField("unit_cost", MONEY_COLUMN),
        ]
    ),
    "customers": StructType(
        [
            StructField("customer_id", LongType()),
            StructField("customer_name", StringType()),
            StructField("email", StringType()),
            StructField("city", StringType()),
            StructField("state", StringType()),
            StructField("signup_date", DateType()),
            StructField("segment", StringType()),
        ]
    ),
    "shop_orders": StructType(
        [
            StructField("order_id", LongType()),
            StructField("customer_id", LongType()),
            StructField("order_date", DateType()),
            StructField("order_status", StringType()),
            StructField("ship_state", StringType()),
        ]
    ),
    "order_items": StructType(
        [
            StructField("order_item_id", LongType()),
            StructField("order_id", LongType()),
            StructField("product_id", LongType()),
            StructField("quantity", IntegerType()),
            StructField("unit_price", MONEY_COLUMN),
        ]
    ),
}

# Tables in load order: parents before children.
TABLE_NAMES: tuple[str, ...] = ("categories", "products", "customers", "shop_orders", "order_items")

# Primary key column of each table.
PRIMARY_KEYS: dict[str, str] = {
    "categories": "category_id",
    "products": "product_id",
    "customers": "customer_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
}

# Columns declared NOT NULL, primary keys included.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "categories": ("category_id", "category_name"),
    "products": ("product_id", "product_name", "category_id", "unit_price", "unit_cost"),
    "customers": ("customer_id", "customer_name", "signup_date"),
    "shop_orders": ("order_id", "customer_id", "order_date"),
    "order_items": ("order_item_id", "order_id", "product_id", "quantity", "unit_price"),
}

# Allowed values of the two enumerated text columns; null is allowed too.
SEGMENTS: tuple[str, ...] = ("Consumer", "Corporate", "Small Business")
ORDER_STATUSES: tuple[str, ...] = ("Completed", "Cancelled", "Returned")
ALLOWED_VALUES: dict[tuple[str, str], tuple[str, ...]] = {
    ("customers", "segment"): SEGMENTS,
    ("shop_orders", "order_status"): ORDER_STATUSES,
}

COMPLETED = "Completed"
CANCELLED = "Cancelled"
RETURNED = "Returned"


@dataclass(frozen=True)
class ForeignKey:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The four declared references; none is enforced by the storage.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("products", "category_id", "categories", "category_id"),
    ForeignKey("shop_orders", "customer_id", "customers", "customer_id"),
    ForeignKey("order_items", "order_id", "shop_orders", "order_id"),
    ForeignKey("order_items", "product_id", "products", "product_id"),
)


@dataclass(frozen=True)
class ShopTables:
    """The five shop tables as DataFrames, raw as given (repeats and dirt included)."""

    categories: DataFrame
    products: DataFrame
    customers: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    deduplicated: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self) if f.name != "deduplicated"]

    def map(self, fn) -> "ShopTables":
        """Apply ``fn`` to every table and return the new bundle."""
        return ShopTables(**{name: fn(df) for name, df in self.items()})

    def distinct(self) -> "ShopTables":
        """Each table with exact repeated rows counted once (a no-op when already done)."""
        if self.deduplicated:
            return self
        return ShopTables(**{name: df.dropDuplicates() for name, df in self.items()}, deduplicated=True)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast ``df`` to the declared columns and types of ``table``."""
    from pyspark.sql import functions as F

    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])

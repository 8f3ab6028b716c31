"""Line-level joins across the snowflake, each over distinct rows of every table.

These are the wide relations an analyst starts from. The fact-to-fact join on ``order_id``
shuffles both sides on that key; dimension joins are planned by Spark from table statistics
and re-planned by adaptive execution from measured sizes, which broadcasts a dimension only
when it proves small and splits partitions skewed by a best-selling product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.money import MONEY, percent
from salescope.model import ShopTables


def join_small(df: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner", max_rows: int = 100_000) -> DataFrame:
    """Join ``small`` by broadcast if it has ``max_rows`` rows at most, else by Spark's own choice of a shuffled join.

    ``small`` should be durable, as it is counted first.
    """
    few = len(small.head(max_rows + 1)) <= max_rows if max_rows <= 1000 else small.count() <= max_rows
    return df.join(F.broadcast(small) if few else small, on, how)


def order_lines(tables: ShopTables) -> DataFrame:
    """Distinct order headers joined to their distinct lines, any status."""
    t = tables.distinct()
    return t.shop_orders.join(t.order_items, "order_id").select(
        "order_item_id", "order_id", "customer_id", "order_date", "order_status", "ship_state", "product_id", "quantity", "unit_price"
    )


def customer_lines(tables: ShopTables) -> DataFrame:
    """Customers to their orders to the order lines, with name and segment on each line."""
    t = tables.distinct()
    customers = t.customers.select("customer_id", "customer_name", "segment")
    return (
        t.order_items.join(t.shop_orders.select("order_id", "order_date", "order_status", "customer_id"), "order_id")
        .join(customers, "customer_id")
        .select("order_item_id", "order_id", "order_date", "order_status", "customer_id", "customer_name", "segment", "product_id", "quantity", "unit_price")
    )


def product_lines(tables: ShopTables) -> DataFrame:
    """Order lines with their order, product (list price, cost) and category, any status."""
    t = tables.distinct()
    products = t.products.select("product_id", "product_name", "category_id", F.col("unit_price").alias("list_price"), "unit_cost")
    return (
        t.order_items.join(t.shop_orders.select("order_id", "order_date", "order_status"), "order_id")
        .join(products, "product_id")
        .join(t.categories.select("category_id", "category_name"), "category_id")
        .select(
            "order_item_id", "order_id", "order_date", "order_status", "product_id", "product_name",
            "category_id", "category_name", "quantity", "unit_price", "list_price", "unit_cost",
        )
    )


def project_line_amounts(tables: ShopTables) -> DataFrame:
    """Per line of a known product: revenue at the sale price, cost at the current cost, profit."""
    t = tables.distinct()
    q, price, cost = F.col("quantity"), F.col("unit_price"), F.col("unit_cost")
    return t.order_items.join(t.products.select("product_id", "unit_cost"), "product_id").select(
        "order_item_id",
        "product_id",
        (q * price).cast(MONEY).alias("line_revenue"),
        (q * cost).cast(MONEY).alias("line_cost"),
        (q * (price - cost)).cast(MONEY).alias("line_profit"),
    )


def lookup_attributes(df: DataFrame, dim: DataFrame, on: str, cols: list[str]) -> DataFrame:
    """Copy ``cols`` of the parent row onto each child row; children without a parent get nulls."""
    return df.join(dim.select(on, *cols), on, "left")


def lines_with_list_price(tables: ShopTables) -> DataFrame:
    """Each distinct line with its product's current list price and the discount given at sale."""
    t = tables.distinct()
    list_prices = t.products.select("product_id", F.col("unit_price").alias("list_price"))
    lines = lookup_attributes(t.order_items.select("order_item_id", "product_id", F.col("unit_price").alias("sale_price")), list_prices, "product_id", ["list_price"])
    return lines.select(
        "order_item_id",
        "product_id",
        "sale_price",
        "list_price",
        percent(F.col("list_price") - F.col("sale_price"), F.col("list_price")).alias("discount_pct"),
    )

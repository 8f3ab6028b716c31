"""Shared fact relations.

Every report counts exact repeated rows once, keeps orders whose status is exactly
``Completed`` and prices a line at its own sale price. Three relations carry those rules:

- completed orders: distinct ``shop_orders`` rows with status ``Completed``;
- completed order sales: each completed order row with the totals of its lines, for every
  report that works at order, customer or period grain;
- product sales: line totals per product in completed orders, for product and category reports.

Lines are rolled up before they meet any dimension. The roll-up is a partial (map-side)
aggregation, so a product or customer that holds a large share of all lines is reduced to
one row per task before any shuffle, and joins then see one row per key.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.model import COMPLETED, ShopTables


def line_revenue() -> Column:
    """Quantity times the line's own sale price; null when either is null."""
    return F.col("quantity") * F.col("unit_price")


def completed_orders(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Distinct order rows whose status equals ``status`` exactly (case and spaces matter; null never passes)."""
    return orders.where(F.col("order_status") == F.lit(status)).dropDuplicates()


def as_of_date(orders: DataFrame) -> Column:
    """The latest order date over all orders of any status, as a scalar subquery column."""
    return orders.agg(F.max("order_date")).scalar()


def orders_until(tables: ShopTables, as_of: date | Column | None = None) -> tuple[ShopTables, Column]:
    """The tables without orders after ``as_of``, and that date; without one, all orders and their latest date."""
    if as_of is None:
        return tables, as_of_date(tables.shop_orders)
    day = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return replace(tables, shop_orders=tables.shop_orders.where(F.col("order_date") <= day)), day


def as_of_date_table(orders: DataFrame) -> DataFrame:
    """One row with ``as_of_date``; null when there is no order date."""
    return orders.agg(F.max("order_date").alias("as_of_date"))


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per ``order_id`` of distinct lines: ``line_count``, ``order_revenue`` (exact, nulls skipped)."""
    return items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(line_revenue()).alias("order_revenue"),
    )


def completed_order_sales(tables: ShopTables, status: str = COMPLETED) -> DataFrame:
    """One row per distinct completed order row that has at least one line.

    Columns: the order's own columns plus ``line_count`` and ``order_revenue``. An order id
    with two distinct completed rows appears twice, so its lines count twice, exactly as an
    inner join of orders to lines would count them.
    """
    t = tables.distinct()
    return completed_orders(t.shop_orders, status).join(order_line_totals(t.order_items), "order_id")


def order_totals(tables: ShopTables) -> DataFrame:
    """Per completed order id with lines: ``line_count`` and ``order_revenue`` (exact, two decimals)."""
    return (
        completed_order_sales(tables)
        .groupBy("order_id")
        .agg(F.sum("line_count").cast("bigint").alias("line_count"), F.sum("order_revenue").alias("order_revenue"))
        .select("order_id", "line_count", F.col("order_revenue").cast("decimal(38,2)").alias("order_revenue"))
    )


def _completed_multiplicity(orders: DataFrame, *keys: str) -> DataFrame:
    """Distinct completed order rows counted per ``keys`` (``order_id`` first): ``n_rows``."""
    return completed_orders(orders).groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def product_sales(tables: ShopTables, period=None) -> DataFrame:
    """Line totals per ``product_id`` (and ``period_start`` when ``period`` is given) over completed orders.

    ``period`` maps the order date to the first day of its period (e.g. ``month_start``).
    Columns: ``units`` (sum of quantity), ``priced_units`` (quantity of lines with a price),
    ``revenue`` (sum of quantity x sale price), ``line_count``. Each line is weighted by the number of
    distinct completed rows of its order (in that period), which equals the inner-join count.
    """
    t = tables.distinct()
    orders = t.shop_orders
    keys = ["order_id"]
    if period is not None:
        orders = orders.withColumn("period_start", period(F.col("order_date")))
        keys.append("period_start")
    weights = _completed_multiplicity(orders, *keys)
    lines = t.order_items.select("order_id", "product_id", "quantity", "unit_price").join(weights, "order_id")
    n = F.col("n_rows")
    group = ["product_id"] + keys[1:]
    return lines.groupBy(*group).agg(
        F.sum(F.col("quantity") * n).alias("units"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("quantity") * n)).alias("priced_units"),
        F.sum(line_revenue() * n).alias("revenue"),
        F.sum(n).alias("line_count"),
    )


def product_amounts(tables: ShopTables, period=None) -> DataFrame:
    """Product sales joined to known products, with exact cost and profit per product (and period).

    ``total_cost`` is quantity x the product's current cost over lines with a quantity;
    ``gross_profit`` is quantity x (sale price - cost) over lines with both, i.e.
    ``revenue - cost x priced_units``.
    """
    t = tables.distinct()
    products = t.products.select("product_id", "product_name", "category_id", "unit_cost")
    return (
        product_sales(t, period)
        .join(products, "product_id")
        .withColumn("total_cost", F.col("units") * F.col("unit_cost"))
        .withColumn("gross_profit", F.col("revenue") - F.col("priced_units") * F.col("unit_cost"))
    )


def with_category(df: DataFrame, tables: ShopTables) -> DataFrame:
    """Attach ``category_name`` to rows with a ``category_id``; unknown categories drop out."""
    categories = tables.distinct().categories.select("category_id", "category_name")
    return df.join(categories, "category_id")

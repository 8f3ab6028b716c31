"""Product and category reports: rankings, margins, revenue shares, seasonality, return rates.

Lines are summed per product (partially, before the shuffle, so a best seller found on a large
share of lines costs one row per task), then joined to products and categories at one row
per product. Costs use the product's current unit cost against the line's historical price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import month_label, month_start, quarter_label, quarter_start
from salescope.functions.money import money, percent
from salescope.model import CANCELLED, RETURNED, ShopTables
from salescope.operators.dealing import dealt_by, parts_for
from salescope.operators.facts import product_amounts, product_sales, with_category


def _ranked_products(tables: ShopTables, by_units: bool, n: int) -> DataFrame:
    t = tables.distinct()
    products = t.products.select("product_id", "product_name", "category_id")
    first = F.desc_nulls_last("units") if by_units else F.desc_nulls_last("revenue")
    return (
        with_category(product_sales(t).join(products, "product_id"), t)
        .orderBy(first, F.asc("product_id"))
        .limit(n)
        .select(
            "product_id",
            "product_name",
            "category_name",
            F.col("units").cast("bigint").alias("units_sold"),
            money("revenue").alias("revenue"),
        )
    )


def top_products(tables: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest completed revenue (ranked by revenue only), with units and category."""
    return _ranked_products(tables, by_units=False, n=n)


def top_products_by_units(tables: ShopTables, n: int = 10) -> DataFrame:
    """The ``n`` products with the most units sold in completed orders."""
    return _ranked_products(tables, by_units=True, n=n)


def category_margin(tables: ShopTables) -> DataFrame:
    """Revenue, cost, gross profit and margin per category name (shared names merge), most profitable first."""
    t = tables.distinct()
    return (
        with_category(product_amounts(t), t)
        .groupBy("category_name")
        .agg(F.sum("revenue").alias("revenue"), F.sum("total_cost").alias("total_cost"), F.sum("gross_profit").alias("gross_profit"))
        .orderBy(F.desc("gross_profit"), F.asc("category_name"))
        .select(
            "category_name",
            money("revenue").alias("revenue"),
            money("total_cost").alias("total_cost"),
            money("gross_profit").alias("gross_profit"),
            percent(F.col("gross_profit"), F.col("revenue")).alias("margin_pct"),
        )
    )


def category_margin_by_quarter(tables: ShopTables) -> DataFrame:
    """Revenue, cost, gross profit and margin per quarter and category name, oldest quarter first.

    Shows whether current costs eat into a category's margin over time; lines are rolled up
    per product and quarter before the product and category joins.
    """
    t = tables.distinct()
    return (
        with_category(product_amounts(t, period=quarter_start), t)
        .groupBy("period_start", "category_name")
        .agg(F.sum("revenue").alias("revenue"), F.sum("total_cost").alias("total_cost"), F.sum("gross_profit").alias("gross_profit"))
        .orderBy("period_start", F.desc("gross_profit"), F.asc("category_name"))
        .select(
            quarter_label("period_start").alias("quarter"),
            "category_name",
            money("revenue").alias("revenue"),
            money("total_cost").alias("total_cost"),
            money("gross_profit").alias("gross_profit"),
            percent(F.col("gross_profit"), F.col("revenue")).alias("margin_pct"),
        )
    )


def product_margin(tables: ShopTables) -> DataFrame:
    """Revenue, cost, gross profit and margin per sold product, least profitable first."""
    return (
        product_amounts(tables)
        .orderBy(F.asc("gross_profit"), F.asc("product_id"))
        .select(
            "product_id",
            "product_name",
            money("revenue").alias("revenue"),
            money("total_cost").alias("total_cost"),
            money("gross_profit").alias("gross_profit"),
            percent(F.col("gross_profit"), F.col("revenue")).alias("margin_pct"),
        )
    )


def revenue_share_by_category(tables: ShopTables) -> DataFrame:
    """Each category name's completed revenue and its share of the revenue of all known categories."""
    t = tables.distinct()
    by_category = with_category(product_amounts(t), t).groupBy("category_name").agg(F.sum("revenue").alias("revenue"))
    # One row per category name: the total is summed over the grouped rows.
    total = F.sum("revenue").over(Window.partitionBy())
    return (
        by_category.withColumn("share_pct", percent(F.col("revenue"), total))
        .orderBy(F.desc_nulls_last("revenue"), F.asc("category_name"))
        .select("category_name", money("revenue").alias("revenue"), "share_pct")
    )


def category_revenue_by_month(tables: ShopTables) -> DataFrame:
    """Completed units and revenue per month and category name, the seasonality view."""
    t = tables.distinct()
    products = t.products.select("product_id", "category_id")
    return (
        with_category(product_sales(t, period=month_start).join(products, "product_id"), t)
        .groupBy("period_start", "category_name")
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
        .orderBy("period_start", "category_name")
        .select(
            month_label("period_start").alias("month"),
            "category_name",
            F.col("units").cast("bigint").alias("units_sold"),
            money("revenue").alias("revenue"),
        )
    )


def _order_status_flags(tables: ShopTables, parts: int) -> DataFrame:
    """One row per order id, dealt into ``parts``: whether any of its rows is exactly Cancelled, exactly Returned. Repeated rows don't matter."""
    status = F.col("order_status")
    return dealt_by(tables.shop_orders.select("order_id", "order_status"), "order_id", parts).groupBy("order_id").agg(
        F.max(F.coalesce(status == CANCELLED, F.lit(False))).alias("cancelled"),
        F.max(F.coalesce(status == RETURNED, F.lit(False))).alias("returned"),
    )


def return_rate_by_category(tables: ShopTables) -> DataFrame:
    """Cancellation and return rates of orders (any status) per category name.

    Lines are reduced to distinct (category, order) pairs and orders to one row of status flags
    per order id before they meet, so an order spanning categories counts once in each. That also drops
    repeated rows. Both are dealt out by order once, in as many parts as there are lines for.
    """
    t, parts = tables.distinct(), parts_for(tables.order_items.count())
    products = t.products.select("product_id", "category_id")
    lines = with_category(tables.order_items.select("order_id", "product_id").join(products, "product_id"), t)
    pairs = dealt_by(lines.select("category_name", "order_id"), "order_id", parts).distinct()
    flags = _order_status_flags(tables, parts)
    return (
        pairs.join(flags, "order_id")
        .groupBy("category_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("cancelled"), 1)).alias("cancelled_orders"),
            F.count(F.when(F.col("returned"), 1)).alias("returned_orders"),
        )
        .withColumn("return_rate_pct", percent(F.col("returned_orders"), F.col("orders")))
        .orderBy(F.desc("return_rate_pct"), F.asc("category_name"))
        .select(
            "category_name",
            F.col("orders").cast("bigint"),
            F.col("cancelled_orders").cast("bigint"),
            F.col("returned_orders").cast("bigint"),
            percent(F.col("cancelled_orders"), F.col("orders")).alias("cancel_rate_pct"),
            "return_rate_pct",
        )
    )


def product_return_rate(tables: ShopTables, min_orders: int = 20) -> DataFrame:
    """Cancellation and return rates per product with at least ``min_orders`` orders (any status).

    Finds individual problem products inside a category. Lines are reduced to distinct
    (product, order) pairs and orders to one row of status flags per order id before the join,
    so a best seller costs one row per order, not per line.
    """
    t, parts = tables.distinct(), parts_for(tables.order_items.count())
    pairs = dealt_by(tables.order_items.select("product_id", "order_id"), "order_id", parts).distinct()
    flags = _order_status_flags(tables, parts)
    return (
        pairs.join(flags, "order_id")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("cancelled"), 1)).alias("cancelled_orders"),
            F.count(F.when(F.col("returned"), 1)).alias("returned_orders"),
        )
        .where(F.col("orders") >= min_orders)
        .join(t.products.select("product_id", "product_name"), "product_id")
        .withColumn("return_rate_pct", percent(F.col("returned_orders"), F.col("orders")))
        .orderBy(F.desc("return_rate_pct"), F.asc("product_id"))
        .select(
            "product_id",
            "product_name",
            F.col("orders").cast("bigint"),
            F.col("cancelled_orders").cast("bigint"),
            F.col("returned_orders").cast("bigint"),
            percent(F.col("cancelled_orders"), F.col("orders")).alias("cancel_rate_pct"),
            "return_rate_pct",
        )
    )


def discount_depth_by_month(tables: ShopTables) -> DataFrame:
    """Per month of completed orders: lines sold below list price, their share, and the overall discount.

    Only lines of known products with a quantity and a sale price count. ``discount_pct`` is
    100 x (list value - sale value) / list value over those lines, with list value the product's
    current list price x quantity, so it is exact and weighted by what was sold.
    """
    t = tables.distinct()
    completed = t.shop_orders.where(F.col("order_status") == "Completed").select("order_id", month_start("order_date").alias("period_start"))
    lines = (
        t.order_items.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
        .join(t.products.select("product_id", F.col("unit_price").alias("list_price")), "product_id")
        .select("order_id", "quantity", "unit_price", "list_price")
    )
    q = F.col("quantity")
    return (
        lines.join(completed, "order_id")
        .groupBy("period_start")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("unit_price") < F.col("list_price"), 1)).alias("below_list"),
            F.sum(q * F.col("list_price")).alias("list_value"),
            F.sum(q * F.col("unit_price")).alias("sale_value"),
        )
        .orderBy("period_start")
        .select(
            month_label("period_start").alias("month"),
            F.col("lines").cast("bigint"),
            F.col("below_list").cast("bigint").alias("lines_below_list"),
            percent(F.col("below_list"), F.col("lines")).alias("below_list_pct"),
            percent(F.col("list_value") - F.col("sale_value"), F.col("list_value")).alias("discount_pct"),
        )
    )


def margin_at_sale_cost(tables: ShopTables, product_costs: DataFrame) -> DataFrame:
    """Margin per quarter and category name at the cost in force on each order date, beside today's cost.

    A product's cost holds from its day on until the next entry; of several on one day the highest
    counts. Lines before a product's first entry count in ``uncosted_lines`` only. Lines are rolled up per
    product and day before they meet the costs, so a best seller costs a row per day.
    """
    t = tables.distinct()
    per_day = product_costs.groupBy("product_id", F.col("valid_from").alias("since")).agg(F.max("unit_cost").alias("cost"))
    costs = per_day.withColumn("until", F.lead("since").over(Window.partitionBy("product_id").orderBy("since"))).withColumnRenamed("product_id", "costed_id")
    sales = product_sales(t, period=lambda day: day)
    in_force = (F.col("product_id") == F.col("costed_id")) & (F.col("period_start") >= F.col("since")) & (F.col("until").isNull() | (F.col("period_start") < F.col("until")))
    known = t.products.select("product_id", "category_id", "unit_cost").join(t.categories.select("category_id", "category_name"), "category_id")
    costed = F.col("cost").isNotNull()
    total = lambda amount: F.sum(F.when(costed, amount))
    return (
        sales.join(costs, in_force, "left")
        .join(known, "product_id")
        .groupBy(quarter_start("period_start").alias("quarter_start"), "category_name")
        .agg(
            total(F.col("revenue")).alias("revenue"),
            total(F.col("units") * F.col("cost")).alias("cost_at_sale"),
            total(F.col("units") * F.col("unit_cost")).alias("cost_today"),
            total(F.col("revenue") - F.col("priced_units") * F.col("cost")).alias("gross_profit"),
            F.coalesce(F.sum(F.when(~costed, F.col("line_count"))), F.lit(0)).cast("bigint").alias("uncosted_lines"),
        )
        .orderBy("quarter_start", "category_name")
        .select(
            quarter_label("quarter_start").alias("quarter"),
            "category_name",
            *[money(name).alias(name) for name in ("revenue", "cost_at_sale", "cost_today", "gross_profit")],
            percent(F.col("gross_profit"), F.col("revenue")).alias("margin_pct"),
            "uncosted_lines",
        )
    )

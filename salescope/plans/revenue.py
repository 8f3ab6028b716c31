"""Revenue reports: trends by period and state, growth, average order value, order overview.

All of them start from completed order sales (one row per distinct completed order row with
the totals of its lines), so lines are rolled up to orders before any period grouping, and a
distinct order count becomes a plain count within the order-id partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import month_label, month_start, quarter_label, quarter_start, year_label, year_start
from salescope.functions.money import MONEY, money, percent, rounded_quotient
from salescope.model import COMPLETED, ShopTables
from salescope.operators.facts import completed_order_sales, completed_orders


def _revenue_by_period(tables: ShopTables, period) -> DataFrame:
    return (
        completed_order_sales(tables)
        .groupBy(period(F.col("order_date")).alias("period"))
        .agg(F.sum("order_revenue").alias("revenue_exact"), F.countDistinct("order_id").alias("orders_count"))
    )


def monthly_revenue(tables: ShopTables) -> DataFrame:
    """Revenue and distinct completed orders per calendar month with sales lines, oldest first."""
    return (
        _revenue_by_period(tables, month_start)
        .orderBy("period")
        .select(month_label("period").alias("month"), money("revenue_exact").alias("revenue"), F.col("orders_count").cast("bigint"))
    )


def quarterly_aov(tables: ShopTables) -> DataFrame:
    """Average completed order value (revenue / distinct orders) per quarter like ``2024-Q1``, oldest first."""
    return (
        _revenue_by_period(tables, quarter_start)
        .orderBy("period")
        .select(quarter_label("period").alias("quarter"), rounded_quotient(F.col("revenue_exact"), F.col("orders_count")).alias("avg_order_value"))
    )


def revenue_by_state(tables: ShopTables) -> DataFrame:
    """Completed revenue and distinct orders per shipping state (null is a group), highest revenue first."""
    return (
        completed_order_sales(tables)
        .groupBy("ship_state")
        .agg(F.sum("order_revenue").alias("revenue_exact"), F.countDistinct("order_id").alias("orders_count"))
        .orderBy(F.desc_nulls_last("revenue_exact"), F.asc("ship_state"))
        .select("ship_state", money("revenue_exact").alias("revenue"), F.col("orders_count").cast("bigint"))
    )


def _growth(by_period: DataFrame, label, label_name: str, growth_name: str) -> DataFrame:
    # One row per period: the window below sorts a handful of rows, never a fact table.
    previous = F.lag("revenue_exact").over(Window.orderBy("period"))
    return (
        by_period.withColumn("previous", previous)
        .orderBy("period")
        .select(
            label("period").alias(label_name),
            money("revenue_exact").alias("revenue"),
            percent(F.col("revenue_exact") - F.col("previous"), F.col("previous")).alias(growth_name),
        )
    )


def yoy_revenue_growth(tables: ShopTables) -> DataFrame:
    """Completed revenue per year and its percentage change from the previous year present."""
    return _growth(_revenue_by_period(tables, year_start), year_label, "year", "yoy_growth_pct")


def monthly_revenue_growth(tables: ShopTables) -> DataFrame:
    """Completed revenue per month and its percentage change from the previous month present."""
    return _growth(_revenue_by_period(tables, month_start), month_label, "month", "mom_growth_pct")


def new_vs_repeat_revenue(tables: ShopTables) -> DataFrame:
    """Monthly completed revenue from customers' first completed orders and from their later ones.

    The first order is the earliest completed row, ties broken by the smaller order id, then the
    shipping state (null first). It is found with a per-customer minimum (partially aggregated, so a
    customer with a huge share of orders costs one row per task) and matched back on the whole
    row, a join key that spreads even the largest customer across partitions.
    """
    t = tables.distinct()
    first = (
        completed_orders(t.shop_orders)
        .groupBy("customer_id")
        .agg(F.min(F.struct("order_date", "order_id", "ship_state")).alias("first"))
        .select("customer_id", F.col("first.order_id").alias("order_id"), F.col("first.order_date").alias("order_date"), F.col("first.ship_state").alias("first_state"), F.lit(True).alias("is_first"))
    )
    sales = completed_order_sales(t).join(first, ["customer_id", "order_id", "order_date"], "left")
    is_first = F.coalesce(F.col("is_first"), F.lit(False)) & F.col("ship_state").eqNullSafe(F.col("first_state"))
    return (
        sales.groupBy(month_start("order_date").alias("period"))
        .agg(
            F.sum(F.when(is_first, F.col("order_revenue"))).alias("new_exact"),
            F.sum(F.when(~is_first, F.col("order_revenue"))).alias("repeat_exact"),
        )
        .orderBy("period")
        .select(
            month_label("period").alias("month"),
            F.coalesce(money("new_exact"), F.lit(0).cast(MONEY)).alias("new_revenue"),
            F.coalesce(money("repeat_exact"), F.lit(0).cast(MONEY)).alias("repeat_revenue"),
        )
    )


def order_summary(tables: ShopTables) -> DataFrame:
    """One row: distinct orders, date range, completed orders and revenue, orders without lines."""
    t = tables.distinct()
    orders = t.shop_orders
    completed_revenue = completed_order_sales(t).agg(F.sum("order_revenue")).scalar()
    without_lines = (
        orders.select("order_id").distinct().join(t.order_items.select("order_id").distinct(), "order_id", "left_anti").agg(F.count(F.lit(1))).scalar()
    )
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.when(F.col("order_status") == COMPLETED, 1)).alias("completed_orders"),
    ).select(
        F.col("total_orders").cast("bigint"),
        "first_order_date",
        "last_order_date",
        F.col("completed_orders").cast("bigint"),
        money(completed_revenue).alias("completed_revenue"),
        without_lines.cast("bigint").alias("orders_without_lines"),
    )


def approx_order_value_quantiles(tables: ShopTables, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of completed order value per quarter.

    Uses Spark's mergeable quantile sketch: each task summarises its share and only the
    sketches are shuffled, so memory per quarter is bounded by ``accuracy``, not by the
    number of orders. A returned value is an actual order value whose rank is within
    ``1/accuracy`` of n of the exact rank.
    """
    t = tables.distinct()
    sales = completed_order_sales(t)
    values = sales.groupBy("order_id").agg(F.sum("order_revenue").alias("order_value")).where(F.col("order_value").isNotNull())
    quarters = sales.select("order_id", quarter_start("order_date").alias("period")).distinct()
    q = F.percentile_approx("order_value", [0.5, 0.9], accuracy)
    return (
        quarters.join(values, "order_id")
        .groupBy("period")
        .agg(q.alias("q"))
        .orderBy("period")
        .select(
            quarter_label("period").alias("quarter"),
            F.col("q")[0].cast(MONEY).alias("median_value"),
            F.col("q")[1].cast(MONEY).alias("p90_value"),
        )
    )

"""Order-level reports: status mix, return rates, order counts, buyers per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.dates import month_label, month_start
from salescope.functions.money import percent, rounded_quotient
from salescope.model import CANCELLED, COMPLETED, RETURNED, ShopTables
from salescope.operators.facts import as_of_date_table, completed_orders


def order_status_mix(tables: ShopTables) -> DataFrame:
    """Distinct orders per status as stored (null is a status) and each status's share, most frequent first."""
    counts = tables.distinct().shop_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    return status_shares(counts)


def status_shares(counts: DataFrame) -> DataFrame:
    """Add ``pct_of_total`` to per-status counts; the total is summed over the grouped rows, not rescanned."""
    total = F.sum("order_count").over(Window.partitionBy())
    return (
        counts.withColumn("pct_of_total", percent(F.col("order_count"), total))
        .orderBy(F.desc("order_count"), F.asc("order_status"))
        .select("order_status", F.col("order_count").cast("bigint"), "pct_of_total")
    )


def return_rate_by_state(tables: ShopTables) -> DataFrame:
    """Cancellation and return rates of distinct orders per shipping state, most orders first."""
    status = F.col("order_status")
    return (
        tables.distinct()
        .shop_orders.groupBy("ship_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(status == CANCELLED, 1)).alias("cancelled_orders"),
            F.count(F.when(status == RETURNED, 1)).alias("returned_orders"),
        )
        .orderBy(F.desc("orders"), F.asc("ship_state"))
        .select(
            "ship_state",
            F.col("orders").cast("bigint"),
            F.col("cancelled_orders").cast("bigint"),
            F.col("returned_orders").cast("bigint"),
            percent(F.col("cancelled_orders"), F.col("orders")).alias("cancel_rate_pct"),
            percent(F.col("returned_orders"), F.col("orders")).alias("return_rate_pct"),
        )
    )


def orders_per_customer(tables: ShopTables) -> DataFrame:
    """Distinct orders of any status per customer id (known or not), most orders first."""
    return (
        tables.distinct()
        .shop_orders.groupBy("customer_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("orders_count"))
        .orderBy(F.desc("orders_count"), F.asc("customer_id"))
    )


def last_order_by_status(tables: ShopTables) -> DataFrame:
    """Latest order date per customer id and status as stored."""
    return tables.shop_orders.groupBy("customer_id", "order_status").agg(F.max("order_date").alias("last_order_date"))


def distinct_buyers_by_month(tables: ShopTables) -> DataFrame:
    """Exact number of distinct customers with a completed order per month, oldest first."""
    completed = tables.shop_orders.where(F.col("order_status") == COMPLETED)
    return (
        completed.groupBy(month_start("order_date").alias("period"))
        .agg(F.countDistinct("customer_id").alias("buyers"))
        .orderBy("period")
        .select(month_label("period").alias("month"), F.col("buyers").cast("bigint"))
    )


def approx_buyers_by_month(tables: ShopTables, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per month of completed orders, from a HyperLogLog++ sketch.

    Each task builds a fixed-size sketch per month and only sketches are shuffled, so no
    customer id list is ever gathered. Repeats do not inflate the estimate.
    """
    completed = tables.shop_orders.where(F.col("order_status") == COMPLETED)
    return (
        completed.groupBy(month_start("order_date").alias("period"))
        .agg(F.approx_count_distinct("customer_id", relative_sd).alias("buyers_estimate"))
        .orderBy("period")
        .select(month_label("period").alias("month"), F.col("buyers_estimate").cast("bigint"))
    )


def completed_order_rows(tables: ShopTables) -> DataFrame:
    """Every distinct order row whose status is exactly ``Completed``."""
    return completed_orders(tables.shop_orders)


def as_of_date(tables: ShopTables) -> DataFrame:
    """One row: the latest order date over all orders, whatever their status."""
    return as_of_date_table(tables.shop_orders)


def fulfilment_time(shop_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Shipments per order month and shipping state: how many, undelivered ones, mean days to shipment and to delivery.

    Rows with the same shipment id are copies. A shipment counts with each different date and state
    that its order has; parcels of one order count separately, shipments of unknown orders not at all.
    """
    placed = shop_orders.select("order_id", "order_date", "ship_state").distinct()
    sent = shipments.select("shipment_id", "order_id", "shipped_date", "delivered_date").dropDuplicates(["shipment_id"]).join(placed, "order_id")
    mean_days = lambda end: rounded_quotient(F.sum(F.datediff(end, "order_date")).cast("decimal(38,2)"), F.count(end))
    return (
        sent.groupBy(month_start("order_date").alias("period"), "ship_state")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count(F.when(F.col("delivered_date").isNull(), 1)).alias("undelivered"),
            mean_days("shipped_date").alias("avg_days_to_ship"),
            mean_days("delivered_date").alias("avg_days_to_delivery"),
        )
        .orderBy("period", "ship_state")
        .select(month_label("period").alias("month"), "ship_state", "shipments", "undelivered", "avg_days_to_ship", "avg_days_to_delivery")
    )

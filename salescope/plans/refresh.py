"""Stored reports brought up to date from what changed between two loads of a store.

The three reports kept here are sums over orders. An order that is the same in both loads counts for the same in both reports,
so only those that were added, changed or removed bear on the reports: what they counted before is taken off, and what they count now is added.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.dates import month_label
from salescope.model import COMPLETED
from salescope.operators.facts import line_revenue
from salescope.sources.tables import published_loads, read_if_present, scan_load

# ``priced`` counts the orders with a revenue: a label without one has a null revenue, not 0.
_TOTALS = "report string, label string, revenue decimal(38,2), priced bigint, orders bigint"
# One row for each version of the reports: its folder, and the loads of orders and lines that it was made from.
_LOAD = "struct<load: string, buckets: int>"
_VERSIONS = f"number bigint, version string, shop_orders {_LOAD}, order_items {_LOAD}"
_ORDER_TABLES = ("shop_orders", "order_items")


def order_states(spark: SparkSession, store_path: str, loads: dict) -> DataFrame:
    """One row for each order of a load: ``order_id`` and ``state``, its distinct rows with a digest and the totals of its distinct lines.

    Each table is dealt out by order once, for all that follows; loads stored by order id aren't moved at all.
    """

    def by_order(name: str) -> DataFrame:
        rows = scan_load(spark, store_path, name, loads[name]["load"], loads[name]["buckets"])
        return rows if loads[name]["buckets"] else rows.repartition("order_id")

    orders, lines = by_order("shop_orders"), by_order("order_items").dropDuplicates()
    orders = orders.groupBy("order_id").agg(F.sort_array(F.collect_set(F.struct([name for name in orders.columns if name != "order_id"]))).alias("rows"))
    # The hash passes over nulls, so it also takes which columns are null.
    digest = F.bit_xor(F.xxhash64(*lines.columns, *[F.isnull(name) for name in lines.columns])).alias("digest")
    lines = lines.groupBy("order_id").agg(F.struct(F.count(F.lit(1)).alias("count"), digest, F.sum(line_revenue()).cast("decimal(38,2)").alias("revenue")).alias("lines"))
    return orders.join(lines, "order_id", "left").select("order_id", F.struct("rows", "lines").alias("state"))


def report_entries(state: Column, sign: int) -> Column:
    """What an order counts for in ``monthly_revenue``, ``revenue_by_state`` and ``order_status_mix``, added or taken off by ``sign``."""
    revenue = state["lines"]["revenue"]

    def entries(report: str, rows: Column, label: Callable[[Column], Column], sold: bool) -> Column:
        labels = F.transform(rows, label)

        def entry(label: Column) -> Column:
            # An order with several rows of one label has its lines counted for each, but is one order in the sales reports.
            times = F.size(F.filter(labels, lambda other: other.eqNullSafe(label)))
            total = (revenue * times * sign if sold else F.lit(None)).cast("decimal(38,2)")
            priced = F.when(revenue.isNotNull(), times * sign).otherwise(0) if sold else F.lit(0)
            orders = F.lit(sign) if sold else times * sign
            return F.struct(F.lit(report).alias("report"), label.alias("label"), total.alias("revenue"), priced.cast("bigint").alias("priced"), orders.cast("bigint").alias("orders"))

        return F.coalesce(F.transform(F.array_distinct(labels), entry), F.array())

    sales = F.filter(state["rows"], lambda row: (row["order_status"] == COMPLETED) & state["lines"].isNotNull())
    return F.concat(
        entries("monthly_revenue", sales, lambda row: month_label(row["order_date"]), True),
        entries("revenue_by_state", sales, lambda row: row["ship_state"], True),
        entries("order_status_mix", state["rows"], lambda row: row["order_status"], False),
    )


def refresh_reports(spark: SparkSession, store_path: str) -> DataFrame:
    """Bring the stored reports of a store up to its current load; the first time they are made from the whole load.

    Returns each label of ``monthly_revenue``, ``revenue_by_state`` and ``order_status_mix`` with its revenue and orders before the last load that
    changed them (null where the report didn't have it) and now. Refreshing again with the same load alters nothing, and a failed refresh
    leaves the stored reports as they were: a new version counts once it is complete. The reports stay small, whatever the number of orders.
    """
    root, (_, loads) = f"{store_path.rstrip('/')}/reports", published_loads(spark, store_path)
    versions = read_if_present(spark, f"{root}/versions", _VERSIONS).orderBy(F.desc("number")).limit(2).collect()
    if not versions or any(versions[0][name]["load"] != loads[name]["load"] for name in _ORDER_TABLES):
        now = order_states(spark, store_path, loads)
        if versions:
            both = order_states(spark, store_path, versions[0]).withColumnRenamed("state", "was").join(now.withColumnRenamed("state", "is"), "order_id", "full")
            changed = both.where(~F.col("was").eqNullSafe(F.col("is"))).select(F.explode(F.concat(report_entries(F.col("was"), -1), report_entries(F.col("is"), 1))).alias("entry"))
            parts = spark.read.schema(_TOTALS).parquet(f"{root}/{versions[0]['version']}").unionByName(changed.select("entry.*"))
        else:
            parts = now.select(F.explode(report_entries(F.col("state"), 1)).alias("entry")).select("entry.*")
        totals = parts.groupBy("report", "label").agg(*[F.sum(name).alias(name) for name in ("revenue", "priced", "orders")]).where("orders > 0")
        version = uuid.uuid4().hex
        totals.select(F.col("report"), F.col("label"), F.col("revenue").cast("decimal(38,2)"), F.col("priced"), F.col("orders")).coalesce(1).write.parquet(f"{root}/{version}")
        number = versions[0]["number"] + 1 if versions else 1
        made_from = [(loads[name]["load"], loads[name]["buckets"]) for name in _ORDER_TABLES]
        spark.createDataFrame([(number, version, *made_from)], _VERSIONS).coalesce(1).write.mode("append").parquet(f"{root}/versions")
        versions = [{"version": version}, *versions]

    def report(version: str | None, when: str) -> DataFrame:
        totals = spark.read.schema(_TOTALS).parquet(f"{root}/{version}") if version else spark.createDataFrame([], _TOTALS)
        return totals.select(F.struct("report", "label").alias(when), F.when(F.col("priced") > 0, F.col("revenue")).alias(f"revenue_{when}"), F.col("orders").alias(f"orders_{when}"))

    before, after = report(versions[1]["version"] if len(versions) > 1 else None, "before"), report(versions[0]["version"], "after")
    both = before.join(after, F.col("before").eqNullSafe(F.col("after")), "full").withColumn("at", F.coalesce("before", "after"))
    return both.select("at.report", "at.label", "revenue_before", "revenue_after", "orders_before", "orders_after")

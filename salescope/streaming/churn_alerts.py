"""Customers named as they pass 90 days without an order, while orders arrive as a stream in any order.

Three small outputs grow with every micro-batch, each under its batch id, so that replaying a batch after a failure rewrites its
files instead of adding to them:

- ``days``: the days on which the batch has completed orders, by customer;
- ``latest``: the latest order date of the batch, of any status, which tells what day it is;
- ``spells``: the idle spells of every customer for whom they may have changed, that is of those who ordered in this batch
  and of those whose 90 days ran out as the latest date moved on. A customer's newest row holds.

A late order thus corrects earlier alerts, and no order comes too late to count. The stream itself keeps no state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.model import COMPLETED
from salescope.sources.tables import read_if_present

_DAYS = "customer_id bigint, order_date date, batch_id bigint"
_LATEST = "order_date date, batch_id bigint"
_SPELL = "array<struct<last_order_date: date, returned_on: date>>"
_SPELLS = f"customer_id bigint, spells {_SPELL}, batch_id bigint"


def idle_spells(days: Column, today: Column, idle_days: int) -> Column:
    """Of a customer's order days, ascending, each that no other followed within ``idle_days``, with the next one (null if there is none by ``today``)."""
    spells = F.transform(days, lambda day, i: F.struct(day.alias("last_order_date"), F.try_element_at(days, (i + 2).cast("int")).alias("returned_on")))
    return F.filter(spells, lambda spell: F.datediff(F.coalesce(spell["returned_on"], today), spell["last_order_date"]) > idle_days)


def start_churn_alerts(orders: DataFrame, checkpoint: str, output: str, idle_days: int = 90, available_now: bool = True) -> StreamingQuery:
    """Start keeping the idle spells of the customers of the ``orders`` stream under ``output``."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        replace = lambda df, name: df.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")
        replace(batch.where(F.col("order_status") == COMPLETED).select("customer_id", "order_date").distinct(), "days")
        replace(batch.agg(F.max("order_date").alias("order_date")), "latest")
        dates = read_if_present(spark, f"{output}/latest", _LATEST).where(F.col("batch_id") <= batch_id)
        before, today = dates.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("order_date"))), F.max("order_date")).first()
        days = read_if_present(spark, f"{output}/days", _DAYS).where(F.col("batch_id") <= batch_id)
        ran_out = F.col("order_date").between(F.date_sub(F.lit(before), idle_days), F.date_sub(F.lit(today), idle_days + 1))
        touched = days.where((F.col("batch_id") == batch_id) | F.coalesce(ran_out, F.lit(False))).select("customer_id").distinct()
        # A customer has one day for each calendar day at most, however many orders.
        own = days.join(touched, "customer_id", "left_semi").groupBy("customer_id").agg(F.sort_array(F.collect_set("order_date")).alias("days"))
        replace(own.select("customer_id", idle_spells(F.col("days"), F.lit(today), idle_days).alias("spells")), "spells")

    writer = orders.select("customer_id", "order_date", "order_status").writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def churn_alerts_result(spark: SparkSession, output: str, customers: DataFrame, idle_days: int = 90) -> DataFrame:
    """The idle spells of known customers as the orders so far show them: ``returned_on`` is null for those still away."""
    newest = read_if_present(spark, f"{output}/spells", _SPELLS).groupBy("customer_id").agg(F.max_by("spells", "batch_id").alias("spells"))
    names = customers.select("customer_id", "customer_name").distinct()
    spells = newest.select("customer_id", F.explode("spells").alias("spell")).join(names, "customer_id")
    return spells.select("customer_id", "customer_name", "spell.last_order_date", F.date_add("spell.last_order_date", idle_days + 1).alias("at_risk_from"), "spell.returned_on")

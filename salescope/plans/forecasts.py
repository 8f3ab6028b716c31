"""Forecasts for customers, fitted across the executors on what followed an earlier date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.model import COMPLETED
from salescope.session import checkpoint_root

#: Orders are also counted over this many last days.
_SPANS = (90, 365, 730)


def buying_habits(orders: DataFrame, as_of: date | Column) -> DataFrame:
    """Per customer with a completed order by ``as_of``: what their orders up to that day tell about the next one.

    One pass over the orders: counts are of distinct days, which repeated rows don't change.
    """
    day = as_of if isinstance(as_of, Column) else F.lit(as_of)
    known = orders.where(F.col("order_date") <= day).select("customer_id", "order_date", (F.col("order_status") == COMPLETED).alias("completed")).distinct()
    completed, age = F.col("completed"), F.datediff(day, "order_date")
    days = known.groupBy("customer_id").agg(
        F.min(F.when(completed, age)).alias("recency"),
        F.max(F.when(completed, age)).alias("tenure"),
        F.count_if(completed).alias("days"),
        F.count_if(~completed).alias("failed_days"),
        *[F.count_if(completed & (age < span)).alias(f"days_{span}") for span in _SPANS],
    )
    log = lambda name, more=1: F.log(F.col(name) + F.lit(float(more)))
    features = [log(name).alias(name) for name in ("recency", "tenure", "days", "failed_days", *(f"days_{span}" for span in _SPANS))]
    idle, rate = F.col("recency") / 1000.0, log("days", 0) - log("tenure", 100)
    return days.where("days > 0").select("customer_id", *features, idle.alias("idle"), rate.alias("rate"), (log("recency") * log("days")).alias("idle_buyer"))


def purchase_forecast(orders: DataFrame, as_of: date, horizon: int = 90) -> DataFrame:
    """How likely each buyer is to have a completed order in the ``horizon`` days after ``as_of``: ``customer_id`` and ``score``, 0 to 1.

    A logistic regression learns from the customers as they stood ``horizon`` days before ``as_of``, and from who
    bought by ``as_of``. Orders after ``as_of`` are never read. If nobody, or everybody, bought in that time, all scores are that share.
    """
    checkpoint_root(orders.sparkSession)
    earlier = as_of - timedelta(days=horizon)
    bought = orders.where((F.col("order_status") == COMPLETED) & (F.col("order_date") > F.lit(earlier)) & (F.col("order_date") <= F.lit(as_of)))
    bought = bought.select("customer_id", F.lit(1.0).alias("bought")).distinct()
    lessons = buying_habits(orders, earlier).join(bought, "customer_id", "left").fillna(0.0, ["bought"]).checkpoint(eager=True)
    now, share = buying_habits(orders, as_of), lessons.agg(F.avg("bought")).first()[0]
    if share in (None, 0.0, 1.0):
        return now.select("customer_id", F.lit(share or 0.0).alias("score"))
    assembler = VectorAssembler(inputCols=[name for name in lessons.columns if name not in ("customer_id", "bought")], outputCol="features")
    model = LogisticRegression(labelCol="bought", regParam=1e-4, maxIter=50).fit(assembler.transform(lessons))
    return model.transform(assembler.transform(now)).select("customer_id", vector_to_array("probability")[1].alias("score"))

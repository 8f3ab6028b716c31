"""Distinct buyers of any range of months from small stored summaries.

Distinct counts don't add up over months, as customers buy in several. Sketches do: each month keeps a
fixed-size HyperLogLog sketch of its buyers, and the sketch of a range is the union of its months' sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions.dates import month_label, month_start
from salescope.model import COMPLETED

#: Two to this power registers a sketch: 64 KB, and a standard error of about 0.4%.
PRECISION = 16
_SCHEMA = "buyers binary, month date"


def store_buyer_sketches(orders: DataFrame, path: str) -> None:
    """Write one sketch of the distinct buyers of completed orders for each month in ``orders``, under ``path``.

    Months already there are replaced and all others left as they are, so a month is renewed by giving its orders alone.
    Each task first sums its own orders up to one sketch a month.
    """
    completed = orders.where(F.col("order_status") == COMPLETED).groupBy(month_start("order_date").alias("month"))
    sketches = completed.agg(F.hll_sketch_agg("customer_id", PRECISION).alias("buyers"))
    sketches.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def buyers_in_any_period(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct buyers from each month to each later one, from the stored sketches alone: ``from_month``, ``to_month``, ``buyers_estimate``.

    The sketches of a first month's ranges are united one after another, so each range costs one union.
    """
    months = spark.read.schema(_SCHEMA).parquet(path)
    last = months.agg(F.max("month")).scalar()
    ranges = months.select(F.col("month").alias("from_month"), F.explode(F.sequence("month", last, F.expr("INTERVAL 1 MONTH"))).alias("to_month"))
    pairs = ranges.join(months.withColumnRenamed("month", "to_month"), "to_month")
    so_far = Window.partitionBy("from_month").orderBy("to_month").rowsBetween(Window.unboundedPreceding, 0)
    united = pairs.withColumn("buyers", F.hll_union_agg("buyers").over(so_far))
    return united.select(month_label("from_month").alias("from_month"), month_label("to_month").alias("to_month"), F.hll_sketch_estimate("buyers").alias("buyers_estimate"))

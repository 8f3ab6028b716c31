"""Monthly completed revenue kept current while orders and lines arrive as two streams.

The stream's state holds each order once, with the set of its distinct completed order rows and that of its
distinct lines, so that rows may come in any order and copies of any age count once. An order costs one look-up and
one write a micro-batch, however many of its rows arrive. Every micro-batch then writes, under its batch id:

- ``pairs``: per month and order touched by this batch, the revenue it adds to what earlier batches wrote of that
  pair, and whether the pair is new, partitioned by month; only earlier pairs of the same months are read;
- ``deltas``: per month, the sums of this batch's pairs.

Writes replace exactly the partitions of their batch id, so replaying a batch after a failure
rewrites the same files instead of adding them twice. The report is the sum of the deltas.

Small files add up. After a number of batches, the next one therefore starts a new folder with all
earlier rows in few files, and names it in ``complete`` once they are written. Readers and later
batches use the last folder named there. Earlier ones can be removed once nobody reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.functions.dates import month_label, month_start
from salescope.functions.money import money
from salescope.model import COMPLETED
from salescope.sources.tables import read_if_present

_PAIRS_SCHEMA = "order_id bigint, revenue decimal(38,2), new_orders bigint, month_start date, batch_id bigint"
_DELTAS_SCHEMA = "month_start date, revenue decimal(38,2), new_orders bigint, batch_id bigint"
_COMPLETE_SCHEMA = "number bigint"


def _last_complete(spark: SparkSession, output: str) -> int:
    """The number of the folder in use; 0 stands for ``output`` itself."""
    return read_if_present(spark, f"{output}/complete", _COMPLETE_SCHEMA).agg(F.max("number")).first()[0] or 0


def _folder(output: str, number: int) -> str:
    return f"{output}/compact-{number}" if number else output


def _sums() -> list[Column]:
    return [F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("new_orders").alias("new_orders")]


def _write_pairs(pairs: DataFrame, path: str) -> None:
    """Ranges of months and orders: few files a month, and none too large for a task."""
    _write_partitions(pairs.repartitionByRange("month_start", "order_id"), path, "month_start", "batch_id")


def _write_partitions(df: DataFrame, path: str, *columns: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def _start_folder(spark: SparkSession, output: str, last: int, number: int, batch_id: int) -> None:
    """Put what the batches before ``batch_id`` wrote into folder ``number``, as if one batch had written it, and make that folder the current one."""
    old, new, before = _folder(output, last), _folder(output, number), F.lit(batch_id - 1).cast("bigint").alias("batch_id")
    earlier = lambda name, schema: read_if_present(spark, f"{old}/{name}", schema).where(F.col("batch_id") < batch_id)
    pairs = earlier("pairs", _PAIRS_SCHEMA).groupBy("month_start", "order_id").agg(*_sums())
    _write_pairs(pairs.select("*", before), f"{new}/pairs")
    sums = earlier("deltas", _DELTAS_SCHEMA).groupBy("month_start").agg(*_sums())
    _write_partitions(sums.select("*", before).repartition(1), f"{new}/deltas", "batch_id")
    spark.createDataFrame([(number,)], _COMPLETE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{output}/complete")


def _earlier_pairs(spark: SparkSession, pairs_dir: str, months: list, batch_id: int) -> DataFrame:
    pairs = read_if_present(spark, pairs_dir, _PAIRS_SCHEMA)
    touched = F.col("month_start").isin([month for month in months if month]) | (F.col("month_start").isNull() & F.lit(None in months))
    return pairs.where(touched & (F.col("batch_id") < batch_id)).groupBy(F.col("month_start").alias("_month"), F.col("order_id").alias("_order")).agg(F.sum("revenue").alias("_revenue"))


def _order_months(orders: DataFrame) -> DataFrame:
    """``order_id``, ``month_start`` and ``revenue`` of orders that have both a completed row and a line; each row counts all lines."""
    amount = lambda line: (line["quantity"] * line["unit_price"]).cast("decimal(38,2)")
    add = lambda total, line: F.coalesce((total + amount(line)).cast("decimal(38,2)"), total, amount(line))
    sold = orders.where((F.size("orders") > 0) & (F.size("lines") > 0)).select("order_id", F.aggregate("lines", F.lit(None).cast("decimal(38,2)"), add).alias("revenue"), F.explode("orders").alias("order"))
    return sold.groupBy("order_id", month_start("order.order_date").alias("month_start")).agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def start_monthly_revenue(orders: DataFrame, items: DataFrame, checkpoint: str, output: str, available_now: bool = True, compact_every: int = 100) -> StreamingQuery:
    """Start maintaining monthly revenue and order counts from the ``orders`` and ``items`` streams; small files are rewritten after ``compact_every`` batches."""
    details = lambda df, name: df.where(F.col("order_id").isNotNull()).select("order_id", F.struct(*[column for column in df.columns if column != "order_id"]).alias(name))
    rows = details(orders.where(F.col("order_status") == COMPLETED), "order").unionByName(details(items, "line"), allowMissingColumns=True)
    by_order = rows.groupBy("order_id").agg(F.collect_set("order").alias("orders"), F.collect_set("line").alias("lines"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = _order_months(batch).persist()
        try:
            # The months touched by one batch: at most one row per calendar month.
            months = [r[0] for r in now.select("month_start").distinct().collect()]
            if not months:
                return
            number, due = _last_complete(spark, output), batch_id // compact_every
            if due > number:
                _start_folder(spark, output, number, due, batch_id)
            pairs_dir, deltas_dir = (f"{_folder(output, max(number, due))}/{name}" for name in ("pairs", "deltas"))
            earlier = _earlier_pairs(spark, pairs_dir, months, batch_id)
            added = now.join(earlier, (F.col("order_id") == F.col("_order")) & F.col("month_start").eqNullSafe(F.col("_month")), "left").select(
                "order_id",
                "month_start",
                (F.col("revenue") - F.coalesce("_revenue", F.lit(0))).cast("decimal(38,2)").alias("revenue"),
                F.col("_order").isNull().cast("bigint").alias("new_orders"),
                F.lit(batch_id).cast("bigint").alias("batch_id"),
            )
            _write_pairs(added, pairs_dir)
            written = spark.read.schema(_PAIRS_SCHEMA).parquet(pairs_dir).where(F.col("batch_id") == batch_id)
            _write_partitions(written.groupBy("month_start", "batch_id").agg(*_sums()).repartition(1), deltas_dir, "batch_id")
        finally:
            now.unpersist()

    writer = by_order.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def monthly_revenue_result(spark: SparkSession, output: str) -> DataFrame:
    """Monthly revenue and distinct order counts so far, oldest month first; no rows before the first sale."""
    deltas = read_if_present(spark, f"{_folder(output, _last_complete(spark, output))}/deltas", _DELTAS_SCHEMA)
    return (
        deltas.groupBy("month_start")
        .agg(F.sum("revenue").alias("revenue"), F.sum("new_orders").alias("orders_count"))
        .orderBy("month_start")
        .select(month_label("month_start").alias("month"), money("revenue").alias("revenue"), F.col("orders_count").cast("bigint"))
    )

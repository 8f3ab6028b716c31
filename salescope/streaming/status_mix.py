"""Order status mix kept current as order rows arrive.

Distinct rows are counted per status by the stream's own state; every micro-batch writes the
complete (small) status table under its batch id, so replaying a batch after a failure
rewrites the same folder, and the result is the latest batch's table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.plans.orders import status_shares

_COUNTS_SCHEMA = "order_status string, order_count bigint, batch_id bigint"


def start_status_mix(orders: DataFrame, checkpoint: str, output: str, available_now: bool = True) -> StreamingQuery:
    """Start counting distinct order rows per status from the ``orders`` stream into ``output``."""
    counts = orders.dropDuplicates().groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select("order_status", "order_count").write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def status_mix_result(spark: SparkSession, output: str) -> DataFrame:
    """The current status mix: distinct orders per status and each status's share."""
    written = spark.read.schema(_COUNTS_SCHEMA).parquet(output)
    latest = written.agg(F.max("batch_id")).scalar()
    return status_shares(written.where(F.col("batch_id") == latest).select("order_status", "order_count"))

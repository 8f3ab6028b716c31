"""Reading the document tables and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import checkpoint_root


def read_table(spark: SparkSession, tables_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_path.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; whatever else ``docs`` holds is left out."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))


def durable(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def labelled_documents(labels: DataFrame, label: str, seed: int = 17) -> DataFrame:
    """Every labelled document: ``doc_id``, ``label`` and ``draw``, a repeatable random number.

    Null ids or labels are left out; of a repeated id the largest label counts.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(F.col(label).cast("int")).alias("label"))
    return known.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))


def labelled_sample(labels: DataFrame, label: str, rows: int, seed: int = 17) -> DataFrame:
    """At most ``rows`` of the :func:`labelled_documents`, in the order of their ``draw``."""
    return labelled_documents(labels, label, seed).orderBy("draw", "doc_id").limit(rows)

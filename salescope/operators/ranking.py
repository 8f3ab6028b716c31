"""Top-k rows per group without gathering a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int, rank_name: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (which must break all ties), numbered 1..k.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` Spark keeps only the top
    ``k`` rows per group in each task before the shuffle (a partial window group limit), so a
    group holding most rows still sends at most ``k`` rows per task. Beyond that threshold the
    same effect comes from two explicit rounds: the top ``k`` within (group, hash bucket of the
    row), then the top ``k`` of those candidates. Both are exact.
    """
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    candidates = df
    if k > threshold:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
        first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
        candidates = df.withColumn("_bucket", salt).withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final)).where(F.col(rank_name) <= k)

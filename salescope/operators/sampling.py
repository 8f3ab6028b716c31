"""Repeatable numbering, labelling and sampling that do not depend on partitioning.

Global numbering and running totals are computed per range partition of a sort and stitched
together with per-partition offsets, so only one row per partition ever meets in a single
task. The sorted, numbered rows are checkpointed to the shared checkpoint folder first,
which fixes the partition boundaries even if a task is re-run on another executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.draws import hash_draw
from salescope.operators.ranking import top_k_per_group
from salescope.session import checkpoint_root

_POSITION_BITS = 33


def _sorted_positions(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted by ``order`` with ``_part`` (partition) and ``_pos`` (0-based place in it), checkpointed."""
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    return tagged.select(
        "*",
        F.shiftright("_mid", _POSITION_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
    ).drop("_mid")


def _partition_offsets(tagged: DataFrame, measure: Column) -> DataFrame:
    """Per partition: the total of ``measure`` over all earlier partitions (one row per partition)."""
    sums = tagged.groupBy("_part").agg(F.sum(measure).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).cast("bigint").alias("_offset"))


def assign_surrogate_keys(df: DataFrame, order: Sequence[Column | str], name: str = "seq") -> DataFrame:
    """Number the rows of ``df`` 1..N without gaps in ``order`` (which must break all ties)."""
    tagged = _sorted_positions(df, order)
    offsets = _partition_offsets(tagged, F.lit(1))
    # One row per partition, so the broadcast is bounded by the partition count.
    return tagged.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_pos") + 1).drop("_part", "_pos", "_offset")


def assign_weighted_label(df: DataFrame, key: str, weights: dict[str, int], seed: int = 42, name: str = "label") -> DataFrame:
    """Give each row one label drawn with integer ``weights``, as a function of ``seed`` and ``key`` only."""
    total = sum(weights.values())
    draw = F.pmod(hash_draw(seed, F.col(key)), F.lit(total))
    label = None
    cumulative = 0
    for value, weight in weights.items():
        cumulative += weight
        label = F.when(draw < cumulative, F.lit(value)) if label is None else label.when(draw < cumulative, F.lit(value))
    return df.withColumn(name, label)


def weighted_sample(df: DataFrame, key: str, weight: str, n: int, seed: int = 42) -> DataFrame:
    """Draw ``n`` rows with replacement, each with probability proportional to ``weight``.

    Rows with positive weight get consecutive intervals [lo, hi) of a running total in key
    order; draw i lands at a hash of (seed, i) modulo the total. Intervals are matched to
    draws by an equi-join on buckets of width total/n, so each interval meets only the draws
    in buckets it covers; the draws side is ``n`` rows. Output: ``draw_id`` 1..n and the row.
    """
    spark = df.sparkSession
    positive = df.where(F.col(weight) > 0)
    tagged = _sorted_positions(positive, [key])
    offsets = _partition_offsets(tagged, F.col(weight))
    running = F.sum(weight).over(Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0))
    intervals = (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn("_hi", F.col("_offset") + running)
        .withColumn("_lo", F.col("_hi") - F.col(weight))
        .drop("_part", "_pos", "_offset")
    )
    total = tagged.agg(F.sum(weight)).first()[0]
    if not total:
        return df.where(F.lit(False)).select(F.lit(None).cast("bigint").alias("draw_id"), *df.columns)
    width = max(1, -(-int(total) // n))
    buckets = intervals.withColumn(
        "_bucket", F.explode(F.sequence(F.floor(F.col("_lo") / width).cast("bigint"), F.floor((F.col("_hi") - 1) / width).cast("bigint")))
    )
    draws = spark.range(1, n + 1).select(F.col("id").alias("draw_id")).withColumn("_at", F.pmod(hash_draw(seed, F.col("draw_id")), F.lit(int(total))))
    draws = draws.withColumn("_bucket", F.floor(F.col("_at") / width).cast("bigint"))
    matched = buckets.join(draws, "_bucket").where((F.col("_at") >= F.col("_lo")) & (F.col("_at") < F.col("_hi")))
    return matched.drop("_bucket", "_at", "_lo", "_hi").select("draw_id", *df.columns)


def sample_per_group(df: DataFrame, group: str, key: str, k: int, seed: int = 42) -> DataFrame:
    """Up to ``k`` distinct ``key`` values per ``group``, chosen uniformly at random and repeatably."""
    pairs = df.select(group, key).where(F.col(key).isNotNull()).distinct().withColumn("_draw", hash_draw(seed, F.col(key)))
    picked = top_k_per_group(pairs, [group], [F.col("_draw"), F.col(key)], k, rank_name="_rank")
    return picked.select(group, key)

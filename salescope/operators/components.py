"""Connected components of a graph given as links, by alternating star steps.

Each step points nodes at the smallest node they see, first across larger neighbours, then across
smaller ones, so chains halve and stars stay. Only minima are taken per node: no task ever holds a
node's neighbours together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import checkpoint_root


def _to_minimum(links: DataFrame, toward_larger: bool) -> DataFrame:
    """``links`` (``a`` > ``b``) with every neighbour on the chosen side of a node linked to the smallest node it knows."""
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if toward_larger else links
    smallest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = seen.join(smallest, "a")
    moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")) if toward_larger else joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smallest.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every node of ``links`` (``a``, ``b``: bigint)."""
    checkpoint_root(links.sparkSession)
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint(eager=True)
    known = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            break
        known, links = state, _to_minimum(_to_minimum(links, True), False).checkpoint(eager=True)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()

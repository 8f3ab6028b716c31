"""Repeatable pseudo-random draws.

A draw is a hash of the seed and a row's key, so it depends on nothing but those two
values: not on partitioning, row order or the other rows. This is what makes sampling
and label assignment give the same rows on every run and after any repartition.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = 1 << 62


def hash_draw(seed: int, *keys: Column) -> Column:
    """A non-negative ``bigint`` below 2^62, uniform over keys, determined by ``seed`` and ``keys``."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), *keys), F.lit(_SPACE))

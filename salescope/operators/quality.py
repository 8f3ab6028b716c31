"""Data-quality checks for the declared constraints, which the storage does not enforce.

Each check returns the offending values with how many rows hold them, so a clean table gives
no rows. Counting is a grouped aggregation, never a collect.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.model import ALLOWED_VALUES, FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, ShopTables
from salescope.operators.dealing import dealt_by


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-null ``key`` values held by more than one row: ``key_value``, ``occurrences``.

    Nearly all keys are different, so counting them within each task first would save nothing: the keys alone are dealt out and counted once.
    """
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).alias("key_value"))
    return dealt_by(keys, "key_value").groupBy("key_value").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_primary_key(tables: ShopTables) -> DataFrame:
    """Key values occurring in more than one row of each table (repeated rows counted each time)."""
    return _union(
        [
            duplicate_keys(tables.table(name), key).select(F.lit(name).alias("table_name"), F.col("key_value").cast("bigint"), F.col("occurrences").cast("bigint"))
            for name, key in PRIMARY_KEYS.items()
        ]
    )


def null_counts(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per column of ``cols`` with its null count, from a single pass over ``df``."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    return counts.unpivot([], list(cols), "column_name", "null_count")


def check_not_null(tables: ShopTables) -> DataFrame:
    """Nulls in every required column of every table, zero counts included."""
    return _union(
        [
            null_counts(tables.table(name), cols).select(F.lit(name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))
            for name, cols in REQUIRED_COLUMNS.items()
        ]
    )


def disallowed_values(df: DataFrame, col: str, allowed: tuple[str, ...]) -> DataFrame:
    """Non-null values of ``col`` outside ``allowed`` (exact comparison) with their row counts."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(allowed))).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))


def check_allowed_values(tables: ShopTables) -> DataFrame:
    """Segment and order status values outside their allowed lists."""
    return _union(
        [
            disallowed_values(tables.table(table), col, allowed).select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value", F.col("occurrences").cast("bigint")
            )
            for (table, col), allowed in ALLOWED_VALUES.items()
        ]
    )


def orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Non-null child references matching no parent key: ``orphan_key``, ``orphan_rows``.

    Child rows are counted per reference before the anti-join, so a hot reference costs one
    row per task, and the parent side is reduced to its distinct keys.
    """
    refs = child.where(F.col(child_col).isNotNull()).groupBy(F.col(child_col).alias("orphan_key")).agg(F.count(F.lit(1)).alias("orphan_rows"))
    keys = parent.select(F.col(parent_col).alias("orphan_key")).where(F.col("orphan_key").isNotNull()).distinct()
    return refs.join(keys, "orphan_key", "left_anti")


def check_foreign_key(tables: ShopTables) -> DataFrame:
    """Child rows whose reference has no parent row, for the four declared references."""
    return _union(
        [
            orphans(tables.table(fk.child_table), fk.child_column, tables.table(fk.parent_table), fk.parent_column).select(
                F.lit(fk.child_table).alias("child_table"),
                F.lit(fk.child_column).alias("child_column"),
                F.col("orphan_key").cast("bigint"),
                F.col("orphan_rows").cast("bigint"),
            )
            for fk in FOREIGN_KEYS
        ]
    )


def load_violations(tables: ShopTables) -> DataFrame:
    """Violation counts per table and check: ``primary_key``, ``not_null``, ``allowed_values``.

    ``primary_key`` is rows minus distinct key values; ``not_null`` counts rows with a null in any
    required non-key column; ``allowed_values`` counts rows with a non-null value outside the
    allowed list. One aggregation per table; 15 rows in all.
    """
    parts = []
    for name, df in tables.items():
        key = PRIMARY_KEYS[name]
        required = [c for c in REQUIRED_COLUMNS[name] if c != key]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        allowed = [(col, values) for (table, col), values in ALLOWED_VALUES.items() if table == name]
        bad_value = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & ~F.col(c).isin(list(v)) for c, v in allowed]) if allowed else F.lit(False)
        counts = df.agg(
            (F.count(F.lit(1)) - F.countDistinct(key)).alias("primary_key"),
            F.count(F.when(any_null, 1)).alias("not_null"),
            F.count(F.when(bad_value, 1)).alias("allowed_values"),
        )
        parts.append(
            counts.unpivot([], ["primary_key", "not_null", "allowed_values"], "check_name", "violations").select(
                F.lit(name).alias("table_name"), "check_name", F.col("violations").cast("bigint")
            )
        )
    return _union(parts)

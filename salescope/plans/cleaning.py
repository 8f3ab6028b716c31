"""Turning raw extracts into tables that a validated load accepts."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.model import ALLOWED_VALUES, PRIMARY_KEYS, REQUIRED_COLUMNS, ShopTables, conform
from salescope.operators.joins import join_small
from salescope.session import checkpoint_root
from salescope.sources.sinks import replace_tables


def correct_spelling(df: DataFrame, table: str) -> DataFrame:
    """Segments and order statuses that differ from an allowed value only in ASCII case or outer spaces become that value."""
    for (owner, column), values in ALLOWED_VALUES.items():
        if owner == table:
            plain = F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)
            df = df.withColumn(column, F.coalesce(*[F.when(plain == value.lower(), value) for value in values], F.col(column)))
    return df


def judge_rows(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows in correct spelling with ``reasons``, an array that is empty for a clean row.

    Rows that share a key are all at fault, as nothing tells which one is right. Such keys are found by an
    aggregate over digests of the rows, so a key with very many rows is never gathered in one task. Usually they are few, and the
    rows stay where they are when these are joined back.
    """
    checkpoint_root(df.sparkSession)
    key, rows = PRIMARY_KEYS[table], correct_spelling(conform(df, table), table)
    # The hash passes over nulls, so it also takes which columns are null.
    digest = F.xxhash64(*rows.columns, *[F.isnull(column) for column in rows.columns])
    digests = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(digest).alias("first"), F.max(digest).alias("last"))
    shared = digests.where("first <> last").select(key, F.lit(True).alias("sharing")).checkpoint(eager=True)
    faults = [F.when(F.col(column).isNull(), F.lit(f"{column} is missing")) for column in REQUIRED_COLUMNS[table]]
    faults += [F.when(~F.col(column).isin(*values), F.lit(f"{column} is not an allowed value")) for (owner, column), values in ALLOWED_VALUES.items() if owner == table]
    faults.append(F.when(F.col("sharing").isNotNull(), F.lit(f"{key} is shared by different rows")))
    return join_small(rows.dropDuplicates(), shared, key, "left").withColumn("reasons", F.array_compact(F.array(*faults))).drop("sharing")


def clean_shop_tables(tables: ShopTables, store_path: str) -> DataFrame:
    """Store the clean rows of all five tables as the store's new load; count what was dropped or set aside.

    Returns ``table_name``, ``rows_in``, ``repeats``, ``faulty`` and ``rows_out``. Faulty rows go to
    ``faulty/<load>/<table>.parquet`` in the store, each with its ``reasons``. References between tables aren't checked.
    """
    spark, load = tables.categories.sparkSession, uuid.uuid4().hex
    checkpoint_root(spark)
    counts, clean = [], {}
    for name, df in tables.items():
        judged = judge_rows(df, name).checkpoint(eager=True)
        is_clean = F.size("reasons") == 0
        judged.where(~is_clean).write.parquet(f"{store_path.rstrip('/')}/faulty/{load}/{name}.parquet")
        clean[name] = judged.where(is_clean).drop("reasons")
        given, (distinct, faulty) = df.count(), judged.agg(F.count(F.lit(1)), F.count_if(~is_clean)).first()
        counts.append((name, given, given - distinct, faulty, distinct - faulty))
    replace_tables(ShopTables(**clean, deduplicated=True), store_path, load)
    return spark.createDataFrame(counts, "table_name string, rows_in bigint, repeats bigint, faulty bigint, rows_out bigint")

"""Loading the shop tables into storage: validate then replace, plain reloads, checked appends.

Every load writes its five tables to a folder of their own and becomes the current one in a single
small write, so readers see all five tables of one load or of the next, never a mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.model import ALLOWED_VALUES, PRIMARY_KEYS, REQUIRED_COLUMNS, SCHEMAS, ShopTables, conform
from salescope.operators.quality import load_violations
from salescope.session import checkpoint_root
from salescope.sources.sinks import replace_table, replace_tables, table_row_counts, write_table
from salescope.sources.tables import current_tables_path, published_loads, read_shop_tables, scan_table


def load_shop_tables(tables: ShopTables, store_path: str) -> DataFrame:
    """Validate the five raw tables and, only when every check finds nothing, replace all five stored tables.

    Returns the 15 violation counts (table, check). The counts are computed and brought back
    (15 numbers) before the decision, so no stored table changes when any count is above zero.
    """
    report = load_violations(tables)
    rows = report.collect()
    if all(r["violations"] == 0 for r in rows):
        replace_tables(tables, store_path)
    spark = report.sparkSession
    return spark.createDataFrame(rows, report.schema)


def reload_tables(tables: ShopTables, store_path: str) -> DataFrame:
    """Drop and rewrite the five stored tables from ``tables`` as given; report stored row counts.

    Every load takes the place of the one before, so running it again leaves the same rows.
    """
    replace_tables(tables, store_path)
    return table_row_counts(read_shop_tables(tables.categories.sparkSession, store_path))


def store_distinct_tables(tables: ShopTables, store_path: str) -> DataFrame:
    """Store the five tables with each repeated row once, all else unchanged: ``table_name``, ``rows_in``, ``rows_out``.

    Raw extracts rarely pass the checks of :func:`load_shop_tables`, yet every report over them has to
    drop repeats first. Over this copy, read with :func:`validated_tables`, reports skip that.
    """
    given = table_row_counts(tables).withColumnRenamed("row_count", "rows_in").collect()
    replace_tables(tables.distinct(), store_path)
    spark = tables.categories.sparkSession
    stored = table_row_counts(read_shop_tables(spark, store_path)).withColumnRenamed("row_count", "rows_out")
    return spark.createDataFrame(given, "table_name string, rows_in bigint").join(stored, "table_name")


def batch_violations(batch: DataFrame, stored: DataFrame, table: str) -> DataFrame:
    """Key and required-column violations of an append ``batch`` against the ``stored`` table.

    ``key_in_stored``: batch rows whose key already occurs in the stored table;
    ``key_in_batch``: batch rows minus distinct batch keys; ``not_null``: batch rows with a
    null in a required non-key column; and, for tables with enumerated columns (orders,
    customers), ``allowed_values``: batch rows with a non-null value outside the allowed list.
    """
    key = PRIMARY_KEYS[table]
    required = [c for c in REQUIRED_COLUMNS[table] if c != key]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    in_stored = batch.join(stored.select(key).distinct(), key, "left_semi").agg(F.count(F.lit(1))).scalar()
    checks = {
        "key_in_stored": in_stored,
        "key_in_batch": F.count(F.lit(1)) - F.countDistinct(key),
        "not_null": F.count(F.when(any_null, 1)),
    }
    enumerated = [(col, values) for (t, col), values in ALLOWED_VALUES.items() if t == table]
    if enumerated:
        bad = F.lit(False)
        for col, values in enumerated:
            bad = bad | (F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        checks["allowed_values"] = F.count(F.when(bad, 1))
    counts = batch.agg(*[expr.alias(name) for name, expr in checks.items()])
    return counts.unpivot([], list(checks), "check_name", "violations").select("check_name", F.col("violations").cast("bigint"))


def append_rows(batch: DataFrame, store_path: str, table: str) -> DataFrame:
    """Append ``batch`` to the stored ``table`` only when it breaks no key or required-column rule.

    All checks run before the write; on any violation the stored table keeps exactly its
    previous rows. Returns one row per check with its violation count.
    """
    spark = batch.sparkSession
    batch = conform(batch, table)
    stored = scan_table(spark, store_path, table)
    report = batch_violations(batch, stored, table)
    rows = report.collect()
    if all(r["violations"] == 0 for r in rows):
        write_table(batch, current_tables_path(spark, store_path, table), table, mode="append")
    return spark.createDataFrame(rows, report.schema)


def merge_rows(batch: DataFrame, store_path: str, table: str) -> DataFrame:
    """Bring the stored ``table`` up to date with a ``batch`` of new and corrected rows, told apart by the table's key.

    A batch row takes the place of the stored rows with its key, or is added where there is none; all other stored rows stay.
    Returns the merged table with ``change``: ``added``, ``changed``, ``same`` (the batch holds the row as it was stored) or
    ``kept`` (the batch doesn't mention it). Readers see the earlier table until the merged one is complete, and merging
    a batch again alters nothing. Repeated batch rows count once; a batch with a null key or with different rows of one key is refused.

    Only batch rows and the stored rows that they meet are compared. If the batch is small, Spark sends it to the stored rows, which then aren't shuffled.
    """
    spark, key, columns = batch.sparkSession, PRIMARY_KEYS[table], SCHEMAS[table].names
    checkpoint_root(spark)
    batch = conform(batch, table).dropDuplicates().checkpoint(eager=True)
    unclear = batch.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col(key).isNull() | (F.col("rows") > 1)).count()
    if unclear:
        raise ValueError(f"{unclear} values of {key} in the batch are null or stand in several different rows")
    stored, keys = scan_table(spark, store_path, table), batch.select(key)
    met = stored.join(keys, key).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.first(F.struct(*columns)).alias("_stored"))
    is_same = (F.col("_rows") == 1) & F.struct(*columns).eqNullSafe(F.col("_stored"))
    change = F.when(F.col("_rows").isNull(), "added").when(is_same, "same").otherwise("changed")
    merged = batch.join(met, key, "left").select(*columns, change.alias("change"))
    merged = merged.unionByName(stored.join(keys, key, "left_anti").select(*columns, F.lit("kept").alias("change")))
    load = published_loads(spark, store_path)[1].get(table)
    replace_table(merged, store_path, table, load["buckets"] if load else None)
    return merged


def bucketed_order_tables(tables: ShopTables, store_path: str, buckets: int) -> ShopTables:
    """Store the five tables without repeated rows, orders and order lines dealt by ``order_id`` into ``buckets`` sorted files each.

    Every report over the returned tables, or over the store as :func:`validated_tables` reads it later, joins orders to
    their lines and sums lines by order within the files: neither table is shuffled for that. Take about 200 MB of lines a bucket.
    """
    distinct = tables.distinct()
    for name, df in distinct.items():
        replace_table(df, store_path, name, buckets if "order_id" in df.columns else None)
    return validated_tables(tables.categories.sparkSession, store_path)


def validated_tables(spark: SparkSession, store_path: str) -> ShopTables:
    """The tables stored by :func:`load_shop_tables` or :func:`store_distinct_tables`, marked as free of repeated rows.

    A validated load writes only when every primary key is unique, so no table holds an exact
    repeated row and reports over these tables skip de-duplication. Tables written by
    :func:`reload_tables` keep their rows as given and must be read with ``read_shop_tables``.
    """
    return read_shop_tables(spark, store_path, deduplicated=True)

"""Scanning the shop tables under their declared schemas.

A table lives at ``<tables_path>/<name>.parquet`` (a file or a folder of part files). A store that this
library writes keeps each load in a folder of its own, ``loads/<load>``, and names the complete ones in
``published``; every reader here follows the last one that holds the table.
Reading with the declared schema skips inference and lets Catalyst prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from salescope.model import SCHEMAS, TABLE_NAMES, ShopTables, conform


def table_path(tables_path: str, table: str) -> str:
    return f"{tables_path.rstrip('/')}/{table}.parquet"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files under ``path``; no rows if there is no such path. Any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# One row for each load: the table that it replaced (null: all five), and by how many buckets of ``order_id`` its files are stored, if at all.
PUBLISHED_SCHEMA = "number bigint, load string, table string, buckets int"


def published_loads(spark: SparkSession, path: str) -> tuple[int, dict[str, Row]]:
    """The number of a store's last load, and for each table the load that holds it now.

    A plain folder of tables has none; finding that out starts no job.
    """
    try:
        published = spark.read.schema(PUBLISHED_SCHEMA).parquet(f"{path.rstrip('/')}/published")
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    # At most one row for each table and one for loads of all tables.
    last = {row["table"]: row["last"] for row in published.groupBy("table").agg(F.max(F.struct("number", "load", "buckets")).alias("last")).collect()}
    newest = {name: max((last[key] for key in (name, None) if key in last), key=lambda load: load["number"], default=None) for name in TABLE_NAMES}
    return max((load["number"] for load in last.values()), default=0), {name: load for name, load in newest.items() if load}


def current_tables_path(spark: SparkSession, path: str, table: str) -> str:
    """The folder where ``table`` lies: that of its last complete load if ``path`` is a store, else ``path`` itself."""
    loads = published_loads(spark, path)[1]
    return f"{path.rstrip('/')}/loads/{loads[table]['load']}" if table in loads else path


def bucketed_table(spark: SparkSession, folder: str, table: str, buckets: int) -> str:
    """The name under which the session's catalog knows the bucketed files of ``table``; only there can Spark look up buckets."""
    name = f"{table}_{hashlib.sha1(folder.encode()).hexdigest()[:16]}"
    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[table])
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (order_id) SORTED BY (order_id) INTO {buckets} BUCKETS LOCATION '{table_path(folder, table)}'")
    return name


def scan_load(spark: SparkSession, store_path: str, table: str, load: str, buckets: int | None = None) -> DataFrame:
    """``table`` as a certain load of a store holds it, current or not."""
    folder = f"{store_path.rstrip('/')}/loads/{load}"
    if buckets:
        return spark.table(bucketed_table(spark, folder, table, buckets))
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def _scan(spark: SparkSession, path: str, table: str, loads: dict[str, Row]) -> DataFrame:
    if table in loads:
        return scan_load(spark, path, table, loads[table]["load"], loads[table]["buckets"])
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(path, table))


def scan_table(spark: SparkSession, tables_path: str, table: str) -> DataFrame:
    """Every row of ``table`` as stored, repeats included, under the declared columns and types."""
    return _scan(spark, tables_path, table, published_loads(spark, tables_path)[1])


def read_shop_tables(spark: SparkSession, tables_path: str, deduplicated: bool = False) -> ShopTables:
    """The five shop tables under ``tables_path`` as a lazy bundle.

    Pass ``deduplicated=True`` only for tables known to hold no exact repeated rows, such as
    those stored by a validated load: the reports then skip their de-duplication, which saves a
    full shuffle of every table they read.
    """
    loads = published_loads(spark, tables_path)[1]
    return ShopTables(**{name: _scan(spark, tables_path, name, loads) for name in TABLE_NAMES}, deduplicated=deduplicated)


def read_catalog_tables(spark: SparkSession, database: str | None = None, deduplicated: bool = False) -> ShopTables:
    """The five shop tables registered in the session catalog (``database.name``, or temporary views).

    Columns are selected and cast to the declared schema, so a catalog table with extra columns or
    wider types reads the same way as the Parquet files.
    """
    prefix = f"{database}." if database else ""
    return ShopTables(**{name: conform(spark.table(f"{prefix}{name}"), name) for name in TABLE_NAMES}, deduplicated=deduplicated)

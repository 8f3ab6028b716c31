"""Streaming sources for the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.model import SCHEMAS
from salescope.sources.tables import table_path


def stream_path(tables_path: str, table: str) -> str:
    """A glob that matches the table's path alone, be it a file or a folder: a stream takes a single file only by glob."""
    return f"{table_path(tables_path, table)[:-1]}[t]"


def stream_table(spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of ``table`` under ``path`` (a folder or a glob) as a stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
